"""Tables that are updated incrementally from the action feed."""
