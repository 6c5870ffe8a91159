"""User, session and candidate features, and training datasets for rankers."""
