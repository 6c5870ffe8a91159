"""Input tables and output storage."""
