"""Candidate generation from user history and retrievers, and rule-based ranking of the candidates."""
