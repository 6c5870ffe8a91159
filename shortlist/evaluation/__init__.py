"""Offline evaluation of retrievers, rule-based recommenders and delivered lists."""
