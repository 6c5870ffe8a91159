"""Vacancies: attributes, integer codes, texts and popularity over time."""
