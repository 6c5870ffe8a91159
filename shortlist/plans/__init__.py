"""Restartable workflows that chain the jobs from raw tables to delivered recommendations."""
