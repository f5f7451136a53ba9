"""Scores and classifications derived from visit responses and measurements."""
