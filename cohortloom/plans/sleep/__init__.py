"""Summaries of scored overnight sleep recordings."""
