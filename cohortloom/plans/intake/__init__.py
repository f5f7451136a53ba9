"""Ingestion of delivered files and late-arriving columns into persistent tables."""
