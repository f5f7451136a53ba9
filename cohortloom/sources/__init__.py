"""Readers and writers: extracts, delivered files, dictionaries, releases and stored tables."""
