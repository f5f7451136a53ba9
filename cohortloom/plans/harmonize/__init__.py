"""Harmonization of clinic visits and mailed questionnaires to a standard schema."""
