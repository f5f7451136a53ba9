"""Data dictionary loading, validation and lineage across multiple studies."""
