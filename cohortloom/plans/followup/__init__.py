"""Longitudinal analyses of subjects across visits."""
