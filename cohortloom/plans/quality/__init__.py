"""Data profiles and quality audits to review before publishing a release."""
