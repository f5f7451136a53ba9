"""Statistical models of the cohort."""
