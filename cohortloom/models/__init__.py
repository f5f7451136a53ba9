"""Statistical models. Spark aggregates the rows, and the driver fits on those aggregates only."""
