"""Standardization of model inputs."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.names import quoted


class Scale(NamedTuple):
    """Scaling statistics: row count, and each column's mean and population standard deviation."""

    names: Sequence[str]
    n: int
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, names: Sequence[str]) -> "Scale":
        """Compute scaling statistics for the named columns, which must not contain nulls."""
        moments = [
            f"array({', '.join(f'coalesce({statistic}({quoted(name)}), 0D)' for name in names)})"
            for statistic in ("avg", "stddev_pop")
        ]
        n, means, stddevs = df.selectExpr("count(*)", *moments).first()
        return cls(names, n, np.array(means), np.array(stddevs))

    def axes(self) -> list[str]:
        """Return the z-score column names."""
        return [f"z{i}" for i in range(len(self.names))]

    def scores(self) -> list[str]:
        """Return a SQL z-score expression for each column. Constant columns map to 0."""
        factors = [1 / stddev if stddev else 0.0 for stddev in self.deviations]
        return [
            f"({quoted(name)} - {number(mean)}) * {number(factor)} AS {axis}"
            for name, mean, factor, axis in zip(
                self.names, self.means, factors, self.axes()
            )
        ]


def number(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"
