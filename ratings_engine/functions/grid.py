"""The shrinkage-penalty grid."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession


def lambda_values(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    """Inclusive arithmetic sequence, computed in decimals so 0.1-style steps stay exact."""
    d_start, d_stop, d_step = Decimal(str(start)), Decimal(str(stop)), Decimal(str(step))
    if d_step <= 0:
        raise ValueError("step must be positive")
    n = int((d_stop - d_start) / d_step) + 1
    values = [float(d_start + i * d_step) for i in range(n)]
    if any(v < 0 for v in values):
        raise ValueError("penalties must be non-negative")
    return values


def lambda_grid(spark: SparkSession, start: float = 0.0, stop: float = 10.0,
                step: float = 0.25) -> DataFrame:
    """The grid as a one-column DataFrame ``lam``."""
    return spark.createDataFrame([(v,) for v in lambda_values(start, stop, step)], "lam double")
