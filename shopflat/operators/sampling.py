"""Uniform random samples of bounded size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group: Sequence[str], size: int, seed: int) -> DataFrame:
    """Up to ``size`` rows per group, every subset of that size equally likely.

    Each row draws an independent uniform key and the ``size`` smallest keys of
    a group are kept. The ``row_number() <= size`` filter lets Spark keep a
    per-task top-``size`` before the shuffle (a partial window group limit),
    so a hot group ships at most ``size`` rows from each task. The choice is
    repeatable for the same seed and input layout.
    """
    keyed = rows.withColumn("_draw", F.rand(seed))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("_draw"))
    return keyed.withColumn("_rank", rank).where(F.col("_rank") <= size).drop("_draw", "_rank")
