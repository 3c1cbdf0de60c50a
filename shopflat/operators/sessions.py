"""Gap-based sessions per key that stay balanced when one key is hot.

Rows of one key are cut into sessions wherever the time since the previous
row exceeds ``gap``. A window partitioned by the key alone would send a hot
key (say an agency with a tenth of all searches) to a single task. Instead:

1. Time is cut into buckets of width ``gap``. Two rows in the same bucket are
   less than ``gap`` apart, so each (key, bucket) lies inside one session and
   reduces to (first, last, count) with an ordinary hash aggregation that
   combines map-side.
2. The bucket summaries of a key (at most one per bucket, so bounded by the
   time span, not by the row count) are ordered by time and stitched: a new
   session starts where a bucket's first row is more than ``gap`` after the
   previous bucket's last row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(rows: DataFrame, key: str, millis: Column, gap_millis: int) -> DataFrame:
    """Sessions of ``rows`` per ``key`` over epoch-millisecond ``millis``.

    Returns ``key``, ``session_start_ms``, ``session_end_ms`` and ``searches``
    (rows in the session). Rows with a null time are skipped. A gap of exactly
    ``gap_millis`` continues the session.
    """
    timed = rows.select(F.col(key).alias("_key"), millis.alias("_ms")).where(
        F.col("_ms").isNotNull())
    bucket = F.floor(F.col("_ms") / F.lit(gap_millis)).cast("long")
    buckets = timed.groupBy("_key", bucket.alias("_bucket")).agg(
        F.min("_ms").alias("_first"), F.max("_ms").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("_key").orderBy("_first")
    starts = (F.lag("_last").over(order).isNull()
              | ((F.col("_first") - F.lag("_last").over(order)) > F.lit(gap_millis)))
    numbered = (buckets.withColumn("_start", starts.cast("int"))
                .withColumn("_session", F.sum("_start").over(
                    order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("_key", "_session")
            .agg(F.min("_first").alias("session_start_ms"),
                 F.max("_last").alias("session_end_ms"),
                 F.sum("_n").cast("long").alias("searches"))
            .select(F.col("_key").alias(key), "session_start_ms", "session_end_ms", "searches"))
