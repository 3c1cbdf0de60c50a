"""Numbering rows of an ordered DataFrame without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflat.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_in_order(ordered: DataFrame, name: str) -> DataFrame:
    """Add ``name``, the 1-based place of each row in the frame's order.

    The ordered frame is checkpointed (reliably, to the shared checkpoint
    folder) so both passes below see the same partitions. Each row's
    partition and index within it come from ``monotonically_increasing_id``;
    one small aggregate counts rows per partition, a window over those few
    counts turns them into offsets, and a broadcast join of the offsets
    (one row per partition) numbers every row.
    """
    ensure_checkpoint_dir(ordered.sparkSession)
    fixed = ordered.checkpoint()
    tagged = (fixed.withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_id", _ROW_BITS))
              .withColumn("_index", F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_part", "_offset")
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_index") + 1).cast("long")) \
        .drop("_id", "_part", "_index", "_offset")
