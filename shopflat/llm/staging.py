"""Cutting a long plan by writing an intermediate table to the shared folder.

A lost executor then repeats only the work since the last table, and a table
read by several later steps is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflat.session import run_dir, setting

SMALL_BATCH = 500     # rows that go to Python at once where one row may be large


def staged(frame: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``frame`` under a new folder in ``spark.checkpoint.dir`` and reread it.

    With ``batch_rows``, Python functions on the way get at most so many rows at a time.
    A batch lies in the memory of both the executor and its Python worker.
    """
    folder = run_dir(frame.sparkSession, name)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with setting(frame.sparkSession, key, str(batch_rows)) if batch_rows else nullcontext():
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def narrowed(frame: DataFrame, wanted: DataFrame, key: str, bits: int = 24) -> DataFrame:
    """The rows of ``frame`` whose whole-number ``key`` is among those in ``wanted``.

    A filter of fixed size (2**``bits`` bits) first drops most other rows where
    they are read, so that the join moves few of them; it never drops a wanted one.
    """
    place = F.xxhash64(key).bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                          place.bitwiseAND(F.lit(31)).cast("int"))
    words = wanted.select(F.shiftright(place, 5).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bit")).toArrow()
    columns = frame.columns
    marks = np.zeros(1 << (bits - 5), dtype=np.uint32)
    marks[words["word"].to_numpy()] = words["bit"].to_numpy().astype(np.uint32)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch[-1].to_numpy()
            hit = (marks[at >> 5] >> (at & 31).astype(np.uint32)) & 1
            yield batch.filter(pa.array(hit.astype(bool))).select(columns)

    likely = frame.where(F.col(key).isNotNull()).withColumn("_place", place) \
        .mapInArrow(select, frame.schema)
    return likely.join(wanted.select(key).distinct(), key, "left_semi")


def cut_by_text(batches: Iterator[pa.RecordBatch],
                most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` has at most ``most_bytes`` together, or of one
    row, so that what a task makes of a batch stays small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
