"""Reading the shopping-log tables.

Tables are Parquet (one file or a folder each) under a tables folder, named as
the warehouse names them. Search records are read through a narrow nested
schema so the scan decodes only the fields the jobs use, and day filters are
pushed to the scan (partition filters when the data is laid out by day).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.schema import SHOP_RECORD_NARROW_DDL

SHOP_RECORDS = "shop_records"
ROBOTIC_SHOPPING = "robotic_shopping"
ROBOTIC_FEED_LINES = "robotic_feed_lines"
LANDED_FILES = "landed_files"
REQUEST_LOADED = "request_loaded"
RESPONSE_LOADED = "response_loaded"
JOB_RUNS = "job_runs"

Day = tuple[str, str, str]


def table_path(tables_dir: str, name: str) -> str:
    """``<tables_dir>/<name>.parquet`` when present, else ``<tables_dir>/<name>``.

    A folder on another file system (``scheme://...``) is asked through Spark.
    """
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    folder = os.path.join(tables_dir, name)
    if "://" not in tables_dir:
        return candidate if os.path.exists(candidate) else folder
    try:
        SparkSession.active().read.format("binaryFile").load(candidate)
    except AnalysisException:
        return folder
    return candidate


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for the table: its folder, or, for a
    table stored as one file beside others, a glob matching only that file."""
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def day_filter(days: Iterable[Day] | None, year: str = "year", month: str = "month",
               day: str = "day") -> Column | None:
    """Predicate selecting the given (year, month, day) partitions, or None for all."""
    if days is None:
        return None
    days = list(days)
    if not days:
        return F.lit(False)
    cond = None
    for y, m, d in days:
        one = (F.col(year) == y) & (F.col(month) == m) & (F.col(day) == d)
        cond = one if cond is None else cond | one
    return cond


def read_shop_records(spark: SparkSession, tables_dir: str,
                      days: Sequence[Day] | None = None, narrow: bool = True,
                      schema: str = SHOP_RECORD_NARROW_DDL) -> DataFrame:
    """Search records, optionally only some partition days.

    ``narrow`` reads just the fields of ``schema``, by default those that the
    extract and flatten need; pass False for jobs that compare or copy whole records.
    """
    reader = spark.read
    if narrow:
        reader = reader.schema(schema)
    shops = reader.parquet(table_path(tables_dir, SHOP_RECORDS))
    cond = day_filter(days)
    return shops if cond is None else shops.where(cond)


def read_robotic_shopping(spark: SparkSession, tables_dir: str,
                          days: Sequence[tuple[int, int, int]] | None = None) -> DataFrame:
    """Robot verdicts as a table; partition columns are integers."""
    verdicts = read_table(spark, tables_dir, ROBOTIC_SHOPPING)
    cond = day_filter(days)
    return verdicts if cond is None else verdicts.where(cond)
