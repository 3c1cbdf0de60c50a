"""Spark session settings and shared folders for the shopping-log jobs.

The jobs are written against the DataFrame API only; these settings are the ones
they rely on:

* adaptive query execution, so small joins become broadcast joins at run time
  (after Spark has measured the real size) and skewed shop ids are split;
* UTC as the session time zone, for readable timestamps (the date logic itself
  does not depend on the session zone);
* a shared checkpoint folder, read from ``spark.checkpoint.dir``, used to cut
  lineage in iterative jobs and to hold job output when no path is given.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OPEN_FOLDERS = 32             # day folders that a task writes to at the same time
ROW_GROUP_BYTES = 16 << 20    # what each of them holds back in memory

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopflat", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder; a cluster must name a shared one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
    folder = tempfile.mkdtemp(prefix="shopflat-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, "shopflat-runs", job, uuid.uuid4().hex)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds within a ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_in_folders(frame: DataFrame, columns: tuple[str, ...], path: str, mode: str) -> None:
    """Write Parquet files in one folder for each value of ``columns``.

    Spark sorts all rows of a task by folder first, in memory, unless it may keep some files
    open; only rows of further folders are sorted then.
    """
    with setting(frame.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS)):
        frame.write.mode(mode).option("parquet.block.size", ROW_GROUP_BYTES) \
            .partitionBy(*columns).parquet(path)
