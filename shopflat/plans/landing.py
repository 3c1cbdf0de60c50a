"""Landed input files and run history: what to read, what to run again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflat.functions.paths import partition_date, path_run_date
from shopflat.plans.runs import days_to_rerun, latest_attempts


def landed_file_dates(files: DataFrame, default_date: str | None = None) -> DataFrame:
    """Run date text of each landed path, as the launcher reads it."""
    default = F.lit(default_date).cast("string")
    return files.select("file_path", path_run_date(F.col("file_path"), default).alias("path_date"))


def data_files(files: DataFrame) -> DataFrame:
    """Landed data files with the calendar date of their partition path; markers,
    in-flight copies, folders and paths without a full date are left out."""
    name = F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1)
    keep = (name != "") & (name != "_SUCCESS") & ~name.endswith("._COPYING_")
    return (files.where(keep)
            .withColumn("date", partition_date(F.col("file_path")))
            .where(F.col("date").isNotNull()))


def day_input_inventory(files: DataFrame) -> DataFrame:
    """Per feed and date: distinct data files, their bytes (largest size per
    path) and the latest landing time."""
    per_path = data_files(files).groupBy("feed", "date", "file_path").agg(
        F.max("size_bytes").alias("size_bytes"), F.max("landed_at").alias("landed_at"))
    return per_path.groupBy("feed", "date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.max("landed_at").alias("latest_landed_at"))


def unprocessed_landed_files(files: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Data files landed after their day's last successful extract finished,
    or whose day never succeeded."""
    done = (job_runs.where((F.col("pipeline") == "extract") & (F.col("status") == "SUCCESS"))
            .groupBy("run_date").agg(F.max("finished_at").alias("done_at")))
    dated = data_files(files).withColumn("run_date", F.date_format("date", "yyyyMMdd"))
    joined = dated.join(done, "run_date", "left")
    return (joined.where(F.col("done_at").isNull() | (F.col("landed_at") > F.col("done_at")))
            .select("file_path", "feed", "date", "landed_at"))


def with_day_columns(days: DataFrame) -> DataFrame:
    """Add the text partition values of each ``run_date``."""
    return days.select(
        "*",
        F.substring("run_date", 1, 4).alias("year"),
        F.substring("run_date", 5, 2).alias("month"),
        F.substring("run_date", 7, 2).alias("day"))


def extract_days_to_rerun(job_runs: DataFrame) -> DataFrame:
    """Extract days to run again, as text partition values plus run date."""
    return with_day_columns(
        days_to_rerun(job_runs).where(F.col("pipeline") == "extract").select("run_date"))


def due_days(files: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Every day that an extract has to be run for, with the reason: ``new_files`` that no
    successful extract has read, and the ``last_status`` of its latest extract (null if none)."""
    new_files = unprocessed_landed_files(files, job_runs) \
        .groupBy(F.date_format("date", "yyyyMMdd").alias("run_date")) \
        .agg(F.count_distinct("file_path").alias("new_files"))
    latest = latest_attempts(job_runs).where(F.col("pipeline") == "extract") \
        .select("run_date", F.col("status").alias("last_status"), F.lit(True).alias("was_run"))
    failed = F.col("was_run") & ~F.col("last_status").eqNullSafe("SUCCESS")
    return new_files.join(latest, "run_date", "full") \
        .where(F.col("new_files").isNotNull() | failed) \
        .select("run_date", F.coalesce("new_files", F.lit(0)).alias("new_files"), "last_status")


# Reference SQL: run date text read from each landed path.
LANDED_FILE_DATES_SQL = """
SELECT file_path,
       CASE WHEN regexp_matches(file_path, '^.*year=([0-9]+).*month=([0-9]+).*day=([0-9]+)$')
            THEN regexp_extract(file_path, '^.*year=([0-9]+).*month=([0-9]+).*day=([0-9]+)$', 1)
              || regexp_extract(file_path, '^.*year=([0-9]+).*month=([0-9]+).*day=([0-9]+)$', 2)
              || regexp_extract(file_path, '^.*year=([0-9]+).*month=([0-9]+).*day=([0-9]+)$', 3)
       END AS path_date
FROM landed_files
"""
