"""Job-run bookkeeping: recording attempts and finding days to run again."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_LOG_DDL = ("run_id string, run_date string, pipeline string, input_path string, "
               "status string, recorded_at timestamp")


def record_status(spark: SparkSession, out_dir: str, run_date: str, pipeline: str,
                  input_path: str, status: str, run_id: str | None = None) -> None:
    """Append one status event (RUNNING, SUCCESS or FAIL) to the run log
    kept under ``out_dir/_runs``; the latest event of a run decides."""
    run_id = run_id or f"{pipeline}-{run_date}-{out_dir}"
    event = spark.createDataFrame(
        [(run_id, run_date, pipeline, input_path, status,
          dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        RUN_LOG_DDL)
    event.coalesce(1).write.mode("append").parquet(f"{out_dir}/_runs")


def finished_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The run dates that the run log under ``out_dir`` reports as SUCCESS."""
    try:
        log = spark.read.schema(RUN_LOG_DDL).parquet(f"{out_dir}/_runs")
    except AnalysisException:
        log = spark.createDataFrame([], RUN_LOG_DDL)
    return log.where(F.col("status") == "SUCCESS").select("run_date").distinct()


def latest_attempts(job_runs: DataFrame) -> DataFrame:
    """Latest attempt per pipeline and run date: greatest ``started_at``, ties
    by greatest ``run_id``. A max over a struct aggregates partially per task,
    so a day with many attempts costs no more than one with a few."""
    latest = F.max(F.struct("started_at", "run_id", "status", "finished_at")).alias("_latest")
    return (job_runs.groupBy("pipeline", "run_date").agg(latest)
            .select("pipeline", "run_date", "_latest.*"))


def days_to_rerun(job_runs: DataFrame) -> DataFrame:
    """Pipeline days whose latest attempt did not end in SUCCESS (a RUNNING
    attempt counts as stopped)."""
    latest = latest_attempts(job_runs)
    return (latest.where(~F.col("status").eqNullSafe("SUCCESS"))
            .select("pipeline", "run_date", F.col("status").alias("last_status"),
                    F.col("run_id").cast("long").alias("last_run_id")))


# Reference SQL: days whose latest attempt of a pipeline did not succeed.
DAYS_TO_RERUN_SQL = """
SELECT pipeline, run_date, status AS last_status, run_id AS last_run_id
FROM (SELECT *, row_number() OVER (PARTITION BY pipeline, run_date
                                   ORDER BY started_at DESC, run_id DESC) AS attempt
      FROM job_runs)
WHERE attempt = 1 AND status IS DISTINCT FROM 'SUCCESS'
"""
