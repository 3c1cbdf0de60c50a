"""Jobs that write whole search records don't hold all records of a task in memory."""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# A process of its own, since only a new session can log its tasks. The log is made up:
# one file of some 130 MB in memory, with three days one after the other.
SETUP = """
import os, sys
from pyspark.sql import SparkSession, functions as F
from shopflat.plans.log_tables import write_log_tables
from shopflat.streaming.jobs import run_streaming_dedupe
folder = sys.argv[1]
os.mkdir(folder + "/events")
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", folder + "/shared").config("spark.sql.shuffle.partitions", "8")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", "file://" + folder + "/events")
         .config("spark.eventLog.compress", "false").config("spark.eventLog.rolling.enabled", "false").getOrCreate())
flights = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.struct(F.sha2(F.concat_ws(",", "id", k), 256).alias("rph")))
offers = F.array(F.struct(F.array(F.struct(F.lit(1.0).alias("amount"))).alias("totalfare"), flights.alias("flights")))
request = F.struct(F.array(F.struct(F.lit("1").alias("rph"))).alias("origdest"), F.array(F.struct(F.lit("ADT").alias("paxcode"))).alias("passenger"))
spark.range(0, 20000, 1, 1).select(
    F.col("id").cast("string").alias("shopid"), request.alias("request"), offers.alias("responseitineraries"),
    F.lit("2016").alias("year"), F.lit("03").alias("month"), F.concat(F.lit("1"), F.floor(F.col("id") / 7000)).alias("day")
).write.parquet(folder + "/log")
"""


def _most_memory(scratch: str, job: str) -> int:
    """The bytes that the largest task of ``job`` held for sorting and grouping."""
    subprocess.run([sys.executable, "-c", f"{SETUP}\n{job}\nspark.stop()", scratch], check=True, timeout=300,
                   env=os.environ | {"PYTHONPATH": REPO})
    [events] = glob.glob(f"{scratch}/events/*")
    with open(events) as lines:
        tasks = [e for e in map(json.loads, lines) if e["Event"] == "SparkListenerTaskEnd"]
    return max(t["Task Metrics"]["Peak Execution Memory"] for t in tasks)


def test_flat_tables_are_written_unsorted(scratch):
    job = 'assert write_log_tables(spark, folder + "/log", folder + "/out")["flights"].count() == 1200000'
    assert _most_memory(scratch, job) < 40 << 20


def test_streamed_records_are_compared_by_hash(scratch):
    job = 'assert run_streaming_dedupe(spark, folder + "/log", folder + "/out").count() == 20000'
    assert _most_memory(scratch, job) < 40 << 20
