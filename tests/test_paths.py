"""Run dates and calendar dates read from partition paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflat.functions.paths import partition_date, path_run_date


def test_path_run_date_cases(spark):
    cases = [
        ("/d/year=2015/month=09/day=11", "20150911"),
        ("/d/year=2015/month=9/day=1", "201591"),
        ("/d/year=2015/month=09/day=11/", "DEFAULT"),
        ("/d/year=2015/month=9/day=1/", "DEFAULT"),
        ("/d/year=2015/month=9/day=1/part-0.avro", "DEFAULT"),
        ("/a/year=1999/b/year=2016/month=3/day=21", "2016321"),
        ("/no/partition/here", "DEFAULT"),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p string")
    got = [r.d for r in df.select(path_run_date(F.col("p"), F.lit("DEFAULT")).alias("d"))
           .collect()]
    assert got == [want for _, want in cases]
    nulls = df.select(path_run_date(F.col("p")).alias("d")).collect()
    assert [r.d for r in nulls][2] is None


def test_partition_date_cases(spark):
    cases = [
        ("/data/shopping/shoprecord/year=2016/month=03/day=20/part-1.parquet",
         dt.date(2016, 3, 20)),
        ("/landing/robotic/year=2016/month=3/day=21/", dt.date(2016, 3, 21)),
        ("/landing/robotic/year=2016/month=2/day=30/f.csv", None),
        ("/landing/robotic/month=3/day=21/f.csv", None),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p string")
    got = [r.d for r in df.select(partition_date(F.col("p")).alias("d")).collect()]
    assert got == [want for _, want in cases]
