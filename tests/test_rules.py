"""Small rules: ends of texts, session zones, counter order and estimates."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from shopflat.functions.dates import epoch_millis_to_day, in_day_window
from shopflat.functions.text import is_letters_or_digits
from shopflat.plans.models import search_volume_forecast
from shopflat.plans.reports import approx_distinct_searches_by_pcc
from shopflat.schema import RUN_COUNTERS
from shopflat.streaming.jobs import run_streaming_dedupe


def test_a_trailing_newline_is_not_ignored(spark):
    row = spark.range(1).select(is_letters_or_digits(F.lit("ABC\n")).alias("a"),
                                epoch_millis_to_day(F.lit("1441972800000\n")).alias("b")).first()
    assert (row.a, row.b) == (False, None)


def test_day_window_ignores_clock_changes(spark):
    start, last = (F.timestamp_seconds(F.lit(s)) for s in (1457740800, 1457740800 + 2 * 86400 - 1))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(in_day_window(last, start, 2)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_counters_end_with_the_itinerary_defects():
    assert RUN_COUNTERS[17:] == ("EMPTY_FLIGHTS", "DIFFERENT_MARKETING_CARRIER",
                                 "AIRPORT_MISMATCH", "NULL_FLIGHT")
    assert len(RUN_COUNTERS) == 21


def test_small_estimates_are_close(spark):
    rows = spark.range(8 * 3000).select(
        F.concat(F.lit("s"), "id").alias("shopid"), F.lit("2016").alias("year"),
        F.lit("03").alias("month"), F.lit("20").alias("day"),
        F.struct((F.col("id") % 3000).cast("string").alias("pospcc")).alias("request"))
    worst = approx_distinct_searches_by_pcc(rows).agg(
        F.max(F.abs(F.col("approx_searches") - 8))).first()[0]
    assert worst <= 0.8


def test_forecast_leaves_out_junk_times(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    junk = spark.read.parquet(f"{tables}/shop_records.parquet") \
        .where("request.systemtimestamp = '0'").count()
    total = search_volume_forecast(spark, tables).agg(F.sum("forecast_searches")).first()[0]
    logged = spark.read.parquet(f"{tables}/shop_records.parquet")
    good = logged.where("length(request.systemtimestamp) = 13").count()
    assert junk > 0 and total * 7 <= good + 1e-6


def test_dedupe_keeps_days_that_arrive_late(spark, tables_root, scratch):
    log = spark.read.parquet(os.path.join(tables_root, "sf0.001", "shop_records.parquet"))
    days = sorted({r.day for r in log.select("day").distinct().collect()}, reverse=True)
    source = os.path.join(scratch, "log")
    for day in days:  # newest first, one file a batch
        log.where(F.col("day") == day).coalesce(1).write.mode("append").parquet(source)
    kept = run_streaming_dedupe(spark, source, os.path.join(scratch, "out"), files_per_batch=1)
    want = Counter(tuple(r) for r in log.dropDuplicates().select(*kept.columns).collect())
    assert Counter(tuple(r) for r in kept.collect()) == want
