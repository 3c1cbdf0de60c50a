"""Streaming jobs over a log split into several files (several micro-batches)
against their batch counterparts, and resumption from a checkpoint."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from builders import base_record
from pyspark.sql import functions as F

from shopflat.functions.dates import epoch_millis_to_instant
from shopflat.operators.validate import classify_requests
from shopflat.plans.extract import carrier_extract, read_indicator_feed
from shopflat.plans.fares import lowest_fares, priced_records
from shopflat.plans.loads import request_rows, upsert_by_search
from shopflat.schema import SHOP_RECORD_FARES_DDL
from shopflat.sources.tables import read_robotic_shopping, read_shop_records, read_table
from shopflat.streaming import jobs as streaming


@pytest.fixture(scope="module")
def split_log(spark, tables_root, tmp_path_factory):
    """The sf0.001 search log and verdict table rewritten as several files each."""
    tables = os.path.join(tables_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("stream-input"))
    full = spark.read.parquet(os.path.join(tables, "shop_records.parquet"))
    verdicts = spark.read.parquet(os.path.join(tables, "robotic_shopping.parquet"))
    for name, df in (("shops", full), ("verdicts", verdicts)):
        # partitions land one file per day, in date order, as the feed delivers them
        days = sorted(df.select("year", "month", "day").distinct().collect(),
                      key=lambda r: (int(r.year), int(r.month), int(r.day)))
        for d in days:
            one = df.where((F.col("year") == d.year) & (F.col("month") == d.month)
                           & (F.col("day") == d.day))
            one.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))
    return tables, folder


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_streaming_extract_equals_batch_and_resumes(spark, split_log, scratch):
    tables, folder = split_log
    indicators = read_indicator_feed(spark, tables)
    out = os.path.join(scratch, "extract")
    got = streaming.run_streaming_extract(spark, os.path.join(folder, "shops"), indicators, out,
                                          files_per_batch=1)
    want = carrier_extract(read_shop_records(spark, tables), indicators)
    cols = want.columns
    assert _rows(got.select(*cols)) == _rows(want)
    assert spark.read.parquet(os.path.join(out, "rows")).select("batch").distinct().count() > 1
    again = streaming.run_streaming_extract(spark, os.path.join(folder, "shops"), indicators,
                                            out, files_per_batch=1)
    assert _rows(again.select(*cols)) == _rows(want)
    lines = spark.read.text(os.path.join(out, "REQ")).select("value", "_metadata.file_path")
    files: dict[str, list[str]] = {}
    for value, path in lines.collect():
        files.setdefault(path, []).append(value.split("|")[0])
    assert sum(map(len, files.values())) == want.count()
    assert all(ids == sorted(ids) for ids in files.values())
    total = streaming.accumulated_counters(spark, out).first()
    assert total["RECORDS_NUMBER"] == want.count()


def test_streaming_reject_counts(spark, split_log, scratch):
    tables, folder = split_log
    got = streaming.run_streaming_reject_counts(spark, os.path.join(folder, "shops"),
                                                os.path.join(scratch, "rejects"), files_per_batch=1)
    want = (classify_requests(read_shop_records(spark, tables))
            .where(F.col("reject_reason").isNotNull())
            .groupBy("year", "month", "day", "reject_reason").count())
    assert _rows(got) == _rows(want)


def test_streaming_hourly_counts(spark, split_log, scratch):
    tables, folder = split_log
    got = streaming.run_streaming_hourly_channel_counts(spark, os.path.join(folder, "shops"),
                                                        os.path.join(scratch, "hourly"),
                                                        files_per_batch=1)
    shops = read_shop_records(spark, tables)
    t = epoch_millis_to_instant(F.col("request.systemtimestamp"), unsigned=True)
    midnight = F.timestamp_seconds(F.unix_date(F.make_date(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")))
        .cast("long") * 86400)
    kept = shops.where(t.isNotNull() & (t >= midnight - F.expr("INTERVAL 1 DAY"))
                       & (t < midnight + F.expr("INTERVAL 1 DAY")))
    want = kept.groupBy(F.window(t, "1 hour").start.alias("window_start"),
                        F.col("request.posbookingchannel").alias("posbookingchannel")).count()
    assert _rows(got) == _rows(want)


def test_streaming_verdict_join(spark, split_log, scratch):
    tables, folder = split_log
    got = streaming.run_streaming_verdict_join(spark, os.path.join(folder, "shops"),
                                               os.path.join(folder, "verdicts"),
                                               os.path.join(scratch, "join"), files_per_batch=1)
    shops = read_shop_records(spark, tables).where(F.col("shopid").isNotNull()).select(
        "shopid", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"),
                              F.col("day").cast("int")).alias("search_date"))
    verdicts = read_robotic_shopping(spark, tables).where(F.col("shopid").isNotNull()).select(
        "shopid", F.make_date("year", "month", "day").alias("verdict_date"),
        "roboticshopindicator")
    want = shops.join(verdicts, "shopid").where(
        (F.col("verdict_date") >= F.col("search_date"))
        & (F.col("verdict_date") <= F.date_add("search_date", 1)))
    assert _rows(got) == _rows(want.select("shopid", "search_date", "verdict_date",
                                           "roboticshopindicator"))


def test_streaming_dedupe(spark, split_log, scratch):
    tables, folder = split_log
    got = streaming.run_streaming_dedupe(spark, os.path.join(folder, "shops"),
                                         os.path.join(scratch, "dedupe"), files_per_batch=1)
    want = spark.read.parquet(os.path.join(tables, "shop_records.parquet")).distinct()
    assert _rows(got) == _rows(want.select("shopid", "year", "month", "day"))


def test_streaming_request_upsert(spark, split_log, scratch):
    tables, folder = split_log
    indicators = read_indicator_feed(spark, tables)
    loaded = read_table(spark, tables, "request_loaded")
    got = streaming.run_streaming_request_upsert(spark, os.path.join(folder, "shops"),
                                                 indicators, loaded,
                                                 os.path.join(scratch, "upsert"), files_per_batch=1)
    want = upsert_by_search(loaded, request_rows(
        carrier_extract(read_shop_records(spark, tables), indicators)))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_a_batch_reads_only_its_own_days(spark, tables_root, scratch):
    """Ten days are stored and their files damaged; a batch of a new day still works."""
    import glob

    log = spark.read.parquet(os.path.join(tables_root, "sf0.001", "shop_records.parquet")) \
        .limit(3).withColumn("year", F.lit("2016")).withColumn("month", F.lit("01"))
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for day in range(1, 11):
        log.withColumn("day", F.lit(f"{day:02}")).coalesce(1).write.mode("append").parquet(source)
    assert streaming.run_streaming_dedupe(spark, source, out).count() == 30
    for path in glob.glob(f"{out}/log/**/*.parquet", recursive=True):
        with open(path, "wb") as file:
            file.write(b"deliberately damaged for this test")
    again = log.withColumn("day", F.lit("20"))
    again.unionByName(again).coalesce(1).write.mode("append").parquet(source)
    rows = streaming.run_streaming_dedupe(spark, source, out)
    assert rows.where("day = '20'").count() == 3


def _fare_drops(priced):
    """The record of ever lower fares, from a plain walk over the days of each trip."""
    days = {}
    for r in lowest_fares(priced).collect():
        trip = tuple(r[c] for c in streaming.TRIP_COLUMNS)
        day = (r.year, r.month, r.day)
        fares = days.setdefault(trip, {})
        fares[day] = min(r.lowest_fare, fares.get(day, r.lowest_fare))
    rows = Counter()
    for trip, fares in days.items():
        earlier = None
        for day in sorted(fares):
            if earlier is None or fares[day] < earlier:
                drop = None if earlier is None else 1 - fares[day] / earlier
                rows[(*trip, *day, fares[day], earlier, drop)] += 1
                earlier = fares[day]
    return rows


def test_fare_drops_over_days_and_batches(spark, scratch):
    # The same trip on four days; the second day comes in two batches, the third is no cheaper.
    shops = os.path.join(scratch, "shops")
    out = os.path.join(scratch, "out")

    def land(day, amount):
        record = base_record()
        record["day"] = day
        for offer in record["responseitineraries"]:
            offer["totalfare"] = [{"amount": amount, "currencycode": "USD"},
                                  {"amount": float("nan"), "currencycode": "USD"}, None]
        spark.createDataFrame([record, record], SHOP_RECORD_FARES_DDL).coalesce(1) \
            .write.mode("append").parquet(shops)

    def found():
        rows = streaming.run_streaming_fare_drops(spark, shops, out, files_per_batch=1)
        return sorted((r.day, r.lowest_fare, r.earlier_fare, r.fare_drop) for r in rows.collect())

    land("11", 200.0), land("12", 180.0)
    assert found() == [("11", 200.0, None, None), ("12", 180.0, 200.0, pytest.approx(0.1))]
    # A later run goes on from the checkpoint.
    land("12", 150.0), land("13", 150.0), land("14", 75.0)
    assert found() == [("11", 200.0, None, None), ("12", 150.0, 200.0, 0.25), ("14", 75.0, 150.0, 0.5)]
    assert spark.read.parquet(f"{out}/rows").where("batch = 3").count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fare_drops_equal_a_walk_over_the_whole_log(spark, tables_root, tables):
    folder = os.path.join(tables_root, tables)
    assert _rows(streaming.streaming_fare_drops(spark, folder)) == _fare_drops(
        priced_records(spark, folder))
