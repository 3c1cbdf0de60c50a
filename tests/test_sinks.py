"""Round trips through the job sinks: text files, gzip, the flatten table,
partitioned Parquet, Avro and an embedded (in-process) Derby database."""

from __future__ import annotations

import glob
import gzip
import os
from collections import Counter

from pyspark.sql import functions as F

from shopflat import jobs
from shopflat.plans.extract import (
    extract_from_tables,
    extract_text_lines,
    run_extract_job,
    run_extract_job_on_files,
)
from shopflat.plans.loads import append_jdbc, read_jdbc, replace_table, request_rows
from shopflat.schema import RUN_COUNTERS
from shopflat.sources.avro import read_avro_shop_records, write_avro
from shopflat.sources.tables import read_shop_records


def _tables(root):
    return os.path.join(root, "sf0.001")


def test_extract_job_writes_lines_counters_and_status(spark, tables_root, scratch):
    tables = _tables(tables_root)
    out = os.path.join(scratch, "extract")
    rows = run_extract_job(spark, tables, out, num_files=3, compress=True)
    files = sorted(glob.glob(os.path.join(out, "REQ", "part-*.gz")))
    assert files
    written, owner = [], {}
    for path in files:
        with gzip.open(path, "rt", encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        ids = [line.split("|", 1)[0] for line in lines]
        assert ids == sorted(ids)
        for shop in ids:
            assert owner.setdefault(shop, path) == path
        written += lines
    expected = [r.line for r in extract_text_lines(rows).collect()]
    assert Counter(written) == Counter(expected)
    counters = spark.read.parquet(os.path.join(out, "COUNTERS")).orderBy("position").collect()
    assert [c.counter for c in counters][:21] == list(RUN_COUNTERS)
    assert counters[0].value == len(expected)
    status = [r.status for r in spark.read.parquet(os.path.join(out, "_runs"))
              .orderBy("recorded_at").collect()]
    assert status == ["RUNNING", "SUCCESS"]


def test_partitioned_verdict_load_replaces_only_loaded_days(spark, tables_root, scratch):
    path = os.path.join(scratch, "verdicts")
    rows = jobs.robotic_feed_load_rows(spark, _tables(tables_root))
    jobs.write_robotic_table(rows, path)
    first_day = rows.select("year", "month", "day").orderBy("year", "month", "day").first()
    one_day = rows.where((F.col("year") == first_day.year) & (F.col("month") == first_day.month)
                         & (F.col("day") == first_day.day))
    jobs.write_robotic_table(one_day, path)
    assert spark.read.parquet(path).count() == rows.count()


def test_restarted_days_replace_their_folder(spark, tables_root, scratch):
    out = os.path.join(scratch, "restart")
    rows = jobs.extract_day_restart(spark, _tables(tables_root))
    days = [r.run_date for r in rows.select("run_date").distinct().collect()]
    jobs.write_restarted_days(rows, days, out)
    assert spark.read.text(out).count() == rows.count()
    jobs.write_restarted_days(rows.limit(0), days, out)
    assert spark.read.text(out).count() == 0


def test_restart_job_writes_days_counters_and_status(spark, tables_root, scratch):
    out = os.path.join(scratch, "restart-job")
    rows = jobs.run_extract_restart_job(spark, _tables(tables_root), out)
    written = spark.read.text(os.path.join(out, "lines")).count()
    counters = spark.read.parquet(os.path.join(out, "COUNTERS"))
    assert written > 0
    assert jobs.run_extract_restart_job(spark, _tables(tables_root), out).count() == 0
    assert spark.read.text(os.path.join(out, "lines")).count() == written
    status = spark.read.parquet(os.path.join(out, "_runs")).where("status = 'SUCCESS'")
    assert status.count() == status.select("run_date", "run_id").distinct().count() > 0
    assert {str(r.run_date) for r in counters.select("run_date").distinct().collect()} \
        <= {r.run_date for r in status.collect()}
    assert rows.columns[0] == "run_date"


def test_verdict_text_files_match_feed_table(spark, tables_root, scratch):
    from shopflat.sources.text import dated_verdicts, read_indicator_files

    tables = _tables(tables_root)
    feed = spark.read.parquet(os.path.join(tables, "robotic_feed_lines.parquet"))
    root = os.path.join(scratch, "landing")
    # lay the table's lines out as the files they came from, under the same folders
    for row in feed.select("file_path").distinct().collect():
        lines = [r.line for r in feed.where(F.col("file_path") == row.file_path)
                 .orderBy("line_no").collect()]
        path = os.path.join(root, row.file_path.lstrip("/"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    got = dated_verdicts(read_indicator_files(spark, root))
    want = jobs.robotic_feed_load_rows(spark, tables)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_deduplicated_log_keeps_each_distinct_record_once(spark, tables_root, scratch):
    from shopflat.plans.logs import write_deduplicated_log

    tables = _tables(tables_root)
    full = spark.read.parquet(os.path.join(tables, "shop_records.parquet"))
    path = os.path.join(scratch, "dedup")
    write_deduplicated_log(full, path)
    back = spark.read.parquet(path).select(*full.columns)
    assert back.count() == full.distinct().count()
    assert back.exceptAll(full.distinct()).count() == 0


def test_upsert_writes_a_whole_table_version(spark, tables_root, scratch):
    from shopflat.plans.loads import upsert_by_search, write_table_version

    tables = _tables(tables_root)
    loaded = spark.read.parquet(os.path.join(tables, "request_loaded.parquet"))
    new_rows = request_rows(extract_from_tables(spark, tables))
    path = os.path.join(scratch, "request-v1")
    write_table_version(upsert_by_search(loaded, new_rows), path)
    again = upsert_by_search(spark.read.parquet(path), new_rows)
    assert Counter(map(tuple, again.collect())) == Counter(
        map(tuple, spark.read.parquet(path).collect()))


def test_avro_round_trip(spark, tables_root, scratch):
    tables = _tables(tables_root)
    path = os.path.join(scratch, "avro")
    shops = read_shop_records(spark, tables)
    write_avro(shops, path, partition_by=("year", "month", "day"))
    back = read_avro_shop_records(spark, path)
    assert back.count() == shops.count()
    day = shops.select("year", "month", "day").first()
    one = read_avro_shop_records(spark, path, days=[(day.year, day.month, day.day)])
    assert one.count() == shops.where((F.col("year") == day.year) & (F.col("month") == day.month)
                                      & (F.col("day") == day.day)).count()


def test_jdbc_append_round_trip_with_embedded_derby(spark, tables_root, scratch):
    rows = request_rows(extract_from_tables(spark, _tables(tables_root))).where(
        F.col("airlinecd").isNotNull())
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    append_jdbc(rows, url, "REQUEST_ROWS", batch_size=100, properties=props)
    back = read_jdbc(spark, url, "REQUEST_ROWS", props)
    assert back.count() == rows.count()


def test_command_line_jobs(spark, tables_root, scratch):
    from shopflat.__main__ import main

    tables = _tables(tables_root)
    day = read_shop_records(spark, tables).select("year", "month", "day").first()
    out = os.path.join(scratch, "cli")
    assert main(["extract", "--tables", tables, "--out", out,
                 "--day", day.year, day.month, day.day, "--files", "2"]) == 0
    assert glob.glob(os.path.join(out, "REQ", "part-*"))
    assert main(["flatten", "--tables", tables, "--day", day.year, day.month, day.day,
                 "--table", "flatten_cli_test", "--location",
                 os.path.join(scratch, "cli-flat")]) == 0


def test_table_load_job_fills_both_tables(spark, tables_root, scratch):
    tables = _tables(tables_root)
    url = f"jdbc:derby:{os.path.join(scratch, 'loaddb')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    loaded = jobs.run_table_load_job(spark, tables, url, "REQUEST_TABLE", "RESPONSE_TABLE",
                                     batch_size=50, properties=props)
    requests = read_jdbc(spark, url, "REQUEST_TABLE", props)
    responses = read_jdbc(spark, url, "RESPONSE_TABLE", props)
    assert requests.count() == responses.count() == loaded > 0
    want = jobs.request_table_load(spark, tables)
    assert Counter(map(tuple, requests.select(*want.columns).collect())) == Counter(
        map(tuple, want.collect()))


def test_extract_of_landed_files_equals_that_of_tables(spark, tables_root, scratch):
    tables = os.path.join(tables_root, "sf0.001")
    log, feed = os.path.join(scratch, "log"), os.path.join(scratch, "feed")
    write_avro(spark.read.parquet(os.path.join(tables, "shop_records.parquet")), log,
               partition_by=("year", "month", "day"))
    spark.read.parquet(os.path.join(tables, "robotic_feed_lines.parquet")).select("line") \
        .coalesce(1).write.text(feed)
    days = [("2016", "03", "21"), ("2016", "03", "22")]
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    run_extract_job(spark, tables, a, days=days)
    run_extract_job_on_files(spark, log, feed, b, days=days)
    want, got = (sorted(r.value for r in spark.read.text(f"{d}/REQ").collect()) for d in (a, b))
    assert want == got and want


def test_loading_a_run_twice_gives_the_same_tables(spark, tables_root, scratch):
    tables = os.path.join(tables_root, "sf0.001")
    loaded = spark.read.parquet(os.path.join(tables, "request_loaded.parquet"))
    replace_table(loaded, "upsert_requests", os.path.join(scratch, "v0"))
    versions = []
    for version in ("v1", "v2"):
        jobs.run_table_upsert_job(spark, tables, "upsert_requests", "upsert_responses",
                                  os.path.join(scratch, version))
        versions.append([sorted(map(str, spark.table(t).collect()))
                         for t in ("upsert_requests", "upsert_responses")])
    assert versions[0] == versions[1]
    assert versions[0][0] == sorted(map(str, jobs.request_table_upsert(spark, tables).collect()))
    assert len(versions[0][1]) == jobs.response_table_load(spark, tables).count()
