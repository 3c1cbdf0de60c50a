"""Loading a run into both database tables and writing it as labelled text files."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from shopflat import jobs
from shopflat.plans.loads import append_jdbc, read_jdbc
from shopflat.sources.avro import read_avro_shop_records, write_avro
from shopflat.sources.tables import read_shop_records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


def test_load_report_and_versions(spark, folder, scratch):
    out = os.path.join(scratch, "load")
    report = {r.table_name: r for r in jobs.run_database_load_job(spark, folder, out).collect()}
    run = {"request": jobs.request_table_load(spark, folder),
           "response": jobs.response_table_load(spark, folder)}
    assert report["request"].rows_loaded == report["response"].rows_loaded
    for name, new_rows in run.items():
        loaded = spark.read.parquet(os.path.join(folder, f"{name}_loaded.parquet"))
        old, new = rows_of(loaded), rows_of(new_rows)
        searches = {row[0] for row in new}
        kept = Counter({row: n for row, n in old.items() if row[0] not in searches})
        r = report[name]
        assert (r.rows_before, r.rows_loaded) == (old.total(), new.total())
        assert r.rows_replaced == old.total() - kept.total()
        assert r.rows_after == r.rows_before - r.rows_replaced + r.rows_loaded
        assert rows_of(spark.read.parquet(f"{out}/{name}")) == kept + new


def test_loading_a_database_twice_replaces_what_was_loaded(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    url = f"jdbc:derby:{os.path.join(scratch, 'both')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name in ("request", "response"):
        append_jdbc(spark.read.parquet(os.path.join(folder, f"{name}_loaded.parquet")), url,
                    f"{name.upper()}S", properties=props)

    def load(out, *batch_sizes):
        report = jobs.run_database_load_job(
            spark, folder, os.path.join(scratch, out), *batch_sizes, url=url,
            request_table="REQUESTS", response_table="RESPONSES", properties=props)
        tables = [rows_of(read_jdbc(spark, url, t, props)) for t in ("REQUESTS", "RESPONSES")]
        return report.collect(), tables

    _, first = load("a", 7, 1000)
    report, second = load("b", 500, 3)
    assert first == second
    assert first[1] == rows_of(jobs.response_table_upsert(spark, folder))
    for r in report:
        assert r.rows_replaced == r.rows_loaded > 0 and r.rows_before == r.rows_after


def printed(value, name):
    if value is None:
        return "null" if name in ("airlinecd", "rank") else ""
    return str(value)


def test_labelled_files(spark, folder, scratch):
    out = os.path.join(scratch, "labelled")
    lines = jobs.run_request_response_job(spark, folder, out, sep=";", compress=True)
    for label, rows in (("REQ", jobs.request_table_load(spark, folder)),
                        ("RES", jobs.response_table_load(spark, folder))):
        want = Counter(";".join(printed(v, c) for v, c in zip(r, rows.columns))
                       for r in rows.collect())
        assert Counter(r.line for r in lines.where(lines.label == label).collect()) == want
        assert Counter(r.value for r in spark.read.text(f"{out}/{label}").collect()) == want
        assert glob.glob(f"{out}/{label}/*.gz")


def test_split_size_holds_for_one_read_only(spark, tables_root, scratch):
    shops = read_shop_records(spark, os.path.join(tables_root, "sf0.001"))
    path = os.path.join(scratch, "log")
    write_avro(shops.repartition(8), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = read_avro_shop_records(spark, path)
    small = read_avro_shop_records(spark, path, max_split_bytes=10_000)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    assert whole.rdd.getNumPartitions() < small.rdd.getNumPartitions()
    assert rows_of(whole.select("shopid")) == rows_of(small.select("shopid")) \
        == rows_of(shops.select("shopid"))
