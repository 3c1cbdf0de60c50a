"""Catching up on failed, missing and newly delivered days."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from shopflat import jobs
from shopflat.plans import loads
from shopflat.plans.extract import extract_from_tables
from shopflat.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_due_days_and_their_loads(spark, tables_root, scratch, tables):
    folder = os.path.join(tables_root, tables)
    report = {r.run_date: r for r in jobs.run_catch_up_job(spark, folder, scratch).collect()}

    files = {}
    for r in jobs.unprocessed_landed_files(spark, folder).collect():
        files.setdefault(r.date.strftime("%Y%m%d"), set()).add(r.file_path)
    failed = {r.run_date for r in jobs.days_to_rerun_rows(spark, folder).collect()
              if r.pipeline == "extract"}
    assert set(report) == set(files) | failed and report
    attempts = {}
    for r in read_table(spark, folder, "job_runs").where("pipeline = 'extract'").collect():
        attempts.setdefault(r.run_date, []).append((r.started_at, r.run_id, r.status))

    logged = Counter(r.year + r.month + r.day for r in read_table(spark, folder, "shop_records")
                     .select("year", "month", "day").collect())
    by_day = {}
    for *row, year, month, day in extract_from_tables(spark, folder, keep_partition=True).collect():
        by_day.setdefault(year + month + day, []).append(row)
    loaded = {t: [tuple(r) for r in read_table(spark, folder, t).collect()]
              for t in ("request_loaded", "response_loaded")}
    for run_date, r in report.items():
        rows = by_day.get(run_date, [])
        searches = {row[0] for row in rows}
        assert r.new_files == len(files.get(run_date, ()))
        assert r.last_status == max(attempts.get(run_date, [(None, None, None)]))[2]
        assert (r.records, r.extract_rows) == (logged[run_date], len(rows))
        assert (r.request_replaced, r.response_replaced) == tuple(
            sum(row[0] in searches for row in table) for table in loaded.values())
        lines = spark.read.text(f"{scratch}/lines/run_date={run_date}")
        assert lines.count() == len(rows)

    # Both tables hold the other searches' rows and all new ones; a second load changes nothing.
    new = {row[0] for run_date in report for row in by_day.get(run_date, [])}
    count = sum(r.extract_rows for r in report.values())
    for name, table in loaded.items():
        path, = glob.glob(f"{scratch}/tables/*/{name}")
        version = spark.read.parquet(path)
        rows = Counter(map(tuple, version.collect()))
        kept = Counter(row for row in table if row[0] not in new)
        assert rows.total() == kept.total() + count and kept <= rows
        assert all(row[0] in new for row in rows - kept)
        again = loads.upsert_by_search(version, version.where(version.shopid.isin(list(new))))
        assert Counter(map(tuple, again.collect())) == rows
    events = spark.read.parquet(f"{scratch}/_runs").groupBy("run_date").pivot("status").count()
    assert {tuple(r) for r in events.select("run_date", "RUNNING", "SUCCESS").collect()} \
        == {(run_date, 1, 1) for run_date in report}


def test_a_stopped_catch_up_is_recorded_as_failed(spark, scratch):
    with pytest.raises(ValueError), jobs.recorded_attempts(spark, scratch, ["20160309"], "tables"):
        raise ValueError("stopped for the test")
    assert {r.status for r in spark.read.parquet(f"{scratch}/_runs").collect()} == {"RUNNING", "FAIL"}
