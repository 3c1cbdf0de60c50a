"""Response times and field fill against plain-Python versions over whole test tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopflat.plans import monitoring


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_response_times(spark, folder):
    groups = defaultdict(list)
    for r in pq.read_table(os.path.join(folder, "shop_records.parquet")).to_pylist():
        texts = r["rqsystimestamp"] or "", r["rssystimestamp"] or ""
        if all(re.fullmatch("[0-9]{1,13}", t) for t in texts):
            asked, answered = map(int, texts)
            channel = r["request"]["posbookingchannel"] if r["request"] else None
            groups[asked // 3_600_000, channel].append(answered - asked)
    want = set()
    for (hour, channel), times in groups.items():
        times.sort()
        p = [times[-(-len(times) * share // 100) - 1] for share in (50, 95, 99)]
        want.add((dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour), channel, len(times), *p))
    got = monitoring.response_time_by_channel_hour_from_tables(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_percentiles_of_a_hot_group_come_from_distinct_values(spark):
    rows = spark.range(200_000).select(F.lit("a").alias("k"), (F.col("id") % 10).alias("v"))
    found = monitoring.exact_percentiles(rows, ["k"], "v", {"p10": 10, "p11": 11, "p100": 100})
    assert found.collect() == [("a", 200_000, 0, 1, 9)]


def count_fields(value, kind, path, holders, filled):
    """Walk one struct's fields and all that they hold."""
    import pyarrow as pa
    for field in kind:
        name = f"{path}{field.name}"
        holders[name] += 1
        inside, inner = value[field.name], field.type
        filled[name] += inside is not None
        structs = [inside]
        while pa.types.is_list(inner):
            structs, inner = [x for s in structs if s is not None for x in s], inner.value_type
        if pa.types.is_struct(inner):
            for s in structs:
                if s is not None:
                    count_fields(s, inner, f"{name}.", holders, filled)


def all_fields(kind, path=""):
    import pyarrow as pa
    for field in kind:
        yield f"{path}{field.name}"
        inner = field.type
        while pa.types.is_list(inner):
            inner = inner.value_type
        if pa.types.is_struct(inner):
            yield from all_fields(inner, f"{path}{field.name}.")


def test_field_fill(spark, folder):
    import pyarrow as pa
    table = pq.read_table(os.path.join(folder, "shop_records.parquet"))
    kind = pa.struct([f for f in table.schema if f.name not in ("year", "month", "day")])
    days = defaultdict(lambda: (Counter(), Counter()))
    for r in table.to_pylist():
        count_fields(r, kind, "", *days[r["year"], r["month"], r["day"]])
    want = {(*day, f, holders[f], filled[f])
            for day, (holders, filled) in days.items() for f in all_fields(kind)}
    got = monitoring.field_fill_by_day_from_tables(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_new_fields_appear_without_a_change(spark):
    rows = spark.createDataFrame(
        [("2016", "03", "20", [[{"x": 1, "tags": ["a"]}, None], None]), ("2016", "03", "20", None)],
        "year string, month string, day string, "
        "added array<array<struct<x:int, tags:array<string>>>>")
    got = {r.field: (r.holders, r.filled) for r in monitoring.field_fill_by_day(rows).collect()}
    assert got == {"added": (2, 1), "added.x": (1, 1), "added.tags": (1, 1)}
