"""Global order of the flatten table lines against a Python sort."""

from __future__ import annotations

import os

from shopflat import jobs
from shopflat.schema import FLATTEN_COLUMNS, FLATTEN_ORDER


def _key(row):
    # nulls first, then text by code point
    return tuple((0, "") if row[c] is None else (1, row[c]) for c in FLATTEN_ORDER)


def _line(row):
    return "|".join("\\N" if row[c] is None else row[c] for c in FLATTEN_COLUMNS)


def test_flatten_table_lines_follow_global_order(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    rows = [r.asDict() for r in jobs.itinerary_flatten_rows(spark, tables).collect()]
    expected = [_line(r) for r in sorted(rows, key=_key)]
    got = jobs.flatten_table_lines(spark, tables).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(expected) + 1))
    assert [r.line for r in got] == expected
