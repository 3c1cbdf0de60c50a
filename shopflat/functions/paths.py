"""Partition-path column expressions (``.../year=Y/month=M/day=D/...``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflat.functions.dates import utc_date

# Whole path ending in the day digits; greedy prefixes make the last occurrences win.
_RUN_DATE_PATH = r"\A.*year=([0-9]+).*month=([0-9]+).*day=([0-9]+)\z"


def path_run_date(path: Column, default: Column | None = None) -> Column:
    """Run date text of a partition path: the year, month and day digits joined
    as written (``year=2016/month=3/day=21`` gives ``2016321``).

    The path must end in the day digits; otherwise ``default`` (null if omitted).
    """
    matched = path.rlike(_RUN_DATE_PATH)
    joined = F.concat(*[F.regexp_extract(path, _RUN_DATE_PATH, i) for i in (1, 2, 3)])
    fallback = default if default is not None else F.lit(None).cast("string")
    return F.when(matched, joined).otherwise(fallback)


def directory_of(path: Column) -> Column:
    """Everything before the last ``/`` (the path itself when there is none)."""
    return F.regexp_replace(path, r"/[^/]*$", "")


def partition_number(path: Column, key: str) -> Column:
    """The integer after ``key=`` in a path, or null when absent."""
    pattern = r"(?:^|/)" + key + r"=([0-9]+)"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1).try_cast("int"))


def partition_date(path: Column) -> Column:
    """Calendar date named by ``year=``, ``month=`` and ``day=`` in a path, padded
    or not; null when one is missing or the date does not exist."""
    return utc_date(F.try_make_timestamp(
        partition_number(path, "year"), partition_number(path, "month"),
        partition_number(path, "day"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
    ))
