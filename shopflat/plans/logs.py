"""Search-log hygiene: exact re-deliveries, re-sent ids and late rows.

Whole records (every nested value, array order included) are compared
through a SHA-256 of their full JSON text: only that key, the id and the day
cross the shuffle, and the partial aggregate collapses repeated copies inside
each task first, so even a record delivered millions of times moves as one
small row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("year", "month", "day")


def row_key(df: DataFrame) -> Column:
    """A SHA-256 of the row's full JSON text (every column and nested value,
    array order kept, nulls written out), so equal rows share a key."""
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return F.sha2(text, 256)


def distinct_records(shops: DataFrame) -> DataFrame:
    """Each distinct full record's id and partition once, with ``copies``, the
    rows equal to it.

    Rows are compared through :func:`row_key`, so only the key, id and day of
    each row cross the shuffle, not the nested record; copies of one record
    are first counted inside each task."""
    keyed = shops.select(row_key(shops).alias("_row"), "shopid", *PARTITION_COLUMNS)
    return keyed.groupBy("_row", "shopid", *PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))


def shop_record_dedupe(shops: DataFrame) -> DataFrame:
    return distinct_records(shops).select("shopid", *PARTITION_COLUMNS, "copies")


def write_deduplicated_log(shops: DataFrame, path: str) -> None:
    """Write each distinct record once, all columns kept, partitioned by day,
    to a folder that must not exist yet."""
    (shops.withColumn("_row", row_key(shops)).dropDuplicates(["_row"]).drop("_row")
     .write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path))


def duplicate_search_ids(shops: DataFrame) -> DataFrame:
    """Shop ids held by two or more records: records, distinct versions and
    distinct partition days."""
    versions = distinct_records(shops.where(F.col("shopid").isNotNull()))
    per_id = versions.groupBy("shopid").agg(
        F.sum("copies").cast("long").alias("records"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct(*PARTITION_COLUMNS)).alias("partitions"))
    return per_id.where(F.col("records") >= 2)


# Reference SQL: distinct full records with their number of copies.
SHOP_RECORD_DEDUPE_SQL = """
SELECT shopid, year, month, day, copies
FROM (SELECT *, count(*) AS copies FROM shop_records GROUP BY ALL)
"""

# Reference SQL: shop ids carried by two or more records.
DUPLICATE_SEARCH_IDS_SQL = """
WITH versions AS (
  SELECT *, count(*) AS copies FROM shop_records WHERE shopid IS NOT NULL GROUP BY ALL)
SELECT shopid, CAST(sum(copies) AS BIGINT) AS records, count(*) AS versions,
       count(DISTINCT year || '-' || month || '-' || day) AS partitions
FROM versions GROUP BY shopid HAVING sum(copies) >= 2
"""
