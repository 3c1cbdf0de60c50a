"""Loading extract rows into the request and response database tables.

Rows are shaped from the extract and appended through Spark's JDBC writer in
batches. Because a retried task may append its batch again, the upsert plans
rebuild a table version where each loaded search's rows are replaced whole, so
re-running a load never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflat.functions.text import delimited_line
from shopflat.schema import REQUEST_TABLE_COLUMNS
from shopflat.session import ensure_checkpoint_dir

DEFAULT_BATCH_SIZE = 10_000


def request_rows(extract: DataFrame) -> DataFrame:
    """One request-table row per extract row, values unchanged."""
    return extract.select("shopid", "airlinecd", "shopdate",
                          F.col("totalpaxcount").alias("paxcount"),
                          F.col("roboticshopindicator").alias("roboticshoppingind"))


def response_rows(extract: DataFrame) -> DataFrame:
    """One response-table row per extract row, values unchanged."""
    return extract.select("shopid", "airlinecd", "shopdate",
                          F.col("carrierrank").alias("rank"),
                          F.col("carriershare").alias("share"))


def table_line_column(rows: DataFrame, sep: str = "|") -> Column:
    """A database row as text: its values joined by ``sep``, without quoting or
    escaping. A null carrier or rank prints as ``null``, other missing text as nothing."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("null"))
              if name in ("airlinecd", "rank") else F.col(name).cast("string")
              for name in rows.columns]
    return delimited_line(values, sep)


def append_jdbc(rows: DataFrame, url: str, table: str, batch_size: int = DEFAULT_BATCH_SIZE,
                properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table in batches of ``batch_size``; each task
    commits what it wrote. Columns are matched by name."""
    (rows.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size))
     .options(**(properties or {}))
     .mode("append").save())


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {})).load())


def overwrite_jdbc(version: DataFrame, url: str, table: str,
                   batch_size: int = DEFAULT_BATCH_SIZE,
                   properties: dict[str, str] | None = None) -> None:
    """Let a database table hold exactly the rows of ``version``, which must not be read
    from that table. The table is emptied, kept as defined, and filled in batches; each
    task commits what it wrote. A stopped load is repeated from ``version``."""
    (version.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("truncate", "true")
     .options(**(properties or {}))
     .mode("overwrite").save())


def load_table(loaded: DataFrame, new_rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the table version in which ``new_rows`` replace all rows of their searches
    to the new folder ``path``.

    Returns that version, read from there, and a report of one row: ``rows_before``,
    ``rows_replaced``, ``rows_loaded`` and ``rows_after``, each counted on its own.
    ``new_rows`` are read three times, so pass staged ones."""
    spark = loaded.sparkSession
    searches = new_rows.select("shopid").where(F.col("shopid").isNotNull()).distinct()
    kept = loaded.join(searches, "shopid", "left_anti")
    write_table_version(kept.select(*loaded.columns).unionByName(new_rows.select(*loaded.columns)),
                        path)
    version = spark.read.parquet(path)
    marked = loaded.join(searches.withColumn("_replaced", F.lit(True)), "shopid", "left")
    names = ("rows_before", "rows_replaced", "rows_loaded", "rows_after")

    def counted(rows: DataFrame, **counts: Column) -> DataFrame:
        return rows.agg(*[counts.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    every = F.count(F.lit(1))
    report = counted(marked, rows_before=every, rows_replaced=F.count("_replaced")) \
        .unionByName(counted(new_rows, rows_loaded=every)) \
        .unionByName(counted(version, rows_after=every)).agg(*[F.sum(n).alias(n) for n in names])
    return version, report


def replaced_by_day(loaded: DataFrame, new_rows: DataFrame, name: str) -> DataFrame:
    """Per ``run_date`` of ``new_rows``, how many ``loaded`` rows belong to its searches."""
    searches = new_rows.select("run_date", "shopid").distinct()
    rows = loaded.groupBy("shopid").agg(F.count(F.lit(1)).alias("n"))
    return searches.join(rows, "shopid").groupBy("run_date").agg(F.sum("n").alias(name))


def upsert_by_search(loaded: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The table after loading ``new_rows``: loaded rows of other searches,
    unchanged with their repeats, plus every new row.

    An anti-join against the distinct new shop ids (a hash shuffle, or a
    broadcast when Spark measures them small) then a union; loading the same
    run twice gives the same table. The new rows are read twice, so they are
    staged once (checkpointed to the shared folder) rather than recomputed."""
    ensure_checkpoint_dir(new_rows.sparkSession)
    new_rows = new_rows.checkpoint()
    run_ids = new_rows.select("shopid").where(F.col("shopid").isNotNull()).distinct()
    kept = loaded.join(run_ids, "shopid", "left_anti")
    return kept.select(*loaded.columns).unionByName(new_rows.select(*loaded.columns))


def write_table_version(table: DataFrame, path: str) -> None:
    """Write a complete table version to a new folder in one job commit."""
    table.write.mode("errorifexists").parquet(path)


def replace_table(table: DataFrame, name: str, path: str) -> None:
    """Write a table version to the new folder ``path``, then let the catalog table
    ``name`` point there; readers see the old version or the new one, never a mix."""
    write_table_version(table, path)
    spark = table.sparkSession
    if spark.catalog.tableExists(name):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet")


def loaded_duplicate_rows(loaded: DataFrame) -> DataFrame:
    """Distinct request-table rows occurring two or more times, with copies."""
    cols = list(REQUEST_TABLE_COLUMNS)
    return (loaded.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def request_load_reconcile(loaded: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per shop id present in both: row counts and the size of the multiset
    intersection of the two row sets (equal in all five columns, nulls equal)."""
    cols = list(REQUEST_TABLE_COLUMNS)
    old = loaded.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_old"))
    new = new_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_new"))
    cond = None
    for c in cols:
        eq = old[c].eqNullSafe(new[c])
        cond = eq if cond is None else cond & eq
    common = (old.join(new, cond, "inner")
              .groupBy(old["shopid"].alias("shopid"))
              .agg(F.sum(F.least("n_old", "n_new")).alias("common_rows")))
    old_per = old.groupBy("shopid").agg(F.sum("n_old").alias("loaded_rows"))
    new_per = new.groupBy("shopid").agg(F.sum("n_new").alias("new_rows"))
    both = old_per.join(new_per, "shopid")
    return (both.join(common, "shopid", "left")
            .select("shopid", F.col("loaded_rows").cast("long"), F.col("new_rows").cast("long"),
                    F.coalesce(F.col("common_rows"), F.lit(0)).cast("long").alias("common_rows")))




# Reference SQL: request-table rows repeated by retried batches.
LOADED_DUPLICATE_ROWS_SQL = """
SELECT shopid, airlinecd, shopdate, paxcount, roboticshoppingind, count(*) AS copies
FROM request_loaded
GROUP BY shopid, airlinecd, shopdate, paxcount, roboticshoppingind
HAVING count(*) >= 2
"""
