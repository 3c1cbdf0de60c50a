"""The nested search log as six linked flat tables, for users who query it without unnesting.

``searches`` has a row per record; ``legs``, ``passengers``, ``offers``, ``fares`` and
``flights`` have one per element of their lists, null elements included. Rows are linked
by ``search_key`` and by their places in the lists, counted from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from shopflat.operators.numbering import number_in_order
from shopflat.plans.extract import PARTITION_COLUMNS
from shopflat.session import run_dir, write_in_folders
from shopflat.sources.tables import SHOP_RECORDS, table_path

# For each table, the lists that lead to its rows and the names of the places in them.
LISTS = {
    "searches": (),
    "legs": (("request.origdest", "leg_pos"),),
    "passengers": (("request.passenger", "passenger_pos"),),
    "offers": (("responseitineraries", "itinerary_pos"),),
    "fares": (("responseitineraries", "itinerary_pos"), ("totalfare", "fare_pos")),
    "flights": (("responseitineraries", "itinerary_pos"), ("flights", "flight_pos")),
}
ROW_BITS = 40                  # rows of one file in a search key
BROADCAST_FILES = 200_000      # some 40 MB of paths; longer lists are joined by a shuffle

FLIGHT_COLUMNS = (
    "search_key", "shopid", *PARTITION_COLUMNS, "itinerary_pos", "flight_pos", "rph", "cabin",
    "departureairportcode", "departuredatetime", "arrivalairportcode", "arrivaldatetime",
    "elapsedtimemin", "marketingairlinecode", "marketingfltnbr", "operatingairlinecode",
    "seatsremaining",
)


def _without_lists(fields: StructType) -> StructType:
    """The fields that aren't lists, also inside structs."""
    return StructType([
        StructField(f.name, _without_lists(f.dataType) if isinstance(f.dataType, StructType)
                    else f.dataType)
        for f in fields if not isinstance(f.dataType, ArrayType)])


def _only(fields: StructType, path: list[str]) -> StructType:
    """Nothing but the list at ``path``, whose elements keep the fields that aren't lists."""
    name, rest = path[0], path[1:]
    inner = fields[name].dataType
    element = inner.elementType if isinstance(inner, ArrayType) else inner
    kept = _only(element, rest) if rest else _without_lists(element)
    return StructType([StructField(name, ArrayType(kept) if isinstance(inner, ArrayType) else kept)])


def numbered_files(log: DataFrame) -> DataFrame:
    """The files that the log was read from (``file_path``), each with its ``file_number``."""
    files = log.select("_metadata.file_path").distinct().orderBy("file_path")
    numbered = number_in_order(files, "file_number")
    return F.broadcast(numbered) if numbered.count() <= BROADCAST_FILES else numbered


def log_table(spark: SparkSession, path: str, name: str, files: DataFrame) -> DataFrame:
    """One of the tables in ``LISTS``, from the Parquet log at ``path``.

    The search key is made of a record's file and its place there, so equal records have
    keys of their own and every table finds the same ones without a copy of the log.
    Only the columns of the table are read.
    """
    fields = spark.read.parquet(path).schema
    lists = LISTS[name]
    own = ["shopid", *PARTITION_COLUMNS]
    if lists:
        steps = [step for column, _ in lists for step in column.split(".")]
        schema = StructType([fields[c] for c in own] + _only(fields, steps).fields)
    else:
        schema = _without_lists(fields)
    log = spark.read.schema(schema).parquet(path)
    keyed = log.select("*", "_metadata.file_path", "_metadata.row_index").join(files, "file_path") \
        .withColumn("search_key", F.shiftleft("file_number", ROW_BITS) + F.col("row_index"))
    if not lists:
        flat = [f"{f.name}.*" if isinstance(f.dataType, StructType) else f.name for f in schema]
        return keyed.select("search_key", *flat)
    kept, inside = ["search_key", *own], ""
    for column, place in lists:
        keyed = keyed.select(*kept, F.posexplode(inside + column).alias(place, "element"))
        kept, inside = [*kept, place], "element."
    return keyed.select(*kept, "element.*")


def write_log_tables(spark: SparkSession, path: str, out_dir: str) -> dict[str, DataFrame]:
    """Write all six tables of the log at ``path`` to new folders under ``out_dir``, in one
    folder a day each, and return them as read from there."""
    files = numbered_files(spark.read.parquet(path))
    tables = {}
    for name in LISTS:
        rows = log_table(spark, path, name, files)
        write_in_folders(rows, PARTITION_COLUMNS, f"{out_dir}/{name}", "errorifexists")
        tables[name] = spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")
    return tables


def search_log_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole log as linked tables to a new run folder; returns the flights."""
    tables = write_log_tables(spark, table_path(tables_dir, SHOP_RECORDS),
                              run_dir(spark, "log-tables"))
    return tables["flights"].select(*FLIGHT_COLUMNS)
