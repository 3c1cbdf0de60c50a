"""Search logs delivered as Avro files.

The Avro reader is addressed by its full class name, which works without
registering the short name ``avro``. A narrow reader schema keeps decoding to
the fields in use (the Avro scan does not prune nested fields by itself), and
field names match case-insensitively, so both record versions read through
the same schema. Many small files are packed into splits of up to
``max_split_bytes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopflat.schema import SHOP_RECORD_NARROW_DDL
from shopflat.sources.tables import Day, day_filter

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
DEFAULT_MAX_SPLIT_BYTES = 1 << 30


def _with_splits(spark: SparkSession, max_split_bytes: int) -> SparkSession:
    """A session of the same application and settings that packs files into splits of up
    to ``max_split_bytes``. File scans keep the settings of the session that made them."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.files.maxPartitionBytes", str(max_split_bytes))
    return own


def read_avro_shop_records(spark: SparkSession, path: str, days: Sequence[Day] | None = None,
                           schema: str = SHOP_RECORD_NARROW_DDL,
                           max_split_bytes: int = DEFAULT_MAX_SPLIT_BYTES) -> DataFrame:
    """Search records from Avro files under ``path`` (day folders
    ``year=/month=/day=`` become partition columns and are pruned by ``days``).

    Small files are packed into splits of up to ``max_split_bytes``, by default 1 GiB;
    other reads of the session keep their own split size."""
    reader = _with_splits(spark, max_split_bytes).read
    shops = reader.format(AVRO_FORMAT).schema(schema).load(path)
    cond = day_filter(days)
    return shops if cond is None else shops.where(cond)


def write_avro(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.format(AVRO_FORMAT).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
