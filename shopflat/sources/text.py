"""Robot-verdict feeds delivered as headerless text files.

Each line is ``shopid<sep>indicator``; the reader keeps the file each line
came from (from Spark's hidden ``_metadata`` column) so verdicts can be dated
by their partition folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.functions.paths import directory_of, partition_number
from shopflat.operators.indicators import DEFAULT_ROBOTIC_SEP, parse_indicator_lines

PARTITION_COLUMNS = ("year", "month", "day")


def read_indicator_files(spark: SparkSession, path: str,
                         sep: str = DEFAULT_ROBOTIC_SEP) -> DataFrame:
    """Parsed verdict lines of the text files under ``path``: ``file_path``,
    ``shopid``, ``roboticshopindicator``. Lines with fewer than two fields are
    dropped; there is no header, quoting or escaping."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return parse_indicator_lines(lines, sep).drop("line")


def dated_verdicts(parsed: DataFrame) -> DataFrame:
    """Verdicts with integer ``year``, ``month``, ``day`` from the folder of
    their file; lines whose folder lacks any of the three are dropped."""
    folder = directory_of(F.col("file_path"))
    dated = parsed.select("shopid", "roboticshopindicator",
                          *[partition_number(folder, k).alias(k) for k in PARTITION_COLUMNS])
    return dated.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                       & F.col("day").isNotNull())
