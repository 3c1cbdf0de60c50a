"""Robot-traffic indicators: parsing the text feed and attaching a verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflat.functions.text import split_trim

DEFAULT_ROBOTIC_SEP = ","


def parse_indicator_lines(lines: DataFrame, sep: str = DEFAULT_ROBOTIC_SEP,
                          line_col: str = "line") -> DataFrame:
    """Headerless ``shopid<sep>indicator`` lines to (shopid, roboticshopindicator).

    Fields are split at every literal ``sep`` (no quoting), trimmed of white
    space; lines with fewer than two fields are dropped, extra fields ignored.
    Other columns of ``lines`` are kept.
    """
    fields = split_trim(F.col(line_col), sep)
    return (lines.withColumn("_fields", fields)
            .where(F.size("_fields") > 1)
            .withColumn("shopid", F.get(F.col("_fields"), 0))
            .withColumn("roboticshopindicator", F.get(F.col("_fields"), 1))
            .drop("_fields"))


def indicator_per_shop(indicators: DataFrame) -> DataFrame:
    """One indicator per shop id: the smallest by code point.

    Aggregates partially before the shuffle, so each shop id leaves a map task
    at most once however many times the feed repeats it.
    """
    return (indicators.where(F.col("shopid").isNotNull())
            .groupBy("shopid")
            .agg(F.min("roboticshopindicator").alias("roboticshopindicator")))


def attach_indicator(rows: DataFrame, indicators: DataFrame) -> DataFrame:
    """Left-join each row to its shop id's indicator; '' when there is none.

    A verdict without a row gives nothing. The indicator side holds one row
    per shop id, so the join never multiplies rows; Spark broadcasts it only
    when its measured size is under the broadcast threshold and otherwise
    sort-merges, splitting a skewed shop id across tasks.
    """
    per_shop = indicator_per_shop(indicators)
    return (rows.join(per_shop, "shopid", "left")
            .withColumn("roboticshopindicator",
                        F.coalesce(F.col("roboticshopindicator"), F.lit(""))))
