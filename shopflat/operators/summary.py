"""Request summary of valid records: the extract's nine request columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflat.functions.dates import utc_date
from shopflat.functions.text import text_or_empty

SUMMARY_COLUMNS = (
    "shopid", "pospcc", "shopdate", "origairportcd", "destairportcd", "outdepdate", "indepdate",
    "totalpaxcount", "itinerarycount",
)


def passenger_count_column(passengers: Column) -> Column:
    """Sum of ``paxquantity`` in one record; null lists, elements and quantities add 0."""
    return F.aggregate(F.coalesce(passengers, F.array().cast("array<struct<paxquantity:int>>")),
                       F.lit(0), lambda acc, p: acc + F.coalesce(p["paxquantity"], F.lit(0)))


def summary_columns() -> list[Column]:
    """The request columns of a classified, valid record (null text as '')."""
    leg0 = F.get(F.col("request.origdest"), 0)
    leg1 = F.get(F.col("request.origdest"), 1)
    return [
        F.col("shopid"),
        text_or_empty(F.col("request.pospcc")).alias("pospcc"),
        utc_date(F.col("shop_ts")).alias("shopdate"),
        text_or_empty(leg0["origairportcode"]).alias("origairportcd"),
        text_or_empty(leg0["destairportcode"]).alias("destairportcd"),
        F.substring(text_or_empty(leg0["departuredatetime"]), 1, 10).alias("outdepdate"),
        F.substring(text_or_empty(leg1["departuredatetime"]), 1, 10).alias("indepdate"),
        passenger_count_column(F.col("request.passenger")).alias("totalpaxcount"),
        F.size(F.col("responseitineraries")).alias("itinerarycount"),
    ]


def request_summary(classified: DataFrame) -> DataFrame:
    """One row per valid record with the summary columns and its partition."""
    return (classified.where(F.col("reject_reason").isNull())
            .select(*summary_columns(), "year", "month", "day"))
