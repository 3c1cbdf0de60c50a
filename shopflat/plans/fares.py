"""Fares in the search log: offers worth showing, price position of carriers, and
how the fares of routes and trips change.

Every record's fares are compared inside the record first. Only the few that a
report needs leave it, so shuffles carry aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflat.functions.dates import days_between
from shopflat.operators.fares import first_of_each, unbeaten, with_offer_fares
from shopflat.operators.summary import summary_columns
from shopflat.plans.extract import PARTITION_COLUMNS, classified_records
from shopflat.schema import SHOP_RECORD_FARES_DDL
from shopflat.sources.tables import read_shop_records

MARKET_COLUMNS = ("origairportcd", "destairportcd", "round_trip", "totalpaxcount", "currencycode")


def priced_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified search records with the ``fares`` of their accepted offers."""
    return with_offer_fares(classified_records(
        read_shop_records(spark, tables_dir, schema=SHOP_RECORD_FARES_DDL)))


def unbeaten_offers(priced: DataFrame) -> DataFrame:
    """The offers of each record that no other offer in the same currency beats on
    both fare and flying time; offers without a flying time are not compared."""
    timed = priced.withColumn("timed", F.filter("fares", lambda x: x["minutes"].isNotNull()))
    return (timed.select("shopid", *PARTITION_COLUMNS, F.inline_outer(unbeaten(F.col("timed"))))
            .where(F.col("itinerary_pos").isNotNull())
            .select("shopid", *PARTITION_COLUMNS, "itinerary_pos", "currencycode", "fare",
                    "minutes"))


def unbeaten_offers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unbeaten_offers(priced_records(spark, tables_dir))


def carrier_price_position(priced: DataFrame) -> DataFrame:
    """Per carrier and currency: searches it has a fare in, those where no carrier is
    cheaper, and its mean distance from the cheapest fare (0.1 is 10 % above it)."""
    # Each record's least fare per currency and per carrier, from two sorted arrays.
    named = priced.withColumn("named", F.filter("fares", lambda x: x["carrier"].isNotNull()))
    by_carrier = F.sort_array(F.transform("named", lambda x: F.struct(
        x["currencycode"].alias("currencycode"), x["carrier"].alias("airlinecd"),
        x["fare"].alias("fare"))))
    both = named.select(first_of_each(F.col("named"), "currencycode").alias("lowest"),
                        by_carrier.alias("by_carrier"))

    def position(x: Column) -> Column:
        best = F.filter("lowest", lambda b: b["currencycode"] == x["currencycode"])
        return F.struct(x["airlinecd"].alias("airlinecd"), x["currencycode"].alias("currencycode"),
                        x["fare"].alias("fare"), F.get(best, 0)["fare"].alias("best"))

    own = first_of_each(F.col("by_carrier"), "currencycode", "airlinecd")
    rows = both.select(F.inline_outer(F.transform(own, position))).where(F.col("fare").isNotNull())
    return rows.groupBy("airlinecd", "currencycode").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("fare") == F.col("best")).alias("cheapest"),
        F.avg(F.col("fare") / F.col("best") - 1).alias("avg_over_best"))


def carrier_price_position_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_price_position(priced_records(spark, tables_dir))


def lowest_fares(priced: DataFrame, *more: Column) -> DataFrame:
    """One row per valid record and currency that it has a fare in: the request
    summary, partition day, ``round_trip``, any ``more`` columns, and the record's
    ``lowest_fare`` in that currency."""
    lowest = F.transform(first_of_each(F.col("fares"), "currencycode"), lambda x: F.struct(
        x["currencycode"].alias("currencycode"), x["fare"].alias("lowest_fare")))
    return (priced.select(*summary_columns(), *PARTITION_COLUMNS, *more, F.inline_outer(lowest))
            .where(F.col("lowest_fare").isNotNull())
            .withColumn("round_trip", F.col("indepdate") != ""))


def route_fare_history(lowest: DataFrame) -> DataFrame:
    """The least fare of each market per shop date and its change since the market
    was last priced. Windows see one row per market and date."""
    daily = lowest.groupBy(*MARKET_COLUMNS, "shopdate").agg(
        F.min("lowest_fare").alias("lowest_fare"), F.count(F.lit(1)).alias("searches"))
    previous = F.lag("lowest_fare").over(Window.partitionBy(*MARKET_COLUMNS).orderBy("shopdate"))
    return (daily.withColumn("previous_fare", previous)
            .withColumn("fare_change", F.col("lowest_fare") / F.col("previous_fare") - 1)
            .select(*MARKET_COLUMNS, "shopdate", "lowest_fare", "searches", "previous_fare",
                    "fare_change"))


def route_fare_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_fare_history(lowest_fares(priced_records(spark, tables_dir)))


def fare_by_lead_time(lowest: DataFrame) -> DataFrame:
    """How fares compare with the usual fare of their market (the geometric mean), by
    ``lead_days`` until departure; a ``fare_index`` below 1 is cheaper than usual.

    Markets searched at one lead time only show no difference and are left out. Windows
    see one row per market and lead time."""
    log_fare = F.log("lowest_fare")
    per = lowest.groupBy(*MARKET_COLUMNS, "lead_days").agg(
        F.count(F.lit(1)).alias("n"), F.sum(log_fare).alias("logs"))
    market = Window.partitionBy(*MARKET_COLUMNS)
    usual = F.sum("logs").over(market) / F.sum("n").over(market)
    compared = per.withColumn("usual", usual) \
        .withColumn("lead_times", F.count(F.lit(1)).over(market)).where("lead_times > 1")
    return compared.groupBy("lead_days").agg(
        F.sum("n").alias("searches"), F.count(F.lit(1)).alias("markets"),
        F.exp(F.sum(F.col("logs") - F.col("n") * F.col("usual")) / F.sum("n")).alias("fare_index"))


def fare_by_lead_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    lead_days = days_between(F.col("out_dep_ts"), F.col("shop_ts")).alias("lead_days")
    return fare_by_lead_time(lowest_fares(priced_records(spark, tables_dir), lead_days))


def split_ticket_savings(lowest: DataFrame) -> DataFrame:
    """The least fare of every searched round trip beside the least fares of its two
    ways as one-way trips, and the share saved by buying those two."""
    trip = ("origairportcd", "destairportcd", "outdepdate", "totalpaxcount", "currencycode")
    fares = lowest.groupBy(*trip, "indepdate").agg(F.min("lowest_fare").alias("fare"))
    round_trips = fares.where("indepdate != ''").withColumnRenamed("fare", "round_trip_fare")
    one_way = fares.where("indepdate = ''").drop("indepdate")
    back = one_way.select(
        F.col("destairportcd").alias("origairportcd"), F.col("origairportcd").alias("destairportcd"),
        F.col("outdepdate").alias("indepdate"), "totalpaxcount", "currencycode",
        F.col("fare").alias("back_fare"))
    both = round_trips.join(one_way.withColumnRenamed("fare", "out_fare"), list(trip), "left") \
        .join(back, [c for c in back.columns if c != "back_fare"], "left")
    saving = 1 - (F.col("out_fare") + F.col("back_fare")) / F.col("round_trip_fare")
    return both.select("origairportcd", "destairportcd", "outdepdate", "indepdate",
                       "totalpaxcount", "currencycode", "round_trip_fare", "out_fare",
                       "back_fare", saving.alias("saving"))


def split_ticket_savings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_ticket_savings(lowest_fares(priced_records(spark, tables_dir)))
