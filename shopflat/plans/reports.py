"""Reports on the classified search log and on the extract's rows.

Every report is a DataFrame plan over the whole log: grouped aggregations
(partially aggregated before their shuffle, so a hot agency or channel costs a
few rows per task), and windows only over already-aggregated rows whose count
per window is bounded by the number of carriers, dates or agencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflat.functions.dates import days_between, utc_date
from shopflat.operators.summary import passenger_count_column, request_summary
from shopflat.operators.validate import with_shop_date
from shopflat.plans.audit import itinerary_defect_counts, reject_counts, run_audit
from shopflat.plans.extract import (
    PARTITION_COLUMNS,
    classified_records,
    extract_from_tables,
    extract_text_lines,
)
from shopflat.schema import ACCEPTED
from shopflat.sources.tables import read_shop_records

PCC_RULES = ("WRONG_PCC_LEN", "INCORRECT_PCC", "WRONG_PCC_EXTENSION")


def classified_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_records(read_shop_records(spark, tables_dir))


# --- per record ---------------------------------------------------------------

def shop_date_resolution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's shop instant and the request field it came from."""
    shops = with_shop_date(read_shop_records(spark, tables_dir))
    return shops.select("shopid", *PARTITION_COLUMNS, "shop_ts", "source")


def request_validation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with the first request rule it breaks, or null when valid."""
    return classified_from_tables(spark, tables_dir).select(
        "shopid", *PARTITION_COLUMNS, "reject_reason")


def request_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract's request columns for every valid record."""
    return request_summary(classified_from_tables(spark, tables_dir))


def itinerary_screening(classified: DataFrame) -> DataFrame:
    """One row per itinerary of a valid record with its screening verdict."""
    return (classified.select("shopid", *PARTITION_COLUMNS, F.inline_outer("screened"))
            .where(F.col("itinerary_pos").isNotNull()))


def itinerary_screening_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary_screening(classified_from_tables(spark, tables_dir))


def itinerary_verdicts_by_carrier(classified: DataFrame) -> DataFrame:
    """Screening outcomes per carried carrier (null its own value) and verdict:
    itineraries, and those cut short by a null flight."""
    return (itinerary_screening(classified)
            .groupBy("carrier", "verdict")
            .agg(F.count(F.lit(1)).alias("itineraries"),
                 F.count_if("null_flight").alias("null_flights")))


def itinerary_verdicts_by_carrier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary_verdicts_by_carrier(classified_from_tables(spark, tables_dir))


def carrier_rank_share(classified: DataFrame) -> DataFrame:
    """Per valid record and accepted carrier: its rank and share."""
    return (classified.select("shopid", *PARTITION_COLUMNS, F.inline_outer("carriers"))
            .where(F.col("carriershare").isNotNull()))


def carrier_rank_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_rank_share(classified_from_tables(spark, tables_dir))


# --- counters -----------------------------------------------------------------

def reject_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_counts(classified_from_tables(spark, tables_dir))


def itinerary_defect_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary_defect_counts(classified_from_tables(spark, tables_dir))


def extract_run_audit_from_tables(spark: SparkSession, tables_dir: str,
                                  run_date: str | None = None) -> DataFrame:
    """The run's counters; the run date defaults to the latest partition day."""
    return run_audit(classified_from_tables(spark, tables_dir), run_date)


def extract_counters_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run counters of every partition day, as each daily run reports
    them, from one grouped aggregation over the whole log."""
    from shopflat.plans.audit import run_audit_by_day
    return run_audit_by_day(classified_from_tables(spark, tables_dir))


def extract_text_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_text_lines(extract_from_tables(spark, tables_dir))


# --- data-quality dashboards --------------------------------------------------

def channel_rejections(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reject_reason") == "WRONG_POS_BOOKING_CHANNEL")
            .groupBy(F.col("request.posbookingchannel").alias("posbookingchannel"))
            .agg(F.count(F.lit(1)).alias("records")))


def invalid_pcc_codes(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reject_reason").isin(*PCC_RULES))
            .groupBy(F.col("request.pospcc").alias("pospcc"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("records")))


def pcc_daily_volume(classified: DataFrame) -> DataFrame:
    return (classified.groupBy(*PARTITION_COLUMNS, F.col("request.pospcc").alias("pospcc"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("reject_reason").isNull()).alias("valid_records")))


def reject_rate_by_channel_day(classified: DataFrame) -> DataFrame:
    counts = (classified.groupBy(*PARTITION_COLUMNS,
                                 F.col("request.posbookingchannel").alias("posbookingchannel"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")))
    return counts.withColumn("reject_rate", F.col("rejected") / F.col("records"))


def late_arrivals(shops: DataFrame) -> DataFrame:
    """Records per partition and days between the partition date and the UTC
    date of the shop instant (records without a shop instant are skipped)."""
    dated = with_shop_date(shops).where(F.col("shop_ts").isNotNull())
    partition_date = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"),
                                 F.col("day").cast("int"))
    return (dated.groupBy(*PARTITION_COLUMNS,
                          F.datediff(partition_date, utc_date(F.col("shop_ts"))).alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("records")))


def top_agencies(shops: DataFrame, top: int = 20) -> DataFrame:
    """Per day, the ``top`` agency codes by records (ties by code), with their
    share of all the day's records."""
    per_pcc = (shops.groupBy(*PARTITION_COLUMNS, F.col("request.pospcc").alias("pospcc"))
               .agg(F.count(F.lit(1)).alias("records")))
    day_total = F.sum("records").over(Window.partitionBy(*PARTITION_COLUMNS))
    rank = F.row_number().over(Window.partitionBy(*PARTITION_COLUMNS)
                               .orderBy(F.col("records").desc(), F.col("pospcc").asc()))
    ranked = (per_pcc.withColumn("share", F.col("records") / day_total)
              .where(F.col("pospcc").isNotNull())
              .withColumn("position", rank))
    return ranked.where(F.col("position") <= top).select(
        *PARTITION_COLUMNS, F.col("position").cast("int"), "pospcc", "records", "share")


# --- valid-search profiles ----------------------------------------------------

def advance_purchase_histogram(classified: DataFrame) -> DataFrame:
    valid = classified.where(F.col("reject_reason").isNull())
    return (valid.groupBy(days_between(F.col("out_dep_ts"), F.col("shop_ts")).alias("ap_days"))
            .agg(F.count(F.lit(1)).alias("searches")))


def length_of_stay_histogram(classified: DataFrame) -> DataFrame:
    trips = classified.where(F.col("reject_reason").isNull() & F.col("is_round_trip"))
    return (trips.groupBy(days_between(F.col("in_dep_ts"), F.col("out_dep_ts")).alias("stay_days"))
            .agg(F.count(F.lit(1)).alias("searches")))


def route_daily_volume(summary: DataFrame) -> DataFrame:
    trip = F.when(F.col("indepdate") != "", F.lit("ROUND-TRIP")).otherwise(F.lit("ONE-WAY"))
    return (summary.groupBy("shopdate", "origairportcd", "destairportcd", trip.alias("trip_type"))
            .agg(F.count(F.lit(1)).alias("searches")))


def passenger_mix_by_channel(classified: DataFrame) -> DataFrame:
    valid = classified.where(F.col("reject_reason").isNull())
    return (valid.select(F.col("request.posbookingchannel").alias("posbookingchannel"),
                         passenger_count_column(F.col("request.passenger")).alias("totalpaxcount"))
            .groupBy("posbookingchannel", "totalpaxcount")
            .agg(F.count(F.lit(1)).alias("searches")))


def approx_distinct_searches_by_pcc(shops: DataFrame, lg_size: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct shop ids per day and agency code;
    mergeable sketches, so each task ships one small sketch per group."""
    return (shops.where(F.col("shopid").isNotNull())
            .groupBy(*PARTITION_COLUMNS, F.col("request.pospcc").alias("pospcc"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("shopid", lg_size))
                 .cast("double").alias("approx_searches")))


def approx_itinerary_count_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of offers per valid search and day
    (Greenwald-Khanna summaries, merged across tasks; rank error 1/accuracy)."""
    q = F.percentile_approx("itinerarycount", [0.5, 0.9, 0.99], accuracy)
    return (summary.groupBy(*PARTITION_COLUMNS).agg(q.alias("q"))
            .select(*PARTITION_COLUMNS, F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def heavy_hitter_routes(summary: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes with at least ``share`` of a shop date's valid searches.

    Route counts are aggregated map-side in the same pass that counts the
    day's searches; the threshold is applied to the aggregated rows, so the
    counts reported are exact."""
    routes = summary.groupBy("shopdate", "origairportcd", "destairportcd").agg(
        F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy("shopdate"))
    return (routes.withColumn("n", total).where(F.col("c") >= F.lit(share) * F.col("n"))
            .select("shopdate", "origairportcd", "destairportcd",
                    F.col("c").cast("double").alias("est_searches")))


def hub_connection_counts(classified: DataFrame) -> DataFrame:
    """Connections (consecutive non-null flights with equal rph) inside
    accepted itineraries, counted per connecting airport."""
    valid = classified
    pairs = F.arrays_zip(F.col("screened").alias("s"),
                         F.col("responseitineraries").alias("it"))
    accepted_flights = F.transform(
        F.filter(pairs, lambda p: p["s"]["verdict"] == ACCEPTED), lambda p: p["it"]["flights"])

    def connections(flights):
        hubs = F.transform(flights, lambda f, i: F.when(
            f.isNotNull() & F.get(flights, i + 1).isNotNull()
            & (F.coalesce(f["rph"], F.lit(""))
               == F.coalesce(F.get(flights, i + 1)["rph"], F.lit(""))),
            f["arrivalairportcode"]))
        return F.filter(hubs, lambda a: a.isNotNull())

    hubs = F.flatten(F.transform(accepted_flights, connections))
    return (valid.select(F.explode_outer(hubs).alias("airport"))
            .where(F.col("airport").isNotNull())
            .groupBy("airport").agg(F.count(F.lit(1)).alias("connections")))


# --- carrier views of the extract ---------------------------------------------

def daily_carrier_offer_share(rows: DataFrame) -> DataFrame:
    per = rows.groupBy("shopdate", "airlinecd").agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum("carriershare").cast("long").alias("itineraries"))
    day_total = F.sum("itineraries").over(Window.partitionBy("shopdate"))
    return per.withColumn("offer_share", F.col("itineraries") / day_total)


def carrier_share_trend(offer_share: DataFrame) -> DataFrame:
    carriers = offer_share.where(F.col("airlinecd").isNotNull())
    previous = F.lag("offer_share").over(Window.partitionBy("airlinecd").orderBy("shopdate"))
    return (carriers.select("airlinecd", "shopdate", "offer_share",
                            previous.alias("previous_share"))
            .withColumn("change", F.col("offer_share") - F.col("previous_share")))


def carrier_first_offer_wins(rows: DataFrame) -> DataFrame:
    """Per shop date and carrier, searches where the carrier holds the smallest
    non-null rank (ties all win).

    One pass over the rows: the best rank of each (search, carrier) is
    aggregated map-side, so a heavily repeated shop id shrinks to one row per
    carrier before its shuffle; each search then holds one entry per distinct
    carrier (bounded by the carriers of one response) to pick its winners."""
    per_carrier = (rows.where(F.col("carrierrank").isNotNull())
                   .groupBy("shopid", "shopdate", "airlinecd")
                   .agg(F.min("carrierrank").alias("rank")))
    per_search = per_carrier.groupBy("shopid", "shopdate").agg(
        F.collect_list(F.struct("rank", "airlinecd")).alias("offers"))
    best = F.array_min(F.transform("offers", lambda o: o["rank"]))
    winners = per_search.select(
        "shopdate", F.explode(F.filter("offers", lambda o: o["rank"] == best)).alias("w"))
    return (winners.groupBy("shopdate", F.col("w.airlinecd").alias("airlinecd"))
            .agg(F.count(F.lit(1)).alias("wins")))


def route_top_carriers(rows: DataFrame, top: int = 3) -> DataFrame:
    carriers = rows.where(F.col("airlinecd").isNotNull())
    per = (carriers.select("origairportcd", "destairportcd", "airlinecd", "shopid").distinct()
           .groupBy("origairportcd", "destairportcd", "airlinecd")
           .agg(F.count(F.lit(1)).alias("searches")))
    position = F.rank().over(Window.partitionBy("origairportcd", "destairportcd")
                             .orderBy(F.col("searches").desc()))
    return (per.withColumn("position", position.cast("int"))
            .where(F.col("position") <= top))


def daily_extract_overview(classified: DataFrame, rows_with_partition: DataFrame) -> DataFrame:
    records = classified.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_records"))
    out = rows_with_partition.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("extract_rows"),
        F.count_if(F.col("roboticshopindicator") == "Y").alias("robot_rows"))
    return (records.join(out, list(PARTITION_COLUMNS), "left")
            .select(*PARTITION_COLUMNS, "records", "valid_records",
                    F.coalesce("extract_rows", F.lit(0)).alias("extract_rows"),
                    F.coalesce("robot_rows", F.lit(0)).alias("robot_rows")))


# Reference SQL: the 20 busiest agency codes per partition day.
TOP_AGENCIES_SQL = """
WITH per AS (
  SELECT year, month, day, request.pospcc AS pospcc, count(*) AS records
  FROM shop_records GROUP BY year, month, day, request.pospcc),
totals AS (SELECT year, month, day, CAST(sum(records) AS BIGINT) AS n
           FROM per GROUP BY year, month, day),
ranked AS (
  SELECT per.year, per.month, per.day, per.pospcc, per.records, per.records / totals.n AS share,
         row_number() OVER (PARTITION BY per.year, per.month, per.day
                            ORDER BY per.records DESC, per.pospcc) AS position
  FROM per JOIN totals USING (year, month, day)
  WHERE per.pospcc IS NOT NULL)
SELECT year, month, day, CAST(position AS INTEGER) AS position, pospcc, records, share
FROM ranked WHERE position <= 20
"""
