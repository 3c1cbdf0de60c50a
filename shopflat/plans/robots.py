"""Robot-verdict reports: verdict coverage, conflicts and feed reconciliation.

Verdict lookups are reduced to one row per shop id by an aggregation (partial
aggregates before the shuffle) and then equi-joined; the verdict side never
multiplies search rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflat.operators.indicators import indicator_per_shop

PARTITION_COLUMNS = ("year", "month", "day")


def robot_flags(verdicts: DataFrame) -> DataFrame:
    """Per non-null shop id: ``has_verdict``, ``is_robot`` (some indicator is
    exactly 'Y') and ``verdict`` (smallest non-null indicator by code point)."""
    return (verdicts.where(F.col("shopid").isNotNull())
            .groupBy("shopid")
            .agg(F.lit(True).alias("has_verdict"),
                 F.max(F.col("roboticshopindicator") == "Y").alias("is_robot"),
                 F.min("roboticshopindicator").alias("verdict")))


def with_robot_flags(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    flags = robot_flags(verdicts)
    return (rows.join(flags, "shopid", "left")
            .withColumn("has_verdict", F.coalesce("has_verdict", F.lit(False)))
            .withColumn("is_robot", F.coalesce("is_robot", F.lit(False))))


def robot_share_by_pcc(summary: DataFrame, verdicts: DataFrame) -> DataFrame:
    flagged = with_robot_flags(summary, verdicts)
    return (flagged.groupBy("pospcc")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.count_if("is_robot").alias("robot_searches"))
            .withColumn("robot_share", F.col("robot_searches") / F.col("searches")))


def robot_share_by_channel_day(shops: DataFrame, verdicts: DataFrame) -> DataFrame:
    rows = shops.select("shopid", *PARTITION_COLUMNS,
                        F.col("request.posbookingchannel").alias("posbookingchannel"))
    flagged = with_robot_flags(rows, verdicts)
    return (flagged.groupBy(*PARTITION_COLUMNS, "posbookingchannel")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if("is_robot").alias("robot_records"))
            .withColumn("robot_share", F.col("robot_records") / F.col("records")))


def robot_search_profile(summary: DataFrame, verdicts: DataFrame) -> DataFrame:
    flagged = with_robot_flags(summary, verdicts)
    return (flagged.groupBy("verdict")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.avg("itinerarycount").alias("avg_itineraries"),
                 F.avg("totalpaxcount").alias("avg_passengers")))


def searches_without_verdict(summary: DataFrame, verdicts: DataFrame) -> DataFrame:
    flagged = with_robot_flags(summary, verdicts)
    return (flagged.groupBy(*PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("valid_records"),
                 F.count_if(~F.col("has_verdict")).alias("without_verdict")))


def orphan_verdicts(verdicts: DataFrame, shops: DataFrame) -> DataFrame:
    """Verdict rows whose shop id is null or names no logged search."""
    logged = shops.select("shopid").where(F.col("shopid").isNotNull()).distinct()
    return verdicts.join(logged, "shopid", "left_anti").select(
        "shopid", "roboticshopindicator", "year", "month", "day")


def verdict_conflicts(verdicts: DataFrame) -> DataFrame:
    """Shop ids with two or more distinct indicators (exact text). The distinct
    values are few per id, so the per-id set stays small whatever the id's
    row count; sets merge map-side before the shuffle."""
    known = verdicts.where(F.col("shopid").isNotNull()
                           & F.col("roboticshopindicator").isNotNull())
    per = known.groupBy("shopid").agg(
        F.array_sort(F.collect_set("roboticshopindicator")).alias("indicators"),
        F.count(F.lit(1)).alias("rows"))
    return per.where(F.size("indicators") >= 2)


def robot_verdict_disagreement(parsed_feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    feed = indicator_per_shop(parsed_feed).withColumnRenamed(
        "roboticshopindicator", "feed_verdict")
    table = (verdicts.where(F.col("shopid").isNotNull())
             .groupBy("shopid").agg(F.min("roboticshopindicator").alias("table_verdict")))
    both = feed.join(table, "shopid", "full")
    return both.where(~F.col("feed_verdict").eqNullSafe(F.col("table_verdict"))).select(
        "shopid", "feed_verdict", "table_verdict")


# Reference SQL: shop ids with two or more distinct verdicts.
VERDICT_CONFLICTS_SQL = """
SELECT shopid, list_sort(list(DISTINCT roboticshopindicator)) AS indicators,
       count(*) AS rows
FROM robotic_shopping
WHERE shopid IS NOT NULL AND roboticshopindicator IS NOT NULL
GROUP BY shopid
HAVING count(DISTINCT roboticshopindicator) >= 2
"""

# Reference SQL: verdicts naming no logged search.
ORPHAN_VERDICTS_SQL = """
SELECT v.shopid, v.roboticshopindicator, v.year, v.month, v.day
FROM robotic_shopping v
WHERE v.shopid IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_records s WHERE s.shopid = v.shopid)
"""

# Reference SQL: logged searches and robot searches per day and channel.
ROBOT_SHARE_BY_CHANNEL_DAY_SQL = """
WITH robots AS (
  SELECT DISTINCT shopid FROM robotic_shopping
  WHERE shopid IS NOT NULL AND roboticshopindicator = 'Y')
SELECT s.year, s.month, s.day, s.request.posbookingchannel AS posbookingchannel,
       count(*) AS records, count(r.shopid) AS robot_records,
       count(r.shopid) / count(*) AS robot_share
FROM shop_records s LEFT JOIN robots r ON s.shopid = r.shopid
GROUP BY s.year, s.month, s.day, s.request.posbookingchannel
"""
