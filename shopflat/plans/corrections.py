"""What keeps searches out of the extract, and which of its rows a late verdict outdates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.functions.text import text_or_empty, utf16_length
from shopflat.operators.indicators import indicator_per_shop
from shopflat.operators.validate import request_rules
from shopflat.plans.extract import (
    PARTITION_COLUMNS,
    carrier_rows,
    read_indicator_feed,
    run_extract_job,
)
from shopflat.plans.reports import classified_from_tables
from shopflat.schema import EXTRACT_COLUMNS, PCC_LENGTH
from shopflat.session import run_dir
from shopflat.sources.text import dated_verdicts


def reject_rule_impact(classified: DataFrame) -> DataFrame:
    """Per request rule, the records that break it and those that break no other one.

    Rules are judged apart. One that can't be judged, as a date's range without a date,
    isn't broken."""
    asked = F.col("request").isNotNull()
    legs = F.col("request.origdest")
    some_legs = F.size(legs).between(1, 2)
    leg0, leg1 = (F.get(legs, i).isNotNull() for i in (0, 1))
    right_length = asked & (utf16_length(text_or_empty(F.col("request.pospcc"))) == PCC_LENGTH)
    shop, out, home = (F.col(c).isNotNull() for c in ("shop_ts", "out_dep_ts", "in_dep_ts"))
    always = F.lit(True)
    judged = {
        "NULL_SHOP_ID": always, "EMPTY_REQUEST": always, "EMPTY_ITINERARIES": always,
        "INCORRECT_PCC": right_length, "WRONG_PCC_EXTENSION": right_length,
        "NULL_ORIG_DEST_RECS": some_legs, "WRONG_OUT_DEP_DATE": some_legs & leg0,
        "OUT_DEP_DATE_NOT_IN_RANGE": some_legs & shop & out,
        "OPEN_JAW_FLIGHTS": some_legs & leg0 & leg1, "WRONG_IN_DEP_DATE": some_legs & leg1,
        "IN_DEP_DATE_NOT_IN_RANGE": some_legs & shop & home, "NO_LIFE_FLIGHT": some_legs & out & home,
    }
    rules = request_rules(shop_ts=F.col("shop_ts"), out_dep=F.col("out_dep_ts"),
                          in_dep=F.col("in_dep_ts"))
    broken = classified.select(F.filter(F.array(*[
        F.when(judged.get(name, asked) & condition, F.lit(name)) for name, condition in rules]),
        lambda name: name.isNotNull()).alias("broken"))
    counts = broken.agg(*[
        F.struct(F.count_if(F.array_contains("broken", name)).alias("broken"),
                 F.count_if(F.array_contains("broken", name) & (F.size("broken") == 1))
                 .alias("only_fault")).alias(name) for name, _ in rules])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("reject_reason"), F.col(f"{name}.broken").alias("broken"),
                 F.col(f"{name}.only_fault").alias("only_fault")) for name, _ in rules])))


def reject_rule_impact_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_rule_impact(classified_from_tables(spark, tables_dir))


def late_verdict_corrections(classified: DataFrame, indicators: DataFrame) -> DataFrame:
    """Searches whose extract rows of a day carry another indicator than they would now:
    ``written_indicator`` from the verdicts delivered that day, ``current_indicator`` from
    all of them, and the number of rows to correct.

    Rows are counted per search and day before any join."""
    rows = carrier_rows(classified).groupBy("shopid", *PARTITION_COLUMNS) \
        .agg(F.count(F.lit(1)).alias("extract_rows"))
    days = [F.col(c).try_cast("int").alias(f"{c}_number") for c in PARTITION_COLUMNS]
    on_day = dated_verdicts(indicators).groupBy(
        "shopid", *[F.col(c).alias(f"{c}_number") for c in PARTITION_COLUMNS]) \
        .agg(F.min("roboticshopindicator").alias("written_indicator"))
    current = indicator_per_shop(indicators) \
        .withColumnRenamed("roboticshopindicator", "current_indicator")
    both = rows.select("*", *days) \
        .join(on_day, ["shopid", *[f"{c}_number" for c in PARTITION_COLUMNS]], "left") \
        .join(current, "shopid", "left")
    return both.select(
        "shopid", *PARTITION_COLUMNS, text_or_empty(F.col("written_indicator")).alias("written_indicator"),
        text_or_empty(F.col("current_indicator")).alias("current_indicator"), "extract_rows") \
        .where("written_indicator != current_indicator")


def late_verdict_corrections_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_verdict_corrections(classified_from_tables(spark, tables_dir),
                                    read_indicator_feed(spark, tables_dir))


def extract_for_day(spark: SparkSession, tables_dir: str, run_date: str = "20160321") -> DataFrame:
    """Run the extract of one partition day, given as yyyyMMdd, reading only that day of
    the log. Returns its rows, then its counters with the extract's columns null."""
    out_dir = run_dir(spark, "extract-day")
    day = run_date[:4], run_date[4:6], run_date[6:]
    rows = run_extract_job(spark, tables_dir, out_dir, run_date, days=[day])
    counters = spark.read.parquet(f"{out_dir}/COUNTERS").select("counter", "value")
    return rows.select(*EXTRACT_COLUMNS).unionByName(counters, allowMissingColumns=True) \
        .select(F.lit(run_date).alias("run_date"), *EXTRACT_COLUMNS, "counter", "value")
