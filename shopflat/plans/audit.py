"""Run counters of the extract: rows written, rejected records per rule and
itinerary defects, computed with one global aggregation over the classified
records (partial aggregates per task, one tiny final merge)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflat.schema import ITINERARY_COUNTERS, REQUEST_RULES, RUN_COUNTERS

_NULL_SHOP_ID = "NULL_SHOP_ID"


def _itinerary_count(counter: str) -> Column:
    screened = F.col("screened")
    if counter == "NULL_FLIGHT":
        hits = F.filter(screened, lambda x: x["null_flight"])
    else:
        hits = F.filter(screened, lambda x: x["verdict"] == counter)
    return F.when(screened.isNotNull(), F.size(hits))


def record_counts(classified: DataFrame) -> list[Column]:
    """Per-record counter inputs: ``n_rows`` (carrier rows the record gives)
    and one column per itinerary counter. Aggregating these instead of the
    arrays lets a job keep only these few integers per record."""
    cols = [F.when(F.col("carriers").isNotNull(), F.size("carriers")).alias("n_rows")]
    cols += [_itinerary_count(c).alias(f"n_{c}") for c in ITINERARY_COUNTERS]
    return cols


def counter_values(classified: DataFrame, with_latest_day: bool = False,
                   group_by: tuple[str, ...] = ()) -> DataFrame:
    """One row with a column per counter (plus NULL_SHOP_ID and VALID_RECORDS,
    and LATEST_DAY, the latest partition day as yyyyMMdd, when asked).

    ``classified`` either holds ``screened`` and ``carriers`` or the columns
    of :func:`record_counts`."""
    if "n_rows" not in classified.columns:
        extra = [c for c in group_by if c not in ("year", "month", "day")]
        classified = classified.select("reject_reason", "year", "month", "day", *extra,
                                       *record_counts(classified))
    aggs = [F.sum("n_rows").cast("long").alias("RECORDS_NUMBER")]
    for rule in REQUEST_RULES:
        aggs.append(F.count_if(F.col("reject_reason") == rule).alias(rule))
    for counter in ITINERARY_COUNTERS:
        aggs.append(F.sum(f"n_{counter}").cast("long").alias(counter))
    aggs.append(F.count_if(F.col("reject_reason").isNull()).alias("VALID_RECORDS"))
    if with_latest_day:
        aggs.append(F.max(F.concat("year", "month", "day")).alias("LATEST_DAY"))
    grouped = classified.groupBy(*group_by) if group_by else classified
    return grouped.agg(*aggs).na.fill(0)


def _unpivot(values: DataFrame, names: list[str], label: str, value: str,
             keep: tuple[str, ...] = ()) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias(label),
                              F.col(n).cast("long").alias(value))
                     for i, n in enumerate(names)])
    return values.select(*keep, F.inline(rows))


def run_audit(classified: DataFrame, run_date: str | None) -> DataFrame:
    """The 21 counters in declared order with zeros, then NULL_SHOP_ID as
    position 22 only when some record had no shop id. Without a run date the
    latest partition day (yyyyMMdd) is used, taken in the same aggregation."""
    names = list(RUN_COUNTERS) + [_NULL_SHOP_ID]
    values = counter_values(classified, with_latest_day=run_date is None)
    date = F.col("LATEST_DAY") if run_date is None else F.lit(run_date)
    audit = _unpivot(values.withColumn("run_date", date), names, "counter", "value",
                     keep=("run_date",))
    audit = audit.where((F.col("counter") != _NULL_SHOP_ID) | (F.col("value") > 0))
    return audit.select("run_date", F.col("position").cast("int"), "counter", "value")


def run_audit_by_day(classified: DataFrame) -> DataFrame:
    """:func:`run_audit` for each partition day at once (one grouped
    aggregation), with the day as yyyyMMdd ``run_date``."""
    names = list(RUN_COUNTERS) + [_NULL_SHOP_ID]
    values = counter_values(classified, group_by=("year", "month", "day"))
    dated = values.withColumn("run_date", F.concat("year", "month", "day"))
    audit = _unpivot(dated, names, "counter", "value", keep=("run_date",))
    audit = audit.where((F.col("counter") != _NULL_SHOP_ID) | (F.col("value") > 0))
    return audit.select("run_date", F.col("position").cast("int"), "counter", "value")


def reject_counts(classified: DataFrame) -> DataFrame:
    """Records rejected under each request rule, zeros included; NULL_SHOP_ID
    only when non-zero."""
    rules = list(REQUEST_RULES[1:]) + [_NULL_SHOP_ID]
    counts = _unpivot(counter_values(classified), rules, "reject_reason", "records")
    return counts.where((F.col("reject_reason") != _NULL_SHOP_ID) | (F.col("records") > 0)) \
        .select("reject_reason", "records")


def itinerary_defect_counts(classified: DataFrame) -> DataFrame:
    """The four itinerary counters over valid records."""
    return _unpivot(counter_values(classified), list(ITINERARY_COUNTERS), "counter", "value") \
        .select("counter", "value")


def write_run_audit(audit: DataFrame, out_dir: str, replace: bool = True) -> None:
    """Store the counters beside the output, one folder per run date.

    With ``replace`` the folders of the run dates present are replaced whole
    (a restarted day); otherwise the counters folder must not exist yet."""
    writer = audit.coalesce(1).write.partitionBy("run_date")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(f"{out_dir}/COUNTERS")
