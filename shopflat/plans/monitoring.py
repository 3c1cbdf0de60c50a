"""Watching the service and its feed: response times per channel and hour, and how
often every logged field is filled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shopflat.plans.extract import PARTITION_COLUMNS
from shopflat.sources.tables import read_shop_records

MILLIS_PER_HOUR = 3_600_000


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str,
                      percents: dict[str, int]) -> DataFrame:
    """Per group of ``keys``: ``rows``, its row count, and for each name in
    ``percents`` the smallest ``value`` that at least so many percent of the group's
    rows don't exceed.

    Equal values are counted first, inside each task, and the percentiles are read from
    running sums of the counts. A group of any size so costs one row per distinct value.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    up_to = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.withColumn("_up_to", F.sum("_n").over(up_to)) \
        .withColumn("_all", F.sum("_n").over(group))
    return summed.groupBy(*keys).agg(F.sum("_n").alias("rows"), *[
        F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value))).alias(name)
        for name, percent in percents.items()])


def response_time_by_channel_hour(shops: DataFrame) -> DataFrame:
    """Searches per booking channel and UTC hour with exact median, 95th and 99th
    percentile of the milliseconds from request to response.

    Records whose two instants aren't plain epoch milliseconds are left out."""
    digits = r"\A[0-9]{1,13}\z"
    request, response = F.col("rqsystimestamp"), F.col("rssystimestamp")
    timed = shops.where(request.rlike(digits) & response.rlike(digits)).select(
        F.col("request.posbookingchannel").alias("posbookingchannel"),
        request.cast("long").alias("at"),
        (response.cast("long") - request.cast("long")).alias("millis"))
    hourly = timed.select((F.col("at") - F.col("at") % MILLIS_PER_HOUR).alias("hour"),
                          "posbookingchannel", "millis")
    found = exact_percentiles(hourly, ["hour", "posbookingchannel"], "millis",
                              {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})
    return found.select(F.timestamp_millis("hour").alias("hour_start"), "posbookingchannel",
                        F.col("rows").alias("searches"), "p50_ms", "p95_ms", "p99_ms")


def response_time_by_channel_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_time_by_channel_hour(read_shop_records(spark, tables_dir, narrow=False))


def _present(values: Column) -> Column:
    return F.filter(values, lambda v: v.isNotNull())


def _structs_inside(values: Column, kind: DataType) -> tuple[Column, DataType]:
    """The non-null elements of a field's values, lists at any depth opened."""
    values = _present(values)
    while isinstance(kind, ArrayType):
        values, kind = _present(F.flatten(values)), kind.elementType
    return values, kind


def field_fill_by_day(shops: DataFrame) -> DataFrame:
    """Per partition day and field at any depth of the records: the places that could
    hold the field (``holders``) and those that hold a value (``filled``).

    The fields come from the frame's own schema, so new ones appear by themselves.
    One level of structs is opened after the other, each level once per record, and a
    single aggregation sums the counts of all fields."""
    columns = [f for f in shops.schema.fields if f.name not in PARTITION_COLUMNS]
    frame = shops.select(*PARTITION_COLUMNS,
                         F.array(F.struct(*[F.col(f.name) for f in columns])).alias("_0"))
    levels: list[tuple[str, str, StructType]] = [("_0", "", StructType(columns))]
    fields: list[str] = []
    counts: list[str] = []
    opened = 1
    while levels:
        found, inner, deeper = [], [], []
        for name, prefix, struct in levels:
            found.append(F.size(name).alias(f"holders{name}"))
            for field in struct.fields:
                values = F.col(name).getField(field.name)
                found.append(F.size(_present(values)).alias(f"filled_{len(fields)}"))
                fields.append(prefix + field.name)
                counts.append(f"holders{name}")
                structs, kind = _structs_inside(values, field.dataType)
                if isinstance(kind, StructType):
                    inner.append(structs.alias(f"_{opened}"))
                    deeper.append((f"_{opened}", f"{prefix}{field.name}.", kind))
                    opened += 1
        kept = [c for c in frame.columns if c not in {name for name, _, _ in levels}]
        frame, levels = frame.select(*kept, *found, *inner), deeper
    sums = frame.groupBy(*PARTITION_COLUMNS).agg(*[
        F.sum(c).alias(c) for c in frame.columns if c not in PARTITION_COLUMNS])
    rows = F.array(*[F.struct(F.lit(field).alias("field"), F.col(holders).alias("holders"),
                              F.col(f"filled_{i}").alias("filled"))
                     for i, (field, holders) in enumerate(zip(fields, counts))])
    return sums.select(*PARTITION_COLUMNS, F.inline(rows))


def field_fill_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_fill_by_day(read_shop_records(spark, tables_dir, narrow=False))
