"""Structured Streaming versions of the daily jobs.

The search log is read as a file stream (new Parquet files as they land).
Every query keeps its progress in a checkpoint folder and writes through
``foreachBatch`` keyed by batch id, or through the file sink, so a restart
after a stop resumes where it left off and a replayed batch overwrites its
own output instead of adding to it.

Each ``run_*`` function runs its query until the input available at start is
processed (``availableNow``), then returns the query's final result read back
from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflat.functions.dates import epoch_millis_to_instant, utc_date, utc_midnight
from shopflat.operators.fares import with_offer_fares
from shopflat.operators.indicators import DEFAULT_ROBOTIC_SEP
from shopflat.operators.validate import classify_requests
from shopflat.plans.audit import counter_values
from shopflat.plans.extract import (
    PARTITION_COLUMNS,
    carrier_extract,
    classified_records,
    compact_extract,
    compact_records,
    read_indicator_feed,
    write_extract_files,
)
from shopflat.plans.fares import lowest_fares
from shopflat.plans.loads import request_rows, upsert_by_search
from shopflat.schema import ROBOTIC_TABLE_DDL, SHOP_RECORD_FARES_DDL, SHOP_RECORD_NARROW_DDL
from shopflat.session import run_dir, write_in_folders
from shopflat.sources.tables import (
    REQUEST_LOADED,
    ROBOTIC_SHOPPING,
    SHOP_RECORDS,
    day_filter,
    read_table,
    stream_path,
    table_path,
)


FILES_PER_BATCH = 1000

# What travellers compare fares for.
TRIP_COLUMNS = ("origairportcd", "destairportcd", "outdepdate", "indepdate", "totalpaxcount",
                "currencycode")

# Column types of the extract's rows, for an empty result.
EXTRACT_DDL = ("shopid string, pospcc string, shopdate date, origairportcd string, "
               "destairportcd string, outdepdate string, indepdate string, totalpaxcount int, "
               "itinerarycount int, airlinecd string, carrierrank int, carriershare int, "
               "roboticshopindicator string")


def shop_record_stream(spark: SparkSession, path: str,
                       schema: str | StructType | None = SHOP_RECORD_NARROW_DDL,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The search log as a stream of newly landed Parquet files, at most
    ``max_files_per_trigger`` files per micro-batch, oldest first."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if schema is None:
        schema = spark.read.parquet(path).schema
    return reader.schema(schema).parquet(path)


def _read_output(spark: SparkSession, path: str, empty_schema: str,
                 in_day_folders: bool = False) -> DataFrame:
    """What a query wrote under ``path``; an empty frame of ``empty_schema``
    when no batch ran (no input had landed). Days of folder names are numbers unless the
    schema is given for reading too."""
    try:
        reader = spark.read.schema(empty_schema) if in_day_folders else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        return spark.createDataFrame([], empty_schema)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _partition_date(df: DataFrame) -> DataFrame:
    """Add ``partition_ts``: the UTC midnight of the record's partition day."""
    return df.withColumn("partition_ts", utc_midnight(
        F.make_date(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("day").cast("int"))))


# --- the extract --------------------------------------------------------------

def run_streaming_extract(spark: SparkSession, shops_path: str, indicators: DataFrame,
                          out_dir: str, sep: str = "|",
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Extract each micro-batch as it arrives, with the indicators as a static
    table. Each batch writes its rows, its text lines and its counters under
    ``batch=<id>`` (overwritten on replay); returns all rows written."""
    indicators = indicators.select("shopid", "roboticshopindicator")

    def extract_batch(batch: DataFrame, batch_id: int) -> None:
        # Screened once, for the rows and the counters; the lines come from the rows.
        compact = compact_records(classified_records(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        folder = f"{out_dir}/rows/batch={batch_id}"
        rows = compact_extract(compact, indicators)
        rows.write.mode("overwrite").parquet(folder)
        write_extract_files(spark.read.schema(rows.schema).parquet(folder), out_dir, sep,
                            batch_id=batch_id)
        counter_values(compact).write.mode("overwrite").parquet(
            f"{out_dir}/counters/batch={batch_id}")
        compact.unpersist()

    query = (shop_record_stream(spark, shops_path, max_files_per_trigger=files_per_batch)
             .writeStream.foreachBatch(extract_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _await(query)
    return _read_output(spark, f"{out_dir}/rows", EXTRACT_DDL + ", batch int").drop("batch")


def accumulated_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The run counters summed over every batch written so far."""
    per_batch = spark.read.parquet(f"{out_dir}/counters").drop("batch")
    return per_batch.agg(*[F.sum(c).cast("long").alias(c) for c in per_batch.columns])


def streaming_carrier_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_streaming_extract(
        spark, stream_path(tables_dir, SHOP_RECORDS),
        read_indicator_feed(spark, tables_dir, DEFAULT_ROBOTIC_SEP),
        run_dir(spark, "streaming-extract"))


# --- live counts --------------------------------------------------------------

def run_streaming_reject_counts(spark: SparkSession, shops_path: str, out_dir: str,
                                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rejected records per partition day and rule, re-emitted after every
    batch (complete snapshots, bounded by days x rules)."""
    rejected = (classify_requests(shop_record_stream(spark, shops_path,
                                                     max_files_per_trigger=files_per_batch))
                .where(F.col("reject_reason").isNotNull())
                .groupBy(*PARTITION_COLUMNS, "reject_reason")
                .agg(F.count(F.lit(1)).alias("records")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch={batch_id}")

    query = (rejected.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _await(query)
    return latest_snapshot(spark, f"{out_dir}/snapshots",
                           "year string, month string, day string, reject_reason string, "
                           "records bigint, batch int")


def latest_snapshot(spark: SparkSession, path: str,
                    empty_schema: str = "batch int") -> DataFrame:
    """Rows of the highest batch id under ``path`` (a tiny aggregate picks it)."""
    snapshots = _read_output(spark, path, empty_schema)
    last = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(F.broadcast(last), "batch").drop("batch")


def streaming_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_streaming_reject_counts(spark, stream_path(tables_dir, SHOP_RECORDS),
                                       run_dir(spark, "streaming-rejects"))


def run_streaming_hourly_channel_counts(spark: SparkSession, shops_path: str,
                                        out_dir: str, lateness: str = "48 hours",
                                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Searches per UTC hour of search time and booking channel.

    Event time is the request's epoch-millisecond ``systemtimestamp``; rows
    outside [partition day - 1 day, partition day + 1 day) are skipped. The
    watermark lets window state go once ``lateness`` has passed. Updated
    windows are written per batch; the final count of a window is its value
    in the latest batch that updated it.
    """
    events = (_partition_date(shop_record_stream(spark, shops_path,
                                                 max_files_per_trigger=files_per_batch))
              .withColumn("t", epoch_millis_to_instant(F.col("request.systemtimestamp"),
                                                       unsigned=True))
              .where(F.col("t").isNotNull()
                     & (F.col("t") >= F.col("partition_ts") - F.expr("INTERVAL 1 DAY"))
                     & (F.col("t") < F.col("partition_ts") + F.expr("INTERVAL 1 DAY"))))
    counts = (events.withWatermark("t", lateness)
              .groupBy(F.window("t", "1 hour").alias("w"),
                       F.col("request.posbookingchannel").alias("posbookingchannel"))
              .agg(F.count(F.lit(1)).alias("searches")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), "posbookingchannel", "searches")
         .write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}"))

    query = (counts.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _await(query)
    updates = _read_output(spark, f"{out_dir}/updates",
                           "window_start timestamp, posbookingchannel string, searches bigint, "
                           "batch int")
    key = F.struct(F.col("window_start"), F.col("posbookingchannel"))
    return (updates.groupBy(key.alias("k"))
            .agg(F.max_by("searches", "batch").alias("searches"))
            .select("k.window_start", "k.posbookingchannel", "searches"))


def streaming_hourly_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_streaming_hourly_channel_counts(spark, stream_path(tables_dir, SHOP_RECORDS),
                                               run_dir(spark, "streaming-hourly"))


# --- joins and dedupe ---------------------------------------------------------

def run_streaming_verdict_join(spark: SparkSession, shops_path: str, verdicts_path: str,
                               out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Pairs of searches and verdicts on shop id, where the verdict's partition
    day is the search's or the next one, whatever order the files arrive in.

    Both logs run as one stream. Each batch stores its rows under its id and
    matches them with those of the same and the neighbouring days that earlier
    batches stored; a repeated batch writes the same folders again.
    """
    searches = (_partition_date(shop_record_stream(spark, shops_path,
                                                   max_files_per_trigger=files_per_batch))
                .select("shopid", F.col("partition_ts").alias("ts"), F.lit(True).alias("is_search"),
                        F.lit(None).cast("string").alias("roboticshopindicator")))
    verdicts = (_partition_date(spark.readStream.option("maxFilesPerTrigger", files_per_batch)
                                .schema(ROBOTIC_TABLE_DDL).parquet(verdicts_path))
                .select("shopid", F.col("partition_ts").alias("ts"),
                        F.lit(False).alias("is_search"), "roboticshopindicator"))
    stored = "shopid string, ts timestamp, is_search boolean, roboticshopindicator string"

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        s, v = left.where("is_search").alias("s"), right.where("not is_search").alias("v")
        return s.join(v, F.expr("s.shopid = v.shopid AND v.ts >= s.ts "
                                "AND unix_seconds(v.ts) <= unix_seconds(s.ts) + 86400")).select(
            F.col("s.shopid").alias("shopid"), utc_date(F.col("s.ts")).alias("search_date"),
            utc_date(F.col("v.ts")).alias("verdict_date"), F.col("v.roboticshopindicator"))

    def match(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("date", utc_date(F.col("ts"))).write.mode("overwrite") \
            .partitionBy("date").parquet(f"{out_dir}/seen/batch={batch_id}")
        seen = spark.read.schema(f"{stored}, date date, batch int").parquet(f"{out_dir}/seen")
        new = seen.where(F.col("batch") == batch_id)
        span = new.agg(F.min("date"), F.max("date")).first()
        day = dt.timedelta(days=1)
        old = seen.where(F.col("batch") < batch_id)
        if span[0] is not None:
            # Days lie in folders of their own, so earlier ones aren't opened.
            old = old.where(F.col("date").between(span[0] - day, span[1] + day))
        pairs(new, new.unionByName(old)).unionByName(pairs(old, new)) \
            .write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")

    query = (searches.unionByName(verdicts).where(F.col("shopid").isNotNull())
             .writeStream.foreachBatch(match)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _await(query)
    return _read_output(
        spark, f"{out_dir}/rows",
        "shopid string, search_date date, verdict_date date, roboticshopindicator string, "
        "batch int").drop("batch")


def streaming_robot_verdict_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_streaming_verdict_join(spark, stream_path(tables_dir, SHOP_RECORDS),
                                      stream_path(tables_dir, ROBOTIC_SHOPPING),
                                      run_dir(spark, "streaming-verdict-join"))


def run_streaming_dedupe(spark: SparkSession, shops_path: str, out_dir: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Drop exact re-deliveries as the log streams in, however late they come.

    Each batch keeps one of its own copies and leaves out rows that other batches
    have written for the same days. Rows are compared by a SHA-256 of their full
    JSON text (every column and nested value, nulls written out). They lie in one folder
    a day, so a batch reads only those of its own days. Only hashes and the places of
    rows in their files are grouped and sorted, never whole rows.
    """
    records = shop_record_stream(spark, shops_path, schema=None,
                                 max_files_per_trigger=files_per_batch)
    row_text = F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"})
    placed = records.select("*", F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    keys = "_row_key string, year string, month string, day string, batch int"

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        hashed = batch.select(F.sha2(row_text, 256).alias("_row_key"), "_file", "_row")
        own = hashed.groupBy("_row_key").agg(F.min(F.struct("_file", "_row")).alias("at")) \
            .select("_row_key", "at.*")
        if batch_id:
            days = [tuple(r) for r in batch.select(*PARTITION_COLUMNS).distinct().collect()]
            written = (spark.read.schema(keys).parquet(f"{out_dir}/log")
                       .where((F.col("batch") < batch_id) & day_filter(days)).select("_row_key"))
            own = own.join(written, "_row_key", "left_anti")
        # Hashing the few columns of ``own`` spares sorting the whole rows.
        new = batch.join(own.hint("shuffle_hash"), ["_file", "_row"]).drop("_file", "_row")
        write_in_folders(new, PARTITION_COLUMNS, f"{out_dir}/log/batch={batch_id}", "overwrite")

    query = (placed.writeStream.foreachBatch(keep_new)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _await(query)
    return _read_output(
        spark, f"{out_dir}/log",
        "shopid string, year string, month string, day string", in_day_folders=True).select(
            "shopid", *PARTITION_COLUMNS)


def streaming_search_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_streaming_dedupe(spark, stream_path(tables_dir, SHOP_RECORDS),
                                run_dir(spark, "streaming-dedupe"))


def run_streaming_request_upsert(spark: SparkSession, shops_path: str, indicators: DataFrame,
                                 loaded: DataFrame, out_dir: str,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Upsert the request rows of a stream of searches into the request table.

    Each batch writes only its own new rows, under its id, so a repeated batch
    replaces them and no batch rewrites the table. The table is all new rows and
    the loaded rows of searches that have none.
    """
    indicators = indicators.select("shopid", "roboticshopindicator")

    def add(batch: DataFrame, batch_id: int) -> None:
        request_rows(carrier_extract(batch, indicators)).write.mode("overwrite").parquet(
            f"{out_dir}/rows/batch={batch_id}")

    query = (shop_record_stream(spark, shops_path, max_files_per_trigger=files_per_batch)
             .writeStream.foreachBatch(add)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _await(query)
    new_rows = _read_output(spark, f"{out_dir}/rows", ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in loaded.schema))
    return upsert_by_search(loaded, new_rows.select(*loaded.columns))


def streaming_request_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_streaming_request_upsert(
        spark, stream_path(tables_dir, SHOP_RECORDS), read_indicator_feed(spark, tables_dir),
        read_table(spark, tables_dir, REQUEST_LOADED), run_dir(spark, "streaming-upsert"))


# --- fares --------------------------------------------------------------------

def run_streaming_fare_drops(spark: SparkSession, shops_path: str, out_dir: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each trip's record of ever lower fares, kept as partition days stream in, in order.

    A trip has a row for its first day with a fare and for every later day whose lowest
    fare is below those of all earlier days. A batch writes the rows that it adds or
    lowers, so a price drop is known with the batch that brings it. All that a later batch
    needs of earlier ones is these rows.
    """
    schema = (f"{', '.join(f'{c} string' for c in TRIP_COLUMNS)}, year string, month string, "
              "day string, lowest_fare double, earlier_fare double, batch int") \
        .replace("totalpaxcount string", "totalpaxcount int")
    trip_day = [*TRIP_COLUMNS, *PARTITION_COLUMNS]
    order = [F.col(c).cast("int") for c in PARTITION_COLUMNS]
    before = Window.partitionBy(*TRIP_COLUMNS).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)

    def note_drops(batch: DataFrame, batch_id: int) -> None:
        new = lowest_fares(with_offer_fares(classified_records(batch))).groupBy(*trip_day) \
            .agg(F.min("lowest_fare").alias("new_fare"))
        old = _read_output(spark, f"{out_dir}/rows", schema).where(F.col("batch") < batch_id) \
            .groupBy(*trip_day).agg(F.min("lowest_fare").alias("old_fare"))
        known = old.join(new.select(*TRIP_COLUMNS).distinct(), list(TRIP_COLUMNS), "left_semi")
        # One row per trip and day that set a record, so windows stay short.
        days = new.join(known, trip_day, "full") \
            .withColumn("lowest_fare", F.least("new_fare", "old_fare")) \
            .withColumn("earlier_fare", F.min("lowest_fare").over(before))
        lowered = F.col("old_fare").isNull() | (F.col("new_fare") < F.col("old_fare"))
        drop = F.col("earlier_fare").isNull() | (F.col("lowest_fare") < F.col("earlier_fare"))
        days.where(lowered & drop).select(*trip_day, "lowest_fare", "earlier_fare") \
            .write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")

    query = (shop_record_stream(spark, shops_path, SHOP_RECORD_FARES_DDL, files_per_batch)
             .writeStream.foreachBatch(note_drops)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _await(query)
    return _read_output(spark, f"{out_dir}/rows", schema).groupBy(*trip_day).agg(
        F.min("lowest_fare").alias("lowest_fare"), F.min("earlier_fare").alias("earlier_fare")) \
        .withColumn("fare_drop", 1 - F.col("lowest_fare") / F.col("earlier_fare"))


def streaming_fare_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_streaming_fare_drops(spark, stream_path(tables_dir, SHOP_RECORDS),
                                    run_dir(spark, "streaming-fare-drops"))
