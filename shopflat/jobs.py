"""Jobs over a warehouse folder of shopping-log tables.

Every function takes a session and the folder holding the tables
(``shop_records``, ``robotic_shopping``, ``robotic_feed_lines``,
``landed_files``, ``request_loaded``, ``response_loaded``, ``job_runs``) and
returns the job's result as a DataFrame over the whole tables. Jobs that
write (files, tables, checkpoints) put their output in a fresh run folder
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.functions.dates import epoch_millis_to_instant
from shopflat.operators.indicators import parse_indicator_lines
from shopflat.operators.sampling import sample_per_group
from shopflat.operators.sessions import gap_sessions
from shopflat.operators.summary import request_summary
from shopflat.plans import graph, landing, loads, logs, reports, robots
from shopflat.plans.audit import run_audit_by_day, write_run_audit
from shopflat.plans.extract import (
    PARTITION_COLUMNS,
    carrier_extract,
    classified_records,
    compact_extract,
    compact_records,
    extract_from_tables,
    read_indicator_feed,
    run_extract_job,
)
from shopflat.plans.flatten import (
    first_flight_carrier,
    flatten_from_tables,
    flatten_line_column,
    flatten_ordered,
    passenger_sum_by_shopid,
    request_flatten,
    write_flatten_table,
)
from shopflat.plans.runs import days_to_rerun, finished_days, record_status
from shopflat.schema import EXTRACT_COLUMNS, ROBOTIC_TABLE_DDL
from shopflat.session import ensure_checkpoint_dir, run_dir
from shopflat.sources.tables import (
    JOB_RUNS,
    LANDED_FILES,
    REQUEST_LOADED,
    RESPONSE_LOADED,
    ROBOTIC_FEED_LINES,
    read_robotic_shopping,
    read_shop_records,
    read_table,
)
from shopflat.sources.text import dated_verdicts


_classified = reports.classified_from_tables


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_summary(_classified(spark, tables_dir))


# --- the extract and its parts ------------------------------------------------

def carrier_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily extract over every partition day: delimited files,
    counters and run status in a new run folder; returns the extract rows."""
    return run_extract_job(spark, tables_dir, run_dir(spark, "extract"))


def carrier_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract's rows without writing anything."""
    return extract_from_tables(spark, tables_dir)


def indicator_feed_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_indicator_feed(spark, tables_dir).select(
        "line_id", "shopid", "roboticshopindicator")


def request_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.request_rows(extract_from_tables(spark, tables_dir))


def response_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.response_rows(extract_from_tables(spark, tables_dir))


def run_table_load_job(spark: SparkSession, tables_dir: str, url: str, request_table: str,
                       response_table: str, batch_size: int = loads.DEFAULT_BATCH_SIZE,
                       properties: dict[str, str] | None = None,
                       days: list[tuple[str, str, str]] | None = None,
                       response_batch_size: int | None = None) -> int:
    """Append one extract run to the request and response database tables in
    batches of ``batch_size`` (``response_batch_size`` for the response table, when
    given); returns the number of extract rows loaded.

    The extract is staged once (checkpointed to the shared folder) and both
    tables are written from it. A retried task can append its batch again;
    :func:`run_table_upsert_job` loads without such repeats."""
    ensure_checkpoint_dir(spark)
    rows = extract_from_tables(spark, tables_dir, days=days).checkpoint()
    loads.append_jdbc(loads.request_rows(rows), url, request_table, batch_size, properties)
    loads.append_jdbc(loads.response_rows(rows), url, response_table,
                      response_batch_size or batch_size, properties)
    return rows.count()


def run_table_upsert_job(spark: SparkSession, tables_dir: str, request_table: str,
                         response_table: str, out_dir: str,
                         days: list[tuple[str, str, str]] | None = None) -> None:
    """Load one extract run into two catalog tables, replacing the rows of its
    searches; loading a run twice gives the same tables.

    Each table's new version is written whole to ``out_dir``, a new folder, before
    the table changes over to it in one step.
    """
    ensure_checkpoint_dir(spark)
    rows = extract_from_tables(spark, tables_dir, days=days).checkpoint()
    for table, new_rows in ((request_table, loads.request_rows(rows)),
                            (response_table, loads.response_rows(rows))):
        version = loads.upsert_by_search(spark.table(table), new_rows) \
            if spark.catalog.tableExists(table) else new_rows
        loads.replace_table(version, table, f"{out_dir}/{table}")


def run_database_load_job(spark: SparkSession, tables_dir: str, out_dir: str,
                          request_batch_size: int = loads.DEFAULT_BATCH_SIZE,
                          response_batch_size: int = loads.DEFAULT_BATCH_SIZE,
                          url: str | None = None, request_table: str = "REQUEST",
                          response_table: str = "RESPONSE",
                          properties: dict[str, str] | None = None,
                          days: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Load one extract run into both database tables, replacing the rows of its
    searches, and report per table how many rows there were, were replaced, were loaded
    and are there now.

    With a JDBC ``url`` the tables are the database's, filled in batches of the given
    sizes; otherwise they are ``request_loaded`` and ``response_loaded`` in the tables
    folder, which stay as they are. Either way each new version is first written whole
    to ``out_dir``, a new folder, so a stopped database load can be repeated from there.
    """
    ensure_checkpoint_dir(spark)
    rows = extract_from_tables(spark, tables_dir, days=days).checkpoint()
    reports = []
    for name, target, source, new_rows, batch_size in (
            ("request", request_table, REQUEST_LOADED, loads.request_rows(rows),
             request_batch_size),
            ("response", response_table, RESPONSE_LOADED, loads.response_rows(rows),
             response_batch_size)):
        loaded = loads.read_jdbc(spark, url, target, properties).toDF(*new_rows.columns) if url \
            else read_table(spark, tables_dir, source)
        version, report = loads.load_table(loaded, new_rows, f"{out_dir}/{name}")
        # Counted before the database changes: the report reads the old rows.
        reports.append(report.select(F.lit(name).alias("table_name"), "*").checkpoint())
        if url:
            loads.overwrite_jdbc(version, url, target, batch_size, properties)
    return reports[0].unionByName(reports[1])


def database_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a run of all days into new versions of both database tables."""
    return run_database_load_job(spark, tables_dir, run_dir(spark, "database-load"))


def run_request_response_job(spark: SparkSession, tables_dir: str, out_dir: str, sep: str = "|",
                             compress: bool = False,
                             days: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Write one extract run as text, in the shape of the two database tables: request
    lines to ``out_dir/REQ`` and response lines to ``out_dir/RES``, which must not exist
    yet. Returns all lines with their ``label``."""
    ensure_checkpoint_dir(spark)
    rows = extract_from_tables(spark, tables_dir, days=days).checkpoint()
    labelled = []
    for label, table in (("REQ", loads.request_rows(rows)), ("RES", loads.response_rows(rows))):
        lines = table.select(F.lit(label).alias("label"),
                             loads.table_line_column(table, sep).alias("line"))
        writer = lines.select("line").write.mode("errorifexists")
        if compress:
            writer = writer.option("compression", "gzip")
        writer.text(f"{out_dir}/{label}")
        labelled.append(lines)
    return labelled[0].unionByName(labelled[1])


def request_response_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run of all days as labelled request and response files."""
    return run_request_response_job(spark, tables_dir, run_dir(spark, "request-response"))


def _upserted(spark: SparkSession, tables_dir: str, table: str, new_rows: DataFrame) -> DataFrame:
    """The table after loading ``new_rows``, written whole in one commit to a new folder."""
    folder = run_dir(spark, f"{table}-upsert")
    loads.write_table_version(
        loads.upsert_by_search(read_table(spark, tables_dir, table), new_rows), folder)
    return spark.read.parquet(folder)


def request_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upserted(spark, tables_dir, REQUEST_LOADED, request_table_load(spark, tables_dir))


def response_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upserted(spark, tables_dir, RESPONSE_LOADED, response_table_load(spark, tables_dir))


def request_load_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.request_load_reconcile(read_table(spark, tables_dir, REQUEST_LOADED),
                                        request_table_load(spark, tables_dir))


def loaded_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.loaded_duplicate_rows(read_table(spark, tables_dir, REQUEST_LOADED))


def latest_day(spark: SparkSession, tables_dir: str) -> tuple[str, str, str] | None:
    """The latest partition day of the search log (one small aggregate), or
    None for an empty log."""
    shops = read_shop_records(spark, tables_dir)
    row = shops.select(F.max(F.struct(
        F.col("year").try_cast("int"), F.col("month").try_cast("int"),
        F.col("day").try_cast("int"), "year", "month", "day")).alias("d")).first()["d"]
    return None if row is None else (row["year"], row["month"], row["day"])


def _latest_days(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, str]]:
    day = latest_day(spark, tables_dir)
    return [] if day is None else [day]


def extract_latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract of the latest partition day only, the job's daily unit:
    only that day's partitions of the log are read."""
    return extract_from_tables(spark, tables_dir, days=_latest_days(spark, tables_dir))


# --- the flatten and its parts ------------------------------------------------

def first_flight_carrier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_flight_carrier(read_shop_records(spark, tables_dir))


def passenger_sum_by_shopid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_sum_by_shopid(read_shop_records(spark, tables_dir))


def request_flatten_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request fields of every record, each partition day on its own."""
    return request_flatten(read_shop_records(spark, tables_dir))


def itinerary_flatten_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flatten of every partition day, each day on its own, written as the whole
    content of the pipe-delimited table ``itinerary_flatten``."""
    ensure_checkpoint_dir(spark)
    rows = flatten_from_tables(spark, tables_dir).checkpoint()
    write_flatten_table(spark, rows, "itinerary_flatten", run_dir(spark, "itinerary-flatten"))
    return rows


def flatten_latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flatten of the latest partition day only (that day's partitions of
    the log and of the verdict table), the job's daily unit."""
    day = latest_day(spark, tables_dir)
    return flatten_from_tables(spark, tables_dir, day if day is not None else ("0", "0", "0"))


def flatten_table_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flatten's table lines with their 1-based place in the global order.

    The range-sorted rows are checkpointed so the two passes that number them
    (row counts per partition, then offsets) see the same partitions; the
    numbering needs no single-task window.
    """
    from shopflat.operators.numbering import number_in_order
    # The range sort samples its input before sorting it; keeping the rows
    # (memory, spilling to disk) stops the flatten's joins from being
    # computed twice. Recomputing them after a lost executor gives the same
    # rows, and the sort fixes their order, so a cache is enough here; the
    # sorted lines themselves are checkpointed by the numbering.
    staged = flatten_from_tables(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = flatten_ordered(staged)
    lines = ordered.select(flatten_line_column().alias("line"))
    numbered = number_in_order(lines, "position").select("position", "line")
    staged.unpersist()
    return numbered


def flatten_extract_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search and carrier pairs reported by only one of the two jobs: the
    extract's distinct (shopid, airlinecd) against the flatten's (every day on
    its own, non-null carriers). Pairs compare exactly, nulls equal."""
    extract = (extract_from_tables(spark, tables_dir).select("shopid", "airlinecd").distinct()
               .withColumn("in_extract", F.lit(True)))
    flat = (flatten_from_tables(spark, tables_dir).where(F.col("airlinecd").isNotNull())
            .select("shopid", "airlinecd").distinct()
            .withColumn("in_flatten", F.lit(True)))
    cond = extract["shopid"].eqNullSafe(flat["shopid"]) \
        & extract["airlinecd"].eqNullSafe(flat["airlinecd"])
    both = extract.join(flat, cond, "full")
    one_side = both.where(F.col("in_extract").isNull() | F.col("in_flatten").isNull())
    return one_side.select(
        F.coalesce(extract["shopid"], flat["shopid"]).alias("shopid"),
        F.coalesce(extract["airlinecd"], flat["airlinecd"]).alias("airlinecd"),
        F.coalesce("in_extract", F.lit(False)).alias("in_extract"),
        F.coalesce("in_flatten", F.lit(False)).alias("in_flatten"))


# --- robot verdicts -----------------------------------------------------------

def robot_share_by_pcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robots.robot_share_by_pcc(_summary(spark, tables_dir),
                                     read_robotic_shopping(spark, tables_dir))


def robot_share_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robots.robot_share_by_channel_day(read_shop_records(spark, tables_dir),
                                             read_robotic_shopping(spark, tables_dir))


def robot_search_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robots.robot_search_profile(_summary(spark, tables_dir),
                                       read_robotic_shopping(spark, tables_dir))


def searches_without_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robots.searches_without_verdict(_summary(spark, tables_dir),
                                           read_robotic_shopping(spark, tables_dir))


def orphan_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robots.orphan_verdicts(read_robotic_shopping(spark, tables_dir),
                                  read_shop_records(spark, tables_dir))


def verdict_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robots.verdict_conflicts(read_robotic_shopping(spark, tables_dir))


def robot_verdict_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robots.robot_verdict_disagreement(read_indicator_feed(spark, tables_dir),
                                             read_robotic_shopping(spark, tables_dir))


def write_robotic_table(rows: DataFrame, path: str) -> None:
    """Write verdict rows partitioned by year, month and day, replacing only
    the partitions present in ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def robotic_feed_load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed verdict lines dated by the year, month and day of their file's folder, from
    the partitioned table that they are written to."""
    folder = run_dir(spark, "robotic-feed")
    write_robotic_table(
        dated_verdicts(parse_indicator_lines(read_table(spark, tables_dir, ROBOTIC_FEED_LINES))),
        folder)
    return spark.read.schema(ROBOTIC_TABLE_DDL).parquet(folder)


# --- the classified log -------------------------------------------------------

def channel_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_rejections(_classified(spark, tables_dir))


def invalid_pcc_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invalid_pcc_codes(_classified(spark, tables_dir))


def pcc_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pcc_daily_volume(_classified(spark, tables_dir))


def reject_rate_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reject_rate_by_channel_day(_classified(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals(read_shop_records(spark, tables_dir))


def top_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_agencies(read_shop_records(spark, tables_dir))


def advance_purchase_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.advance_purchase_histogram(_classified(spark, tables_dir))


def length_of_stay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.length_of_stay_histogram(_classified(spark, tables_dir))


def route_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_daily_volume(_summary(spark, tables_dir))


def passenger_mix_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.passenger_mix_by_channel(_classified(spark, tables_dir))


def approx_distinct_searches_by_pcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_searches_by_pcc(read_shop_records(spark, tables_dir))


def approx_itinerary_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_itinerary_count_quantiles(_summary(spark, tables_dir))


def heavy_hitter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heavy_hitter_routes(_summary(spark, tables_dir))


def hub_connection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hub_connection_counts(_classified(spark, tables_dir))


def rejected_record_sample(spark: SparkSession, tables_dir: str, size: int = 50,
                           seed: int = 17) -> DataFrame:
    """Up to ``size`` rejected records per rule, chosen uniformly at random."""
    rejected = _classified(spark, tables_dir).where(F.col("reject_reason").isNotNull()) \
        .select("shopid", *PARTITION_COLUMNS, "reject_reason")
    return sample_per_group(rejected, ["reject_reason"], size, seed)


def pcc_search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of searches per agency code split by gaps over 30 minutes."""
    shops = read_shop_records(spark, tables_dir, narrow=False)
    instant = epoch_millis_to_instant(F.col("rqsystimestamp"), unsigned=True)
    rows = shops.select(F.col("request.pospcc").alias("pospcc"),
                        F.unix_millis(instant).alias("ms")) \
        .where(F.col("pospcc").isNotNull())
    sessions = gap_sessions(rows, "pospcc", F.col("ms"), 30 * 60 * 1000)
    return sessions.select("pospcc",
                           F.timestamp_millis("session_start_ms").alias("session_start"),
                           F.timestamp_millis("session_end_ms").alias("session_end"),
                           "searches")


# --- extract-row views --------------------------------------------------------

def daily_carrier_offer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_carrier_offer_share(extract_from_tables(spark, tables_dir))


def carrier_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_share_trend(daily_carrier_offer_share(spark, tables_dir))


def carrier_first_offer_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_first_offer_wins(extract_from_tables(spark, tables_dir))


def route_top_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_top_carriers(extract_from_tables(spark, tables_dir))


def daily_extract_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One screening pass serves the counts of records and of extract rows.
    ensure_checkpoint_dir(spark)
    compact = compact_records(_classified(spark, tables_dir)).checkpoint()
    rows = compact_extract(compact, read_indicator_feed(spark, tables_dir), PARTITION_COLUMNS)
    return reports.daily_extract_overview(compact, rows)


# --- log hygiene --------------------------------------------------------------

def shop_record_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.shop_record_dedupe(read_shop_records(spark, tables_dir, narrow=False))


def duplicate_search_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.duplicate_search_ids(read_shop_records(spark, tables_dir, narrow=False))


# --- landing and runs ---------------------------------------------------------

def landed_file_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landed_file_dates(read_table(spark, tables_dir, LANDED_FILES))


def day_input_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.day_input_inventory(read_table(spark, tables_dir, LANDED_FILES))


def unprocessed_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.unprocessed_landed_files(read_table(spark, tables_dir, LANDED_FILES),
                                            read_table(spark, tables_dir, JOB_RUNS))


def days_to_rerun_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_rerun(read_table(spark, tables_dir, JOB_RUNS))


def write_restarted_days(rows: DataFrame, run_dates: list[str], out_dir: str,
                         sep: str = "|") -> None:
    """Replace each restarted day's folder ``run_date=<day>`` whole, also by no
    lines, so nothing of an earlier attempt survives. The lines of a day are
    spread over tasks by shop id."""
    from shopflat.plans.extract import extract_line_column
    lines = rows.select("run_date", "shopid", extract_line_column(sep).alias("line"))
    for run_date in run_dates:
        (lines.where(F.col("run_date") == run_date).repartition("shopid").select("line")
         .write.mode("overwrite").text(f"{out_dir}/run_date={run_date}"))


def extract_day_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the extract again for every day whose last attempt did not succeed."""
    return run_extract_restart_job(spark, tables_dir, run_dir(spark, "extract-restart"))


def run_extract_restart_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Re-run the extract for every day whose last extract attempt stopped or
    failed, replacing each such day's output whole.

    Every attempt is recorded under its own id as RUNNING, then SUCCESS or FAIL;
    days that an earlier restart into ``out_dir`` finished are not run again.
    Lines go to ``out_dir/lines/run_date=<day>`` and counters to
    ``out_dir/COUNTERS/run_date=<day>``. Returns the restarted rows.
    """
    days = landing.extract_days_to_rerun(read_table(spark, tables_dir, JOB_RUNS)) \
        .join(finished_days(spark, out_dir), "run_date", "left_anti")
    # The run history has a handful of days; only theirs are read from the log.
    due = sorted(tuple(r) for r in days.select("run_date", *PARTITION_COLUMNS).collect())
    with recorded_attempts(spark, out_dir, [run_date for run_date, *_ in due], tables_dir):
        return _extract_days(spark, tables_dir, out_dir, due)


@contextmanager
def recorded_attempts(spark: SparkSession, out_dir: str, run_dates: list[str],
                      source: str) -> Iterator[None]:
    """Record a new extract attempt of every day as RUNNING, then as SUCCESS or FAIL."""
    attempt = uuid.uuid4().hex

    def record(status: str) -> None:
        for run_date in run_dates:
            record_status(spark, out_dir, run_date, "extract", source, status,
                          f"extract-{run_date}-{attempt}")

    record("RUNNING")
    try:
        yield
    except Exception:
        record("FAIL")
        raise
    record("SUCCESS")


def _extract_days(spark: SparkSession, tables_dir: str, out_dir: str,
                  due: list[tuple[str, str, str, str]]) -> DataFrame:
    """Extract the ``due`` days (run date, year, month, day), replacing each one's lines and
    counters; returns their rows with ``run_date``."""
    shops = read_shop_records(spark, tables_dir, [tuple(day) for _, *day in due])
    ensure_checkpoint_dir(spark)
    # Every record is screened once, for all days, for the rows and the counters.
    compact = compact_records(classified_records(shops)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = compact_extract(compact, read_indicator_feed(spark, tables_dir), PARTITION_COLUMNS) \
            .select(F.concat(*PARTITION_COLUMNS).alias("run_date"), *EXTRACT_COLUMNS).checkpoint()
        write_restarted_days(rows, [run_date for run_date, *_ in due], f"{out_dir}/lines")
        if due:
            write_run_audit(run_audit_by_day(compact), out_dir)
    finally:
        compact.unpersist()
    return rows


def run_catch_up_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the extract for every day that failed, never ran or received new files, and load
    all their rows into new versions of both database tables.

    Lines and counters go where :func:`run_extract_restart_job` puts them, the table
    versions to a new folder under ``out_dir/tables``. A day counts as done once both
    tables are written. Returns one row per day: why it was due, its records and extract
    rows, and how many loaded rows its searches replaced.
    """
    ensure_checkpoint_dir(spark)
    days = landing.with_day_columns(landing.due_days(
        read_table(spark, tables_dir, LANDED_FILES),
        read_table(spark, tables_dir, JOB_RUNS))).checkpoint()
    due = sorted(tuple(r) for r in days.select("run_date", *PARTITION_COLUMNS).collect())
    version = f"{out_dir}/tables/{uuid.uuid4().hex}"
    with recorded_attempts(spark, out_dir, [run_date for run_date, *_ in due], tables_dir):
        rows = _extract_days(spark, tables_dir, out_dir, due)
        records = read_shop_records(spark, tables_dir, [tuple(day) for _, *day in due]) \
            .groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
        report = days.join(records, list(PARTITION_COLUMNS), "left").join(
            rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("extract_rows")), "run_date", "left")
        for name, table, new_rows in (
                ("request_replaced", REQUEST_LOADED, loads.request_rows(rows)),
                ("response_replaced", RESPONSE_LOADED, loads.response_rows(rows))):
            loaded = read_table(spark, tables_dir, table)
            loads.write_table_version(loads.upsert_by_search(loaded, new_rows), f"{version}/{table}")
            report = report.join(loads.replaced_by_day(loaded, rows, name), "run_date", "left")
    counts = ("records", "extract_rows", "request_replaced", "response_replaced")
    return report.select("run_date", "new_files", "last_status",
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def catch_up_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on all days that are due, in a new run folder."""
    return run_catch_up_job(spark, tables_dir, run_dir(spark, "catch-up"))


# --- airport graph ------------------------------------------------------------

def airport_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.airport_reachability(graph.accepted_flight_edges(_classified(spark, tables_dir)))


def route_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.route_graph_components(
        graph.accepted_flight_edges(_classified(spark, tables_dir)))
