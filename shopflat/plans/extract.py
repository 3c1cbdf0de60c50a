"""The daily carrier extract.

One output row per valid search record and offered carrier: the record's
request summary, the carrier's rank (sequence number of its first accepted
itinerary) and share (count of its accepted itineraries), and the search's
robot indicator from the text feed.

Plan shape: one scan of the search log through a narrow schema, validation
and itinerary screening as column expressions in the scan's stage, a
generator for the carrier rows, and one equi-join on shop id with the
pre-aggregated indicator feed. That join is the only shuffle before the sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.functions.text import delimited_line
from shopflat.operators.indicators import (
    DEFAULT_ROBOTIC_SEP,
    attach_indicator,
    parse_indicator_lines,
)
from shopflat.operators.screening import with_carrier_tally, with_screening
from shopflat.operators.summary import SUMMARY_COLUMNS, summary_columns
from shopflat.operators.validate import classify_requests
from shopflat.schema import DEFAULT_CHANNELS, DEFAULT_DATE_RANGE_DAYS, EXTRACT_COLUMNS
from shopflat.session import ensure_checkpoint_dir
from shopflat.sources.avro import DEFAULT_MAX_SPLIT_BYTES, read_avro_shop_records
from shopflat.sources.tables import (
    ROBOTIC_FEED_LINES,
    Day,
    read_shop_records,
    read_table,
)
from shopflat.sources.text import read_indicator_files

PARTITION_COLUMNS = ("year", "month", "day")


def classified_records(shops: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS,
                       date_range_days: int = DEFAULT_DATE_RANGE_DAYS) -> DataFrame:
    """Records with ``reject_reason``, ``screened`` itineraries and ``carriers``
    tally."""
    return with_carrier_tally(with_screening(
        classify_requests(shops, channels, date_range_days)))


def carrier_rows(classified: DataFrame) -> DataFrame:
    """One row per valid record and accepted carrier, with the summary columns
    and the record's partition columns. A record with no accepted carrier gives
    no rows."""
    # inline_outer plus a filter on the generated share (never null for a real
    # carrier) keeps Spark from pushing an inferred "carriers is not empty"
    # predicate below the generator, which would evaluate the tally twice.
    return (classified.select(*summary_columns(), *PARTITION_COLUMNS,
                              F.inline_outer(F.col("carriers")))
            .where(F.col("carriershare").isNotNull()))


def carrier_extract(shops: DataFrame, indicators: DataFrame,
                    channels: Sequence[str] = DEFAULT_CHANNELS,
                    date_range_days: int = DEFAULT_DATE_RANGE_DAYS,
                    keep_partition: bool = False) -> DataFrame:
    """The extract's rows from search records and parsed indicator rows
    (``shopid``, ``roboticshopindicator``)."""
    rows = carrier_rows(classified_records(shops, channels, date_range_days))
    joined = attach_indicator(rows, indicators.select("shopid", "roboticshopindicator"))
    extra = PARTITION_COLUMNS if keep_partition else ()
    return joined.select(*EXTRACT_COLUMNS, *extra)


def compact_records(classified: DataFrame) -> DataFrame:
    """Each record reduced to its summary, its carrier tally and a few counter
    inputs: all that the extract's rows and the run's counters need."""
    from shopflat.plans.audit import record_counts
    return classified.select(*summary_columns(), *PARTITION_COLUMNS, "reject_reason", "carriers",
                             *record_counts(classified))


def compact_extract(compact: DataFrame, indicators: DataFrame,
                    keep: Sequence[str] = ()) -> DataFrame:
    """The extract's rows from :func:`compact_records`, with the partition columns in ``keep``."""
    rows = compact.select(*SUMMARY_COLUMNS, *PARTITION_COLUMNS, F.inline_outer("carriers")) \
        .where(F.col("carriershare").isNotNull())
    return attach_indicator(rows, indicators.select("shopid", "roboticshopindicator")) \
        .select(*EXTRACT_COLUMNS, *keep)


def extract_line_column(sep: str = "|") -> Column:
    """The written text line of an extract row: no header, quoting or escaping;
    null text empty, but a null carrier or rank printed as ``null``."""
    values = []
    for name in EXTRACT_COLUMNS:
        col = F.col(name)
        if name == "shopdate":
            col = F.date_format(col, "yyyy-MM-dd")
        if name in ("airlinecd", "carrierrank"):
            col = F.coalesce(col.cast("string"), F.lit("null"))
        values.append(col)
    return delimited_line(values, sep)


def extract_text_lines(rows: DataFrame, sep: str = "|") -> DataFrame:
    return rows.select(extract_line_column(sep).alias("line"))


def read_indicator_feed(spark: SparkSession, tables_dir: str,
                        sep: str = DEFAULT_ROBOTIC_SEP) -> DataFrame:
    return parse_indicator_lines(read_table(spark, tables_dir, ROBOTIC_FEED_LINES), sep)


def extract_from_tables(spark: SparkSession, tables_dir: str,
                        days: Sequence[Day] | None = None,
                        channels: Sequence[str] = DEFAULT_CHANNELS,
                        date_range_days: int = DEFAULT_DATE_RANGE_DAYS,
                        robotic_sep: str = DEFAULT_ROBOTIC_SEP,
                        keep_partition: bool = False) -> DataFrame:
    """The extract over the tables folder, optionally for some partition days."""
    return carrier_extract(read_shop_records(spark, tables_dir, days),
                           read_indicator_feed(spark, tables_dir, robotic_sep),
                           channels, date_range_days, keep_partition)


def write_extract_files(rows: DataFrame, out_dir: str, sep: str = "|",
                        num_files: int | None = None, compress: bool = False,
                        batch_id: int | None = None) -> None:
    """Write the rows as text lines under ``out_dir/REQ``, which must not
    exist yet (a finished run's output is never written over). A stream's batch
    has its own folder there, which a repeated batch writes again.

    All rows of one shop id land in the same file, and each file is sorted by
    shop id. The default file count is left to Spark (adaptive coalescing
    merges whole hash partitions, so a shop id never straddles files).
    """
    keyed = rows.repartition(num_files, "shopid") if num_files else rows.repartition("shopid")
    writer = (keyed.sortWithinPartitions("shopid")
              .select(extract_line_column(sep).alias("line"))
              .write.mode("errorifexists" if batch_id is None else "overwrite"))
    if compress:
        writer = writer.option("compression", "gzip")
    writer.text(f"{out_dir}/REQ" if batch_id is None else f"{out_dir}/REQ/batch={batch_id}")


def run_extract_job(spark: SparkSession, tables_dir: str, out_dir: str, run_date: str | None = None,
                    days: Sequence[Day] | None = None,
                    channels: Sequence[str] = DEFAULT_CHANNELS,
                    date_range_days: int = DEFAULT_DATE_RANGE_DAYS,
                    sep: str = "|", robotic_sep: str = DEFAULT_ROBOTIC_SEP,
                    num_files: int | None = None, compress: bool = False) -> DataFrame:
    """Run the daily extract over the tables folder; see :func:`run_extract`."""
    return run_extract(spark, read_shop_records(spark, tables_dir, days),
                       read_indicator_feed(spark, tables_dir, robotic_sep), tables_dir, out_dir,
                       run_date, days, channels, date_range_days, sep, num_files, compress)


def run_extract_job_on_files(spark: SparkSession, log_path: str, feed_path: str, out_dir: str,
                             run_date: str | None = None, days: Sequence[Day] | None = None,
                             channels: Sequence[str] = DEFAULT_CHANNELS,
                             date_range_days: int = DEFAULT_DATE_RANGE_DAYS,
                             sep: str = "|", robotic_sep: str = DEFAULT_ROBOTIC_SEP,
                             num_files: int | None = None, compress: bool = False,
                             max_split_bytes: int = DEFAULT_MAX_SPLIT_BYTES) -> DataFrame:
    """Run the daily extract over landed files: Avro search logs under ``log_path``
    and indicator text files under ``feed_path``; see :func:`run_extract`."""
    return run_extract(spark, read_avro_shop_records(spark, log_path, days,
                                                     max_split_bytes=max_split_bytes),
                       read_indicator_files(spark, feed_path, robotic_sep), log_path, out_dir,
                       run_date, days, channels, date_range_days, sep, num_files, compress)


def run_extract(spark: SparkSession, shops: DataFrame, indicators: DataFrame, source: str,
                out_dir: str, run_date: str | None = None, days: Sequence[Day] | None = None,
                channels: Sequence[str] = DEFAULT_CHANNELS,
                date_range_days: int = DEFAULT_DATE_RANGE_DAYS, sep: str = "|",
                num_files: int | None = None, compress: bool = False) -> DataFrame:
    """Run the extract end to end and return its rows.

    Records the run as RUNNING, writes the delimited files, stores the run's
    counters beside them, then records SUCCESS (or FAIL and re-raises).
    ``source`` names the input in the run's record.
    """
    from shopflat.plans.audit import run_audit, write_run_audit
    from shopflat.plans.runs import record_status

    if run_date is None:
        # Named days give the run date directly; otherwise the log is asked.
        run_date = (max(y + m + d for y, m, d in days) if days
                    else latest_partition_day(shops))
    record_status(spark, out_dir, run_date, "extract", source, "RUNNING")
    try:
        # One classification pass serves the rows and the audit.
        compact = compact_records(classified_records(shops, channels, date_range_days)) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        rows = compact_extract(compact, indicators)
        # Checkpointed, the joined rows serve both the files and the caller.
        ensure_checkpoint_dir(spark)
        rows = rows.checkpoint()
        write_extract_files(rows, out_dir, sep, num_files, compress)
        write_run_audit(run_audit(compact, run_date), out_dir, replace=False)
        compact.unpersist()
        record_status(spark, out_dir, run_date, "extract", source, "SUCCESS")
        return rows
    except Exception:
        record_status(spark, out_dir, run_date, "extract", source, "FAIL")
        raise


def latest_partition_day(shops: DataFrame) -> str:
    """The latest partition day present, as yyyyMMdd text (one small aggregate)."""
    row = shops.select(F.max(F.concat("year", "month", "day")).alias("d")).first()
    return row["d"] if row and row["d"] else ""
