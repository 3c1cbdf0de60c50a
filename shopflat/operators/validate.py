"""Request validation: classify each search record by the first rule it breaks.

Rejection is a column, not a filter, so the accepted rows and the audit of the
rejected ones come from the same classified frame in one scan. Everything is a
built-in column expression evaluated inside the scan's stage; no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflat.functions.dates import in_day_window, parse_datetime, shop_date, uses_window_date
from shopflat.functions.text import (
    equals_ignore_case,
    is_letters_or_digits,
    text_or_empty,
    utf16_length,
)
from shopflat.schema import (
    DEFAULT_CHANNELS,
    DEFAULT_DATE_RANGE_DAYS,
    PCC_BAD_EXTENSIONS,
    PCC_LENGTH,
)


def check_date_range(days: int) -> int:
    if days < 0:
        raise ValueError(f"date range must be a non-negative number of days, got {days}")
    return days


def shop_ts_column() -> Column:
    """The shop instant of each record (null when the request is null)."""
    return shop_date(F.col("request.systemtimestamp"), F.col("request.requesttimestampwindow"))


def with_shop_date(shops: DataFrame) -> DataFrame:
    """Add ``shop_ts`` and ``source`` ('system' or 'window'), as the extract derives it."""
    return shops.withColumn("shop_ts", shop_ts_column()).withColumn(
        "source",
        F.when(uses_window_date(F.col("request.systemtimestamp")), F.lit("window"))
        .otherwise(F.lit("system")))


def _leg(i: int) -> Column:
    return F.get(F.col("request.origdest"), i)


def request_rules(channels: Sequence[str] = DEFAULT_CHANNELS,
                  date_range_days: int = DEFAULT_DATE_RANGE_DAYS,
                  shop_ts: Column | None = None,
                  out_dep: Column | None = None,
                  in_dep: Column | None = None) -> list[tuple[str, Column]]:
    """Each request rule, in order, with the condition that breaks it, given that the
    rules before it hold."""
    days = check_date_range(date_range_days)
    request = F.col("request")
    itineraries = F.col("responseitineraries")
    pcc = text_or_empty(request["pospcc"])
    channel = text_or_empty(request["posbookingchannel"])
    legs = request["origdest"]
    leg0, leg1 = _leg(0), _leg(1)
    shop_ts = shop_ts if shop_ts is not None else shop_ts_column()
    if out_dep is None:
        out_dep = parse_datetime(text_or_empty(leg0["departuredatetime"]))
    if in_dep is None:
        in_dep = parse_datetime(text_or_empty(leg1["departuredatetime"]))
    has_return = leg1.isNotNull()
    open_jaw = ~(equals_ignore_case(text_or_empty(leg1["origairportcode"]),
                                    text_or_empty(leg0["destairportcode"]))
                 & equals_ignore_case(text_or_empty(leg1["destairportcode"]),
                                      text_or_empty(leg0["origairportcode"])))
    return [
        ("NULL_SHOP_ID", F.col("shopid").isNull()),
        ("EMPTY_REQUEST", request.isNull()),
        ("EMPTY_ITINERARIES", itineraries.isNull() | (F.size(itineraries) == 0)),
        ("WRONG_PCC_LEN", utf16_length(pcc) != PCC_LENGTH),
        ("INCORRECT_PCC", ~is_letters_or_digits(pcc)),
        ("WRONG_PCC_EXTENSION", F.substring(pcc, PCC_LENGTH, 1).isin(*PCC_BAD_EXTENSIONS)),
        ("WRONG_POS_BOOKING_CHANNEL", ~channel.isin(*channels) if channels else F.lit(True)),
        ("EMPTY_SHOP_DATE", shop_ts.isNull()),
        ("EMPTY_ORIG_DEST_INFO", legs.isNull()),
        ("UNKNOWN_TRIP_TYPE", (F.size(legs) == 0) | (F.size(legs) > 2)),
        ("NULL_ORIG_DEST_RECS", leg0.isNull()),
        ("WRONG_OUT_DEP_DATE", out_dep.isNull()),
        ("OUT_DEP_DATE_NOT_IN_RANGE", ~in_day_window(out_dep, shop_ts, days)),
        ("OPEN_JAW_FLIGHTS", has_return & open_jaw),
        ("WRONG_IN_DEP_DATE", has_return & in_dep.isNull()),
        ("IN_DEP_DATE_NOT_IN_RANGE", has_return & ~in_day_window(in_dep, shop_ts, days)),
        ("NO_LIFE_FLIGHT", has_return & (in_dep < out_dep)),
    ]


def reject_reason_column(channels: Sequence[str] = DEFAULT_CHANNELS,
                         date_range_days: int = DEFAULT_DATE_RANGE_DAYS,
                         shop_ts: Column | None = None,
                         out_dep: Column | None = None,
                         in_dep: Column | None = None) -> Column:
    """The first request rule a record breaks, or null for a valid record.

    Each condition can assume the earlier ones passed (the ``when`` chain stops
    at the first hit), so none of them meets a null it would silently skip.
    """
    chain = None
    for name, condition in request_rules(channels, date_range_days, shop_ts, out_dep, in_dep):
        label = F.lit(name)
        chain = F.when(condition, label) if chain is None else chain.when(condition, label)
    return chain


def classify_requests(shops: DataFrame,
                      channels: Sequence[str] = DEFAULT_CHANNELS,
                      date_range_days: int = DEFAULT_DATE_RANGE_DAYS) -> DataFrame:
    """Add ``reject_reason`` plus the parsed values later steps reuse.

    Added columns: ``shop_ts`` (shop instant), ``out_dep_ts`` and ``in_dep_ts``
    (parsed departures of legs 0 and 1), ``is_round_trip`` (leg 1 present and
    non-null) and ``reject_reason`` (null when valid).
    """
    parsed, reason = _classify_columns(tuple(channels), check_date_range(date_range_days))
    return shops.withColumns(parsed).withColumn("reject_reason", reason)


@lru_cache(maxsize=16)
def _classify_columns(channels: tuple[str, ...], date_range_days: int):
    """Column expressions of :func:`classify_requests`, built once per process
    (they do not depend on the frame, and building them costs many JVM calls)."""
    leg0, leg1 = _leg(0), _leg(1)
    parsed = {
        "shop_ts": shop_ts_column(),
        "out_dep_ts": parse_datetime(text_or_empty(leg0["departuredatetime"])),
        "in_dep_ts": parse_datetime(text_or_empty(leg1["departuredatetime"])),
        "is_round_trip": F.coalesce(leg1.isNotNull(), F.lit(False)),
    }
    reason = reject_reason_column(channels, date_range_days, F.col("shop_ts"),
                                  F.col("out_dep_ts"), F.col("in_dep_ts"))
    return parsed, reason
