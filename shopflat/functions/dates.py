"""Date and time column expressions.

All results are independent of the session time zone: instants are built from
epoch values or with an explicit UTC zone, and calendar dates are derived with
integer arithmetic on epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400

# Epoch milliseconds of 0001-01-01T00:00:00Z and of the last millisecond of 9999.
MIN_MILLIS = -62_135_596_800_000
MAX_MILLIS = 253_402_300_799_999

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# y-M-d'T'H:m:s with a 1-4 digit year and 1-2 digit other fields, nothing else.
_DATETIME_TEXT = r"\A(?!0{1,4}-)[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def signed_long(text: Column) -> Column:
    """A long from text made only of an optional sign and ASCII digits, else null."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("long"))


def epoch_millis_to_instant(text: Column, unsigned: bool = False) -> Column:
    """The instant of an epoch-millisecond text; null unless it is (optionally
    signed) ASCII digits naming a time in years 1 to 9999."""
    millis = signed_long(text)
    if unsigned:
        millis = F.when(text.rlike(r"\A[0-9]+\z"), millis)
    return F.when(millis.between(F.lit(MIN_MILLIS), F.lit(MAX_MILLIS)), F.timestamp_millis(millis))


def utc_midnight(date: Column) -> Column:
    """The instant starting a calendar date in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def epoch_millis_to_day(text: Column) -> Column:
    """UTC midnight starting the day of an epoch-millisecond text.

    Null unless the text is a signed run of digits naming an instant in years
    1 to 9999.
    """
    millis = signed_long(text)
    in_range = millis.between(F.lit(MIN_MILLIS), F.lit(MAX_MILLIS))
    midnight = millis - F.pmod(millis, F.lit(MILLIS_PER_DAY))
    return F.when(in_range, F.timestamp_millis(midnight))


def parse_datetime(text: Column) -> Column:
    """Parse ``Y-M-DTh:m:s`` (1-4 digit year, 1-2 digit other fields) as a UTC
    instant.

    Anything else, including a trailing zone or fraction, year 0, or a time
    that does not exist on the calendar (Feb 30, 24:00, second 60), gives
    null. An explicit UTC offset is appended before parsing, so the session
    time zone plays no part.
    """
    return F.when(text.rlike(_DATETIME_TEXT),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("y-M-d'T'H:m:sX")))


def shop_date(system_timestamp: Column, window_text: Column) -> Column:
    """The shop instant of a search.

    The epoch-millisecond ``systemtimestamp`` gives its UTC midnight. Only when
    it is null, empty or ``"0"`` does the local date-time text of the request
    window stand in, keeping its time of day. Junk in the first field does not
    fall back to the second.
    """
    return F.when(uses_window_date(system_timestamp), parse_datetime(window_text)) \
        .otherwise(epoch_millis_to_day(system_timestamp))


def uses_window_date(system_timestamp: Column) -> Column:
    """True when the shop date comes from the request window text."""
    return system_timestamp.isNull() | system_timestamp.isin("", "0")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    seconds = F.unix_seconds(ts)
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days between the UTC dates of two instants."""
    return F.datediff(utc_date(later), utc_date(earlier))


def in_day_window(ts: Column, start: Column, days: int) -> Column:
    """``start <= ts < start + days``, a half-open window of 24-hour days."""
    end = F.unix_micros(start) + days * MILLIS_PER_DAY * 1000
    return (ts >= start) & (F.unix_micros(ts) < end)


def epoch_seconds_to_text(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch-second value, in UTC."""
    second_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    days = ((seconds - second_of_day) / F.lit(SECONDS_PER_DAY)).cast("int")
    date_text = F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")
    return F.format_string(
        "%s %02d:%02d:%02d", date_text,
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )


def epoch_millis_to_text(text: Column) -> Column:
    """Epoch milliseconds as text, divided by 1000 (truncated toward zero) and
    printed as ``yyyy-MM-dd HH:mm:ss`` in UTC; null unless sign and digits."""
    millis = signed_long(text)
    # ``%`` keeps the dividend's sign, so this truncates toward zero.
    seconds = ((millis - millis % 1000) / 1000).cast("long")
    in_range = millis.between(F.lit(MIN_MILLIS), F.lit(MAX_MILLIS))
    return F.when(in_range, epoch_seconds_to_text(seconds))

