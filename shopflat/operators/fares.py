"""Fares of the accepted offers, compared inside each search record.

All comparisons walk arrays sorted once per record, so they cost O(n log n) in the
record's offers and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflat.schema import ACCEPTED


def _offer_fares(itineraries: Column, screened: Column) -> Column:
    """Every fare of one screened itinerary. Amounts that are not finite or not
    above 0, and fares without a currency, are no fares."""
    itinerary = F.get(itineraries, screened["itinerary_pos"])
    # NaN counts as larger than every number.
    fares = F.filter(itinerary["totalfare"], lambda f: f["currencycode"].isNotNull()
                     & (f["amount"] > 0) & (f["amount"] < F.lit(float("inf"))))
    # A null flight or a flight without a time makes the sum null.
    minutes = F.aggregate(itinerary["flights"], F.lit(0).cast("long"),
                          lambda total, f: total + f["elapsedtimemin"])
    return F.transform(fares, lambda f: F.struct(
        f["currencycode"].alias("currencycode"), f["amount"].alias("fare"),
        minutes.alias("minutes"), screened["itinerary_pos"].alias("itinerary_pos"),
        screened["carrier"].alias("carrier")))


def with_offer_fares(classified: DataFrame) -> DataFrame:
    """Add ``fares`` to screened records: all fares of accepted itineraries, sorted
    by currency, amount, minutes and place. Null for rejected records.

    Each element: ``currencycode``, ``fare``, ``minutes`` (flying time, null when
    some flight has none), ``itinerary_pos`` and ``carrier``."""
    accepted = F.filter(F.col("screened"), lambda x: x["verdict"] == ACCEPTED)
    per_itinerary = F.transform(accepted, lambda x: _offer_fares(F.col("responseitineraries"), x))
    found = F.filter(per_itinerary, lambda fares: fares.isNotNull())
    return classified.withColumn("fares", F.sort_array(F.flatten(found)))


def first_of_each(ordered: Column, *fields: str) -> Column:
    """The first element of every run of equal ``fields`` in a sorted array of structs."""

    def starts_run(x: Column, i: Column) -> Column:
        before, starts = F.get(ordered, i - 1), i == 0
        for field in fields:
            starts = starts | ~before[field].eqNullSafe(x[field])
        return starts

    return F.filter(ordered, starts_run)


def unbeaten(ordered: Column) -> Column:
    """The fares that no other one of the record beats on both amount and minutes.

    Read from the cheapest on, an offer is unbeaten when it is quicker than the
    last unbeaten one of its currency, or equal to it in both.
    ``ordered`` is sorted as ``fares`` are and has no null minutes."""

    def keep(front: Column, x: Column) -> Column:
        last = F.try_element_at(front, F.lit(-1))
        equal = (x["fare"] == last["fare"]) & (x["minutes"] == last["minutes"]) \
            & (x["itinerary_pos"] != last["itinerary_pos"])
        unbeaten_yet = last.isNull() | (x["currencycode"] != last["currencycode"]) \
            | (x["minutes"] < last["minutes"]) | equal
        return F.when(unbeaten_yet, F.concat(front, F.array(x))).otherwise(front)

    return F.aggregate(ordered, F.slice(ordered, 1, 0), keep)
