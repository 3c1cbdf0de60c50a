"""Itinerary screening and carrier rank/share, computed inside each record.

A record's itineraries are walked in array order with two carried values:
the current carrier ``c`` (from the first flight of the last itinerary that had
one) and the turnaround index ``t`` (the last ``rph`` change seen, starting at 1).

The walk is a chain of built-in higher-order functions over the record's own
array, each stage a separate column so that every value is computed once and
later stages only read struct fields:

1. ``transform``: what each itinerary says on its own (is it empty, its first
   flight's carrier, where its single-carrier run stops);
2. ``transform``: its own last ``rph`` change and how it was cut short;
3. pointer jumping over the own carriers and turns: for each itinerary, the
   index of the last one that set ``c`` and ``t`` (O(n log n), see
   :func:`last_present_index`);
4. ``transform``: give each itinerary its verdict.

Nothing is exploded before the carriers are tallied, so the work per record is
local to the scan's stage and there is no shuffle.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflat.functions.text import text_or_empty
from shopflat.schema import (
    ACCEPTED,
    AIRPORT_MISMATCH,
    DIFFERENT_MARKETING_CARRIER,
    EMPTY_FLIGHTS,
)

SCREENED_ELEMENT = ("struct<itinerary_pos:int, itineraryseqnbr:int, carrier:string, "
                    "verdict:string, null_flight:boolean>")


def _own_view(itinerary: Column, pos: Column) -> Column:
    """Stage 1: emptiness, first carrier and where the single-carrier run stops."""
    flights = itinerary["flights"]
    n = F.coalesce(F.size(flights), F.lit(0))
    first = F.get(flights, 0)
    empty = itinerary.isNull() | flights.isNull() | (n == 0)
    own_carrier = F.when(~empty & first.isNotNull(),
                         text_or_empty(first["marketingairlinecode"]))
    # The run stops at a null flight, or at a later flight whose marketing code
    # is null or differs from the first flight's (when the first flight is
    # null, own_carrier is null and the run stops at 0).
    breaks = F.transform(flights, lambda f, i: f.isNull() | (
        (i > 0) & (f["marketingairlinecode"].isNull()
                   | (f["marketingairlinecode"] != own_carrier))))
    stop = F.coalesce(F.nullif(F.array_position(breaks, True), F.lit(0)) - 1, n.cast("long"))
    return F.struct(
        pos.cast("int").alias("pos"),
        itinerary["itineraryseqnbr"].alias("seq"),
        n.alias("n"),
        F.coalesce(empty, F.lit(False)).alias("empty"),
        own_carrier.alias("own_carrier"),
        stop.cast("int").alias("stop"),
    )


def _flights_at(itineraries: Column, pos: Column) -> Column:
    """The flights of the itinerary at ``pos``, read from the record's own
    column rather than copied through every stage."""
    return F.get(itineraries, pos)["flights"]


def _cut_view(itineraries: Column):
    """Stage 2: the itinerary's own last rph change and how its run was cut."""

    def view(x: Column) -> Column:
        f, stop, n = _flights_at(itineraries, x["pos"]), x["stop"], x["n"]
        own_turn = F.array_max(F.transform(f, lambda fl, i: F.when(
            (i >= 1) & (i < stop)
            & (text_or_empty(fl["rph"]) != text_or_empty(F.get(f, i - 1)["rph"])), i)))
        stopper_present = F.get(f, stop).isNotNull()
        cut = ~x["empty"] & (stop < n)
        return F.struct(
            x["pos"].alias("pos"), x["seq"].alias("seq"), n.alias("n"),
            x["empty"].alias("empty"), x["own_carrier"].alias("own_carrier"),
            F.when(~x["empty"], own_turn).cast("int").alias("own_turn"),
            (cut & stopper_present).alias("mixed"),
            (cut & ~stopper_present).alias("null_flight"),
        )

    return view


def last_present_index(values: Column) -> Column:
    """For each position of ``values``, the index of the last non-null value at
    or before it (-1 when there is none).

    Pointer jumping: every position starts at itself (non-null) or its left
    neighbour, and each round replaces a pointer to a null by that null's own
    pointer, doubling the distance covered. ``ceil(log2(n + 1))`` rounds
    resolve an array of ``n``, so the cost is O(n log n) per record, with no
    accumulator that grows and is copied at every step.
    """
    start = F.transform(values, lambda v, i: F.when(v.isNotNull(), i).otherwise(i - 1))
    rounds = F.sequence(F.lit(1), F.greatest(
        F.lit(1), F.ceil(F.log2(F.size(values) + 1)).cast("int")))

    def jump(idx: Column, _round: Column) -> Column:
        return F.transform(idx, lambda p, i: F.when(
            (p >= 0) & F.get(values, p).isNull(), F.get(idx, p)).otherwise(p))

    return F.aggregate(rounds, start, jump)


def _verdict_of(itineraries: Column, round_trip: Column):
    """Stage 4: the verdict of each itinerary, given the carried carrier and
    turnaround index found by :func:`last_present_index`."""
    carriers, turns = F.col("_carrier_own"), F.col("_turn_own")
    carrier_at, turn_at = F.col("_carrier_at"), F.col("_turn_at")

    def verdict_of(x: Column, i: Column) -> Column:
        c = F.get(carriers, F.get(carrier_at, i))
        t = F.coalesce(F.get(turns, F.get(turn_at, i)), F.lit(1))
        f, n = _flights_at(itineraries, x["pos"]), x["n"]
        first_dep = text_or_empty(F.get(f, 0)["departureairportcode"])
        last_arr = text_or_empty(F.get(f, n - 1)["arrivalairportcode"])
        turn_arr = text_or_empty(F.get(f, t - 1)["arrivalairportcode"])
        turn_dep = text_or_empty(F.get(f, t)["departureairportcode"])
        mismatch = round_trip & (t < n) & ((first_dep != last_arr) | (turn_arr != turn_dep))
        verdict = (F.when(x["empty"], F.lit(EMPTY_FLIGHTS))
                   .when(x["mixed"], F.lit(DIFFERENT_MARKETING_CARRIER))
                   .when(mismatch, F.lit(AIRPORT_MISMATCH))
                   .otherwise(F.lit(ACCEPTED)))
        return F.struct(x["pos"].alias("itinerary_pos"), x["seq"].alias("itineraryseqnbr"),
                        c.alias("carrier"), verdict.alias("verdict"),
                        x["null_flight"].alias("null_flight"))

    return verdict_of


def with_screening(classified: DataFrame, itineraries: str = "responseitineraries",
                   round_trip: str = "is_round_trip") -> DataFrame:
    """Add ``screened`` to valid records (null for rejected ones).

    Each element: ``itinerary_pos`` (0-based), ``itineraryseqnbr``, ``carrier``
    (the carried carrier after this itinerary), ``verdict`` (EMPTY_FLIGHTS,
    DIFFERENT_MARKETING_CARRIER, AIRPORT_MISMATCH or ACCEPTED) and
    ``null_flight`` (a null flight cut the itinerary short; not a rejection).
    """
    stages = _screening_columns(itineraries, round_trip)
    staged = classified
    for name, column in stages:
        staged = staged.withColumn(name, column)
    return staged.drop(*[name for name, _ in stages if name != "screened"])


@lru_cache(maxsize=8)
def _screening_columns(itineraries: str, round_trip: str) -> tuple[tuple[str, Column], ...]:
    """The stage expressions, each a separate column so later stages read it
    as a plain array; built once per process."""
    valid = F.col("reject_reason").isNull()
    its = F.col(itineraries)
    return (
        ("_own", F.when(valid, F.transform(its, _own_view))),
        ("_cut", F.transform(F.col("_own"), _cut_view(its))),
        ("_carrier_own", F.transform(F.col("_cut"), lambda x: x["own_carrier"])),
        ("_turn_own", F.transform(F.col("_cut"), lambda x: x["own_turn"])),
        ("_carrier_at", last_present_index(F.col("_carrier_own"))),
        ("_turn_at", last_present_index(F.col("_turn_own"))),
        ("screened", F.transform(F.col("_cut"), _verdict_of(its, F.col(round_trip)))),
    )


def with_carrier_tally(screened: DataFrame) -> DataFrame:
    """Add ``carriers``: per distinct carrier of the accepted itineraries, in
    first-seen order, ``airlinecd``, ``carrierrank`` (sequence number of its
    first accepted itinerary, even if null) and ``carriershare`` (its accepted
    itineraries). A null carrier is a group of its own."""
    accepted, carriers = _tally_columns()
    return screened.withColumn("_accepted", accepted).withColumn("carriers", carriers) \
        .drop("_accepted")


@lru_cache(maxsize=1)
def _tally_columns() -> tuple[Column, Column]:
    accepted = F.filter(F.col("screened"), lambda x: x["verdict"] == ACCEPTED)

    def tally(carrier: Column) -> Column:
        mine = F.filter(F.col("_accepted"), lambda x: x["carrier"].eqNullSafe(carrier))
        return F.struct(carrier.alias("airlinecd"),
                        F.get(mine, 0)["itineraryseqnbr"].alias("carrierrank"),
                        F.size(mine).alias("carriershare"))

    carriers = F.transform(
        F.array_distinct(F.transform(F.col("_accepted"), lambda x: x["carrier"])), tally)
    return accepted, carriers
