"""Fare reports against plain-Python versions that compare every pair of offers, over
the sf0.01 and odd tables, and the learned expected fare on held-out days."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_bruteforce import parse, reason, shop_ts, summary, walk

from shopflat.operators.fares import unbeaten
from shopflat.plans import fare_model, fares


def offers_of(record):
    """(currency, amount, minutes, place, carrier) of every fare of an accepted offer."""
    found = []
    for pos, _, carrier, verdict, _ in walk(record):
        if verdict != "ACCEPTED":
            continue
        itinerary = record["responseitineraries"][pos]
        minutes = [f and f["elapsedtimemin"] for f in itinerary["flights"]]
        total = None if None in minutes else sum(minutes)
        for fare in itinerary["totalfare"] or []:
            if fare and fare["currencycode"] is not None and fare["amount"] is not None \
                    and math.isfinite(fare["amount"]) and fare["amount"] > 0:
                found.append((fare["currencycode"], fare["amount"], total, pos, carrier))
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, tables_root):
    folder = os.path.join(tables_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    records = pq.read_table(os.path.join(folder, "shop_records.parquet")).to_pylist()
    return folder, [(r, offers_of(r)) for r in records if reason(r) is None]


def front(offers):
    """Unbeaten (currency, fare, minutes, place), each offer compared with all others."""
    least = {}
    for currency, amount, minutes, pos, *_ in offers:
        if minutes is not None:
            key = (currency, minutes, pos)
            least[key] = min(amount, least.get(key, amount))
    timed = [(c, fare, m, pos) for (c, m, pos), fare in least.items()]
    return [x for x in timed if not any(
        y[0] == x[0] and y[1] <= x[1] and y[2] <= x[2] and y[1:3] != x[1:3] for y in timed)]


def same(got, want):
    """Equal as multisets, numbers to nine digits."""
    def rounded(rows):
        return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
                       for row in rows)
    return rounded(got) == rounded(want)


def test_unbeaten_offers_match_comparison_of_all_pairs(spark, world):
    folder, records = world
    want = [(r["shopid"], r["year"], r["month"], r["day"], pos, currency, fare, minutes)
            for r, offers in records for currency, fare, minutes, pos in front(offers)]
    assert same(fares.unbeaten_offers_from_tables(spark, folder).collect(), want) and want


def test_unbeaten_keeps_ties_and_counts_no_offer_twice(spark):
    chance = random.Random(5)
    rows = [(i, [(chance.choice("XY"), float(chance.randint(1, 4)), chance.randint(1, 4),
                  chance.randint(0, 5)) for _ in range(chance.randint(0, 12))])
            for i in range(300)]
    # An itinerary has one flying time.
    rows = [(i, [(c, fare, pos % 4 + 1, pos) for c, fare, _, pos in offers]) for i, offers in rows]
    frame = spark.createDataFrame(rows, "id int, offers array<struct<currencycode:string, "
                                        "fare:double, minutes:long, itinerary_pos:int>>")
    got = frame.withColumn("offers", F.sort_array("offers")) \
        .select("id", unbeaten(F.col("offers")).alias("kept")).collect()
    assert {r.id: sorted(map(tuple, r.kept)) for r in got} \
        == {i: sorted(front(offers)) for i, offers in rows}


def test_carrier_price_position(spark, world):
    folder, records = world
    seen = defaultdict(list)
    for _, offers in records:
        least = defaultdict(dict)
        for currency, amount, _, _, carrier in offers:
            if carrier is not None:
                own = least[currency]
                own[carrier] = min(amount, own.get(carrier, amount))
        for currency, own in least.items():
            for carrier, amount in own.items():
                seen[carrier, currency].append((amount, min(own.values())))
    want = [(*key, len(v), sum(a == b for a, b in v), math.fsum(a / b - 1 for a, b in v) / len(v))
            for key, v in seen.items()]
    got = fares.carrier_price_position_from_tables(spark, folder).collect()
    assert same([(*r[:4], round(r[4], 8)) for r in got], [(*r[:4], round(r[4], 8)) for r in want])


def lowest_rows(records):
    """(record, summary, currency, lowest fare) of every record and currency."""
    for r, offers in records:
        least = {}
        for currency, amount, *_ in offers:
            least[currency] = min(amount, least.get(currency, amount))
        for currency, amount in least.items():
            yield r, summary(r), currency, amount


def market(s, currency):
    return s[3], s[4], s[6] != "", s[7], currency


def test_route_fare_history(spark, world):
    folder, records = world
    days = defaultdict(lambda: defaultdict(list))
    for _, s, currency, amount in lowest_rows(records):
        days[market(s, currency)][s[2]].append(amount)
    want = []
    for key, dated in days.items():
        before = None
        for day in sorted(dated):
            fare = min(dated[day])
            want.append((*key, day, fare, len(dated[day]), before,
                         None if before is None else round(fare / before - 1, 9)))
            before = fare
    got = fares.route_fare_history_from_tables(spark, folder).collect()
    assert same([(*r[:9], None if r[9] is None else round(r[9], 9)) for r in got], want)


def test_fare_by_lead_time(spark, world):
    folder, records = world
    markets = defaultdict(list)
    for r, s, currency, amount in lowest_rows(records):
        departure = parse(r["request"]["origdest"][0]["departuredatetime"]).date()
        lead = (departure - shop_ts(r["request"]).date()).days
        markets[market(s, currency)].append((lead, math.log(amount)))
    leads = defaultdict(list)
    for key, rows in markets.items():
        if len({lead for lead, _ in rows}) > 1:
            usual = math.fsum(v for _, v in rows) / len(rows)
            for lead, value in rows:
                leads[lead].append((key, value - usual))
    want = {lead: (len(v), len({k for k, _ in v}), math.exp(math.fsum(d for _, d in v) / len(v)))
            for lead, v in leads.items()}
    got = {r.lead_days: (r.searches, r.markets, r.fare_index)
           for r in fares.fare_by_lead_time_from_tables(spark, folder).collect()}
    assert got.keys() == want.keys()
    for lead, row in want.items():
        assert got[lead] == pytest.approx(row)


def test_split_ticket_savings(spark, world):
    folder, records = world
    least = {}
    for _, s, currency, amount in lowest_rows(records):
        key = (*s[3:8], currency)
        least[key] = min(amount, least.get(key, amount))
    want = []
    for (a, b, out, home, pax, currency), fare in least.items():
        if home:
            there = least.get((a, b, out, "", pax, currency))
            back = least.get((b, a, home, "", pax, currency))
            saving = None if there is None or back is None else 1 - (there + back) / fare
            want.append((a, b, out, home, pax, currency, fare, there, back, saving))
    assert same(fares.split_ticket_savings_from_tables(spark, folder).collect(), want)


def test_expected_fare_beats_the_median(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.01")
    path = os.path.join(scratch, "fares")
    scored, _ = fare_model.train_fare_model(spark, folder, path)
    assert scored.where("expected_fare > 0").count() == scored.count() >= 200
    errors = spark.read.json(path + "_evaluation").first()
    assert errors.model_error <= 0.95 * errors.median_error
    # The saved model scores later searches alike.
    from pyspark.ml import PipelineModel
    again = fare_model.with_expected_fare(PipelineModel.load(path), scored.drop(
        "expected_fare", "prediction", "features",
        *[f"{n}_{kind}" for n in fare_model.NAMED_FEATURES for kind in ("index", "code")]))
    assert Counter(r.expected_fare for r in again.select("expected_fare").collect()) \
        == Counter(r.expected_fare for r in scored.select("expected_fare").collect())
