"""Reports over the classified log against plain-Python versions built on the
record walk of test_bruteforce, over the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from test_bruteforce import parse, parsed_feed, reason, shop_ts, summary, tally, walk

from shopflat import jobs
from shopflat.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, tables_root):
    folder = os.path.join(tables_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    records = pq.read_table(os.path.join(folder, "shop_records.parquet")).to_pylist()
    verdicts = pq.read_table(os.path.join(folder, "robotic_shopping.parquet")).to_pylist()
    lines = [r["line"] for r in
             pq.read_table(os.path.join(folder, "robotic_feed_lines.parquet")).to_pylist()]
    valid = [r for r in records if reason(r) is None]
    feed = parsed_feed(lines)
    extract = []
    for r in valid:
        for carrier, rank, share in tally(walk(r)):
            extract.append(summary(r) + (carrier, rank, share, feed.get(r["shopid"], "")))
    return folder, records, valid, verdicts, extract, feed


def _got(df):
    return Counter(tuple(r) for r in df.collect())


def _close(got, want):
    def norm(c):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in k)
                       for k in c.elements())
    return norm(got) == norm(want)


def test_robot_reports(spark, world):
    folder, records, valid, verdicts, _, _ = world
    ids = {v["shopid"] for v in verdicts if v["shopid"] is not None}
    robots = {v["shopid"] for v in verdicts if v["roboticshopindicator"] == "Y"}
    smallest = {}
    for v in verdicts:
        if v["shopid"] is not None and v["roboticshopindicator"] is not None:
            s = smallest.get(v["shopid"])
            ind = v["roboticshopindicator"]
            smallest[v["shopid"]] = min(s, ind) if s else ind

    by_pcc = defaultdict(lambda: [0, 0])
    for r in valid:
        pcc = r["request"]["pospcc"]
        by_pcc[pcc][0] += 1
        by_pcc[pcc][1] += r["shopid"] in robots
    want = Counter((p, n, k, k / n) for p, (n, k) in by_pcc.items())
    assert _close(_got(jobs.robot_share_by_pcc(spark, folder)), want)

    without = defaultdict(lambda: [0, 0])
    for r in valid:
        key = (r["year"], r["month"], r["day"])
        without[key][0] += 1
        without[key][1] += r["shopid"] not in ids
    want = Counter(k + tuple(v) for k, v in without.items())
    assert _got(jobs.searches_without_verdict(spark, folder)) == want

    profile = defaultdict(lambda: [0, 0, 0])
    for r in valid:
        s = summary(r)
        p = profile[smallest.get(r["shopid"])]
        p[0] += 1
        p[1] += s[8]
        p[2] += s[7]
    want = Counter((v, n, i / n, x / n) for v, (n, i, x) in profile.items())
    assert _close(_got(jobs.robot_search_profile(spark, folder)), want)


def test_request_profiles(spark, world):
    folder, records, valid, _, _, _ = world
    routes = Counter()
    ap, stay = Counter(), Counter()
    for r in valid:
        s = summary(r)
        routes[(s[2], s[3], s[4], "ROUND-TRIP" if s[6] != "" else "ONE-WAY")] += 1
        legs = r["request"]["origdest"]
        d0 = parse(legs[0]["departuredatetime"])
        ap[((d0.date() - shop_ts(r["request"]).date()).days,)] += 1
        if len(legs) > 1 and legs[1] is not None:
            d1 = parse(legs[1]["departuredatetime"])
            stay[((d1.date() - d0.date()).days,)] += 1
    assert _got(jobs.route_daily_volume(spark, folder)) == Counter(
        {k + (v,): 1 for k, v in routes.items()})
    assert _got(jobs.advance_purchase_histogram(spark, folder)) == Counter(
        {k + (v,): 1 for k, v in ap.items()})
    assert _got(jobs.length_of_stay_histogram(spark, folder)) == Counter(
        {k + (v,): 1 for k, v in stay.items()})


def test_rejection_reports(spark, world):
    folder, records, _, _, _, _ = world
    channels, pccs, rates, late = Counter(), Counter(), defaultdict(lambda: [0, 0]), Counter()
    for r in records:
        why = reason(r)
        req = r["request"] or {}
        if why == "WRONG_POS_BOOKING_CHANNEL":
            channels[(req.get("posbookingchannel"),)] += 1
        if why in ("WRONG_PCC_LEN", "INCORRECT_PCC", "WRONG_PCC_EXTENSION"):
            pccs[(req.get("pospcc"), why)] += 1
        key = (r["year"], r["month"], r["day"], req.get("posbookingchannel"))
        rates[key][0] += 1
        rates[key][1] += why is not None
        ts = shop_ts(req) if r["request"] is not None else None
        if r["request"] is not None and ts is not None:
            part = dt.date(int(r["year"]), int(r["month"]), int(r["day"]))
            late[(r["year"], r["month"], r["day"], (part - ts.date()).days)] += 1
    assert _got(jobs.channel_rejections(spark, folder)) == Counter(
        {k + (v,): 1 for k, v in channels.items()})
    assert _got(jobs.invalid_pcc_codes(spark, folder)) == Counter(
        {k + (v,): 1 for k, v in pccs.items()})
    assert _close(_got(jobs.reject_rate_by_channel_day(spark, folder)), Counter(
        {k + (n, x, x / n): 1 for k, (n, x) in rates.items()}))
    assert _got(jobs.late_arrivals(spark, folder)) == Counter(
        {k + (v,): 1 for k, v in late.items()})


def test_carrier_views(spark, world):
    folder, _, valid, _, extract, _ = world
    offer = defaultdict(lambda: [0, 0])
    day_total = Counter()
    for row in extract:
        offer[(row[2], row[9])][0] += 1
        offer[(row[2], row[9])][1] += row[11]
        day_total[row[2]] += row[11]
    want = Counter((d, c, n, i, i / day_total[d]) for (d, c), (n, i) in offer.items())
    assert _close(_got(jobs.daily_carrier_offer_share(spark, folder)), want)

    best = {}
    for row in extract:
        if row[10] is not None:
            key = (row[0], row[2])
            best[key] = min(best.get(key, row[10]), row[10])
    winners = {(row[2], row[9], row[0]) for row in extract
               if row[10] is not None and row[10] == best[(row[0], row[2])]}
    wins = Counter((d, c) for d, c, _ in winners)
    assert _got(jobs.carrier_first_offer_wins(spark, folder)) == Counter(
        {k + (v,): 1 for k, v in wins.items()})

    searches = defaultdict(set)
    for row in extract:
        if row[9] is not None:
            searches[(row[3], row[4], row[9])].add(row[0])
    per_route = defaultdict(list)
    for (o, d, c), ids in searches.items():
        per_route[(o, d)].append((c, len(ids)))
    want = Counter()
    for (o, d), items in per_route.items():
        for c, n in items:
            position = 1 + sum(1 for _, m in items if m > n)
            if position <= 3:
                want[(o, d, c, n, position)] += 1
    assert _got(jobs.route_top_carriers(spark, folder)) == want


def test_daily_overview_and_hubs(spark, world):
    folder, records, valid, _, _, feed = world
    overview = defaultdict(lambda: [0, 0, 0, 0])
    for r in records:
        overview[(r["year"], r["month"], r["day"])][0] += 1
    for r in valid:
        key = (r["year"], r["month"], r["day"])
        carriers = len(tally(walk(r)))
        overview[key][1] += 1
        overview[key][2] += carriers
        overview[key][3] += carriers if feed.get(r["shopid"], "") == "Y" else 0
    want = Counter(k + tuple(v) for k, v in overview.items())
    assert _got(jobs.daily_extract_overview(spark, folder)) == want

    hubs = Counter()
    for r in valid:
        for (_, _, _, verdict, _), it in zip(walk(r), r["responseitineraries"]):
            if verdict != "ACCEPTED":
                continue
            f = it["flights"]
            for i in range(len(f) - 1):
                if (f[i] is not None and f[i + 1] is not None
                        and (f[i]["rph"] or "") == (f[i + 1]["rph"] or "")
                        and f[i]["arrivalairportcode"] is not None):
                    hubs[(f[i]["arrivalairportcode"],)] += 1
    got = _got(reports.hub_connection_counts(reports.classified_from_tables(spark, folder)))
    assert got == Counter({k + (v,): 1 for k, v in hubs.items()})


def test_itinerary_verdicts_by_carrier(spark, world):
    folder, _, valid, _, _, _ = world
    per = defaultdict(lambda: [0, 0])
    for r in valid:
        for _, _, carrier, verdict, null_flight in walk(r):
            per[(carrier, verdict)][0] += 1
            per[(carrier, verdict)][1] += int(null_flight)
    want = Counter(k + tuple(v) for k, v in per.items())
    got = _got(reports.itinerary_verdicts_by_carrier_from_tables(spark, folder))
    assert got == want
