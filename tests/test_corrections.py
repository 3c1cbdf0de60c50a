"""Rule impact, late verdicts and the one-day extract against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from test_bruteforce import parse, parsed_feed, pcc_ok_chars, reason, shop_ts, summary, tally, walk

from shopflat.plans import corrections
from shopflat.schema import DEFAULT_CHANNELS, REQUEST_RULES, RUN_COUNTERS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def broken_rules(rec):
    """Every rule that a record breaks, each judged apart."""
    if rec["shopid"] is None:
        yield "NULL_SHOP_ID"
    if not rec["responseitineraries"]:
        yield "EMPTY_ITINERARIES"
    req = rec["request"]
    if req is None:
        yield "EMPTY_REQUEST"
        return
    pcc = req["pospcc"] or ""
    if sum(2 if ord(c) > 0xFFFF else 1 for c in pcc) != 4:
        yield "WRONG_PCC_LEN"
    else:
        if not pcc_ok_chars(pcc):
            yield "INCORRECT_PCC"
        if pcc[3:4] in ("6", "8", "D"):
            yield "WRONG_PCC_EXTENSION"
    if (req["posbookingchannel"] or "") not in DEFAULT_CHANNELS:
        yield "WRONG_POS_BOOKING_CHANNEL"
    searched, legs = shop_ts(req), req["origdest"]
    if searched is None:
        yield "EMPTY_SHOP_DATE"
    if legs is None:
        yield "EMPTY_ORIG_DEST_INFO"
        return
    if not 1 <= len(legs) <= 2:
        yield "UNKNOWN_TRIP_TYPE"
        return
    there, back = (legs + [None])[:2]
    times = []
    for leg, wrong, outside in ((there, "WRONG_OUT_DEP_DATE", "OUT_DEP_DATE_NOT_IN_RANGE"),
                                (back, "WRONG_IN_DEP_DATE", "IN_DEP_DATE_NOT_IN_RANGE")):
        times.append(leg and parse(leg["departuredatetime"]))
        if leg is not None and times[-1] is None:
            yield wrong
        elif leg is not None and searched is not None \
                and not searched <= times[-1] < searched + dt.timedelta(days=363):
            yield outside
    if there is None:
        yield "NULL_ORIG_DEST_RECS"
    elif back is not None:
        ways = [[(leg[k] or "").lower() for k in ("origairportcode", "destairportcode")]
                for leg in (there, back)]
        if ways[0] != ways[1][::-1]:
            yield "OPEN_JAW_FLIGHTS"
    if all(times) and times[1] < times[0]:
        yield "NO_LIFE_FLIGHT"


def test_rule_impact(spark, folder):
    broken, alone = Counter(), Counter()
    for rec in table(folder, "shop_records"):
        rules = set(broken_rules(rec))
        assert bool(rules) == (reason(rec) is not None)
        broken.update(rules)
        if len(rules) == 1:
            alone.update(rules)
    got = corrections.reject_rule_impact_from_tables(spark, folder).collect()
    assert [tuple(r) for r in got] == [(n, broken[n], alone[n]) for n in REQUEST_RULES]


def test_late_verdicts(spark, folder):
    lines = table(folder, "robotic_feed_lines")
    current, by_day = parsed_feed([r["line"] for r in lines]), {}
    for r in lines:
        place = os.path.dirname(r["file_path"]) + "/"
        day = [re.search(rf"/{k}=(\d+)/", place) for k in ("year", "month", "day")]
        if all(day):
            by_day.setdefault(tuple(int(m[1]) for m in day), []).append(r["line"])
    written = {day: parsed_feed(of_day) for day, of_day in by_day.items()}
    rows = Counter()
    for rec in table(folder, "shop_records"):
        if reason(rec) is None:
            rows[rec["shopid"], rec["year"], rec["month"], rec["day"]] += len(tally(walk(rec)))
    want = set()
    for (shop, *day), n in rows.items():
        old = written.get(tuple(map(int, day)), {}).get(shop, "")
        if n and old != current.get(shop, ""):
            want.add((shop, *day, old, current[shop], n))
    got = corrections.late_verdict_corrections_from_tables(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_extract_of_one_day(spark, folder):
    feed = parsed_feed([r["line"] for r in table(folder, "robotic_feed_lines")])
    want = Counter()
    for rec in table(folder, "shop_records"):
        if (rec["year"], rec["month"], rec["day"]) == ("2016", "03", "21") and reason(rec) is None:
            for offer in tally(walk(rec)):
                want[summary(rec) + offer + (feed.get(rec["shopid"], ""),)] += 1
    got = corrections.extract_for_day(spark, folder).collect()
    assert {r.run_date for r in got} == {"20160321"}
    assert Counter(tuple(r)[1:14] for r in got if r.counter is None) == want
    counters = {r.counter: r.value for r in got if r.counter is not None}
    assert counters["RECORDS_NUMBER"] == want.total()
    nothing = corrections.extract_for_day(spark, folder, "20150101").collect()
    assert [(r.counter, r.value) for r in nothing] == [(c, 0) for c in RUN_COUNTERS]
