"""Validation, screening and carrier tally against a plain-Python walk of
every record of the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shopflat.plans.extract import classified_records
from shopflat.plans.reports import carrier_rank_share, itinerary_screening
from shopflat.schema import DEFAULT_CHANNELS
from shopflat.sources.tables import read_shop_records

UTC = dt.timezone.utc
DT_TEXT = re.compile(r"(?!0{1,4}-)([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})"
                     r"T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def parse(text):
    m = DT_TEXT.fullmatch(text or "")
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()), tzinfo=UTC)
    except ValueError:
        return None


def shop_ts(request):
    s = request.get("systemtimestamp")
    if s is None or s in ("", "0"):
        return parse(request.get("requesttimestampwindow"))
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    ms = int(s)
    if not -62_135_596_800_000 <= ms <= 253_402_300_799_999:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(days=ms // 86_400_000)


def pcc_ok_chars(pcc):
    return pcc != "" and all(ord(c) <= 0xFFFF and (c.isalpha() or c.isdecimal()) for c in pcc)


def reason(rec):
    if rec["shopid"] is None:
        return "NULL_SHOP_ID"
    req = rec["request"]
    if req is None:
        return "EMPTY_REQUEST"
    if not rec["responseitineraries"]:
        return "EMPTY_ITINERARIES"
    pcc = req.get("pospcc") or ""
    if sum(2 if ord(c) > 0xFFFF else 1 for c in pcc) != 4:
        return "WRONG_PCC_LEN"
    if not pcc_ok_chars(pcc):
        return "INCORRECT_PCC"
    if pcc[3] in "68D":
        return "WRONG_PCC_EXTENSION"
    if (req.get("posbookingchannel") or "") not in DEFAULT_CHANNELS:
        return "WRONG_POS_BOOKING_CHANNEL"
    s = shop_ts(req)
    if s is None:
        return "EMPTY_SHOP_DATE"
    legs = req.get("origdest")
    if legs is None:
        return "EMPTY_ORIG_DEST_INFO"
    if len(legs) == 0 or len(legs) > 2:
        return "UNKNOWN_TRIP_TYPE"
    if legs[0] is None:
        return "NULL_ORIG_DEST_RECS"
    d0 = parse(legs[0].get("departuredatetime") or "")
    if d0 is None:
        return "WRONG_OUT_DEP_DATE"
    end = s + dt.timedelta(days=363)
    if not s <= d0 < end:
        return "OUT_DEP_DATE_NOT_IN_RANGE"
    if len(legs) > 1 and legs[1] is not None:
        l0, l1 = legs[0], legs[1]
        if ((l1.get("origairportcode") or "").lower() != (l0.get("destairportcode") or "").lower()
                or (l1.get("destairportcode") or "").lower()
                != (l0.get("origairportcode") or "").lower()):
            return "OPEN_JAW_FLIGHTS"
        d1 = parse(l1.get("departuredatetime") or "")
        if d1 is None:
            return "WRONG_IN_DEP_DATE"
        if not s <= d1 < end:
            return "IN_DEP_DATE_NOT_IN_RANGE"
        if d1 < d0:
            return "NO_LIFE_FLIGHT"
    return None


def walk(rec):
    legs = rec["request"]["origdest"]
    round_trip = len(legs) > 1 and legs[1] is not None
    c, t, out = None, 1, []
    for pos, it in enumerate(rec["responseitineraries"]):
        f = it.get("flights") if it else None
        seq = it.get("itineraryseqnbr") if it else None
        if not f:
            out.append((pos, seq, c, "EMPTY_FLIGHTS", False))
            continue
        n = len(f)
        if f[0] is not None:
            c = f[0].get("marketingairlinecode") or ""
        stop = n
        for i, fl in enumerate(f):
            if fl is None or (i > 0 and (fl.get("marketingairlinecode") is None
                                         or fl.get("marketingairlinecode") != c)):
                stop = i
                break
        changes = [i for i in range(1, stop)
                   if (f[i].get("rph") or "") != (f[i - 1].get("rph") or "")]
        if changes:
            t = changes[-1]
        if stop < n and f[stop] is not None:
            out.append((pos, seq, c, "DIFFERENT_MARKETING_CARRIER", False))
            continue
        null_flight = stop < n

        def code(i, key):
            fl = f[i] if 0 <= i < n else None
            return (fl.get(key) if fl else None) or ""

        mismatch = round_trip and t < n and (
            code(0, "departureairportcode") != code(n - 1, "arrivalairportcode")
            or code(t - 1, "arrivalairportcode") != code(t, "departureairportcode"))
        out.append((pos, seq, c, "AIRPORT_MISMATCH" if mismatch else "ACCEPTED", null_flight))
    return out


def tally(screened):
    ranks, shares = {}, Counter()
    for pos, seq, c, verdict, _ in screened:
        if verdict == "ACCEPTED":
            ranks.setdefault(c, seq)
            shares[c] += 1
    return [(c, ranks[c], shares[c]) for c in ranks]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, tables_root):
    folder = os.path.join(tables_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_rules_screening_and_tally_match_walk(spark, tables_dir):
    records = pq.read_table(os.path.join(tables_dir, "shop_records.parquet")).to_pylist()
    want_reasons = Counter((r["shopid"], reason(r)) for r in records)
    want_screen, want_tally = Counter(), Counter()
    for r in records:
        if reason(r) is None:
            for row in walk(r):
                want_screen[(r["shopid"],) + row] += 1
            for row in tally(walk(r)):
                want_tally[(r["shopid"],) + row] += 1

    classified = classified_records(read_shop_records(spark, tables_dir))
    got_reasons = Counter((r.shopid, r.reject_reason)
                          for r in classified.select("shopid", "reject_reason").collect())
    got_screen = Counter(
        (r.shopid, r.itinerary_pos, r.itineraryseqnbr, r.carrier, r.verdict, r.null_flight)
        for r in itinerary_screening(classified).collect())
    got_tally = Counter((r.shopid, r.airlinecd, r.carrierrank, r.carriershare)
                        for r in carrier_rank_share(classified).collect())
    assert got_reasons == want_reasons
    assert got_screen == want_screen
    assert got_tally == want_tally


def _text(v):
    return "" if v is None else v


def summary(rec):
    req = rec["request"]
    legs = req["origdest"]
    s = shop_ts(req)
    pax = sum((p.get("paxquantity") or 0) for p in (req.get("passenger") or []) if p)
    leg1 = legs[1] if len(legs) > 1 else None
    return (rec["shopid"], _text(req.get("pospcc")), s.date(),
            _text(legs[0].get("origairportcode")), _text(legs[0].get("destairportcode")),
            _text(legs[0].get("departuredatetime"))[:10],
            _text(leg1.get("departuredatetime"))[:10] if leg1 else "",
            pax, len(rec["responseitineraries"]))


def parsed_feed(lines):
    smallest = {}
    for line in lines:
        fields = [re.sub(r"^\s+|\s+$", "", f) for f in line.split(",")]
        if len(fields) > 1:
            shop, ind = fields[0], fields[1]
            smallest[shop] = min(smallest.get(shop, ind), ind)
    return smallest


def test_extract_rows_and_counters_match_walk(spark, tables_dir):
    from shopflat.plans.audit import run_audit
    from shopflat.plans.extract import extract_from_tables

    records = pq.read_table(os.path.join(tables_dir, "shop_records.parquet")).to_pylist()
    lines = [r["line"] for r in
             pq.read_table(os.path.join(tables_dir, "robotic_feed_lines.parquet")).to_pylist()]
    feed = parsed_feed(lines)
    want_rows, counters = Counter(), Counter()
    for r in records:
        why = reason(r)
        if why is not None:
            counters[why] += 1
            continue
        screened = walk(r)
        for _, _, _, verdict, null_flight in screened:
            if verdict != "ACCEPTED":
                counters[verdict] += 1
            counters["NULL_FLIGHT"] += int(null_flight)
        for carrier, rank, share in tally(screened):
            want_rows[summary(r) + (carrier, rank, share, feed.get(r["shopid"], ""))] += 1
            counters["RECORDS_NUMBER"] += 1
    got_rows = Counter(tuple(row) for row in extract_from_tables(spark, tables_dir).collect())
    assert got_rows == want_rows
    audit = {row.counter: row.value for row in run_audit(
        classified_records(read_shop_records(spark, tables_dir)), "x").collect()}
    assert {k: v for k, v in audit.items() if v} == {k: v for k, v in counters.items() if v}
