"""Hand-derived cases for validation, itinerary screening and the extract."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from builders import base_record, frame, itineraries, lines_frame, one_way
from pyspark.sql import functions as F

from shopflat.operators.indicators import parse_indicator_lines
from shopflat.operators.validate import classify_requests, with_shop_date
from shopflat.plans.audit import run_audit
from shopflat.plans.extract import carrier_extract, classified_records, extract_text_lines
from shopflat.plans.reports import carrier_rank_share, itinerary_screening


def reason_of(spark, record):
    return classify_requests(frame(spark, [record])).select("reject_reason").first()[0]


def tally(spark, record):
    rows = carrier_rank_share(classified_records(frame(spark, [record]))).collect()
    return sorted(((r.airlinecd, r.carrierrank, r.carriershare) for r in rows),
                  key=lambda t: (t[0] is None, t[0] or ""))


def test_base_record_extract(spark):
    indicators = parse_indicator_lines(lines_frame(spark, ["S1,Y", "S9,N"]))
    rows = carrier_extract(frame(spark, [base_record()]), indicators)
    lines = sorted(r.line for r in extract_text_lines(rows).collect())
    assert lines == [
        "S1|AB12|2015-09-11|DFW|JFK|2015-10-01|2015-10-08|3|5|AA|3|2|Y",
        "S1|AB12|2015-09-11|DFW|JFK|2015-10-01|2015-10-08|3|5|DL|2|1|Y",
    ]


def test_base_record_counters(spark):
    audit = run_audit(classified_records(frame(spark, [base_record()])), "20150911").collect()
    non_zero = {r.counter: r.value for r in audit if r.value}
    assert non_zero == {"RECORDS_NUMBER": 2, "DIFFERENT_MARKETING_CARRIER": 1,
                        "AIRPORT_MISMATCH": 1}
    assert [r.position for r in audit] == list(range(1, 22))


def _with(path, value):
    record = base_record()
    target = record
    for key in path[:-1]:
        target = target[key]
    target[path[-1]] = value
    return record


def _leg(i, **changes):
    record = base_record()
    record["request"]["origdest"][i].update(changes)
    return record


REQUEST_CASES = [
    ({**base_record(), "request": None}, "EMPTY_REQUEST"),
    ({**base_record(), "responseitineraries": []}, "EMPTY_ITINERARIES"),
    (_with(["request", "pospcc"], "AB1"), "WRONG_PCC_LEN"),
    (_with(["request", "pospcc"], "A-16"), "INCORRECT_PCC"),
    (_with(["request", "pospcc"], "AB1D"), "WRONG_PCC_EXTENSION"),
    (_with(["request", "pospcc"], "AB16"), "WRONG_PCC_EXTENSION"),
    (_with(["request", "pospcc"], "AB18"), "WRONG_PCC_EXTENSION"),
    (_with(["request", "posbookingchannel"], "tn"), "WRONG_POS_BOOKING_CHANNEL"),
    (_with(["request", "systemtimestamp"], "abc"), "EMPTY_SHOP_DATE"),
    (_with(["request", "origdest"], None), "EMPTY_ORIG_DEST_INFO"),
    (_with(["request", "origdest"], []), "UNKNOWN_TRIP_TYPE"),
    (_with(["request", "origdest"], base_record()["request"]["origdest"]
           + base_record()["request"]["origdest"][:1]), "UNKNOWN_TRIP_TYPE"),
    (_with(["request", "origdest"], [None, base_record()["request"]["origdest"][1]]),
     "NULL_ORIG_DEST_RECS"),
    (_leg(0, departuredatetime="2015-10-01"), "WRONG_OUT_DEP_DATE"),
    (_leg(0, departuredatetime="2015-10-01T08:00:00Z"), "WRONG_OUT_DEP_DATE"),
    (_leg(0, departuredatetime="2015-10-01T08:00:00.000"), "WRONG_OUT_DEP_DATE"),
    (_leg(0, departuredatetime="2015-09-10T08:00:00"), "OUT_DEP_DATE_NOT_IN_RANGE"),
    (_leg(1, origairportcode="LGA"), "OPEN_JAW_FLIGHTS"),
    (_leg(1, departuredatetime="2015-10-08"), "WRONG_IN_DEP_DATE"),
    (_leg(1, departuredatetime="2016-10-14T18:00:00"), "IN_DEP_DATE_NOT_IN_RANGE"),
    (_leg(1, departuredatetime="2016-09-08T00:00:00"), "IN_DEP_DATE_NOT_IN_RANGE"),
    (_leg(1, departuredatetime="2015-10-01T07:00:00"), "NO_LIFE_FLIGHT"),
    ({**base_record(), "shopid": None}, "NULL_SHOP_ID"),
]


@pytest.mark.parametrize("record,reason", REQUEST_CASES)
def test_request_rules(spark, record, reason):
    assert reason_of(spark, record) == reason


VALID_CASES = [
    base_record(),
    _with(["request", "pospcc"], "AB1d"),
    _with(["request", "pospcc"], "ÄB12"),
    _with(["request", "origdest"], [base_record()["request"]["origdest"][0], None]),
    _leg(1, origairportcode="jfk", destairportcode="dfw"),
    _leg(1, departuredatetime="2015-10-01T08:00:00"),
    _leg(0, departuredatetime="2015-09-11T00:00:00"),
    _leg(1, departuredatetime="2016-09-07T23:59:59"),
    _leg(0, departuredatetime="2015-10-1T8:0:0"),
]


@pytest.mark.parametrize("record", VALID_CASES)
def test_valid_boundaries(spark, record):
    assert reason_of(spark, record) is None


def test_window_opens_at_fallback_time(spark):
    record = _leg(0, departuredatetime="2015-09-11T00:00:00")
    record["request"]["systemtimestamp"] = "0"
    record["request"]["requesttimestampwindow"] = "2015-09-11T12:00:00"
    assert reason_of(spark, record) == "OUT_DEP_DATE_NOT_IN_RANGE"


def test_shop_date_sources(spark):
    a = base_record("A")
    b = base_record("B")
    b["request"]["systemtimestamp"] = ""
    b["request"]["requesttimestampwindow"] = "2015-09-11T12:34:56"
    c = base_record("C")
    c["request"]["systemtimestamp"] = " 1441972800000"
    rows = {r.shopid: (r.shop_ts, r.source) for r in
            with_shop_date(frame(spark, [a, b, c])).collect()}
    assert rows["A"] == (dt.datetime(2015, 9, 11), "system")
    assert rows["B"] == (dt.datetime(2015, 9, 11, 12, 34, 56), "window")
    assert rows["C"] == (None, "system")


def test_unpadded_outbound_keeps_ten_characters(spark):
    record = _leg(0, departuredatetime="2015-10-1T8:0:0")
    row = carrier_extract(frame(spark, [record]),
                          parse_indicator_lines(lines_frame(spark, []))).first()
    assert row.outdepdate == "2015-10-1T"


def test_passengers_default_to_zero(spark):
    record = _with(["request", "passenger"], None)
    rows = carrier_extract(frame(spark, [record]),
                           parse_indicator_lines(lines_frame(spark, []))).collect()
    assert {r.totalpaxcount for r in rows} == {0}


def with_itineraries(record, spec):
    r = copy.deepcopy(record)
    r["responseitineraries"] = itineraries(spec)
    return r


ONE_WAY_CASES = [
    ("1", []),
    ("1 1:AA:DFW-JFK ~", [("AA", 1, 1)]),
    ("1 1:AA:DFW-JFK; 2 ~", [("AA", 1, 2)]),
    ("1 ~", [(None, 1, 1)]),
    ("1 1:~:DFW-JFK", [("", 1, 1)]),
    ("1 1:~:DFW-ATL 1:~:ATL-JFK", []),
    ("~ 1:AA:DFW-JFK; 2 1:AA:DFW-JFK", [("AA", None, 2)]),
]

ROUND_TRIP_CASES = [
    ("1 1:AA:DFW-JFK", [("AA", 1, 1)]),
    ("2 1:AA:DFW-ATL 1:AA:ATL-JFK", []),
    ("1 1:DL:DFW-ATL 1:DL:ATL-JFK 2:DL:JFK-DFW; 2 1:AA:DFW-ATL 1:AA:ATL-JFK",
     [("AA", 2, 1), ("DL", 1, 1)]),
    ("1 1:AA:DFW-JFK 2:AA:LGA-ORD 3:AA:ORD-DFW", [("AA", 1, 1)]),
    ("1 1:AA:DFW-JFK 2:AA:jfk-DFW", []),
    ("1 1:AA:SEA-MIA 2:AA:MIA-SEA", [("AA", 1, 1)]),
    ("1 1:DL:DFW-ATL 1:DL:ATL-JFK 2:DL:JFK-ORD 2:UA:ORD-DFW; 2 1:AA:DFW-ATL 1:AA:ATL-JFK",
     [("AA", 2, 1)]),
]


@pytest.mark.parametrize("spec,expected", ONE_WAY_CASES)
def test_one_way_itineraries(spark, spec, expected):
    assert tally(spark, with_itineraries(one_way(base_record()), spec)) == expected


@pytest.mark.parametrize("spec,expected", ROUND_TRIP_CASES)
def test_round_trip_itineraries(spark, spec, expected):
    assert tally(spark, with_itineraries(base_record(), spec)) == expected


def test_screening_verdicts_and_null_flight(spark):
    record = with_itineraries(one_way(base_record()), "1; 1 1:AA:DFW-JFK ~; 2 1:AA:X-Y 1:UA:Y-Z")
    rows = itinerary_screening(classified_records(frame(spark, [record]))).orderBy(
        "itinerary_pos").collect()
    assert [(r.verdict, r.null_flight, r.carrier) for r in rows] == [
        ("EMPTY_FLIGHTS", False, None),
        ("ACCEPTED", True, "AA"),
        ("DIFFERENT_MARKETING_CARRIER", False, "AA"),
    ]


def test_indicator_join_takes_smallest_and_keeps_unmatched(spark):
    shops = frame(spark, [base_record("S1"), base_record("S2")])
    indicators = parse_indicator_lines(lines_frame(spark, ["S1,Y", "S1,N", "X9,Y"]))
    rows = carrier_extract(shops, indicators).collect()
    by_shop = {(r.shopid, r.roboticshopindicator) for r in rows}
    assert by_shop == {("S1", "N"), ("S2", "")}
    lines = [r.line for r in extract_text_lines(
        carrier_extract(shops.where(F.col("shopid") == "S2"), indicators)).collect()]
    assert all(line.endswith("|") for line in lines)


def test_repeated_records_stay_separate(spark):
    shops = frame(spark, [base_record(), base_record()])
    rows = carrier_extract(shops, parse_indicator_lines(lines_frame(spark, ["S1,Y"]))).collect()
    assert len(rows) == 4 and {r.totalpaxcount for r in rows} == {3}


def test_null_carrier_and_rank_print_as_null(spark):
    record = with_itineraries(one_way(base_record()), "~ ~")
    rows = carrier_extract(frame(spark, [record]), parse_indicator_lines(lines_frame(spark, [])))
    assert [r.line for r in extract_text_lines(rows).collect()] == [
        "S1|AB12|2015-09-11|DFW|JFK|2015-10-01||3|1|null|null|1|"]


def test_indicator_lines(spark):
    lines = ["S1 , Y ,extra", "S1,", "S1", "", "S2\tN", "shopid,indicator"]
    rows = parse_indicator_lines(lines_frame(spark, lines)).orderBy("line_id").collect()
    assert [(r.shopid, r.roboticshopindicator) for r in rows] == [
        ("S1", "Y"), ("S1", ""), ("shopid", "indicator")]


def test_counters_by_day_add_up_to_the_whole_log(spark, tables_root):
    import os
    from collections import Counter

    from shopflat.plans.reports import (
        extract_counters_by_day_from_tables,
        extract_run_audit_from_tables,
    )

    tables = os.path.join(tables_root, "sf0.01")
    per_day = Counter()
    for row in extract_counters_by_day_from_tables(spark, tables).collect():
        per_day[row.counter] += row.value
    audit = extract_run_audit_from_tables(spark, tables).collect()
    whole = {row.counter: row.value for row in audit}
    assert dict(per_day) == whole
