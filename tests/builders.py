"""Small hand-built search records for tests.

An itinerary is written as its sequence number followed by flights, each
``rph:carrier:from-to``; ``~`` stands for null. All values are made up.
"""

from __future__ import annotations

import copy

from shopflat.schema import SHOP_RECORD_NARROW_DDL


def flight(spec: str):
    if spec == "~":
        return None
    rph, carrier, route = spec.split(":")
    dep, arr = route.split("-")
    return {"rph": _null(rph), "marketingairlinecode": _null(carrier),
            "departureairportcode": _null(dep), "arrivalairportcode": _null(arr)}


def _null(value: str):
    return None if value == "~" else value


def itinerary(spec: str):
    if spec == "~~":
        return None
    parts = spec.split()
    seq = None if parts[0] == "~" else int(parts[0])
    flights = [flight(p) for p in parts[1:]]
    return {"itineraryseqnbr": seq, "flights": flights}


def itineraries(spec: str):
    return [itinerary(s.strip()) for s in spec.split(";")]


BASE_ITINERARIES = ("3 1:AA:DFW-JFK 2:AA:JFK-DFW; 2 1:DL:DFW-ATL 1:DL:ATL-JFK 2:DL:JFK-DFW; "
                    "1 1:AA:DFW-JFK 2:AA:JFK-DFW; 10 1:AA:DFW-JFK 2:UA:JFK-DFW; "
                    "4 1:B6:DFW-JFK 2:B6:LGA-DFW")


def base_record(shopid: str = "S1") -> dict:
    """A valid round trip DFW-JFK searched 2015-09-11 12:00 UTC, 3 passengers."""
    return {
        "shopid": shopid,
        "rqsystimestamp": "1441972800000",
        "request": {
            "pospcc": "AB12",
            "posbookingchannel": "TN",
            "systemtimestamp": "1441972800000",
            "requesttimestampwindow": None,
            "origdest": [
                {"origairportcode": "DFW", "destairportcode": "JFK",
                 "departuredatetime": "2015-10-01T08:00:00"},
                {"origairportcode": "JFK", "destairportcode": "DFW",
                 "departuredatetime": "2015-10-08T18:00:00"},
            ],
            "passenger": [{"paxquantity": 2}, {"paxquantity": 1}],
        },
        "responseitineraries": itineraries(BASE_ITINERARIES),
        "year": "2015", "month": "09", "day": "11",
    }


def one_way(record: dict) -> dict:
    r = copy.deepcopy(record)
    r["request"]["origdest"] = r["request"]["origdest"][:1]
    return r


def frame(spark, records: list[dict]):
    return spark.createDataFrame(records, SHOP_RECORD_NARROW_DDL)


def lines_frame(spark, lines: list[str]):
    return spark.createDataFrame([(i, f"/landing/robotic/year=2015/month=9/day=11/f.csv", i + 1, l)
                                  for i, l in enumerate(lines)],
                                 "line_id long, file_path string, line_no long, line string")
