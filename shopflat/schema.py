"""Schemas, defaults and counter names of the shopping-log jobs."""

from __future__ import annotations

# Booking channels accepted by default (exact, case-sensitive match).
DEFAULT_CHANNELS = (
    "1S", "CSI", "EXPD", "GTHR", "LMC", "SABREPAC", "TN", "TTRIP", "TVLYEU", "TVLY", "TVLYTEST",
)

# A departure must fall within this many days from the shop date.
DEFAULT_DATE_RANGE_DAYS = 363

# Agency codes are exactly this many characters long.
PCC_LENGTH = 4

# An agency code ending in one of these characters is rejected.
PCC_BAD_EXTENSIONS = ("6", "8", "D")

ONE_WAY = "ONE-WAY"
ROUND_TRIP = "ROUND-TRIP"

# Request rules, in the order they are evaluated; the first failing rule wins.
# NULL_SHOP_ID guards records without an id and is reported only when it occurs.
REQUEST_RULES = (
    "NULL_SHOP_ID",
    "EMPTY_REQUEST",
    "EMPTY_ITINERARIES",
    "WRONG_PCC_LEN",
    "INCORRECT_PCC",
    "WRONG_PCC_EXTENSION",
    "WRONG_POS_BOOKING_CHANNEL",
    "EMPTY_SHOP_DATE",
    "EMPTY_ORIG_DEST_INFO",
    "UNKNOWN_TRIP_TYPE",
    "NULL_ORIG_DEST_RECS",
    "WRONG_OUT_DEP_DATE",
    "OUT_DEP_DATE_NOT_IN_RANGE",
    "OPEN_JAW_FLIGHTS",
    "WRONG_IN_DEP_DATE",
    "IN_DEP_DATE_NOT_IN_RANGE",
    "NO_LIFE_FLIGHT",
)

# Run counters in their declared (reporting) order.
RUN_COUNTERS = (
    "RECORDS_NUMBER",
    "EMPTY_REQUEST",
    "EMPTY_ORIG_DEST_INFO",
    "NULL_ORIG_DEST_RECS",
    "WRONG_OUT_DEP_DATE",
    "OUT_DEP_DATE_NOT_IN_RANGE",
    "WRONG_IN_DEP_DATE",
    "IN_DEP_DATE_NOT_IN_RANGE",
    "NO_LIFE_FLIGHT",
    "OPEN_JAW_FLIGHTS",
    "EMPTY_SHOP_DATE",
    "EMPTY_ITINERARIES",
    "WRONG_POS_BOOKING_CHANNEL",
    "WRONG_PCC_LEN",
    "INCORRECT_PCC",
    "WRONG_PCC_EXTENSION",
    "UNKNOWN_TRIP_TYPE",
    "EMPTY_FLIGHTS",
    "DIFFERENT_MARKETING_CARRIER",
    "AIRPORT_MISMATCH",
    "NULL_FLIGHT",
)

# Itinerary screening verdicts.
EMPTY_FLIGHTS = "EMPTY_FLIGHTS"
DIFFERENT_MARKETING_CARRIER = "DIFFERENT_MARKETING_CARRIER"
AIRPORT_MISMATCH = "AIRPORT_MISMATCH"
ACCEPTED = "ACCEPTED"
ITINERARY_COUNTERS = (EMPTY_FLIGHTS, DIFFERENT_MARKETING_CARRIER, AIRPORT_MISMATCH, "NULL_FLIGHT")

# Everything the extract and the flatten read from a search record. Reading
# through this schema keeps the scan narrow (nested fields included) and accepts
# both record versions, with and without ``itinerarysource``.
SHOP_RECORD_NARROW_DDL = """
shopid string,
rqsystimestamp string,
request struct<
  pospcc:string, posbookingchannel:string, systemtimestamp:string, requesttimestampwindow:string,
  origdest:array<struct<origairportcode:string, destairportcode:string, departuredatetime:string>>,
  passenger:array<struct<paxquantity:int>>>,
responseitineraries array<struct<
  itineraryseqnbr:int,
  flights:array<struct<rph:string, marketingairlinecode:string,
    departureairportcode:string, arrivalairportcode:string>>>>,
year string, month string, day string
"""

# The same with the fares and flying times of the offers.
SHOP_RECORD_FARES_DDL = SHOP_RECORD_NARROW_DDL.replace(
    "itineraryseqnbr:int,",
    "itineraryseqnbr:int, totalfare:array<struct<amount:double, currencycode:string>>,",
).replace("flights:array<struct<", "flights:array<struct<elapsedtimemin:int, ")

ROBOTIC_TABLE_DDL = "shopid string, roboticshopindicator string, year int, month int, day int"

EXTRACT_COLUMNS = (
    "shopid", "pospcc", "shopdate", "origairportcd", "destairportcd", "outdepdate", "indepdate",
    "totalpaxcount", "itinerarycount", "airlinecd", "carrierrank", "carriershare",
    "roboticshopindicator",
)

FLATTEN_COLUMNS = (
    "shopid", "pospcc", "shopdatestr", "origairportcd", "destairportcd", "outdepdate", "indepdate",
    "totalpaxcount", "itinerarycount", "airlinecd", "itineraryseqnbr", "carriershare",
    "roboticshopindicator",
)

# Global order of the flatten table: the indicator first, then the other columns.
FLATTEN_ORDER = ("roboticshopindicator",) + FLATTEN_COLUMNS[:-1]

REQUEST_TABLE_COLUMNS = ("shopid", "airlinecd", "shopdate", "paxcount", "roboticshoppingind")
RESPONSE_TABLE_COLUMNS = ("shopid", "airlinecd", "shopdate", "rank", "share")
