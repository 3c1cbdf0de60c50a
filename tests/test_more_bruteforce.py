"""More queries against plain-Python versions over the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from test_bruteforce import parsed_feed, reason, summary, tally, walk

from shopflat import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _got(df):
    return Counter(tuple(r) for r in df.collect())


def _close(got, want):
    def norm(c):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in k)
                       for k in c.elements())
    return norm(got) == norm(want)


def test_pcc_volume_and_passenger_mix(spark, folder):
    records = _table(folder, "shop_records")
    volume = defaultdict(lambda: [0, 0])
    mix = Counter()
    for r in records:
        req = r["request"] or {}
        key = (r["year"], r["month"], r["day"], req.get("pospcc"))
        volume[key][0] += 1
        if reason(r) is None:
            volume[key][1] += 1
            mix[(req.get("posbookingchannel"), summary(r)[7])] += 1
    assert _got(jobs.pcc_daily_volume(spark, folder)) == Counter(
        {k + tuple(v): 1 for k, v in volume.items()})
    assert _got(jobs.passenger_mix_by_channel(spark, folder)) == Counter(
        {k + (v,): 1 for k, v in mix.items()})


def test_approximate_queries_within_bounds(spark, folder):
    records = _table(folder, "shop_records")
    ids = defaultdict(set)
    for r in records:
        if r["shopid"] is not None:
            ids[(r["year"], r["month"], r["day"], (r["request"] or {}).get("pospcc"))].add(
                r["shopid"])
    got = {tuple(row[:4]): row[4] for row in jobs.approx_distinct_searches_by_pcc(
        spark, folder).collect()}
    assert set(got) == set(ids)
    assert all(abs(got[k] - len(v)) <= 0.1 * len(v) for k, v in ids.items())

    counts = defaultdict(list)
    routes = defaultdict(Counter)
    for r in records:
        if reason(r) is None:
            s = summary(r)
            counts[(r["year"], r["month"], r["day"])].append(s[8])
            routes[s[2]][(s[3], s[4])] += 1
    for row in jobs.approx_itinerary_count_quantiles(spark, folder).collect():
        values = sorted(counts[(row.year, row.month, row.day)])
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)
    reported = {(row.shopdate, row.origairportcd, row.destairportcd): row.est_searches
                for row in jobs.heavy_hitter_routes(spark, folder).collect()}
    for day, per_route in routes.items():
        total = sum(per_route.values())
        for route, c in per_route.items():
            key = (day,) + route
            if c >= 0.01 * total:
                assert key in reported and abs(reported[key] - c) <= 0.1 * c
            if c < 0.005 * total:
                assert key not in reported


def test_share_trend_and_feed_disagreement(spark, folder):
    shares = {(r.airlinecd, r.shopdate): r.offer_share
              for r in jobs.daily_carrier_offer_share(spark, folder).collect()
              if r.airlinecd is not None}
    want = Counter()
    for (carrier, day), share in shares.items():
        earlier = sorted(d for c, d in shares if c == carrier and d < day)
        prev = shares[(carrier, earlier[-1])] if earlier else None
        want[(carrier, day, share, prev, None if prev is None else share - prev)] += 1
    assert _close(_got(jobs.carrier_share_trend(spark, folder)), want)

    feed = parsed_feed([r["line"] for r in _table(folder, "robotic_feed_lines")])
    table = {}
    for v in _table(folder, "robotic_shopping"):
        if v["shopid"] is None:
            continue
        table.setdefault(v["shopid"], None)
        if v["roboticshopindicator"] is not None:
            cur = table[v["shopid"]]
            ind = v["roboticshopindicator"]
            table[v["shopid"]] = min(cur, ind) if cur else ind
    want = Counter((s, feed.get(s), table.get(s)) for s in set(feed) | set(table)
                   if feed.get(s) != table.get(s))
    assert _got(jobs.robot_verdict_disagreement(spark, folder)) == want


def test_load_reconcile(spark, folder):
    loaded = [tuple(r.values()) for r in _table(folder, "request_loaded")]
    new = [(row[0], row[9], row[2], row[7], row[12]) for row in _extract(folder)]
    old_c, new_c = Counter(loaded), Counter(new)
    old_ids = Counter(r[0] for r in loaded)
    new_ids = Counter(r[0] for r in new)
    want = Counter()
    for shop in set(old_ids) & set(new_ids):
        common = sum(min(old_c[k], new_c[k]) for k in old_c if k[0] == shop)
        want[(shop, old_ids[shop], new_ids[shop], common)] += 1
    assert _got(jobs.request_load_reconcile(spark, folder)) == want


def _extract(folder):
    feed = parsed_feed([r["line"] for r in _table(folder, "robotic_feed_lines")])
    rows = []
    for r in _table(folder, "shop_records"):
        if reason(r) is None:
            for carrier, rank, share in tally(walk(r)):
                rows.append(summary(r) + (carrier, rank, share, feed.get(r["shopid"], "")))
    return rows


def _path_date(path):
    nums = {}
    for key in ("year", "month", "day"):
        m = re.search(r"(?:^|/)" + key + r"=([0-9]+)", path)
        if not m:
            return None
        nums[key] = int(m.group(1))
    try:
        return dt.date(nums["year"], nums["month"], nums["day"])
    except ValueError:
        return None


def test_landing_inventory_and_unprocessed_files(spark, folder):
    files = _table(folder, "landed_files")
    runs = _table(folder, "job_runs")
    data = []
    for f in files:
        name = f["file_path"].rsplit("/", 1)[-1]
        if name and name != "_SUCCESS" and not name.endswith("._COPYING_"):
            date = _path_date(f["file_path"])
            if date is not None:
                data.append((f, date))
    per_path = {}
    for f, date in data:
        key = (f["feed"], date, f["file_path"])
        size, landed = per_path.get(key, (f["size_bytes"], f["landed_at"]))
        per_path[key] = (max(size, f["size_bytes"]), max(landed, f["landed_at"]))
    inventory = defaultdict(lambda: [0, 0, None])
    for (feed, date, _), (size, landed) in per_path.items():
        item = inventory[(feed, date)]
        item[0] += 1
        item[1] += size
        item[2] = landed if item[2] is None else max(item[2], landed)
    assert _got(jobs.day_input_inventory(spark, folder)) == Counter(
        {k + tuple(v): 1 for k, v in inventory.items()})

    done = {}
    for run in runs:
        if run["pipeline"] == "extract" and run["status"] == "SUCCESS" and run["finished_at"]:
            done[run["run_date"]] = max(done.get(run["run_date"], run["finished_at"]),
                                        run["finished_at"])
    want = Counter()
    for f, date in data:
        at = done.get(date.strftime("%Y%m%d"))
        if at is None or f["landed_at"] > at:
            want[(f["file_path"], f["feed"], date, f["landed_at"])] += 1
    assert _got(jobs.unprocessed_landed_files(spark, folder)) == want


def test_agency_sessions(spark, folder):
    gap = 30 * 60 * 1000
    per = defaultdict(list)
    for r in _table(folder, "shop_records"):
        pcc = (r["request"] or {}).get("pospcc")
        text = r["rqsystimestamp"]
        if pcc is not None and text is not None and re.fullmatch(r"[0-9]+", text):
            per[pcc].append(int(text))
    want = Counter()
    epoch = dt.datetime(1970, 1, 1)
    for pcc, times in per.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                want[(pcc, epoch + dt.timedelta(milliseconds=start),
                      epoch + dt.timedelta(milliseconds=prev), n)] += 1
                start, n = t, 0
            prev = t
            n += 1
        want[(pcc, epoch + dt.timedelta(milliseconds=start),
              epoch + dt.timedelta(milliseconds=prev), n)] += 1
    assert _got(jobs.pcc_search_sessions(spark, folder)) == want
