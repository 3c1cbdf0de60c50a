"""Ranked search against a plain-Python version that scores every document for every item."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from shopflat.llm import search as s

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(TERM.findall(lower))


def ranked(docs, items, top=10):
    counts = [(doc_id, terms_of(text)) for doc_id, text in docs]
    holding = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in set(items):
        found = []
        for doc_id, c in counts:
            if doc_id is None or not c:
                continue
            m = 100 - 75 + 75 * c.total() * holding // total
            score = sum(n * math.floor(1000 * math.log((2 * holding + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t, n in terms_of(text).items() if c[t])
            if score > 0:
                found.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score)
                 for rank, (score, doc_id) in enumerate(sorted(found)[:top], 1)]
    return Counter(rows)


def test_small_tables_match_scoring_of_all_documents(spark, monkeypatch):
    chance = random.Random(8)
    words = ["the", "of", "The", "x1", "été", "É", "na\tïve", "a-b", "漢字", "rare"] \
        + [f"w{i}" for i in range(30)]

    def text():
        return " ".join(chance.choices(words, k=chance.randint(0, 30)))

    docs = [(i, text()) for i in range(200)]
    # Odd rows: no text, no id, copies that tie, no terms.
    docs += [(300, None), (None, "the rare x1"), (301, docs[5][1]), (5, docs[5][1]), (302, " -- ")]
    items = [(i, text()) for i in range(40)] + [(90, None), (91, "!?"), (92, "unseen"), (3, "of the")]
    items += [items[0]]
    monkeypatch.setattr(s, "ITEMS", 15)
    got = s.search(spark.createDataFrame(docs, "doc_id long, text string").selectExpr(
        "*", "1 as n", "'x' as terms", "2 as item"),
        spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, got.collect())) == ranked(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert s.search(docs.limit(0), items).count() == 0
    assert s.search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in s.search(docs, items).collect()] == [(1, 1, 1)]


def test_sums_are_shared_between_items():
    items = [Counter({t: 1 for t in (*range(s.GROUP), 100 + i)}) for i in range(20)]
    # The common terms are added up once for all items.
    assert sum(level.shape[1] for level in s.SharedSums(items).levels) == s.GROUP - 1


def test_whole_tables(spark, tables_root):
    import pyarrow.parquet as pq
    folder = os.path.join(tables_root, "sf0.001")
    docs, items = (pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns)
                   for name, columns in (("documents", ["doc_id", "text"]),
                                         ("benchmark", ["item_id", "text"])))

    def rows(table):
        return list(zip(*(c.to_pylist() for c in table.columns)))

    assert Counter(map(tuple, s.benchmark_sources(spark, folder).collect())) \
        == ranked(rows(docs), rows(items))
