"""Repeated strings against a plain version that looks at every start."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from shopflat.llm.repeats import documents_without_repeats, remove_repeats


def plain_runs(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        runs: list[tuple[int, int]] = []
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                if runs and i <= runs[-1][1]:
                    runs[-1] = (runs[-1][0], i + length)
                else:
                    runs.append((i, i + length))
        result.append(runs)
    return result


def test_odd_texts(spark):
    import random
    draw = random.Random(2)
    text = "".join(draw.choice("abcdé ") for _ in range(900))
    edited = text[:300] + "X" + text[301:500] + "YY" + text[500:]
    texts = [text, text, edited, None, "", "short", "a" * 300, text[100:170], "z" + text[95:180] + "z",
             text[:40] * 5, "ü" * 90, edited[::-1]]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, row int").drop("row")
    keyed = {r.row: i for i, r in enumerate(
        frame.selectExpr("xxhash64(doc_id, text) AS row", "doc_id").orderBy("doc_id").collect())}
    for length in (64, 100):
        want = plain_runs(texts, length)
        got = {keyed[r.row]: [(x.begin, x.end) for x in r.runs]
               for r in remove_repeats(frame, length).collect()}
        assert [got.get(i, []) for i in range(len(texts))] == want


def test_whole_table(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect()
    rows = {r.doc_id: r for r in documents_without_repeats(spark, tables).collect()}
    for doc, runs in zip(docs, plain_runs([d.text for d in docs], 400)):
        data, row = (doc.text or "").encode(), rows[doc.doc_id]
        bounds = [0, *(x for run in runs for x in run), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (
            len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest())
