"""Which license a text states, where several have nearly the same words."""

from __future__ import annotations

import numpy as np
import pytest

from shopflat.llm.license_texts import LICENSE_TEXTS
from shopflat.llm.licenses import align, best_per_place, find_licenses


@pytest.fixture(scope="module")
def templates(spark):
    return spark.createDataFrame([(k, t) for k, v in LICENSE_TEXTS.items() for t in v],
                                 "license string, text string")


def test_every_text_is_its_own_license(spark, templates):
    texts = [(k, t) for k, v in LICENSE_TEXTS.items() for t in v]
    docs = [(i, f"Copyright of someone.\n{t}\nAnd other words.") for i, (_, t) in enumerate(texts)]
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(i, k) for i, (k, _) in enumerate(texts)]
    assert all(r.coverage == 1.0 and r.first_word == 3 for r in rows)


def test_several_notices_and_odd_texts(spark, templates):
    gpl, mpl = LICENSE_TEXTS["GPL-2.0"][0], LICENSE_TEXTS["MPL-2.0"][0]
    docs = [(1, f"{gpl} {mpl} {gpl}"), (1, f"{gpl} {mpl} {gpl}"), (2, None), (3, ""), (4, "the license"),
            (5, "of the software " * 2000), (6, gpl.replace("useful", "of some use")), (None, mpl)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {}
    for r in find_licenses(frame, templates).orderBy("first_word").collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert found == {1: ["GPL-2.0"] * 2 + ["MPL-2.0"] * 2 + ["GPL-2.0"] * 2, 6: ["GPL-2.0"],
                     None: ["MPL-2.0"]}
    assert find_licenses(frame.limit(0), templates).count() == 0
    assert find_licenses(frame, templates.limit(0)).count() == 0


def test_alignment_equals_the_longest_common_sequence():
    rng = np.random.default_rng(2)
    for _ in range(60):
        a, b = (rng.integers(0, 4, rng.integers(1, 8)).tolist() for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert align(a, b, 0)[0] == table[-1, -1]


def test_overlapping_matches_leave_the_best():
    long, short, other = ("A", 0, 40, 40, 1.0), ("A", 0, 7, 7, 1.0), ("B", 1, 40, 39, 0.97)
    assert best_per_place([short, other, ("C", 40, 47, 7, 1.0), long]) == [long, ("C", 40, 47, 7, 1.0)]
