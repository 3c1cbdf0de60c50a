"""Language labels, benchmark passages, licenses, lines, pseudonyms, chats and neighbours."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopflat.llm import decontamination
from shopflat.llm.chat import render_conversations
from shopflat.llm.decontamination import drop_contaminated, find_passages, plain
from shopflat.llm.language import count_lexicons, document_languages, fit_on_rest, identify, keep_identified
from shopflat.llm.licenses import find_licenses
from shopflat.llm.neighbours import embedding_neighbours, nearest_neighbours
from shopflat.llm.pseudonyms import permute_digits, pseudonymise

DOC = "doc_id long, text string, n int"
PASSAGE = "The quick brown fox jumps over the lazy dog near the old river bank every single morning"


def texts(spark, *values):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)], DOC)


def test_held_out_languages(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = document_languages(spark, tables).join(docs.select("doc_id", "lang"), "doc_id") \
        .where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    model = fit_on_rest(docs)
    odd = texts(spark, None, "", "12 -- !", "the thing and that", "x" * 100_000)
    found = {r.doc_id: r for r in identify(odd, model).collect()}
    assert [found[i].lang_pred == "und" for i in range(5)] == [True, True, True, False, False]
    assert {r.doc_id for r in keep_identified(odd, model).collect()} >= {3}


def test_lexicon_does_not_depend_on_batches(spark):
    rows = spark.createDataFrame([("one two", "en"), ("two three", "en")], "text string, lang string")
    together, apart = (count_lexicons(rows.repartition(n), 10)
                       for n in (1, 2))
    assert len(together["en"]) == 1 and list(together["en"]) == list(apart["en"])


def test_language_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify(empty, fit_on_rest(empty)).count() == 0


def test_benchmark_passages(spark):
    edited = PASSAGE.replace("lazy", "hazy").replace("old ", "")
    docs = texts(spark, None, "", "Some words. " + PASSAGE.upper() + "! more", "a b " + edited,
                 "quick brown foxes like river banks, every morning or so, near a dog", PASSAGE[:30])
    benchmark = spark.createDataFrame([(7, PASSAGE), (7, PASSAGE), (8, None), (9, "short")],
                                      "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r.edits for r in find_passages(docs, benchmark).collect()}
    assert set(rows) == {(2, 7), (3, 7)} and rows[2, 7] == 0
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {0, 1, 4, 5}
    assert find_passages(docs, benchmark.limit(0)).count() == 0


def test_text_near_an_item_is_read_once(monkeypatch):
    class Here:
        """Rows that the search reads in this process."""
        def mapInArrow(self, search, schema):
            batch = pa.RecordBatch.from_pydict({"doc_id": [1], "plain": [text]})
            return [row for found in search(iter([batch])) for row in found.to_pylist()]

    read, nearest_end = [], decontamination.nearest_end
    monkeypatch.setattr(decontamination, "nearest_end",
                        lambda places, size, near, anchored=False:
                        read.append(0 if anchored else len(near)) or nearest_end(places, size, near, anchored))
    item = PASSAGE.lower()
    text = f"some other words come first {item} and others follow it until the end"
    assert decontamination._search(Here(), [(7, item)], 0.15) == [
        {"doc_id": 1, "item_id": 7, "start": 28, "edits": 0}]
    assert sum(read) <= len(text)


def test_benchmark_passages_at_the_most_edits(spark, tables_root):
    # The passages are benchmark items with edits made up for the test.
    benchmark = spark.read.parquet(os.path.join(tables_root, "sf0.1", "benchmark.parquet"))
    rng, rows = np.random.default_rng(6), []
    for item_id, text in benchmark.select("item_id", plain("text")).collect():
        letters = list(text)
        for _ in range(int(0.15 * len(text))):
            at, kind = rng.integers(len(letters)), rng.integers(3)
            letters[at:at + (kind > 0)] = ["x"] if kind < 2 else []
        rows.append((item_id, f"Other words before {''.join(letters)} and after it", 1))
    found = find_passages(spark.createDataFrame(rows, DOC), benchmark).where("doc_id = item_id")
    assert found.count() >= 0.98 * len(rows)


def test_licenses(spark):
    docs = texts(spark, None, "", "Text.\nLicensed under the Apache License, Version 2.0.\nMore",
                 "licensed under the new apache license version 2.0", "under the license of apaches")
    templates = spark.createDataFrame(
        [("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("none", None)],
        "license string, text string")
    rows = {r.doc_id: r for r in find_licenses(docs, templates).collect()}
    assert set(rows) == {2, 3}
    assert (rows[2].first_word, rows[2].end_word, rows[2].coverage) == (1, 9, 1.0)


def test_pseudonyms_keep_format_and_come_back(spark):
    # All personal values are made up for the test.
    text = "+1 (017) 555-0100, 203.0.113.9, 2016-02-29, 4111111111111111 and 4111111111111111"
    docs = texts(spark, text, None, "", "clean 12, 3.5 and 2016-02-31", "a@b.example 999.1.1.1")
    hidden = pseudonymise(docs, "key")
    rows = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert rows[1:4] == [None, "", "clean 12, 3.5 and 2016-02-31"]
    first, second = rows[0].split(", ")[-1].split(" and ")
    assert first == second != "4111111111111111"
    assert spark.range(1).select(F.expr(f"luhn_check('{first}')")).first()[0]
    back = pseudonymise(hidden, "key", back=True).orderBy("doc_id").collect()
    assert back[0].text == text


def test_more_formats_of_personal_values(spark):
    # All values are made up for the test. The last ones are no personal values.
    values = ["4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "(017) 555-0100",
              "017-555-0100", "29.02.2016", "2016/02/29", "4222222222222", "1441972800000",
              "4111 1111 1111 1112", "1234567890123456", "31.02.2016", "1.2.3", "10/12/2016", "12-34-5678"]
    hidden = pseudonymise(texts(spark, *values, *(f"x {v}, {v}." for v in values)), "key")
    got = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert [a != b for a, b in zip(values, got)] == [True] * 8 + [False] * 7
    for value, new, twice in zip(values, got, got[len(values):]):
        assert twice == f"x {new}, {new}."
        assert re.sub(r"\d", "9", value) == re.sub(r"\d", "9", new)
    assert got[0].replace(" ", "") == got[1].replace("-", "")
    back = [r.text for r in pseudonymise(hidden, "key", back=True).orderBy("doc_id").collect()]
    assert back[:len(values)] == values
    assert pseudonymise(hidden.limit(0), "key").count() == 0
    with pytest.raises(ValueError):
        pseudonymise(hidden, "")


def test_pseudonyms_are_a_permutation(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("digits"))
    changed = numbers.select("digits", permute_digits(F.col("digits"), "key").alias("new"))
    assert changed.select("new").distinct().count() == 10_000
    assert changed.where(permute_digits(F.col("new"), "key", back=True) != F.col("digits")).count() == 0


def test_snapshots_collapse(spark):
    # Made-up turns: 2 continues 1, 3 repeats 2, 4 differs in its first turn.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "<|im_end|>"),
             (3, 0, "user", "hi"), (3, 5000, "assistant", "<|im_end|>"), (4, 0, None, None),
             (4, 0, None, None), (None, 1, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in render_conversations(frame).collect()}
    assert set(rows) == {2, 4} and (rows[2].n_turns, rows[4].n_turns) == (2, 1)
    assert rows[2].text.count("<|im_end|>") == 2
    assert render_conversations(frame.limit(0)).count() == 0


def test_neighbours(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.1")
    data = {r.vec_id: np.array(r.embedding, dtype=float)
            for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    ids, found = np.array(list(data)), {}
    for r in embedding_neighbours(spark, tables).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
        assert r.score == pytest.approx(data[r.query_id] @ data[r.vec_id], abs=1e-12)
    vectors, hits = np.stack(list(data.values())), 0
    for query, ranks in found.items():
        scores = np.where(ids == query, -np.inf, vectors @ data[query])
        hits += len(set(ids[np.argsort(-scores)[:20]]) & set(ranks.values()))
        assert sorted(ranks) == list(range(1, 21))
    assert len(found) == sum(i % 20 == 0 for i in ids) and hits / (20 * len(found)) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None),
            (5, [float("nan"), 1.0]), (6, [1.0, None]), (7, [2.0]), (8, [-1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 1.0), (8, -1.0)]
    assert nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0
