"""Model scores against a plain-Python context trie on small made-up documents."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflat.llm import language_model as lm


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


class Trie:
    """Counts of the symbols after every context, added one text at a time."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        longest = Counter()
        for text in texts:
            for context, symbol in self.symbols(text):
                longest[context, symbol] += 1
        for (context, symbol), n in longest.items():
            self.counts[context][symbol] = n
        seen = set(longest)
        for _ in range(lm.ORDER):
            shorter = Counter((context[1:], symbol) for context, symbol in seen)
            for (context, symbol), n in shorter.items():
                self.counts[context][symbol] = n
            seen = set(shorter)

    @staticmethod
    def symbols(text):
        data = (-1,) * lm.ORDER + tuple(" ".join(words_of(text)).encode()) + (-2,)
        for i in range(lm.ORDER, len(data)):
            yield data[i - lm.ORDER:i], data[i]

    def chance(self, context, symbol):
        p, out = 1.0, set()
        while True:
            here = {s: n for s, n in self.counts[context].items() if s not in out}
            total = sum(here.values())
            if symbol in here:
                return p * (here[symbol] - lm.ESCAPE) / total
            if here:
                p *= len(here) * lm.ESCAPE / total
                out |= set(here)
            if not context:
                return p / (lm.SYMBOLS - len(out))
            context = context[1:]

    def score(self, text):
        return sum(math.log10(self.chance(*s)) for s in self.symbols(text))


def check(docs, got):
    """``docs``: (doc_id, text, held_out); ``got``: result rows by doc_id."""
    training = [text for _, text, held_out in docs if not held_out]
    trie, counts = Trie(training), Counter()
    for text in training:
        counts.update(words_of(text))
        counts[None] += 1
    tokens, kinds = counts.total(), len(counts)
    for doc_id, text, held_out in docs:
        row, own = got[doc_id], [*words_of(text), None]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            bool(held_out), len(own), sum(counts[w] > 0 for w in own), tokens)
        assert row.base_score == pytest.approx(sum(
            math.log10((counts[w] + .5) / (tokens + .5 * (kinds + 1))) for w in own))
        assert row.score == pytest.approx(trie.score(text))


def made_up(chance):
    text = "".join(chance.choice("ab éN\n\t  c") for _ in range(chance.randint(0, 60)))
    return text + " " + " ".join(chance.choice(["the", "Then", "other", "aß"]) for _ in range(5))


def test_pieces_lose_and_repeat_nothing(monkeypatch):
    chance = random.Random(4)
    texts = [lm._words_only(t) for t in
             [made_up(chance) for _ in range(30)] + [None, "", "y" * 300, "z"]]

    def found():
        return Counter(pair for keys, owner in lm._pieces(texts)
                       for pair in zip(keys.tolist(), owner.tolist()))

    whole = found()
    monkeypatch.setattr(lm, "PIECE_BYTES", 40)
    assert found() == whole
    assert sum(k == lm.END_WORD for k, _ in whole.elements()) == len(texts)


@pytest.mark.parametrize("share", [0, 0.7, 1])
def test_keys_are_tallied_in_training_texts(share):
    rng = np.random.default_rng(3)
    keys, training = rng.integers(-40, 40, 500), rng.random(500) < share
    different, n = lm._tallied(keys, training)
    inside, outside = set(keys[training].tolist()), set(keys[~training].tolist())
    assert len(different) == len(n) == len(inside) + len(outside)
    found = Counter()
    for key, many in zip(different.tolist(), n.tolist()):
        found[key] += many
    assert found == Counter(keys[training].tolist()) and set(found) == inside | outside


def test_scores_match_the_trie_across_blocks(spark):
    chance = random.Random(3)
    docs = [(i, made_up(chance), i % 4 == 0) for i in range(60)]
    # Odd rows: null, empty and blank texts, one long word, an unseen alphabet.
    docs += [(100, None, False), (101, "", True), (102, " \n ", False), (103, "x" * 500, False),
             (104, "жук 漢字", True), (105, docs[1][1], None), (106, docs[1][1], False)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, held_out boolean") \
        .withColumn("block", F.lit("clash")).withColumn("key", F.lit(1))
    got = lm.score_documents(frame, F.col("held_out"), block_bytes=900)
    rows = got.collect()
    assert len(rows) == len(docs)
    check(docs, {r.doc_id: r for r in rows})


def test_chances_sum_to_one():
    trie = Trie(["the then other", "thé the a"])
    for context, _ in [*Trie.symbols("the thxn"), ((-1,) * lm.ORDER, None)]:
        assert sum(trie.chance(context, s) for s in [*range(256), -2]) == pytest.approx(1)


def test_nothing_to_learn_from_and_no_documents(spark):
    frame = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in lm.score_documents(frame, F.lit(True)).collect()}
    assert rows[1].score == pytest.approx(-10 * math.log10(lm.SYMBOLS))
    assert (rows[None].n_tokens, rows[None].n_known, rows[None].train_tokens) == (1, 0, 0)
    assert lm.score_documents(frame.limit(0), F.lit(False)).count() == 0


def test_unseen_documents_of_the_corpus_get_better_scores_than_by_word_counts(spark, tables_root):
    unseen = lm.document_scores(spark, os.path.join(tables_root, "sf0.1")).where("held_out")
    row = unseen.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert row.score > row.base
