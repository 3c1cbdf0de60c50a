"""Packing: ids against the tokenizers library, cuts, and best fit against a one-by-one version."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopflat.llm.packing import best_fit_rounds, cut, pack_documents, packed_documents

TEXTS = ["", None, "one", "one", "Zwei Wörter, été!  \n\n\ttabs", "it's 42 <|endoftext|> now", "x" * 500,
         "word " * 9000, "日本語 🙂", " " * 1_500_000 + "a<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def check(rows, docs, ids_of, capacity):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(docs)
    for doc_id, text in docs.items():
        ids = ids_of(text)
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [(r.start, r.length) for r in pieces] == cut(len(ids), capacity)
        for r in pieces:
            part = np.array(ids[r.start:r.start + r.length], dtype="<u4")
            assert r.ids_crc32 == zlib.crc32(part.tobytes())
    for rows_in in by_sequence.values():
        end = 0
        for r in sorted(rows_in, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= capacity
    return len(by_sequence)


def test_odd_texts_round_trip(spark, ids_of):
    docs = dict(enumerate(TEXTS))
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs.items()],
                                  "doc_id long, text string, sequence_id int")
    for capacity in (2048, 16):
        check(pack_documents(frame, capacity=capacity).collect(), docs, ids_of, capacity)


def test_repeated_rows_and_null_ids_are_packed_too(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert Counter(r.doc_id for r in pack_documents(frame).collect()) == {1: 2, None: 1}
    assert pack_documents(frame.limit(0)).count() == 0


def test_table_needs_few_sequences(spark, tables_root, ids_of):
    tables = os.path.join(tables_root, "sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    used = check(packed_documents(spark, tables).collect(), docs, ids_of, 2048)
    least = -(-sum(len(ids_of(t)) for t in docs.values()) // 2048)
    assert used <= 1.02 * least + 1


def test_rounds_equal_one_by_one_best_fit():
    random = np.random.default_rng(3)
    for capacity in (10, 64):
        lengths = random.integers(1, capacity + 1, 400)
        gaps = []
        for length in sorted(lengths, reverse=True):
            fitting = [g for g in gaps if g >= length]
            gap = min(fitting) if fitting else capacity
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
        counts = {int(k): int(v) for k, v in Counter(lengths).items()}
        rounds = best_fit_rounds(counts, capacity)
        sequences = set()
        for (length, rank, first, each, _), after in zip(rounds, [*rounds[1:], (None,)]):
            many = (after[1] if after[0] == length else counts[length]) - rank
            sequences |= {first + k // each for k in range(many)}
        assert len(sequences) == len(gaps)
