"""Language of every document, read off the words with a conditional random field.

A document may switch language on the way, so single words are labelled, not
documents. Each word gets a score per language from its features: the letter
groups in it, its beginning and end, and the languages whose lexicon holds it.
A linear chain joins neighbouring words by learned transition scores, and the
forward-backward algorithm turns both into the probability of each language for
each word. A document's language is the one with the largest expected share of
its words; that share is its score.

Learning uses only texts with a known language that the caller allows. The
lexicons are counted over all of them; the weights are fitted on a bounded
sample, with runs of different languages joined so that switches are learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflat.llm.staging import SMALL_BATCH, staged
from shopflat.llm.words import mix
from shopflat.sources.tables import read_table

UNKNOWN = "und"
CHAIN = 256          # words per chain; longer texts are read as several chains
SLICE = 1 << 18      # characters whose features are held at once
BUCKETS = 1 << 18    # hashed features


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray       # (BUCKETS, languages) score of each hashed feature
    transitions: np.ndarray   # (languages, languages) score of each step
    lexicon: np.ndarray       # sorted hashes of the words in any lexicon
    memberships: np.ndarray   # for each of them, its feature


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def split_words(text: str) -> list[str]:
    """The words of a text: runs of letters."""
    return "".join(c if c.isalpha() else " " for c in text).split()


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter-group features of all words of the texts.

    Returns the features, the first feature of each word, the words' hashes and
    the number of words of each text. A word is a run of letters, in lower case.
    """
    joined = "\n" + "\n".join(texts) + "\n\n"
    lowered = joined.lower()
    joined = lowered if len(lowered) == len(joined) else "".join(
        c.lower()[0] for c in joined)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    at = np.flatnonzero(letter)
    first = np.flatnonzero(letter[at] & ~letter[at - 1])
    ends = np.cumsum([1 + len(t) for t in texts])
    counts = np.diff(np.searchsorted(at[first], ends), prepend=0)
    padded = np.where(letter, codes, 0).astype(np.uint64)
    before, here, after = padded[at - 1], padded[at], padded[at + 1]
    triples = (before << np.uint64(42)) | (here << np.uint64(21)) | after
    spread = triples * np.uint64(0x9E3779B97F4A7C15)
    features = (spread >> np.uint64(46)).astype(np.int64)
    if not first.size:
        return features, first, spread[:0], counts
    place = np.arange(at.size) - np.repeat(first, np.diff(np.append(first, at.size)))
    hashes = mix(np.add.reduceat((spread ^ (spread >> np.uint64(29)))
                                 * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)), first))
    return features, first, hashes, counts


def affix_features(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two features a word: its first and its last three letters."""
    last = np.append(first[1:], features.size) - 1
    begin = features[first] * 31 + features[np.minimum(first + 1, last)] * 7 + 1
    end = features[last] * 37 + features[np.maximum(last - 1, first)] * 11 + 2
    return np.stack([begin, end], axis=1) % BUCKETS


def lexicon_features(hashes: np.ndarray, model: Model) -> np.ndarray:
    """The feature of the set of languages whose lexicon holds the word."""
    if not model.lexicon.size:
        return np.zeros(hashes.size, dtype=np.int64)
    at = np.minimum(np.searchsorted(model.lexicon, hashes), model.lexicon.size - 1)
    return np.where(model.lexicon[at] == hashes, model.memberships[at], 0)


def emissions(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each word's score per language, and the number of words of each text."""
    features, first, hashes, counts = word_features(texts)
    if not first.size:
        return np.zeros((0, len(model.languages)), dtype=np.float32), counts
    scores = np.add.reduceat(model.weights[features], first, axis=0)
    scores += model.weights[affix_features(features, first)].sum(axis=1)
    scores += model.weights[lexicon_features(hashes, model)]
    return scores, counts


def forward_backward(scores: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, given its whole chain and
    given the chain up to the word.

    The chains, of ``lengths`` words, lie one after another and are walked side by side.
    """
    order = np.argsort(-lengths, kind="stable")
    start = (np.cumsum(lengths) - lengths)[order]
    active = [int(n) for n in np.searchsorted(-lengths[order], -np.arange(1, lengths.max() + 1),
                                              side="right")]
    step = np.exp(transitions - transitions.max())
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead = np.empty_like(local)
    state = np.ones((lengths.size, scores.shape[1]), dtype=local.dtype)
    for t, n in enumerate(active):
        rows = start[:n] + t
        state = (state[:n] @ step if t else state[:n]) * local[rows]
        state /= state.sum(axis=1, keepdims=True)
        ahead[rows] = state
    result = np.empty_like(local)
    back = np.ones((lengths.size, scores.shape[1]), dtype=local.dtype)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        rows = start[:n] + t
        joint = ahead[rows] * back[:n]
        result[rows] = joint / joint.sum(axis=1, keepdims=True)
        message = (back[:n] * local[rows]) @ step.T
        back[:n] = message / message.sum(axis=1, keepdims=True)
    return result, ahead


def step_probabilities(found: np.ndarray, ahead: np.ndarray, after: np.ndarray,
                       transitions: np.ndarray) -> np.ndarray:
    """Probability of each pair of languages for the words ``after`` and those before them.

    Given a word's language, the one before depends only on the chain up to it.
    """
    joint = ahead[after - 1][:, :, None] * np.exp(transitions - transitions.max())
    return joint / joint.sum(axis=1, keepdims=True) * found[after][:, None, :]


def word_probabilities(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for every word, and each text's word count."""
    scores, counts = emissions(texts, model)
    if not len(scores):
        return scores, counts
    chains = np.concatenate([np.full(n // CHAIN + 1, CHAIN) for n in counts])
    ends = np.cumsum(counts // CHAIN + 1)
    chains[ends - 1] = counts % CHAIN
    return forward_backward(scores, chains[chains > 0], model.transitions)[0], counts


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


SPANS = pa.list_(pa.struct([("word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))


def identify(docs: DataFrame, model: Model, spans: bool = True) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and, with ``spans``, the runs of words
    of one language (first word, number of words, language) of every row.

    Only the text is looked at. Null texts and texts without a letter get
    ``und``, score 0 and no spans.
    """
    names = np.array(model.languages, dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            languages, shares, runs = [], [], []
            for begin, end in _slices(texts):
                part = [t or "" for t in texts[begin:end]]
                words, counts = word_probabilities(part, model)
                at = 0
                for n in counts:
                    if not n:
                        languages.append(UNKNOWN), shares.append(0.0), runs.append([])
                        continue
                    own = words[at:at + n]
                    at += n
                    mean = own.mean(axis=0, dtype=np.float64)
                    best = int(mean.argmax())
                    languages.append(names[best]), shares.append(float(min(1.0, mean[best])))
                    if spans:
                        most = own.argmax(axis=1)
                        cuts = np.flatnonzero(np.diff(most, prepend=-1))
                        runs.append([{"word": int(a), "words": int(b - a), "lang": names[most[a]]}
                                     for a, b in zip(cuts, np.append(cuts[1:], n))])
            columns = [batch["doc_id"], pa.array(languages, pa.string()),
                       pa.array(shares, pa.float64())]
            if spans:
                columns.append(pa.array(runs, SPANS))
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "lang_pred", "score", "spans"][:len(columns)])

    schema = "doc_id long, lang_pred string, score double"
    if spans:
        schema += ", spans array<struct<word: int, words: int, lang: string>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(label, schema)


def count_lexicons(texts: DataFrame, size: int) -> dict[str, np.ndarray]:
    """The hashes of the ``size`` most frequent words of each language, counted
    over all rows (``text``, ``lang``); words that occur only once in them are left out."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, language in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                by_language.setdefault(language, []).append(text)
            for language, own in by_language.items():
                for begin, end in _slices(own):
                    words, many = np.unique(word_features(own[begin:end])[2], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(words), pa.string()),
                         pa.array(words.view(np.int64)), pa.array(many)],
                        names=["lang", "word", "n"])

    totals = texts.mapInArrow(counts, "lang string, word long, n long") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).where("n > 1")
    # First the leading words of each part of a language, so that no task ranks all its words.
    top = totals.withColumn("part", F.pmod("word", F.lit(256)))
    for keys in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "word"))
        top = top.withColumn("rank", rank).where(F.col("rank") <= size)
    lexicons: dict[str, list[int]] = {}
    for row in top.select("lang", "word").toLocalIterator():
        lexicons.setdefault(row["lang"], []).append(row["word"])
    return {k: np.array(v, dtype=np.int64).view(np.uint64) for k, v in lexicons.items()}


def _sequences(samples: dict[int, list[str]], length: int, random: np.random.Generator):
    """Runs of words, half of them joined from two languages, and their labels."""
    words = {k: [split_words(t) for t in texts] for k, texts in samples.items()}
    texts, labels = [], []
    for label, own in words.items():
        for text in own:
            for begin in range(0, len(text) - length + 1, length) or (0,):
                run = text[begin:begin + length]
                if not run:
                    continue
                marks = [label] * len(run)
                if len(words) > 1 and random.random() < 0.5:
                    other = random.choice([k for k in words if k != label])
                    guest = words[other][random.integers(len(words[other]))]
                    cut = int(random.integers(1, length))
                    skip = int(random.integers(0, max(1, len(guest) - length)))
                    guest = guest[skip:skip + length - cut]
                    run, marks = run[:cut] + guest, marks[:cut] + [other] * len(guest)
                texts.append(" ".join(run))
                labels.append(marks)
    return texts, labels


def fit(labelled: DataFrame, texts_per_language: int = 400, characters_per_text: int = 2400,
        lexicon_size: int = 2000, passes: int = 6, seed: int = 11) -> Model:
    """Learn a model from ``labelled`` (``doc_id``, ``text``, ``lang``).

    The weights are fitted on at most ``texts_per_language`` texts a language,
    and ``characters_per_text`` consecutive characters from a random place in
    each; rows without text or language are left out.
    """
    usable = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")) \
        .where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    lexicons = count_lexicons(usable.select("text", "lang"), lexicon_size)
    place = F.xxhash64("doc_id", "text")
    begin = F.pmod(place, F.greatest(F.lit(1), F.length("text") - characters_per_text)) + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample = usable.select("lang", place.alias("place"), F.substring(
        F.col("text"), begin.cast("int"), F.lit(characters_per_text)).alias("text")) \
        .withColumn("rank", rank).where(F.col("rank") <= texts_per_language) \
        .orderBy("lang", "place").select("lang", "text").collect()
    languages = sorted({r["lang"] for r in sample})
    return _fit_chain(languages, [(languages.index(r["lang"]), r["text"]) for r in sample],
                      lexicons, passes, np.random.default_rng(seed))


def _memberships(languages: list[str], lexicons: dict[str, np.ndarray]):
    """For each lexicon word, the feature of its set of languages."""
    pairs = [(w, mix(np.array([i + 1], dtype=np.uint64))[0])
             for i, k in enumerate(languages) for w in lexicons.get(k, ())]
    if not pairs:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    words, marks = (np.array(x, dtype=np.uint64) for x in zip(*pairs))
    unique, place = np.unique(words, return_inverse=True)
    sets = np.zeros(unique.size, dtype=np.uint64)
    np.bitwise_xor.at(sets, place, marks)
    return unique, (sets >> np.uint64(46)).astype(np.int64)


def _fit_chain(languages, sample, lexicons, passes, random) -> Model:
    n = max(1, len(languages))
    model = Model(languages or [UNKNOWN], np.zeros((BUCKETS, n), dtype=np.float32),
                  np.zeros((n, n), dtype=np.float32), *_memberships(languages, lexicons))
    by_label: dict[int, list[str]] = {}
    for label, text in sample:
        by_label.setdefault(label, []).append(text)
    texts, labels = _sequences(by_label, 40, random)
    seen = [np.full(model.weights.shape, 1e-6, np.float32), np.full((n, n), 1e-6, np.float32)]
    for _ in range(passes if n > 1 else 0):
        order = random.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(texts) // 400)):
            _step(model, [texts[i] for i in batch], [labels[i] for i in batch], seen)
    return model


def _step(model: Model, texts: list[str], labels: list[list[int]], seen: list[np.ndarray]) -> None:
    """One gradient step on the likelihood of the labels (updates the model)."""
    features, first, hashes, counts = word_features(texts)
    truth = np.concatenate([np.array(m) for m in labels])
    if not first.size:
        return
    scores, _ = emissions(texts, model)
    found, ahead = forward_backward(scores, counts[counts > 0], model.transitions)
    error = -found
    error[np.arange(truth.size), truth] += 1
    owner = np.repeat(np.arange(first.size), np.diff(np.append(first, features.size)))
    everything = np.concatenate([features, affix_features(features, first).T.ravel(),
                                 lexicon_features(hashes, model)])
    rows = np.concatenate([owner] + [np.arange(first.size)] * 3)
    gradient = np.stack([np.bincount(everything, error[rows, k], BUCKETS)
                         for k in range(error.shape[1])], axis=1).astype(np.float32)
    follows = np.ones(truth.size, dtype=bool)
    follows[np.cumsum(counts[counts > 0]) - counts[counts > 0]] = False
    after = np.flatnonzero(follows)
    steps = np.zeros_like(model.transitions)
    np.add.at(steps, (truth[after - 1], truth[after]), 1)
    steps -= step_probabilities(found, ahead, after, model.transitions).sum(axis=0)
    for parameter, slope, total in ((model.weights, gradient, seen[0]),
                                    (model.transitions, steps, seen[1])):
        total += slope * slope
        parameter += np.float32(0.3) * slope / np.sqrt(total)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that is kept for judging, never for learning."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def fit_on_rest(docs: DataFrame) -> Model:
    """A model learned from the rows of ``docs`` that aren't held out."""
    return fit(docs.where(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, fit_on_rest(docs), spans=False)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        "lang_pred", "score")


def keep_identified(docs: DataFrame, model: Model, least_share: float = 0.4) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a language: one that
    holds at least ``least_share`` of its words. Rows without ``doc_id`` go.

    The ids are written first, so that no task reads languages while others move whole texts."""
    found = staged(identify(docs, model, spans=False)
                   .where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share))
                   .select("doc_id").distinct(), "identified", SMALL_BATCH)
    return docs.join(found, docs["doc_id"] == found["doc_id"], "left_semi")
