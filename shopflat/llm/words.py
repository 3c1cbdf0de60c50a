"""Hashing the words and word runs of one text with numpy, for use inside tasks.

Words are the runs of bytes other than space and the five ASCII control spaces
(tab to carriage return); A to Z count as a to z. All hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PRIME = np.uint64(0x100000001B3)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one-to-one)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _STEP)


_LETTERS = _letter_values()
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_POWERS = np.cumprod(np.full(4096, _PRIME, dtype=np.uint64))


def _powers(count: int) -> np.ndarray:
    if count <= len(_POWERS):
        return _POWERS
    return np.cumprod(np.full(count, _PRIME, dtype=np.uint64))


def hash_words(data: np.ndarray, breaks: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The first place and the hash of every word in an array of bytes. ``breaks`` says
    for each byte value whether it stands between words."""
    places = np.flatnonzero(~breaks[data])
    if not places.size:
        return places, np.empty(0, dtype=np.uint64)
    starts = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    lengths = np.diff(np.append(starts, places.size))
    inside = np.arange(places.size) - np.repeat(starts, lengths)
    values = _LETTERS[data[places]] * _powers(int(lengths.max()))[inside]
    return places[starts], mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))


def hash_texts(texts: list[str | None], breaks: np.ndarray = _SPACES,
               piece_bytes: int = 2 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all words of ``texts`` and the place of each one's text in the list.

    Short texts are taken together and long ones apart, between words, so memory stays
    bounded by ``piece_bytes`` or the longest word."""
    pause = int(np.flatnonzero(breaks)[0]).to_bytes()
    parts: list[bytes] = []
    owners: list[int] = []

    def hashed() -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(part) + 1 for part in parts])
        places, hashes = hash_words(np.frombuffer(pause.join(parts), dtype=np.uint8), breaks)
        return hashes, np.array(owners)[np.searchsorted(np.cumsum(lengths), places, side="right")]

    size = 0
    for owner, text in enumerate(texts):
        data, at = (text or "").encode("utf-8", "surrogatepass"), 0
        while at < len(data):
            to = min(len(data), at + piece_bytes)
            while to < len(data):  # cut at the last break, or read on to the next one
                stops = np.flatnonzero(breaks[np.frombuffer(data, np.uint8, to - at, at)])
                if stops.size:
                    to = at + int(stops[-1]) + 1
                    break
                to = min(len(data), to + piece_bytes)
            parts.append(data[at:to])
            owners.append(owner)
            size, at = size + to - at, to
            if size >= piece_bytes:
                yield hashed()
                parts, owners, size = [], [], 0
    if parts:
        yield hashed()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order; empty for null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return hash_words(data)[1]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; a shorter text is one
    run of all its words; no words give no run."""
    if not words.size:
        return words
    size = min(size, words.size)
    total = np.full(words.size - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + len(total)]
    return mix(total)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of the text's ``size``-word runs."""
    return np.unique(run_hashes(word_hashes(text), size))
