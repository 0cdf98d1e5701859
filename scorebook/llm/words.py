"""Words of Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes outside a set of ASCII break characters. The
hash of a word is a polynomial in its lower-cased bytes modulo 2**64, so that
one running sum over the text gives the hashes of all words. Two different
words share a hash with a chance near 2**-60.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BASE = 0x9E3779B97F4A7C15
SPAN = 1 << 20
LONG_WORD = 1 << 16


def _breaks(codes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


# Space and the control characters 0x09 to 0x0D.
WHITESPACE = _breaks([0x20, *range(0x09, 0x0E)])
# Every ASCII character that is neither a digit nor a letter.
PUNCTUATION = _breaks(c for c in range(128) if not chr(c).isalnum())

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER += np.uint64(1)
AS_WRITTEN = np.arange(1, 257, dtype=np.uint64)
_POWERS = np.cumprod(np.full(SPAN, BASE, np.uint64))
_INVERSES = np.cumprod(np.full(SPAN, pow(BASE, -1, 1 << 64), np.uint64))


class Words(NamedTuple):
    """The words of some texts. Text ``i`` has the words ``bounds[i]`` to
    ``bounds[i + 1]``; word ``j`` has the bytes ``starts[j]`` to ``ends[j]`` of
    ``data``, in which text ``i`` begins at ``texts[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    texts: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = _LOWER) -> np.ndarray:
    """Hashes of the byte ranges, which are in order and don't overlap. ``values``
    gives each byte's value, by default with A to Z in lower case."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = np.searchsorted(starts, low + SPAN - LONG_WORD)
        part = data[low:min(low + SPAN, len(data))]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _POWERS[:len(part)], out=total[1:])
        a, b = starts[i:j] - low, np.minimum(ends[i:j] - low, len(part))
        hashes[i:j] = (total[b] - total[a]) * _INVERSES[a]
        i = j
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(values[data[starts[i]:ends[i]]].tobytes())
    return mixed(hashes)


def word_spans(texts: pa.Array, breaks: np.ndarray = WHITESPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``starts``, ``ends``, ``data`` and ``texts`` of ``Words``."""
    data, at = text_bytes(texts)
    inside = np.concatenate([~breaks[data], [False]])
    begins = np.zeros(len(data) + 1, bool)
    begins[at] = True
    follows = np.concatenate([[False], inside[:-1]]) & ~begins
    starts = np.flatnonzero(inside & ~follows)
    ends = np.flatnonzero(inside[:-1] & ~follows[1:] | inside[:-1] & ~inside[1:]) + 1
    return starts, ends, data, at


def hash_words(texts: pa.Array, breaks: np.ndarray = WHITESPACE) -> Words:
    starts, ends, data, at = word_spans(texts, breaks)
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, at), starts, ends, data, at)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + hashes[i:i + n]
    return mixed(out)


def run_marks(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit marks of each run of words between ``bounds``, one row for a run.
    Runs with equal marks have the same words in the same order; an empty run has
    zeros."""
    marks = np.zeros((len(bounds) - 1, 2), np.int64)
    lengths = np.diff(bounds)
    full = np.flatnonzero(lengths)
    if len(full):
        place = (np.arange(len(hashes)) - np.repeat(bounds[:-1], lengths)).astype(np.uint64)
        for k in range(2):
            spread = mixed(hashes + mixed(place + np.uint64(k + 1 << 40)))
            marks[full, k] = np.add.reduceat(spread, bounds[:-1][full]).view(np.int64)
    return marks


def character_offsets(words: Words, at: np.ndarray) -> np.ndarray:
    """Byte positions of ``words.data`` as character positions in their texts."""
    begins = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    text = np.searchsorted(words.texts, at, side="right") - 1
    return begins[at] - begins[words.texts[np.minimum(text, len(words.texts) - 1)]]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; much faster than NumPy's own for hashes."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
