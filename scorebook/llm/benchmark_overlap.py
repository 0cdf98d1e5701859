"""Benchmark passages in training texts, found with suffix arrays.

The training texts are split into shards that fit in a task. Each shard gets an
array of its suffixes, as positions of words, sorted by the words that follow.
Every test passage is then looked up in it by binary search, which gives all
places that hold the passage word for word. The test items have an array of their own
suffixes, in which the places found are followed to the longest match.

Only words that the benchmark knows can be part of a match, so suffixes that meet
another word too early are left out of the array from the start.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from scorebook.llm.slices import small_slices
from scorebook.llm.words import PUNCTUATION, distinct, hash_words

WINDOW = 13
BLOCK_CHARS = 16 << 20
FOUND = ("n_words long, n_hit long, item_ids array<string>, longest_hit long, longest_at long, "
         "longest_item string, longest_item_at long")


class TestPassages:
    """The windows of one block of benchmark items, ready to be looked up.

    A window is ``WINDOW`` consecutive words of an item, or all of a shorter one.
    """

    __test__ = False

    def __init__(self, ids: list[str], texts: pa.Array):
        words = hash_words(texts, PUNCTUATION)
        self.known = distinct(words.hashes)
        codes = self.encode(words.hashes)
        lengths = np.diff(words.bounds)
        self.by_length = {}
        for size in np.unique(np.minimum(lengths[lengths > 0], WINDOW)):
            of_size = np.flatnonzero(lengths >= WINDOW if size == WINDOW else lengths == size)
            count = lengths[of_size] - size + 1
            item = np.repeat(of_size, count)
            at = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            keys, window = np.unique(word_keys(codes, words.bounds[item] + at, size),
                                     return_inverse=True)
            pairs = np.unique(np.stack([window, item], axis=1), axis=0)
            self.by_length[int(size)] = (keys, np.searchsorted(pairs[:, 0], np.arange(len(keys) + 1)),
                                         np.array(ids, object)[pairs[:, 1]])
        # All items one after the other, each with a 0 behind it.
        self.ids, self.begins = ids, words.bounds[:-1] + np.arange(len(ids))
        self.text = np.insert(codes, words.bounds[1:], 0).astype(">u4")
        self.longest = int(lengths.max(initial=0))
        self.suffixes = sorted_suffixes(self.text, self.longest)
        self.bytes = self.text.tobytes()

    def longest_match(self, run: np.ndarray) -> tuple[int, int, int]:
        """The longest run of words that an item has word for word: its length, its place in
        ``run`` and its place in the items' text. ``run`` has known words only."""
        best = (0, 0, 0)
        data = run.astype(">u4").tobytes()
        for start in range(len(run)):
            if len(run) - start <= best[0]:
                break
            size = min(len(run) - start, self.longest)
            rest = data[4 * start:4 * (start + size)]
            near = bisect_left(self.suffixes, rest, key=lambda q: self.bytes[4 * q:4 * q + len(rest)])
            for at in self.suffixes[max(0, near - 1):near + 1].tolist():
                other = self.text[at:at + size]
                differ = np.flatnonzero(run[start:start + len(other)] != other)
                length = int(differ[0]) if len(differ) else len(other)
                if length > best[0]:
                    best = (length, start, at)
        return best

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Words as numbers from 1; 0 is a word that no item has."""
        if not len(self.known):
            return np.zeros(len(hashes), np.uint32)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, 0).astype(np.uint32)


def sorted_suffixes(codes: np.ndarray, longest: int) -> np.ndarray:
    """The places in ``codes`` in the order of the ``longest`` words that follow, by ranks
    of runs that double in length."""
    rank, size = codes.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while size < longest:
        behind = np.zeros(len(rank), np.int64)
        behind[:-size] = rank[size:] + 1
        key = rank * (int(rank.max()) + 2) + behind
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        size *= 2
    return order


def word_keys(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` words from each start as byte strings that sort like the words."""
    rows = codes[starts[:, None] + np.arange(size)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * size}").ravel()


def find_passages(texts: pa.Array, blocks: list) -> pa.RecordBatch:
    """For each text: its words, those inside passages of the benchmark, the ids of the
    items concerned, sorted, and its longest match with an item."""
    words = hash_words(texts, PUNCTUATION)
    n, doc = len(words.hashes), np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    hit, items = np.zeros(n, bool), [set() for _ in range(len(texts))]
    longest = [(0, None, None, None)] * len(texts)
    for block in blocks:
        passages = block.value
        if len(blocks) > 1:
            vars(block).pop("_value")
        codes, cover = passages.encode(words.hashes), np.zeros(n + 1, np.int64)
        gap = np.concatenate([[0], np.cumsum(codes == 0)])
        for size, (keys, first, ids) in passages.by_length.items():
            starts = np.arange(max(0, n - size + 1))
            starts = starts[(gap[size:] == gap[:len(starts)])
                            & (doc[:len(starts)] == doc[size - 1:])] if len(starts) else starts
            if not len(starts):
                continue
            found = word_keys(codes, starts, size)
            order = np.argsort(found, kind="stable")
            suffixes, found = starts[order], found[order]
            low, high = np.searchsorted(found, keys), np.searchsorted(found, keys, side="right")
            for window in np.flatnonzero(high > low):
                at = suffixes[low[window]:high[window]]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + size, -1)
                own = ids[first[window]:first[window + 1]]
                for d in np.unique(doc[at]):
                    items[d].update(own)
        covered = np.cumsum(cover)[:n] > 0
        hit |= covered
        # Runs of covered words in one text; every match lies in one of them.
        at = np.flatnonzero(covered)
        new = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(doc[at], prepend=-1) > 0))
        for start, end in zip(at[new], at[np.append(new[1:], len(at)) - 1] + 1 if len(at) else at):
            d = doc[start]
            if end - start > longest[d][0]:
                length, place, found_at = passages.longest_match(codes[start:end])
                if length > longest[d][0]:
                    item = int(np.searchsorted(passages.begins, found_at, side="right")) - 1
                    longest[d] = (length, int(start + place - words.bounds[d]), passages.ids[item],
                                  int(found_at - passages.begins[item]))
        del passages
    total = np.concatenate([[0], np.cumsum(hit)])
    n_hit = total[words.bounds[1:]] - total[words.bounds[:-1]]
    length, place, item, item_place = zip(*longest) if longest else [()] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(np.diff(words.bounds)), pa.array(n_hit),
         pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(length, pa.int64()),
         pa.array(place, pa.int64()), pa.array(item, pa.string()), pa.array(item_place, pa.int64())],
        ["n_words", "n_hit", "item_ids", "longest_hit", "longest_at", "longest_item", "longest_item_at"])


def load_benchmark(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> list:
    """Broadcasts of the benchmark in blocks of about ``block_chars`` characters.

    The driver holds one block at a time, and so does each task, so a benchmark of
    any size can be searched. Items with a null text or without words match nothing.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n, blocks = -(-size // block_chars), []
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i).toArrow().sort_by(
            [("id", "ascending"), ("text", "ascending")]).combine_chunks()
        texts = part.column("text").combine_chunks()
        passages = TestPassages(part.column("id").to_pylist(), texts)
        blocks.append(benchmark.sparkSession.sparkContext.broadcast(passages))
    return blocks


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` of each row of ``docs`` with ``n_words``, ``n_hit`` (words inside
    passages of the benchmark), ``item_ids``, and the longest match: ``longest_hit`` words
    from word ``longest_at`` on, which ``longest_item`` has from its word ``longest_item_at``
    on, both counted from 0. Without a match these places are null.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without regard to the case of A to Z. A null text has no words; repeated rows
    are each searched.
    """
    blocks = load_benchmark(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                found = find_passages(part.column("text"), blocks)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.columns],
                                                 ["doc_id", *found.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, {FOUND}")


def is_contaminated(n_hit, n_words, min_percent: int = 5):
    """Whether benchmark passages make up ``min_percent`` of a text's words or more."""
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that the benchmark contaminates."""
    blocks = load_benchmark(benchmark)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                found = find_passages(part.column("text"), blocks)
                n_words, n_hit = (found.column(i).to_numpy() for i in (0, 1))
                yield part.filter(pa.array(~is_contaminated(n_hit, n_words)))

    return docs.mapInArrow(clean, docs.schema)
