"""Passages that documents share word for word, found with sparse suffix arrays.

Of all suffixes of the texts only those that start at a minimiser are retained: a
place whose next few words have the smallest hash within ``SPREAD`` places. The
words themselves choose these places, so a shared passage of ``min_words`` words has
the same ones wherever it stands. The retained suffixes are sorted by their next
``DEPTH`` words and then by the ``CONTEXT`` words behind and before these, neighbours
that agree in the first are matches, and each match is extended word
by word to the left and right in the two texts.

A suffix is compared with its neighbours only, never with all equal ones. The sort is
split by ranges of all its columns, so a passage that very many documents share is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from scorebook.llm.slices import small_slices
from scorebook.llm.storage import store
from scorebook.llm.words import character_offsets, hash_words, windows

MIN_WORDS = 50
SEED_WORDS = 5
SPREAD = 24
DEPTH = 24
CONTEXT = 12


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``size`` neighbouring values."""
    out, done = values, 1
    while done < size:
        step = min(done, size - done)
        out = pick(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out


def minimisers(seeds: np.ndarray, spread: int = SPREAD) -> np.ndarray:
    """Places that hold the smallest of some ``spread`` neighbouring hashes."""
    least = _slide(seeds, spread, np.minimum)
    if not len(least):
        return np.zeros(0, np.int64)
    edge = np.zeros(spread - 1, np.uint64)
    best = _slide(np.concatenate([edge, least, edge]), spread, np.maximum)
    return np.flatnonzero(best == seeds)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_slices(batch):
            words = hash_words(part.column("text"))
            at = minimisers(windows(words.hashes, SEED_WORDS))
            doc = np.searchsorted(words.bounds, at, side="right") - 1
            inside = at + DEPTH <= words.bounds[doc + 1]
            at, doc = at[inside], doc[inside]
            keys = windows(words.hashes, DEPTH)[at]
            beyond = np.concatenate([np.zeros(CONTEXT, np.uint64), windows(words.hashes, CONTEXT),
                                     np.zeros(DEPTH + CONTEXT, np.uint64)])
            after, before = beyond[at + DEPTH + CONTEXT], beyond[at]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), part.column("mark").take(pa.array(doc)),
                 pa.array((at - words.bounds[doc]).astype(np.int32)), pa.array(keys.view(np.int64)),
                 pa.array(after.astype(np.uint32).view(np.int32)),
                 pa.array(before.astype(np.uint32).view(np.int32))],
                ["doc_id", "mark", "at", "words", "following", "preceding"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sorted suffix whose predecessor has the same words in another document, and
    the first and last suffix of the range, which have an ``edge`` number."""
    place = ["doc_id", "mark", "at"]
    names = [*place, "words", *[f"other_{c}" for c in place], "edge"]
    edge, last = 2 * TaskContext.get().partitionId(), None

    def at_edge(row: pa.RecordBatch, number: int) -> pa.RecordBatch:
        none = [pa.nulls(1, row.column(c).type) for c in place]
        return pa.RecordBatch.from_arrays(
            [row.column(c) for c in names[:4]] + none + [pa.array([number], pa.int32())], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            yield at_edge(batch.slice(0, 1), edge)
        both = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        one, two = both.slice(0, both.num_rows - 1), both.slice(1)
        other = pc.or_(*[pc.not_equal(one[c], two[c]) for c in ("doc_id", "mark")])
        found = pc.and_(pc.equal(one["words"], two["words"]), other)
        one, two = one.filter(found), two.filter(found)
        yield from pa.Table.from_arrays(
            [two[c] for c in names[:4]] + [one[c] for c in place] + [pa.nulls(len(two), pa.int32())],
            names).to_batches()
        last = batch.slice(batch.num_rows - 1)
    if last is not None:
        yield at_edge(last, edge + 1)


def _extend(min_words: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                one, two = (hash_words(part.column(c)) for c in ("text", "other_text"))
                rows = []
                for i, matches in enumerate(part.column("matches").to_pylist()):
                    a = one.hashes[one.bounds[i]:one.bounds[i + 1]]
                    b = two.hashes[two.bounds[i]:two.bounds[i + 1]]
                    done = {}
                    for m in sorted(matches, key=lambda m: m["at"]):
                        x, y = m["at"], m["other_at"]
                        if done.get(x - y, 0) > x:
                            continue
                        n = min(x, y)
                        left = np.flatnonzero(a[x - n:x][::-1] != b[y - n:y][::-1])
                        n = int(left[0]) if len(left) else n
                        m = min(len(a) - x, len(b) - y)
                        right = np.flatnonzero(a[x:x + m] != b[y:y + m])
                        m = int(right[0]) if len(right) else m
                        done[x - y] = x + m
                        if n + m >= min_words:
                            rows.append((i, one.bounds[i] + x - n, two.bounds[i] + y - n, n + m))
                row, x, y, n = np.array(rows, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)),
                     pa.array(character_offsets(one, one.starts[x])),
                     pa.array(character_offsets(one, one.ends[x + n - 1] - 1) + 1), pa.array(n),
                     part.column("other_doc_id").take(pa.array(row)),
                     pa.array(character_offsets(two, two.starts[y]))],
                    ["doc_id", "start", "end", "n_words", "other_doc_id", "other_start"])
    return extend


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words or more that stand in two documents: ``doc_id``,
    ``start`` and ``end`` in characters, ``n_words``, ``other_doc_id``, ``other_start``.

    Each document is paired with its neighbour among those that have the passage, so
    documents that share one are named without all pairs of them. Words are runs
    between ASCII white space, with A to Z in lower case. Null and empty texts and rows
    with a null ``doc_id`` have no passages. Different texts under one ``doc_id`` are documents
    of their own; rows that repeat both count once. ``min_words`` must be at least
    ``SPREAD + DEPTH``.
    """
    if min_words < SPREAD + DEPTH:
        raise ValueError(f"min_words must be {SPREAD + DEPTH} or more")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.where("doc_id is not null").select("doc_id", F.hash("text").alias("mark"), "text")
    suffixes = docs.mapInArrow(_suffixes, f"doc_id {kind}, mark int, at int, words long, "
                                          "following int, preceding int")

    order = ["words", "following", "preceding", "doc_id", "mark", "at"]
    near = store(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _neighbours, f"doc_id {kind}, mark int, at int, words long, other_doc_id {kind}, "
                     "other_mark int, other_at int, edge int"))
    # The last suffix of a range and the first one of the next are neighbours too.
    doc, other = ["doc_id", "mark"], ["other_doc_id", "other_mark"]
    last = F.lag(F.struct(*doc, "at", "words")).over(Window.orderBy("edge"))
    across = (near.where("edge is not null").withColumn("last", last)
              .where("edge % 2 = 0 and last.words = words "
                     "and (last.doc_id != doc_id or last.mark != mark)")
              .select(*doc, "at", *[F.col(f"last.{c}").alias(f"other_{c}") for c in (*doc, "at")]))
    matches = (near.where("edge is null").select(*across.columns).unionByName(across)
               .groupBy(*doc, *other).agg(F.collect_list(F.struct("at", "other_at")).alias("matches")))
    texts = docs.dropDuplicates(doc)
    others = texts.select(*[F.col(c).alias(f"other_{c}") for c in texts.columns])
    return (matches.join(texts, doc).join(others, other)
            .select("doc_id", "text", "other_doc_id", "other_text", "matches")
            .mapInArrow(_extend(min_words), f"doc_id {kind}, start long, end long, n_words long, "
                                            f"other_doc_id {kind}, other_start long"))
