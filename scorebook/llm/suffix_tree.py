"""Scores of texts under a probabilistic suffix tree.

The tree's symbols are the bytes of lower-cased words, a space after each word and a
line feed at the end of a text, so that words that nobody has written before get a
sensible probability too. A token's probability is a fixed mixture of how the tree
spells it and how often the training texts have the whole word; words that they don't
have share one part of the mass by their spelling. A context of up to ``DEPTH`` symbols
is retained if it occurs ``LEAST_COUNT`` times and its next-symbol distribution diverges
from that of its shorter context by more than storing it costs. Distributions are
smoothed with those of the shorter contexts, and a text is scored by the longest
retained suffix of what came before each symbol.

All training texts are counted, and the tree grows with them. It is a table of symbols
behind their contexts and never sent whole to a task: each partition of the texts gets
the probabilities and word counts that its own texts need. This takes two passes that
must meet the same partitions, so the texts should come from a stored table; the second
pass fails if a partition has other texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from scorebook.llm.slices import small_slices
from scorebook.llm.storage import store
from scorebook.llm.words import WHITESPACE, hash_words, mixed, text_bytes

DEPTH = 5
LEAST_COUNT = 64
# How many occurrences the distribution of the shorter context counts for.
PRIOR = 64
WORD_WEIGHT = 0.7
END = 10
END_HASH = mixed(np.array([END], np.uint64))
# Lower case for A to Z, and a space for all white space.
AS_SYMBOL = np.arange(256, dtype=np.uint8)
AS_SYMBOL[ord("A"):ord("Z") + 1] += 32
AS_SYMBOL[WHITESPACE] = 32
# Counted grams that a task holds before it adds up equal ones.
HELD_GRAMS = 8_000_000


def count_equal(values: np.ndarray, weights: np.ndarray | None = None):
    """The different values in order and how often each occurs."""
    order = np.argsort(values) if weights is not None else None
    values = np.sort(values) if order is None else values[order]
    if not len(values):
        return values, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    if weights is None:
        return values[first], np.diff(np.append(first, len(values)))
    return values[first], np.add.reduceat(weights[order], first)


def symbol_stream(texts: pa.Array) -> np.ndarray:
    """The symbols of all texts one after the other: the words of each text in lower case,
    each with a space behind it, and one end."""
    data, at = text_bytes(texts)
    data = np.insert(data, np.repeat(at[1:], 2), np.uint8(32))
    ends = at[1:] + 2 * np.arange(1, len(at)) - 1
    out = AS_SYMBOL[data]
    inside = ~WHITESPACE[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    out[ends], kept[ends] = END, True
    return out[kept]


def token_starts(stream: np.ndarray) -> np.ndarray:
    """Where each word and each end begins."""
    last = np.flatnonzero((stream == 32) | (stream == END))
    return np.concatenate([[0], last[:-1] + 1]) if len(last) else last


def grams(stream: np.ndarray) -> np.ndarray:
    """Each symbol with the ``DEPTH`` before it as one number, the newest lowest. Before a
    text there are only ends, so what a text gets does not depend on its neighbours."""
    padded = np.concatenate([np.full(DEPTH, END, np.uint8), stream])
    out = np.zeros(len(stream), np.int64)
    for k in range(DEPTH + 1):
        out <<= 8
        out |= padded[k:k + len(stream)]
    after = np.flatnonzero(stream == END) + 1
    first = np.concatenate([[0], after[:-1]]) if len(after) else after
    ends = int.from_bytes(bytes([END] * (DEPTH + 1)), "big")
    for k in range(DEPTH):
        at = (first + k)[first + k < after]
        own = (1 << 8 * (k + 1)) - 1
        out[at] = out[at] & own | ends & ~own
    return out


def held_out(doc_id: Column) -> Column:
    """Every tenth document by a checksum of its id, which the model doesn't learn from."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0,
                      F.lit(False))


def _count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a partition, the end of a text among them, and its symbols with their
    contexts, and how often each occurs in its training texts."""
    none = np.zeros(0, np.int64)
    words, times = np.zeros(0, np.uint64), none
    found, held = [(none, none)], 0
    for batch in batches:
        for part in small_slices(batch):
            own = hash_words(part.column("text"))
            learnt = (~part.column("held_out").to_numpy(zero_copy_only=False)).astype(np.int64)
            words, times = count_equal(
                np.concatenate([words, own.hashes, np.repeat(END_HASH, len(learnt))]),
                np.concatenate([times, np.repeat(learnt, np.diff(own.bounds)), learnt]))
            for weight in (0, 1):
                some = part.column("text").filter(pa.array(learnt == weight))
                keys, n = count_equal(grams(symbol_stream(some)))
                found.append((keys, n * weight))
                held += len(keys)
            if held > HELD_GRAMS:
                found, held = [count_equal(*map(np.concatenate, zip(*found)))], 0
    block = TaskContext.get().partitionId()
    counted = (words.view(np.int64), times), count_equal(*map(np.concatenate, zip(*found)))
    for is_gram, (keys, n) in enumerate(counted):
        for i in range(0, len(keys), 100_000):
            key = pa.array(keys[i:i + 100_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(key), block)), key, pa.array(n[i:i + 100_000]),
                 pa.array(np.full(len(key), bool(is_gram)))], ["block", "key", "n", "is_gram"])


def grow_tree(counts: DataFrame) -> DataFrame:
    """The suffix tree of ``counts``, which has each ``gram`` once and how often it occurs.

    Gives for each gram the log10 probability ``cost`` of its newest symbol and the
    ``depth`` of the retained context that it comes from. Grams with a count of 0
    get the probability of what the training texts don't have.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    tree = (counts.groupBy(F.col("gram").bitwiseAND(F.lit(255)).alias("gram")).agg(F.sum("n").alias("n"))
            .select("gram", ((F.col("n") + 0.5) / (total + 0.5 * 256)).alias("p"), F.lit(0).alias("depth")))
    for d in range(1, DEPTH + 1):
        # A context has 256 next symbols at most, and so has each gram longer ones.
        context = Window.partitionBy(F.shiftright("gram", 8))
        shorter = tree.select(F.col("gram").alias("end"), F.col("p").alias("q"),
                              F.col("depth").alias("shorter"))
        longer = (counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * (d + 1)) - 1)).alias("gram"))
                  .agg(F.sum("n").alias("n"))
                  .join(shorter, F.col("gram").bitwiseAND(F.lit((1 << 8 * d) - 1)) == F.col("end"))
                  .withColumn("all", F.sum("n").over(context)))
        gain = F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("all") / F.col("q"))
                      - 0.5 * float(np.log(max(total, 1))))
        kept = (F.col("all") >= LEAST_COUNT) & (F.col("gain") > 0)
        tree = longer.withColumn("gain", F.sum(gain).over(context)).select(
            "gram", F.when(kept, (F.col("n") + PRIOR * F.col("q")) / (F.col("all") + PRIOR))
            .otherwise(F.col("q")).alias("p"), F.when(kept, d).otherwise(F.col("shorter")).alias("depth"))
    return tree.select("gram", F.log10("p").alias("cost"), "depth")


def _look_up(known: pd.Index, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = known.get_indexer(wanted)
    if (at < 0).any():
        raise ValueError("the documents were dealt out differently in the second pass")
    return values[at]


def _score_block(n_train: int, n_words: int):
    base = np.log10(n_train + 0.1 * (n_words + 1))

    def score(texts: pa.Table, needed: pa.Table) -> pa.Table:
        key, value = needed.column("key").to_numpy(), needed.column("value").to_numpy()
        is_gram = needed.column("is_gram").to_numpy()
        tables = [(pd.Index(key[own]), value[own]) for own in (~is_gram, is_gram)]
        out = []
        for batch in texts.combine_chunks().to_batches():
            for part in small_slices(batch):
                words = hash_words(part.column("text"))
                n_texts = part.num_rows
                text = np.repeat(np.arange(n_texts), np.diff(words.bounds))
                token = np.full(len(text) + n_texts, END_HASH)
                token[np.arange(len(text)) + text] = words.hashes
                count = _look_up(*tables[0], token.view(np.int64))
                first = words.bounds[:-1] + np.arange(n_texts)
                plain = np.log10(count + 0.1) - base
                stream = symbol_stream(part.column("text"))
                spelt = np.add.reduceat(_look_up(*tables[1], grams(stream)), token_starts(stream))
                # Unknown words share one mass, each by the chance of its spelling.
                word = np.where(count > 0, plain, plain + spelt)
                both = np.logaddexp(np.log(WORD_WEIGHT) + word * np.log(10),
                                    np.log(1 - WORD_WEIGHT) + spelt * np.log(10)) / np.log(10)
                out.append(pa.Table.from_arrays(
                    [part.column("doc_id"), part.column("held_out"),
                     pa.array(np.diff(words.bounds) + 1),
                     pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                     pa.array(np.full(n_texts, n_train)), pa.array(np.add.reduceat(plain, first)),
                     pa.array(np.add.reduceat(both, first))], names=SCORES))
        return pa.concat_tables(out) if out else pa.table({c: [] for c in SCORES})
    return score


SCORES = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of all rows of ``docs`` under a model of those that aren't held out.

    Gives ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the training texts have), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts) and ``score`` (by the suffix tree and word counts). A null text counts as empty.
    Repeated rows are each learnt from and scored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       held_out(F.col("doc_id")).alias("held_out"))
    counts = store(docs.select("text", "held_out").mapInArrow(
        _count_block, "block long, key long, n long, is_gram boolean"), folders_by="is_gram")
    words, symbols = counts.where("not is_gram"), counts.where("is_gram")
    same = Window.partitionBy("key")
    words = store(words.select(
        "block", "key", F.sum("n").over(same).alias("n"),
        (F.row_number().over(same.orderBy("block")) == 1).alias("is_first")))
    n_train, n_words = words.where("is_first and n > 0").agg(F.sum("n"), F.count("*")).first()
    tree = grow_tree(store(symbols.groupBy(F.col("key").alias("gram")).agg(F.sum("n").alias("n"))))
    needed = words.select("block", "key", F.col("n").cast("double").alias("value"),
                          F.lit(False).alias("is_gram")).unionByName(
        symbols.join(tree, F.col("key") == F.col("gram")).select(
            "block", "key", F.col("cost").alias("value"), "is_gram"))
    dealt = docs.withColumn("block", F.spark_partition_id().cast("long"))
    return dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        _score_block(int(n_train or 0), n_words),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")
