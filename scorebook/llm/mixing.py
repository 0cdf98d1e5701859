"""Mixing of sources to target weights.

Each source gets a target number of words from its weight. The mix is handed out
in blocks of equally many words: first to the sources, then to the shards of each
source, both times by highest quotients (the Sainte-Laguë method), which gives
whole blocks without favouring large or small claimants. In each shard the
documents stand in a seeded random order, and the shard's blocks are taken from
the front of it.

Shards are cut by a hash of ``doc_id``, so that a source that holds most of the
corpus is still spread over many tasks. Each source has as many shards as its own
documents fill, so the rounding at a shard's cut weighs as little in a small source as
in a large one. Only counts per source pass the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from scorebook.session import cut_lineage

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 16
SHARD_DOCS = 8192
SEED = 20


def source_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight.

    Weights repeat along the list. A source gives its words ``most`` times at the
    most; what is left over goes to the others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = left / sum(weight[i] for i in free)
        full = {i for i in free if unit * weight[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weight[i]
            left -= targets[i]
        free = free - full if full else set()
    return targets


def highest_quotients(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Whole seats for each claimant, by highest quotients of votes and odd numbers.

    Nobody gets more than its limit, and equal quotients are settled alike in every run.
    """
    votes, seats = np.asarray(votes, float), min(int(seats), int(np.sum(limits)))

    def won(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(votes / divisor + 0.5), limits).astype(np.int64)

    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = votes[votes > 0].min() / (2.0 * seats + 2), 2 * votes.max() + 1
    while won(low).sum() < seats and low > 1e-300:
        low /= 4
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if won(middle).sum() >= seats else (low, middle)
    out, more = won(high), won(low)
    tied = np.flatnonzero(more > out)
    out[tied[:seats - out.sum()]] += 1
    return out


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    shards = shards.sort_values("shard")
    blocks = -(-shards.shard_size.to_numpy() // BLOCK_WORDS)
    quota = highest_quotients(shards.shard_size, shards.source_blocks.iloc[0],
                              MOST_REPEATS * blocks)
    return pd.DataFrame({"source_id": shards.source_id, "shard": shards.shard,
                         "passes": quota // np.maximum(blocks, 1),
                         "cut": quota % np.maximum(blocks, 1) * BLOCK_WORDS})


def count_words(text: Column) -> Column:
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.filter(words, lambda w: w != "")).cast("long")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             seed: int = SEED) -> DataFrame:
    """How many words of each row of ``docs`` the mix takes.

    Gives ``doc_id``, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (the source's), ``taken`` (repeats counted) and
    ``copies`` (how often a mix of whole documents takes it: the one at a shard's cut
    only if that brings the shard nearer to its quota). Sources are ordered by
    code point with null as the last one. A document's ``taken`` is at most twice
    its size. Repeated rows count as documents of their own; an empty table gives
    an empty plan.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = cut_lineage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                    place.alias("place")))
    sources = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(),
                     key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in sources]
    targets = source_targets(sizes, weights, share)
    limits = np.array([MOST_REPEATS * -(-s // BLOCK_WORDS) for s in sizes], np.int64)
    blocks = highest_quotients(np.array(targets), round(sum(targets) / BLOCK_WORDS), limits)
    plan = spark.createDataFrame(
        [(i, r[0], r[1], t, int(b), -(-r[2] // SHARD_DOCS))
         for i, (r, t, b) in enumerate(zip(sources, targets, blocks))],
        "source_id int, name string, source_size long, target double, source_blocks long, "
        "n_shards long")
    sized = (sized.join(plan, sized.source.eqNullSafe(plan.name)).drop("name")
             .withColumn("shard", F.pmod(F.shiftright("place", 20), F.col("n_shards"))))
    quotas = (sized.groupBy("source_id", "source_blocks", "shard")
              .agg(F.sum("size").alias("shard_size"))
              .groupBy("source_id").applyInPandas(
                  _shard_quotas, "source_id int, shard long, passes long, cut long"))
    before = Window.partitionBy("source_id", "shard").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("cut") - F.col("start")))
    nearer = (2 * part > F.col("size")).cast("long")
    return (sized.withColumn("start", start).join(quotas, ["source_id", "shard"])
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + part).alias("taken"),
                    (F.when(F.col("size") > 0, F.col("passes")).otherwise(0) + nearer)
                    .alias("copies")))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it as a whole.

    Documents stay whole, and documents without words are never taken. Rows that
    repeat a ``doc_id`` are taken equally often, as often as the first of them.
    """
    copies = (plan_mix(docs, weights, share, seed).where("copies > 0").groupBy("doc_id")
              .agg(F.max("copies").cast("int").alias("_copies"))
              .withColumnRenamed("doc_id", "_doc"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc")))
            .where(count_words(F.col("text")) > 0)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
            .select(*[docs[c] for c in docs.columns]))
