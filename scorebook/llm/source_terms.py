"""How far the sources of a language differ in the words they use.

Terms are runs of letters (ASCII letters and all characters beyond ASCII; only A to Z
are lower-cased). A language keeps the terms that stand in at least ``MIN_DOCUMENTS`` of
its documents. They are found by growing byte prefixes: one scan counts, for every prefix
of 4, 8, 16 and so on bytes, the documents that hold it; a prefix in too few documents is
dropped together with everything that begins with it, and what is left at the end are the
complete terms. Most different terms of a large corpus are rare, and they are gone before
the counts by source are made.

Each source then gives every kept term of its language a share in parts of ``SCALE``, with
``SMOOTHING`` added to every count, and two sets of shares are compared by the chi-squared
distance ``sum((p - q)^2 / q)``, each addend rounded down. All arithmetic is on integers.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.storage import store

# The functions run in Python workers; their code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_DOCUMENTS = 3
SCALE = 1_000_000_000
SMOOTHING = 1
TOP_TERMS = 200
FIRST_LEVEL = 4
# A task hands its counts on when it holds this many different terms and prefixes.
HELD_TERMS = 1 << 20
# Shares in one block of the comparison of all sources with each other.
BLOCK_SHARES = 1 << 20

TERM = re.compile(rb"[a-z\x80-\xff]+")
BY_SOURCE = pa.struct([("source", pa.string()), ("count", pa.int64())])
COUNTS = ("lang string, level int, parent binary, term binary, docs long, "
          "by_source array<struct<source: string, count: long>>")


def parent_of(term: bytes) -> bytes:
    """The longest prefix that is counted, other than the term itself."""
    size = len(term)
    return term[:1 << (size - 1).bit_length() - 1] if size > FIRST_LEVEL else b""


class _Tally:
    """Counts of one task. ``docs`` has those of complete terms (level 0) and of prefixes."""

    def __init__(self):
        self.docs: dict = defaultdict(Counter)
        self.counts: dict = defaultdict(lambda: defaultdict(Counter))

    def add(self, lang: str, source: str, text: bytes) -> None:
        terms = TERM.findall(text.lower())
        different = set(terms)
        self.counts[lang][source].update(terms)
        self.docs[lang, 0].update(different)
        level = FIRST_LEVEL
        while different := {t for t in different if len(t) > level}:
            self.docs[lang, level].update({t[:level] for t in different})
            level *= 2

    def size(self) -> int:
        return sum(map(len, self.docs.values()))

    def _by_source(self, lang: str, terms: Counter) -> pa.Array:
        """Each term's counts in the sources that have it."""
        place = {term: i for i, term in enumerate(terms)}
        sources = list(self.counts[lang])
        counts = [self.counts[lang][source] for source in sources]
        at = np.concatenate([np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in counts])
        value = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in counts])
        name = pa.array(sources, pa.string()).take(
            pa.array(np.repeat(np.arange(len(counts)), [len(c) for c in counts])))
        order = np.argsort(at, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(terms)))])
        rows = pa.StructArray.from_arrays([name, pa.array(value)], fields=list(BY_SOURCE))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows.take(pa.array(order)))

    def batches(self):
        for (lang, level), docs in self.docs.items():
            n = len(docs)
            if not n:
                continue
            table = pa.RecordBatch.from_arrays([
                pa.repeat(pa.scalar(lang), n), pa.repeat(pa.scalar(level, pa.int32()), n),
                pa.array(map(parent_of, docs), pa.binary()), pa.array(docs, pa.binary()),
                pa.array(docs.values(), pa.int64()),
                pa.nulls(n, pa.list_(BY_SOURCE)) if level else self._by_source(lang, docs)],
                names=["lang", "level", "parent", "term", "docs", "by_source"])
            for i in range(0, n, 1 << 16):
                yield table.slice(i, 1 << 16)


def _count_terms(batches):
    tally = _Tally()
    for batch in batches:
        texts = pc.cast(batch.column("text"), pa.large_binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(),
                                      batch.column("source").to_pylist(), texts):
            tally.add(lang, source, text.as_py())
            if tally.size() > HELD_TERMS:
                yield from tally.batches()
                tally = _Tally()
    yield from tally.batches()


def count_kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Occurrences of each kept term by language and source: lang, source, term, count.

    ``docs`` has text, lang and source, without nulls. Every row is one document.
    """
    counted = store(docs.select("lang", "source", "text").mapInArrow(_count_terms, COUNTS),
                    folders_by="level")
    deepest = counted.agg(F.max("level")).first()[0] or 0

    def grown(level: int, common: DataFrame | None) -> DataFrame:
        """Rows of a level whose parent is common; those without a parent all stay."""
        rows = counted.where(F.col("level") == level)
        if common is None:
            return rows
        short = F.length("parent") == 0
        return rows.where(short).unionByName(rows.where(~short).join(
            common.hint("shuffle_hash"), ["lang", "parent"], "left_semi").select(*rows.columns))

    def frequent(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
                .where(F.col("docs") >= min_documents).select("lang", "term"))

    common, level = None, FIRST_LEVEL
    while level <= deepest:
        found = store(frequent(grown(level, common)).withColumnRenamed("term", "parent"))
        common = found if common is None else common.unionByName(found)
        level *= 2
    kept = store(frequent(grown(0, common)))
    return store(counted.where(F.col("level") == 0)
                 .join(kept.hint("shuffle_hash"), ["lang", "term"], "left_semi")
                 .select("lang", "term", F.inline("by_source"))
                 .groupBy("lang", "source", "term").agg(F.sum("count").alias("count")))


def _share(count: str, total: str, terms: str) -> F.Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly: in
    decimals where the product needs more than 64 bits."""
    below = f"({total} + {SMOOTHING} * {terms})"
    return F.expr(f"""1 + if({count} < 1000000000,
        ({SCALE} * ({count} + {SMOOTHING})) div {below},
        (cast({SCALE} as decimal(10,0)) * cast({count} + {SMOOTHING} as decimal(20,0)))
            div cast({below} as decimal(20,0)))""")


def _distance(p: str, q: str) -> F.Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


PAIRS = "lang string, source string, item string, value long"


def _compare_sources(key, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over one block of its terms."""
    groups = groups.sort_values("name")
    names = groups["name"].tolist()
    place = {name: i for i, name in enumerate(names)}
    columns, different = pd.factorize(terms["term"])
    counts = np.zeros((len(names), len(different)), object if terms["count"].max() > 1 << 32
                      else np.int64)
    counts[[place[s] for s in terms["source"]], columns] = terms["count"].to_numpy()
    below = (groups["total"] + SMOOTHING * groups["terms"]).to_numpy()[:, None]
    # Without terms nothing is divided, even if the total is 0.
    shares = (1 + SCALE * (counts + SMOOTHING) // np.maximum(below, 1)).astype(np.int64)
    rows = []
    for i, name in enumerate(names):
        value = ((shares[i] - shares) ** 2 // shares).sum(axis=1)
        rows.append(pd.DataFrame({"lang": key[0], "source": name, "item": names,
                                  "value": value}).drop(index=i))
    return pd.concat(rows)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      top: int = TOP_TERMS) -> DataFrame:
    """Distances between sources, and the terms that set a source apart.

    Result: lang, source, part, item, value, rank. Part 'pair' has the distance of each
    source from each other source (``item``) of its language; part 'term' has the ``top``
    terms that the source uses more than its language does, with their share of the distance
    from the language. Ranks run from 1 by falling value, then by the item's bytes.

    ``docs`` needs text, lang and source; other columns don't matter. Nulls count as empty
    text. A source without terms still gets its 'pair' rows; a language without kept terms
    has distances of 0. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = count_kept_terms(docs, min_documents)
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("count").alias("all_count"))
    languages = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"),
                                               F.sum("all_count").alias("all_total"))
    zero = F.lit(0).cast("long")
    groups = store(docs.select("lang", "source").distinct()
                   .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
                   .select("lang", "source", *[F.coalesce(c, zero).alias(c)
                                               for c in ("total", "terms")]))

    widest = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    size = groups.agg(F.max("terms")).first()[0] or 0
    blocks = 1 + size * widest // BLOCK_SHARES
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    # Every language has block 0 at least, so that its sources are paired without terms too.
    spread = groups.select(
        F.col("lang").alias("of"), F.col("source").alias("name"), "total", "terms",
        F.explode(F.sequence(zero, F.lit(blocks - 1).cast("long"))).alias("part"))
    pairs = (counts.withColumn("block", block).groupBy("lang", "block")
             .cogroup(spread.groupBy("of", "part")).applyInPandas(_compare_sources, PAIRS)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .withColumn("part", F.lit("pair")))

    whole = (vocabulary.join(languages, "lang")
             .select("lang", "term", _share("all_count", "all_total", "terms").alias("q")))
    terms = (counts.join(groups, ["lang", "source"])
             .select("lang", "source", "term", _share("count", "total", "terms").alias("p"))
             .join(whole, ["lang", "term"])
             .select("lang", "source", F.col("term").cast("string").alias("item"), "p", "q")
             .where(F.col("p") > F.col("q"))
             .select("lang", "source", "item", _distance("p", "q").alias("value"),
                     F.lit("term").alias("part")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return (ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
