"""Near-duplicate documents by an inverted join of MinHash signatures.

Documents are sets of word shingles, and a signature holds the smallest hash of
the set under each of ``COORDINATES`` hash functions. Two sets with a similarity
of 0.8 agree in 26 of 32 coordinates on average, and in fewer than ``MATCHES``
less than once in ten thousand times.

Each document is posted under its coordinate-value pairs. Two signatures with
``MATCHES`` pairs in common must share one of the first ``COORDINATES - MATCHES +
1`` pairs of each in any common order, so only that many are posted, the rarest
first; pairs that nobody else has need no posting at all. This keeps passages that
very many documents share out of the lists.

A list is not turned into all its pairs. First each document is compared with one
hub in each of its lists, and what is alike becomes a component; a second round does
so with one document of each component. After that, only documents of one list that
are still in different components are compared. So no link is lost, while a large
group of copies costs a few comparisons for each copy. Every link is
confirmed on the full sets.

A large group can have many documents around it that are not quite alike enough. In long
lists, documents are therefore described by their differences from the group's middle. These
decide whether two documents are linked, so that only links leave the comparison and no
texts have to be brought together for it.

Texts with the same words are one document here, with a number of its own. So rows that
repeat a ``doc_id`` or have none are linked by their texts like all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from scorebook.llm.components import connected_components
from scorebook.llm.slices import small_slices
from scorebook.llm.words import Words, distinct, hash_words, mixed, run_marks, windows
from scorebook.session import cut_lineage

SHINGLE = 5
PERCENT = 80
COORDINATES = 32
MATCHES = 16
HUB_ROUNDS = 2
LONG_LIST = 64
MIDDLE_OF = 15
SKETCH = 8
SKETCH_COLUMNS = [f"bits_{i}" for i in range(SKETCH)]

_SALTS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64))
_FACTORS = mixed(_SALTS) | np.uint64(1)
_SKETCH_SALTS = mixed(np.arange(1000, 1000 + 64 * SKETCH, dtype=np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, and where each text's begin. A text of
    fewer than ``size`` words has one shingle, a text without words none."""
    lengths = np.diff(words.bounds)
    count = np.where(lengths == 0, 0, np.maximum(lengths - size + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(lengths)), count)
    at = np.arange(bounds[-1]) - bounds[text] + words.bounds[text]
    every = windows(words.hashes, size)
    out = every[np.minimum(at, len(every) - 1)] if len(every) else np.zeros(len(at), np.uint64)
    for i in np.flatnonzero((lengths > 0) & (lengths < size)):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        out[bounds[i]] = windows(own, len(own))[0]
    return out, bounds


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                words = hash_words(part.column("text"))
                sets, bounds = shingles(words, size)
                full = np.flatnonzero(np.diff(bounds))
                signature = np.zeros((part.num_rows, COORDINATES), np.int32)
                whole = run_marks(words.hashes, words.bounds)
                if len(full):
                    for k in range(COORDINATES):
                        least = np.minimum.reduceat((sets ^ _SALTS[k]) * _FACTORS[k], bounds[full])
                        signature[full, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                sizes = [len(distinct(sets[a:b])) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                     pa.ListArray.from_arrays(
                         np.arange(part.num_rows + 1, dtype=np.int32) * COORDINATES,
                         pa.array(signature.ravel()))],
                    ["doc_id", "n_shingles", "copy_1", "copy_2", "signature"])
    return sign


def _distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with words, and their marks; of equal ones in a partition only the first."""
    seen = set()
    for batch in batches:
        for part in small_slices(batch):
            words = hash_words(part.column("text"))
            marks = run_marks(words.hashes, words.bounds)
            new = np.zeros(part.num_rows, bool)
            for i in np.flatnonzero(np.diff(words.bounds)):
                mark = (int(marks[i, 0]), int(marks[i, 1]))
                new[i] = mark not in seen
                seen.add(mark)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks[:, 0]), pa.array(marks[:, 1]), part.column("text")],
                ["copy_1", "copy_2", "text"]).filter(pa.array(new))


def _mark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with the marks of their texts, and whether these have words."""
    for batch in batches:
        for part in small_slices(batch):
            words = hash_words(part.column("text"))
            marks = run_marks(words.hashes, words.bounds)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 pa.array(np.diff(words.bounds) > 0)],
                [*part.schema.names, "_copy_1", "_copy_2", "_has_words"])


def post_signatures(signed: DataFrame) -> DataFrame:
    """``id`` and ``pair`` of each posting that can lead to a link."""
    pair = F.shiftleft(F.col("at").cast("long"), 32) + F.col("value").cast("long")
    every = signed.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", pair.alias("pair"))
    shared = every.groupBy(F.col("pair").alias("p")).agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    ranked = every.join(shared, F.col("pair") == F.col("p")).select(
        "id", "pair", F.row_number().over(own.orderBy("n", "pair")).alias("rank"),
        F.count("*").over(own).alias("n_shared"))
    posted = COORDINATES - MATCHES + 1
    return ranked.where(F.col("rank") <= posted - (COORDINATES - F.col("n_shared"))).select(
        "id", "pair")


def _placed(posted: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings with each document's component so far."""
    return cut_lineage(
        posted.join(groups, F.col("id") == F.col("member"), "left")
        .select("pair", "id", F.coalesce("component", "id").alias("component")))


def _hub_pairs(placed: DataFrame, seed: int) -> DataFrame:
    """One document of each component in a list with the list's hub. Each list picks
    its own, so a document meets as many hubs as it has lists."""
    firsts = placed.groupBy("pair", "component").agg(
        F.max(F.struct(F.xxhash64("pair", "id", F.lit(seed)), F.col("id"))).alias("top"))
    hubs = firsts.groupBy(F.col("pair").alias("p")).agg(
        F.max(F.struct("top", "component")).alias("hub"))
    return (firsts.join(hubs, F.col("pair") == F.col("p"))
            .where(F.col("component") != F.col("hub.component"))
            .select(F.col("top.id").alias("a"), F.col("hub.top.id").alias("b")).distinct())


def _split_lists(placed: DataFrame) -> DataFrame:
    """The postings of lists with several components, with the largest one as ``main``."""
    sizes = placed.groupBy("pair", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy(F.col("pair").alias("p"))
               .agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                    F.sum("n").alias("n_listed"), F.count("*").alias("n_components"))
               .where("n_components > 1"))
    return cut_lineage(placed.join(largest, F.col("pair") == F.col("p")).select(
        "pair", "id", "component", "main", (F.col("n_listed") > LONG_LIST).alias("is_long")))


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                every, bounds = shingles(hash_words(part.column("text")), size)
                own = [distinct(every[a:b]) for a, b in zip(bounds, bounds[1:])]
                ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
                flat = np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(ends, pa.array(flat))],
                    ["id", "marks"])
    return sets


def _differences(split: DataFrame, known: DataFrame, shingle: int, percent: int) -> DataFrame:
    """How the documents of long lists differ from the middle of the list's ``main`` component.

    The middle holds the shingles of more than half of some members; any set would give right
    links, this one gives few differences. With ``d`` differences and ``n`` shingles, a
    document is ``(100 + percent) * d - (100 - percent) * n`` ``away``. Two documents are linked
    exactly if their sum of these is at most ``2 * (100 + percent)`` times the number of
    differences they share. So all whose sum with the nearest member is not above 0 are linked
    with it (``nearest``), without a comparison. Documents far from the middle have no row.
    """
    members = split.where("is_long").select("main", "id", "component").distinct()
    sets = (known.select("id", "text").join(members.select("id").distinct(), "id", "left_semi")
            .mapInArrow(_sets(shingle), "id long, marks array<long>"))
    picked = (members.where("component = main")
              .groupBy("main", F.pmod(F.xxhash64("id"), F.lit(MIDDLE_OF)).alias("slot"))
              .agg(F.min("id").alias("id")))
    middles = (picked.join(sets, "id").select("main", F.explode("marks").alias("mark"))
               .groupBy("main", "mark").agg(F.count("*").alias("n"))
               .join(picked.groupBy("main").agg(F.count("*").alias("n_picked")), "main")
               .where("2 * n > n_picked").groupBy("main").agg(F.collect_list("mark").alias("middle")))
    n_differences, n_marks = F.size("differences"), F.size("marks")
    away = (100 + percent) * n_differences - (100 - percent) * n_marks
    near = cut_lineage(
        members.join(sets, "id").join(middles, "main")
        .withColumn("differences", F.concat(F.array_except("marks", "middle"),
                                            F.array_except("middle", "marks")))
        .where(3 * n_differences <= n_marks + F.size("middle"))
        .select("main", "id", "component", "differences", away.cast("long").alias("away")))
    nearest = near.where("component = main").groupBy("main").agg(
        F.min(F.struct("away", "id")).alias("least"))
    return near.join(nearest, "main", "left").select(
        "main", "id", "component", "differences", "away",
        F.when(F.col("away") + F.col("least.away") <= 0, F.col("least.id")).alias("nearest"))


def _split_pairs(split: DataFrame, near: DataFrame, sketches: DataFrame,
                 percent: int) -> DataFrame:
    """Pairs of documents in one list but in different components that can be linked, and
    whether they are ``sure`` to be. Documents of a list's largest component are only
    compared with the others."""
    columns = ["component", "differences", "away", *SKETCH_COLUMNS]
    apart = near.select(F.col("main").alias("m"), F.col("id").alias("i"), "differences", "away",
                        "nearest", F.lit(True).alias("long"))
    listed = (split.join(apart, (F.col("id") == F.col("i")) & (F.col("main") == F.col("m"))
                         & (F.col("is_long") == F.col("long")), "left")
              .withColumn("component", F.when(F.col("nearest").isNotNull(), F.col("main"))
                          .otherwise(F.col("component")))
              .withColumn("in_main", F.col("component") == F.col("main"))
              .join(sketches, "id").select("pair", "id", "in_main", *columns))
    small = listed.where("not in_main").select(
        F.col("pair").alias("p"), F.col("id").alias("a"),
        *[F.col(c).alias(f"other_{c}") for c in columns])
    sure = F.col("away").isNotNull() & F.col("other_away").isNotNull()
    shared = F.size(F.array_intersect("differences", "other_differences"))
    linked = F.col("away") + F.col("other_away") <= 2 * (100 + percent) * shared
    return (small.join(listed, (F.col("p") == F.col("pair"))
                       & (F.col("other_component") != F.col("component"))
                       & (F.col("in_main") | (F.col("a") < F.col("id")))
                       & F.when(~_maybe_alike(percent), False).when(sure, linked).otherwise(True))
            .select("a", F.col("id").alias("b"), sure.alias("sure")).distinct())


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                sets, bounds = shingles(hash_words(part.column("text")), size)
                bits = np.zeros((part.num_rows, 64 * SKETCH), np.uint8)
                for k in range(64 * SKETCH if len(sets) else 0):
                    salt = _SKETCH_SALTS[k]
                    least = np.minimum.reduceat((sets ^ salt) * (salt | np.uint64(1)), bounds[:-1])
                    bits[:, k] = (mixed(least) & np.uint64(1)).astype(np.uint8)
                longs = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text"), *map(pa.array, longs.T.copy())],
                    ["id", "text", *SKETCH_COLUMNS])
    return sketch


def _maybe_alike(percent: int) -> Column:
    """Whether two sketches differ in no more bits than those of linked sets can. Bits
    differ half as often as coordinates; the margin is 4.5 standard deviations."""
    share = (1 - percent / 100) / 2
    most = 64 * SKETCH * share + 4.5 * (64 * SKETCH * share * (1 - share)) ** 0.5
    return sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}")))
               for c in SKETCH_COLUMNS) <= most


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text_a"):
                sides = [shingles(hash_words(part.column(c)), size) for c in ("text_a", "text_b")]
                linked = []
                for i in range(part.num_rows):
                    a, b = (distinct(s[at[i]:at[i + 1]]) for s, at in sides)
                    common = len(a) + len(b) - len(distinct(np.concatenate([a, b])))
                    linked.append(common > 0 and
                                  100 * common >= percent * (len(a) + len(b) - common))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _sign_documents(docs: DataFrame, shingle: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _sign(shingle), f"doc_id {kind}, n_shingles long, copy_1 long, copy_2 long, "
                        "signature array<int>"))


def _group_texts(docs: DataFrame, signed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """One row for each different text with words: its marks ``c1`` and ``c2``, the
    ``component_id`` (the smallest ``doc_id`` in its component) and whether the text
    ``is_first``, the one of its component that stays."""
    copies = cut_lineage(
        signed.where("n_shingles > 0").groupBy("copy_1", "copy_2")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
        .withColumn("id", F.monotonically_increasing_id()))
    posted = cut_lineage(post_signatures(copies))
    wanted = copies.join(posted.select("id").distinct(), "id", "left_semi").select(
        "id", "copy_1", "copy_2")
    known = cut_lineage(
        docs.select("text").mapInArrow(_distinct_texts, "copy_1 long, copy_2 long, text string")
        .join(wanted, ["copy_1", "copy_2"]).dropDuplicates(["copy_1", "copy_2"])
        .select("id", "text")
        .mapInArrow(_sketch(shingle), ", ".join(
            ["id long", "text string", *(f"{c} long" for c in SKETCH_COLUMNS)])))
    one, two = (known.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    sketches = known.select("id", *SKETCH_COLUMNS)
    others = known.select(F.col("id").alias("b"),
                          *[F.col(c).alias(f"other_{c}") for c in SKETCH_COLUMNS])

    def confirmed(pairs: DataFrame) -> DataFrame:
        return cut_lineage(
            pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(shingle, percent), "a long, b long"))

    placed, links = posted.withColumn("component", F.col("id")), None
    for seed in range(HUB_ROUNDS):
        pairs = _hub_pairs(placed, seed).join(sketches.withColumnRenamed("id", "a"), "a")
        found = confirmed(pairs.join(others, "b").where(_maybe_alike(percent)).select("a", "b"))
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links).withColumnRenamed("id", "member")
        placed = _placed(posted, groups)
    split = _split_lists(placed)
    near = _differences(split, known, shingle, percent)
    pairs = cut_lineage(_split_pairs(split, near, sketches, percent))
    for more in (near.where("nearest is not null and component != main")
                 .select(F.col("id").alias("a"), F.col("nearest").alias("b")),
                 pairs.where("sure").select("a", "b"),
                 confirmed(pairs.where("not sure").select("a", "b"))):
        links = links.unionByName(more)
    groups = connected_components(links).withColumnRenamed("id", "member")
    placed = copies.join(groups, F.col("id") == F.col("member"), "left").select(
        "copy_1", "copy_2", "doc_id", "id", F.coalesce("component", "id").alias("component"))
    firsts = placed.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "id")).alias("first"))
    return placed.join(firsts, "component").select(
        F.col("copy_1").alias("c1"), F.col("copy_2").alias("c2"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("id") == F.col("first.id")).alias("is_first"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct ones),
    ``component_id`` (the smallest id linked to it, over any number of links) and
    whether it is ``kept`` as its component's only document.

    Words are runs between ASCII white space, with A to Z in lower case. Documents
    are linked if ``percent`` of their joint shingles are in both. A document
    without words, or with a null text, is linked with nothing. Rows are linked by their
    own texts, also if they repeat a ``doc_id`` or have none; a component without any id
    has a null ``component_id``. Rows that repeat the kept ``doc_id`` in one component
    are all marked as kept.
    """
    signed = _sign_documents(docs, shingle)
    texts = _group_texts(docs, signed, shingle, percent)
    return (signed.join(texts, (F.col("copy_1") == F.col("c1")) & (F.col("copy_2") == F.col("c2"))
                        & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def remove_near_duplicates(docs: DataFrame, shingle: int = SHINGLE,
                           percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` with one row of each group of near-duplicates, and all rows
    without words."""
    firsts = _group_texts(docs, _sign_documents(docs, shingle), shingle, percent).where("is_first")
    marked = docs.mapInArrow(_mark_rows, StructType([
        *docs.schema.fields, StructField("_copy_1", LongType()), StructField("_copy_2", LongType()),
        StructField("_has_words", BooleanType())]))
    # No join key, unlike eqNullSafe: so the texts are dealt out by their marks only, which also
    # serves to drop the copies, and are shuffled once.
    same_id = F.coalesce(F.col("doc_id") == F.col("component_id"),
                         F.col("doc_id").isNull() & F.col("component_id").isNull())
    kept = (marked.where("_has_words")
            .join(firsts, (F.col("_copy_1") == F.col("c1")) & (F.col("_copy_2") == F.col("c2"))
                  & same_id)
            .dropDuplicates(["_copy_1", "_copy_2"]))
    return kept.select(*docs.columns).unionByName(
        marked.where("not _has_words").select(*docs.columns))
