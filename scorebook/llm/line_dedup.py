"""Passages of lines and sentences that an earlier document already has.

Texts are divided at line ends and sentence ends, so that a passage is also found
inside long lines. The pieces are normalised (case of A to Z and white space don't
matter) and hashed, and equal hashes are grouped over the whole corpus. The occurrence
with the lowest rank (``doc_id``, then the text's hash and the place in it) stays, all others are repeats.
Consecutive repeats form a passage. Only passages of ``min_words`` words or more count,
so short lines that people write again and again stay where they are.

The first occurrence of each piece comes from a minimum, which Spark takes before the
shuffle, and not from gathering all occurrences in one place. Pieces that make up a
``HEAVY``-th part of the corpus or more are few, so their first occurrences are sent to all
tasks instead of bringing every occurrence of one piece to the same task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from scorebook.llm.slices import small_slices
from scorebook.llm.storage import store
from scorebook.llm.words import Words, character_offsets, distinct, hash_words, run_marks
from scorebook.session import cut_lineage

MIN_WORDS = 20
HEAVY = 10_000


def _sentence_ends(words: Words) -> np.ndarray:
    """The words that end in a full stop, exclamation or question mark, which one closing
    quote or bracket may follow."""
    last = words.ends - 1
    closed = np.isin(words.data[last], list(b"\"')]")) & (last > words.starts)
    return np.flatnonzero(np.isin(words.data[last - closed], list(b".!?")))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_slices(batch):
            words = hash_words(part.column("text"))
            breaks = np.flatnonzero(words.data == 10)
            edges = distinct(np.concatenate([words.texts, breaks]))
            lines = distinct(np.searchsorted(words.starts, edges))
            bounds = distinct(np.concatenate([lines, _sentence_ends(words) + 1]))
            bounds = bounds if len(bounds) > 1 else np.zeros(1, np.int64)
            first, last = bounds[:-1], bounds[1:] - 1
            doc = np.searchsorted(words.bounds, first, side="right") - 1
            line = np.searchsorted(lines, first, side="right")
            marks = run_marks(words.hashes, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), part.column("text_mark").take(pa.array(doc)),
                 pa.array(np.arange(len(doc)) - np.searchsorted(doc, doc)),
                 pa.array(line - line[np.searchsorted(doc, doc)]),
                 pa.array(character_offsets(words, words.starts[first])),
                 pa.array(character_offsets(words, words.ends[last] - 1) + 1),
                 pa.array(np.diff(bounds)), pa.array(marks[:, 0]), pa.array(marks[:, 1])],
                ["doc_id", "text_mark", "piece", "line", "start", "end", "n_words", "mark_1", "mark_2"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each passage to remove: ``doc_id``, ``text_mark`` (a hash of the text), ``start`` and
    ``end`` in characters of the text, ``n_lines`` (that it touches), ``n_words`` and
    ``first_doc_id``, which keeps its first line or sentence.

    Null and empty texts have no lines. Rows with a null ``doc_id`` are left out. Different
    texts under one ``doc_id`` are documents of their own; rows that repeat both count once.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = cut_lineage(docs.where("doc_id is not null")
                         .select("doc_id", "text", F.xxhash64("text").alias("text_mark")).mapInArrow(
        _pieces, f"doc_id {kind}, text_mark long, piece long, line long, start long, end long, "
                 "n_words long, mark_1 long, mark_2 long"))
    marks, place = ["mark_1", "mark_2"], F.struct("doc_id", "text_mark", "piece")
    firsts = store(pieces.groupBy(*marks).agg(F.min(place).alias("first"), F.count("*").alias("n"))
                   .where("n > 1"))
    # At most HEAVY pieces can be this frequent.
    often = F.col("n") * HEAVY >= pieces.count()
    heavy = F.broadcast(firsts.where(often).drop("n"))
    rest = pieces.join(heavy, marks, "left_anti").join(firsts.where(~often).drop("n"), marks)
    repeats = (pieces.join(heavy, marks).unionByName(rest).where(place != F.col("first"))
               .repartition("doc_id", "text_mark").dropDuplicates(["doc_id", "text_mark", "piece"]))
    order = Window.partitionBy("doc_id", "text_mark").orderBy("piece")
    return (repeats.withColumn("run", F.col("piece") - F.row_number().over(order))
            .groupBy("doc_id", "text_mark", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("line") - F.min("line") + 1).alias("n_lines"),
                 F.sum("n_words").alias("n_words"),
                 F.min_by("first.doc_id", "piece").alias("first_doc_id"))
            .where(F.col("n_words") >= min_words).drop("run"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of the texts."""
    spans = passages.groupBy(F.col("doc_id").alias("_doc"), F.col("text_mark").alias("_mark")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    kept = F.expr("""array_join(transform(sequence(0, size(_spans)), i -> substring(text,
        int(coalesce(get(_spans, i - 1).end, 0)) + 1,
        int(coalesce(get(_spans, i).start, length(text)) - coalesce(get(_spans, i - 1).end, 0)))),
        '')""")
    joined = docs.join(spans, (F.col("doc_id") == F.col("_doc"))
                       & (F.xxhash64("text") == F.col("_mark")), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text"))
                             .otherwise(kept)).select(*docs.columns)
