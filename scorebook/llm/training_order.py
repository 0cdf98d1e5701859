"""Token ids of a corpus, written in the order in which training reads them.

Texts are tokenised, joined with an end token between them, and cut into sequences
of equal length. A keyed Feistel permutation gives every sequence a global slot; it
needs no sort and no table of the order, only the number of sequences. Slots are
then grouped by range into shard files of fixed-stride records, so a reader finds
record ``i`` of a file at ``i * stride`` and can stop and resume anywhere.

The corpus is tokenised twice: once to count sequences and to note where each
document goes, and once to write them. That costs less than keeping all tokens on
disk in between. Both passes must meet the same partitions, so ``docs`` should come
from a stored table; the second pass fails if a partition has other documents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.llm.slices import small_slices
from scorebook.llm.words import AS_WRITTEN, distinct, hash_spans, mixed, word_spans
from scorebook.session import cut_lineage

LENGTH = 1024
SHARD_SEQUENCES = 8192
SEED = 7
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's byte-pair encoding splits texts before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def permute(places: np.ndarray, n: int, seed: int = SEED, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 to ``n - 1``, for each of ``places``.

    A balanced Feistel network permutes the next even power of two, and places that
    land at ``n`` or above walk on until they are below.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(rounds, dtype=np.uint64) + np.uint64(seed) * np.uint64(1 << 20))
    out = np.array(places, np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (mixed(right + key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


class Tokenizer:
    """Byte-pair encoding that encodes each different piece of text only once."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.width = np.zeros(self.end, np.int64)
        self.width[list(ranks.values())] = list(map(len, ranks))
        self.forget()

    def forget(self) -> None:
        self.number: dict[int, int] = {}
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.uint16)

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces and how many each has. Pieces that begin with white space
        and end without it are encoded as one text: no match of the pattern crosses them."""
        texts = [str(piece, "utf-8") for piece in pieces]
        joined = np.array([text[0] in " \t\n\v\f\r" and not text[-1].isspace() for text in texts],
                          bool)
        alone = [self.encoding.encode_ordinary(texts[i]) for i in np.flatnonzero(~joined)]
        tokens = self.encoding.encode_to_numpy(
            "".join(compress(texts, joined)), disallowed_special=()).astype(np.uint16)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))[joined]
        last = np.searchsorted(np.cumsum(self.width[tokens]), np.cumsum(sizes)) + 1
        count = np.empty(len(pieces), np.int64)
        count[joined] = np.diff(last, prepend=0)
        count[~joined] = list(map(len, alone))
        out = np.empty(count.sum(), np.uint16)
        of_joined = np.repeat(joined, count)
        out[of_joined] = tokens
        out[~of_joined] = list(chain.from_iterable(alone))
        return out, count

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each piece of the texts, the texts that aren't empty, and their last
        pieces. A piece is a word with the white space before it; merges never cross pieces."""
        _, word_ends, bytes_, at = word_spans(texts)
        filled = np.flatnonzero(np.diff(at))
        ends = distinct(np.concatenate([word_ends, at[1:][filled]]))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        hashes = hash_spans(bytes_, starts, ends, AS_WRITTEN)
        order = np.argsort(hashes)
        hashes = hashes[order]
        fresh = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
        piece = np.empty(len(order), np.int64)
        piece[order] = np.cumsum(fresh) - 1
        hashes, first = hashes[fresh], order[fresh]
        if len(self.number) > 1_000_000:
            self.forget()
        new = [i for i, h in enumerate(hashes.tolist()) if h not in self.number]
        if new:
            data = bytes_.tobytes()
            tokens, count = self._encode(
                [data[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.number.update(zip(hashes[new].tolist(),
                                   range(len(self.count), len(self.count) + len(new))))
            self.first = np.concatenate([self.first, len(self.tokens) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.tokens = np.concatenate([self.tokens, tokens])
        number = np.fromiter(map(self.number.__getitem__, hashes.tolist()), np.int64,
                             len(hashes))[piece]
        return number, filled, np.searchsorted(ends, at[1:][filled])

    def bounds(self, texts: pa.Array) -> np.ndarray:
        """Where each text's tokens begin in what ``tokenize`` gives, and where the last end."""
        number, filled, last = self._look_up(texts)
        sizes = np.zeros(len(texts), np.int64)
        sizes[filled] = np.diff(np.cumsum(self.count[number])[last], prepend=0) + 1
        return np.concatenate([[0], np.cumsum(sizes)])

    def tokenize(self, texts: pa.Array) -> np.ndarray:
        """The tokens of all texts, an end token after each text that isn't empty."""
        number, _, last = self._look_up(texts)
        count, first = self.count[number], self.first[number]
        # One more place after the last piece of each text, for the end token.
        room = count.copy()
        room[last] += 1
        begin = np.cumsum(room) - room
        out = np.full(room.sum(), self.end, np.uint16)
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        out[np.repeat(begin, count) + inner] = self.tokens[np.repeat(first, count) + inner]
        return out


@lru_cache(1)
def worker_tokenizer(ranks) -> Tokenizer:
    """The tokenizer of this Python worker, which later tasks find warm."""
    return Tokenizer(ranks.value)


def load_ranks(vocabulary: str | None = None) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` file, by default the one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def _locate(ranks, length: int):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, done, part = worker_tokenizer(ranks), 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows in small_slices(batch):
                begin = done + tokenizer.bounds(rows.column("text"))
                done = begin[-1]
                doc = np.flatnonzero(np.diff(begin))
                first, last = begin[doc] // length, (begin[doc + 1] - 1) // length
                n = last - first + 1
                sequence = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                doc = np.repeat(doc, n)
                start = np.maximum(begin[doc], sequence * length)
                size = np.minimum(begin[doc + 1], (sequence + 1) * length) - start
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), pa.array(np.full(len(doc), part)),
                     pa.array(sequence), pa.array(start - sequence * length), pa.array(size),
                     pa.array(start - begin[doc])],
                    ["doc_id", "part", "sequence", "at", "n_tokens", "doc_at"])
    return locate


def _sequences(ranks, length: int, firsts, n: int, seed: int):
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, rest = worker_tokenizer(ranks), np.zeros(0, np.uint16)
        place, stop = firsts.value.get(TaskContext.get().partitionId(), (0, 0))

        def cut(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            rows = tokens.reshape(-1, length).astype("<u2")
            slots = permute(np.arange(place, place + len(rows)), n, seed)
            place += len(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["slot", "tokens"])

        for batch in batches:
            for part in small_slices(batch):
                rest = np.concatenate([rest, tokenizer.tokenize(part.column("text"))])
                whole = len(rest) // length * length
                yield cut(rest[:whole])
                rest = rest[whole:]
        if len(rest):
            yield cut(np.concatenate([rest, np.full(length - len(rest), tokenizer.end, np.uint16)]))
        if place != stop:
            raise ValueError("the documents were dealt out differently in the second pass")
    return sequences


def write_training_order(docs: DataFrame, folder: str, vocabulary: str | None = None,
                         length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES,
                         seed: int = SEED) -> DataFrame:
    """Writes all texts to ``folder`` in training order and tells where each went.

    File number ``k`` holds the slots from ``k * shard_sequences`` on. A record is
    ``length`` little-endian 16-bit token ids and one line feed; the last record of a
    partition is filled up with end tokens. Gives one row for each part of a document
    in a sequence: ``doc_id``, ``slot``, ``shard``, ``at`` (token in the sequence),
    ``n_tokens`` (the end token included) and ``doc_at`` (token in the document).

    Null and empty texts take no place. Repeated rows are written each time.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(load_ranks(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    index = cut_lineage(docs.mapInArrow(
        _locate(ranks, length), f"doc_id {kind}, part long, sequence long, at long, "
                                "n_tokens long, doc_at long"))
    firsts, n = {}, 0
    for part, last in sorted(index.groupBy("part").agg(F.max("sequence")).collect()):
        firsts[part] = (n, n + last + 1)
        n += last + 1
    starts = spark.sparkContext.broadcast(firsts)
    shards = max(1, -(-n // shard_sequences))
    (docs.mapInArrow(_sequences(ranks, length, starts, n, seed), "slot long, tokens binary")
     .repartitionById(shards, F.floor(F.col("slot") / shard_sequences).cast("int"))
     .sortWithinPartitions("slot").select(F.col("tokens").cast("string").alias("value"))
     .write.mode("overwrite").text(folder))

    @F.pandas_udf("long")
    def slot(part: pd.Series, sequence: pd.Series) -> pd.Series:
        first = part.map({k: v[0] for k, v in starts.value.items()})
        return pd.Series(permute((first + sequence).to_numpy(), n, seed))

    return index.withColumn("slot", slot("part", "sequence")).select(
        "doc_id", "slot", F.floor(F.col("slot") / shard_sequences).alias("shard"), "at", "n_tokens",
        "doc_at")
