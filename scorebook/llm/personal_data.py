"""Personal data in texts: mail addresses, IP addresses, payment cards and phone numbers.

Four rules find what is written in full, such as ``+1 (212) 555-0100``. Beyond them, a
skip-chain conditional random field labels what only resembles it: the same number further
down without its ``+1``, a card number split by odd signs, ``name [at] example [dot] com``.

Its nodes are the spans of the rules (their labels are given) and all other runs of numbers
or obfuscated addresses. Three kinds of potentials are learned from what the rules label in
a bounded sample of documents: how a span looks and which words stand beside it (a softmax
over hashed features, which don't see the signs that the rules go by), which label follows
which, and how often spans with the same digits or address share a label. The last one makes
the skip edges: each repeated or similar span is linked to its first occurrence, however far
away. Loopy message passing over these edges then gives the labels of a whole document
together.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.slices import small_slices

# The functions run in Python workers; their code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ["email", "ip", "card", "phone"]
# Label of spans that are no personal data.
OTHER = len(KINDS)
LABELS = OTHER + 1

# Documents in the sample that the field is fitted on (about), and spans taken from each.
SAMPLE_DOCUMENTS = 10_000
SAMPLE_SPANS = 20
FEATURES = 1 << 12
ROUNDS = 10
# A span beyond the rules is reported from this probability on.
SURE = 0.9

# The rules. Each pattern reads a text in one pass, however long its runs are.
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be personal data beyond the rules.
NUMBERS = re.compile(r"[0-9]+(?:[ ().,/_-]{1,3}[0-9]+)*")
HIDDEN_HOST = re.compile(r" ?[\[({] ?at ?[\])}] ?[A-Za-z0-9-]+"
                         r"(?:(?:\.| ?[\[({] ?dot ?[\])}] ?)[A-Za-z0-9-]+)+", re.IGNORECASE)
FEWEST_DIGITS = 7
COUNTRY = re.compile(r"^\+[0-9]{1,3}(?=[ (.-])[ .-]*")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD_BEFORE = re.compile(r"([^\s]{1,20})\s{0,3}$")
WORD_AFTER = re.compile(r"\s{0,3}([^\s]{1,20})")


class Span(NamedTuple):
    start: int
    end: int
    label: int
    # Whether a rule gave the label.
    ruled: bool


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _with_name(text: str, hosts: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses from the place of their host: the name before it goes back as far as it can."""
    last = 0
    for host in hosts.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < host.start():
            yield start, host.end()
            last = host.end()


def ruled_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that the rules find, and those that fit a pattern but fail its check."""
    found, failed = [], []
    if "@" in text:
        found += [Span(a, b, 0, True) for a, b in _with_name(text, MAIL_HOST)]
    for run in DOTTED.finditer(text):
        parts = run[0].split(".")
        at = run.start()
        for i in range(0, len(parts) - 3, 4):
            end = at + sum(map(len, parts[i:i + 4])) + 3
            values = [part.lstrip("0") for part in parts[i:i + 4]]
            good = all(len(v) < 4 and int(v or 0) <= 255 for v in values)
            (found if good else failed).append(Span(at, end, 1 if good else OTHER, True))
            at = end + 1
    for run in CARD.finditer(text):
        if run.end() - run.start() >= 16:
            digits = NOT_DIGIT.sub("", run[0])
            if 16 <= len(digits) <= 19:
                good = passes_luhn(digits)
                (found if good else failed).append(Span(*run.span(), 2 if good else OTHER, True))
    if "+" in text:
        for run in PHONE.finditer(text):
            good = 8 <= len(NOT_DIGIT.sub("", run[0])) <= 15
            (found if good else failed).append(Span(*run.span(), 3 if good else OTHER, True))
    return found, failed


def all_spans(text: str) -> list[Span]:
    """Spans of the rules, then of everything else that may be personal data, by place."""
    found, failed = ruled_spans(text)
    taken = sorted(found + failed)
    others = []
    if "at" in text or "AT" in text or "At" in text:
        others = [Span(a, b, OTHER, False) for a, b in _with_name(text, HIDDEN_HOST)]
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() >= FEWEST_DIGITS and len(NOT_DIGIT.sub("", run[0])) >= FEWEST_DIGITS:
            start, end = run.span()
            start -= start > 0 and text[start - 1] == "(" and ")" in run[0]
            others.append(Span(start, end, OTHER, False))
    # Both lists are in order of place, but for the few hidden addresses.
    free, i, reach = [], 0, 0
    for span in sorted(others):
        while i < len(taken) and taken[i].start < span.end:
            reach = max(reach, taken[i].end)
            i += 1
        if reach <= span.start:
            free.append(span)
            reach = span.end
    return sorted(taken + free)


def similarity_key(piece: str) -> str:
    """Equal for spans that may be the same thing written differently."""
    if "@" in piece or HIDDEN_HOST.search(piece):
        address = re.sub(r" ?[\[({] ?at ?[\])}] ?", "@", piece, flags=re.IGNORECASE)
        return re.sub(r" ?[\[({] ?dot ?[\])}] ?", ".", address, flags=re.IGNORECASE).lower()
    return NOT_DIGIT.sub("", piece)[-10:]


def features(text: str, span: Span) -> list[int]:
    """Hashed features of a span: its form and the words beside it. Signs that the rules go
    by, such as the plus of a phone number, are left out."""
    piece = text[span.start:span.end]
    if "@" in piece or "[" in piece or "{" in piece or HIDDEN_HOST.search(piece):
        named = ["address"]
    else:
        national = COUNTRY.sub("", piece)
        digits = NOT_DIGIT.sub("", national)
        groups = "-".join(str(len(g)) for g in NOT_DIGIT.split(national) if g)
        signs = "".join(sorted(set(NOT_DIGIT.sub(lambda m: m[0], national)) - set("0123456789")))
        glued = ((span.start > 0 and text[span.start - 1].isalnum())
                 or text[span.end:span.end + 1].isalnum())
        named = [f"digits {min(len(digits), 20)}", f"groups {groups[:40]}", f"signs {signs}",
                 f"glued {glued}"]
    before = WORD_BEFORE.search(text, max(0, span.start - 24), span.start)
    after = WORD_AFTER.match(text, span.end)
    named += [f"before {before[1].lower() if before else ''}", f"after {after[1].lower() if after else ''}"]
    return [zlib.crc32(name.encode("utf-8", "replace")) % FEATURES for name in named]


class Field(NamedTuple):
    """Logarithms of the potentials: of a feature with a label, of two labels in a row, and
    of two labels of similar spans."""

    weights: np.ndarray
    follows: np.ndarray
    similar: np.ndarray


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the sample with their features, the label before and the first label of a
    similar span (-1: none)."""
    for batch in batches:
        rows: list[tuple] = []
        for text in batch.column("text").to_pylist():
            first: dict[str, int] = {}
            before = -1
            for span in all_spans(text or "")[:SAMPLE_SPANS]:
                key = similarity_key(text[span.start:span.end])
                rows.append((span.label, before, first.get(key, -1), features(text, span)))
                before = first.setdefault(key, span.label) if key not in first else span.label
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32()) for c in columns[:3]] + [pa.array(columns[3], pa.list_(pa.int32()))],
            names=["label", "before", "similar", "features"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_weights(labels: np.ndarray, rows: np.ndarray, ids: np.ndarray, steps: int = 200,
                penalty: float = 1e-3) -> np.ndarray:
    """Softmax regression on sparse features (``ids[k]`` is a feature of ``rows[k]``)."""
    weights = np.zeros((FEATURES, LABELS))
    # A label without examples, or a feature never seen, says nothing: all others hold back.
    weights[:, OTHER] = 0.0
    wanted = np.eye(LABELS)[labels]
    moment, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = np.zeros((len(labels), LABELS))
        np.add.at(scores, rows, weights[ids])
        error = (_softmax(scores) - wanted) / len(labels)
        slope = penalty * weights / len(labels)
        np.add.at(slope, ids, error[rows])
        moment = 0.9 * moment + 0.1 * slope
        size = 0.99 * size + 0.01 * slope ** 2
        weights -= 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _pair_potential(first: np.ndarray, second: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How much likelier two labels stand together than apart."""
    known = first >= 0
    counts = prior.copy()
    np.add.at(counts, (first[known], second[known]), 1)
    counts = counts + counts.T
    shares = counts / counts.sum()
    return np.log(shares) - np.log(np.outer(shares.sum(axis=1), shares.sum(axis=0)))


def fit_field(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Field:
    """The potentials, from what the rules label in about ``documents`` documents."""
    total = max(1, docs.count())
    share = min(1.0, documents / total)
    sample = docs.select("text")
    if share < 1:
        sample = sample.sample(share, seed=1)
    found = sample.mapInArrow(
        _examples, "label int, before int, similar int, features array<int>").toArrow()
    labels = found.column("label").to_numpy()
    lists = found.column("features").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    weights = np.zeros((FEATURES, LABELS))
    if len(labels):
        weights = fit_weights(labels, np.repeat(np.arange(len(labels)), lengths),
                              lists.flatten().to_numpy())
    follows = _pair_potential(found.column("before").to_numpy(), labels, np.full((LABELS, LABELS), 10.0))
    similar = _pair_potential(found.column("similar").to_numpy(), labels,
                              np.full((LABELS, LABELS), 0.1) + 10 * np.eye(LABELS))
    return Field(weights, follows, similar)


def pass_messages(own: np.ndarray, edges: np.ndarray, potentials: np.ndarray,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities of all nodes. ``own`` has each node's log potentials; edge ``k``
    links the nodes ``edges[k]`` by the log potentials ``potentials[k]`` (symmetric)."""
    if not len(edges):
        return _softmax(own)
    sender = np.concatenate([edges[:, 0], edges[:, 1]])
    receiver = np.concatenate([edges[:, 1], edges[:, 0]])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    factors = np.exp(np.concatenate([potentials, potentials]))
    messages = np.zeros((len(sender), own.shape[1]))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, receiver, messages)
        out = belief[sender] - messages[back]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        new = np.log(np.einsum("ki,kij->kj", out, factors) + 1e-300)
        new -= new.max(axis=1, keepdims=True)
        messages = (messages + new) / 2
    belief = own.copy()
    np.add.at(belief, receiver, messages)
    return _softmax(belief)


def label_spans(texts: list[str], field: Field, sure: float = SURE) -> list[list[Span]]:
    """Personal data of each text, sorted by kind and place."""
    spans = [all_spans(text) for text in texts]
    own, edges, skips = [], [], []
    for text, its in zip(texts, spans):
        if all(span.ruled for span in its):
            continue
        first: dict[str, int] = {}
        for i, span in enumerate(its):
            node = len(own)
            if span.ruled:
                own.append(np.where(np.arange(LABELS) == span.label, 0.0, -50.0))
            else:
                own.append(field.weights[features(text, span)].sum(axis=0))
            if i:
                edges.append((node - 1, node))
            start = first.setdefault(similarity_key(text[span.start:span.end]), node)
            if start != node:
                skips.append((start, node))
    if own:
        links = np.array(edges + skips, np.int64).reshape(-1, 2)
        potentials = np.concatenate([np.broadcast_to(field.follows, (len(edges), LABELS, LABELS)),
                                     np.broadcast_to(field.similar, (len(skips), LABELS, LABELS))])
        chances = pass_messages(np.array(own), links, potentials)
        best, chance = chances.argmax(axis=1), chances.max(axis=1)
    node, out = 0, []
    for its in spans:
        found = [span for span in its if span.ruled and span.label != OTHER]
        if not all(span.ruled for span in its):
            for span in its:
                if not span.ruled and best[node] != OTHER and chance[node] >= sure:
                    found.append(span._replace(label=int(best[node])))
                node += 1
        out.append(sorted(found, key=lambda s: (s.label, s.start)))
    return out


SPANS = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("by_rule", pa.bool_())]))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    out, at = [], 0
    for span in sorted(spans):
        if span.end > at:
            out += [text[at:max(at, span.start)], f"<{KINDS[span.label]}>"]
            at = span.end
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame, key: str = "doc_id", field: Field | None = None,
                       mask: bool = False) -> DataFrame:
    """Personal data of every document: ``key``, spans and, if asked for, masked_text.

    ``spans`` has kind, start, end (in characters, the end exclusive) and by_rule, sorted by
    kind in the order of ``KINDS`` and by start. ``masked_text`` is the text with each span
    replaced by its kind. A null text counts as empty. Repeated rows each give a row; other
    columns of ``docs`` don't matter. Without a ``field`` one is fitted on ``docs``.
    """
    field = field or fit_field(docs)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(field))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        potentials = Field(*shared.value)
        for batch in batches:
            for part in small_slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                found = label_spans(texts, potentials)
                columns = {key: part.column("key"), "spans": pa.array(
                    [[(KINDS[s.label], s.start, s.end, s.ruled) for s in spans]
                     for spans in found], SPAN_TYPE)}
                if mask:
                    columns["masked_text"] = pa.array(map(masked, texts, found), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    key_type = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, spans {SPANS}" + (", masked_text string" if mask else "")
    return docs.select(F.col(key).alias("key"), "text").mapInArrow(run, schema)
