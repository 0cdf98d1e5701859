"""Distances between sources against a plain Python version, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from scorebook.llm import source_terms
from scorebook.llm.source_terms import source_divergence


def plain(rows, min_documents=3, top=200):
    """The same results from dictionaries, without prefixes."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            below = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // below for t in kept}

        whole = shares(sum(own.values(), Counter()))
        for source, count in own.items():
            p = shares(count)
            pair = []
            for other in own:
                if other != source:
                    q = shares(own[other])
                    pair.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
            term = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept
                    if count[t] and p[t] > whole[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                for rank, (value, item) in enumerate(sorted(found)[:most], 1):
                    out.add((lang, source, part, item.decode(), -value, rank))
    return out


def made_up_rows():
    random = np.random.default_rng(5)
    vocabulary = ["a", "b", "É", "é", "Zz", "zz", "don", "abcd", "abcde", "abcdefgh", "abcdefghi",
                  "ünïcödé" * 3, "x" * 40, "😀", "\U0001F600y"]
    vocabulary += ["".join(random.choice(list("abcß"), int(n))) for n in random.integers(1, 20, 300)]
    rows = []
    for i in range(150):
        words = random.choice(vocabulary, int(random.integers(0, 60)))
        rows.append((" ".join(words) + ("!7_" if i % 2 else ""), ["en", "de", None][i % 3 % (i % 5 + 1)],
                     [None, "s1", "s2", "é", ""][i % 5]))
    rows += [(None, "en", "silent"), ("only words here", "fr", "one"), ("once more", "fr", "two"),
             ("y" * 100_000, "en", "s1"), ("abcd " * 30_000, "en", "s1"), ("", None, None)]
    return rows + rows[:4]


def test_divergence_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_terms, "BLOCK_SHARES", 200)
    monkeypatch.setattr(source_terms, "HELD_TERMS", 100)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "text string, lang string, source string, term int, count string")
    got = [tuple(r) for r in source_divergence(docs.repartition(4)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows)


def test_top_terms_only(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {tuple(r) for r in source_divergence(docs, top=5).collect()} == plain(rows, top=5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(docs).collect() == []
