"""Rows that share an id or clash with internal names, and scores as probabilities. All texts are
made up."""

from __future__ import annotations

import zlib
from itertools import product

import pytest

from scorebook.llm.host_rules import keep_good_documents
from scorebook.llm.line_dedup import remove_passages, repeated_passages
from scorebook.llm.shared_passages import shared_passages
from scorebook.llm.suffix_tree import score_texts

SCHEMA = "doc_id long, text string"


def sentence(name, n):
    return " ".join(f"{name}{i}" for i in range(n)) + "."


@pytest.mark.parametrize("turned", [False, True])
def test_two_texts_under_one_id(spark, turned):
    shared = sentence("common", 70)
    rows = [(1, sentence("a", 40) + "\n" + shared), (2, sentence("b", 30)), (2, sentence("c", 90) + "\n" + shared),
            (3, shared), (3, shared), (2, None), (None, shared)]
    docs = spark.createDataFrame(rows[::-1] if turned else rows, SCHEMA).coalesce(1)

    found = shared_passages(docs).collect()
    assert {r.doc_id for r in found} | {r.other_doc_id for r in found} == {1, 2, 3}
    texts = {1: [rows[0][1]], 2: [rows[1][1], rows[2][1]], 3: [shared]}
    assert all(any(t[r.start:r.end] == shared for t in texts[r.doc_id]) and r.n_words == 70 for r in found)

    passages = repeated_passages(docs)
    assert sorted((r.doc_id, r.n_words, r.first_doc_id) for r in passages.collect()) == [(2, 70, 1), (3, 70, 1)]
    left = sorted(((r.doc_id, r.text) for r in remove_passages(docs, passages).collect()), key=str)
    assert left == sorted([rows[0], rows[1], (2, sentence("c", 90) + "\n"), (3, ""), (3, ""), (2, None),
                           (None, shared)], key=str)


def test_very_frequent_line(spark, monkeypatch):
    monkeypatch.setattr("scorebook.llm.line_dedup.HEAVY", 4)
    line = sentence("often", 25)
    rows = [(i, f"{sentence(f'own{i}x', 22)}\n{line}") for i in range(30)] + [(40, sentence("own3x", 22))]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(i, 0) for i in range(1, 30)] + [(40, 3)]


def test_columns_named_like_measures_stay(spark):
    docs = spark.createDataFrame(
        [(i, sentence(f"w{i}x", 30), "host", -5, "x", 0.5, None) for i in range(20)],
        SCHEMA + ", source string, n_words int, kept string, fail_rate double, host string")
    assert sorted(map(tuple, keep_good_documents(docs).collect())) == sorted(map(tuple, docs.collect()))


def test_probabilities_of_all_words_add_up_to_one_at_most(spark):
    held = [i for i in range(40_000) if zlib.crc32(str(i).encode()) % 10 == 0]
    learnt = [i for i in range(200) if zlib.crc32(str(i).encode()) % 10]
    words = ["".join(w) for n in range(1, 11) for w in product("ab", repeat=n)]
    rows = [(i, "ab ba a bab") for i in learnt[:20]] + list(zip(held, words))
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert 0 < sum(10 ** scores[i] for i, _ in zip(held, words)) <= 1
