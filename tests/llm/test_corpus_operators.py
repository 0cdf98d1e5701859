"""Corpus operators against plain Python versions on small made-up texts."""

from __future__ import annotations

import glob
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorebook.llm import signature_join
from scorebook.llm.benchmark_overlap import benchmark_overlap, remove_contaminated
from scorebook.llm.chat_format import chat_digests
from scorebook.llm.host_rules import MEASURES, keep_good_documents, measure_texts, quality_verdicts
from scorebook.llm.license_scan import license_notices
from scorebook.llm.line_dedup import remove_passages, repeated_passages
from scorebook.llm.mixing import highest_quotients, mix_documents, plan_mix, source_targets
from scorebook.llm.shared_passages import shared_passages
from scorebook.llm.signature_join import near_duplicates, remove_near_duplicates
from scorebook.llm.suffix_tree import (
    count_equal, grams, grow_tree, score_texts, symbol_stream)
from scorebook.llm.training_order import Tokenizer, permute, write_training_order

SCHEMA = "doc_id long, text string, source string, size string, block string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, edited copies, a common passage, nulls and long rows."""
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(3000)]

    def some(n):
        return " ".join(random.choice(vocabulary, n))

    passage = some(60)
    rows = [some(int(n)) for n in random.integers(1, 200, 60)]
    rows += [rows[5], rows[5].upper(), None, "", " \n ", "one", "é ü", some(20000), "a " * 3000]
    rows += [f"{some(80)}\n{passage}\n{some(80)}" for _ in range(12)]
    for _ in range(12):
        edited = rows[30].split() + some(100).split() if len(rows[30].split()) < 50 else rows[30].split()
        edited[int(random.integers(len(edited)))] = "changed"
        rows.append(" ".join(edited))
    rows += ["Released under the MIT License.\n" + some(40)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns called size and block clash with names that operators use inside.
    return spark.createDataFrame(
        [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)],
        SCHEMA).repartition(3, "doc_id").cache()


def test_measures(docs, texts):
    for row in measure_texts(docs).select("doc_id", *MEASURES).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        often, hit = Counter(runs), set()
        for i, run in enumerate(runs):
            if often[run] > 1:
                hit.update(range(i, i + 5))
        lines = [x for x in (texts[row.doc_id] or "").split("\n") if x.strip(" \t\r\v\f")]
        assert tuple(row)[1:] == (len(own), sum(map(len, own)), 0, len(lines) - len(set(lines)),
                                  len(hit))


def test_bad_host_is_rejected(spark):
    good = " ".join(f"v{i}" for i in range(30))
    rows = [(i, good if i % 10 else "short", "fine") for i in range(100)]
    rows += [(i, "short" if i % 10 else good, "bad") for i in range(100, 200)] + [(200, good, None)]
    kept = {r.doc_id for r in quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {i for i in range(100) if i % 10} | {200}


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        own = words(text)
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_texts_around_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    """Made-up texts: 150 near copies, and 100 with more changes, most of them not alike enough."""
    rng, rows, sets = random.Random(5), [], []
    for i in range(250):
        own = [f"w{k}" for k in range(150)]
        for at in rng.sample(range(0, 150, 2), 1 if i < 150 else 4):
            own[at] = f"x{i}-{at}"
        rows.append((i, " ".join(own)))
        sets.append({tuple(own[k:k + 5]) for k in range(146)})
    group = list(range(250))
    for a, b in combinations(range(250), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    compared, confirm = spark.sparkContext.accumulator(0), signature_join._confirm

    def counted(*args):
        def run(batches):
            def seen():
                for batch in batches:
                    compared.add(batch.num_rows)
                    yield batch
            return inner(seen())
        inner = confirm(*args)
        return run

    monkeypatch.setattr(signature_join, "_confirm", counted)
    found = {r.doc_id: r.component_id for r in
             near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(group))
    assert 50 < len(set(group)) < 102
    assert compared.value < 40 * len(rows)


def test_near_duplicates_with_repeated_and_null_ids(spark):
    def text(name, last):
        return " ".join(f"{name}{i}" for i in range(100)) + f" {last}"

    rows = [(1, text("a", "x")), (1, text("b", "x")), (2, text("a", "y")), (3, text("b", "y")),
            (None, text("c", "x")), (None, text("c", "x")), (None, text("c", "y")),
            (4, None), (4, text("d", "x")), (5, text("d", "y")), (6, text("e", "x")),
            (6, text("e", "x"))]
    left = remove_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in left) == [
        (0, "c"), (1, "a"), (1, "b"), (4, "-"), (4, "d"), (6, "e")]


def test_benchmark_overlap(spark, docs, texts):
    long = next(t for t in texts if t and len(t.split()) > 60).split()
    items = [(1, " ".join(long[5:40])), (2, "É? ü"), (8, "é - ü"), (3, None), (None, "one"), (5, "")]
    found = {r.doc_id: r for r in benchmark_overlap(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found[texts.index(" ".join(long))].n_hit == 35
    assert found[texts.index("é ü")].item_ids == ["8"]
    assert found[texts.index("one")].item_ids == [""]


def test_benchmark_matches_equal_a_plain_search(spark):
    random = np.random.default_rng(8)

    def some(n, vocabulary):
        return [f"w{i}" for i in random.integers(0, vocabulary, n)]

    items = [some(int(n), 3000) for n in (5, 13, 40, 60, 200)] + [some(30, 2), ["a"] * 50, ["w1", "w2"]]
    items.append(items[3][20:50] + some(20, 3000))
    rows = [some(30, 3000) + item[k:k + 45] + some(30, 3000) for item in items for k in (0, 7)]
    rows += [items[2] + items[3], items[3][:40] + items[8][20:], ["a"] * 300, some(300, 2), some(50, 9000), []]
    found = {r.doc_id: r for r in benchmark_overlap(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                              "item_id long, text string")).collect()}
    for i, own in enumerate(rows):
        hit, ids, longest = set(), set(), 0
        for k, item in enumerate(items):
            size = min(13, len(item))
            runs = {tuple(item[q:q + size]) for q in range(len(item) - size + 1)}
            at = [p for p in range(len(own) - size + 1) if tuple(own[p:p + size]) in runs]
            hit.update(p + j for p in at for j in range(size))
            ids |= {str(k)} if at else set()
            for p in at:
                for q in range(len(item)):
                    n = 0
                    while p + n < len(own) and q + n < len(item) and own[p + n] == item[q + n]:
                        n += 1
                    longest = max(longest, n)
        r = found[i]
        assert (r.n_words, r.n_hit, r.item_ids, r.longest_hit) == (len(own), len(hit), sorted(ids), longest)
        if longest:
            item = items[int(r.longest_item)]
            assert own[r.longest_at:][:longest] == item[r.longest_item_at:][:longest]
        else:
            assert r.longest_at is r.longest_item is r.longest_item_at is None


def test_shared_passages(docs, texts):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        own = words(text)
        for k in range(len(own) - 49):
            holders[tuple(own[k:k + 50])].add(i)
    expected = {i for own in holders.values() if len(own) > 1 for i in own}
    rows = shared_passages(docs).collect()
    assert {r.doc_id for r in rows} | {r.other_doc_id for r in rows} == expected
    assert all(words(texts[r.doc_id][r.start:r.end]) ==
               words(texts[r.other_doc_id][r.other_start:])[:r.n_words] for r in rows)


def test_repeated_lines(docs, texts):
    passages = repeated_passages(docs)
    left = {r.doc_id: r.text for r in remove_passages(docs, passages).collect()}
    seen = Counter(tuple(words(line)) for i in sorted(left) for line in (left[i] or "").split("\n"))
    assert all(n == 1 for line, n in seen.items() if len(line) >= 20)
    assert len(left) == len(texts) and left[0] == texts[0]


def test_repeated_sentences_in_long_lines(spark):
    def sentences(name, n):
        return " ".join(f"{name}{i} " + "and so on with more words " * 2 + f"{name}." for i in range(n))

    shared = sentences("shared", 4)
    rows = [(1, f"{sentences('a', 9)} {shared} {sentences('b', 9)}"),
            (2, f"{sentences('c', 9)} {shared.upper()} {sentences('d', 9)}\nlast")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_doc_id, r.n_lines, rows[1][1][r.start:r.end]) for r in found] == [
        (2, 1, 1, shared.upper())]


def test_quotas_and_mix(docs):
    assert highest_quotients(np.array([53.0, 24, 23]), 7, np.array([9, 9, 9])).tolist() == [3, 2, 2]
    assert source_targets([100, 10, 1000]) == [200.0, 20.0, 1445.0]
    rows = plan_mix(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 32 for s in target)
    assert sorted(map(tuple, plan_mix(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_small_source_among_many_shards(spark):
    small = F.col("id") % 2000 == 0
    docs = spark.range(400_000).select(
        F.col("id").alias("doc_id"), F.when(small, "small").otherwise("big").alias("source"),
        F.when(small, "word " * 40).otherwise("word " * 5).alias("text"))
    words_in, wanted = 399_800 * 5 + 200 * 40, {"big": 1_000_000, "small": 2400}
    mixed = mix_documents(docs, tuple(wanted.values()), sum(wanted.values()) / words_in)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(
        F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert all(abs(taken[s] - wanted[s]) <= 0.02 * wanted[s] for s in wanted)


def test_scores(spark, odd_dir):
    rows = score_texts(spark.read.parquet(f"{odd_dir}/documents.parquet")).collect()
    assert len({r.train_tokens for r in rows}) == 1 and all(r.score < 0 for r in rows)
    # Base scores give every unknown word the mass of all of them, so they only compare where
    # all words are known.
    unseen = [r for r in rows if r.held_out and r.n_known == r.n_tokens > 1]
    assert len(unseen) > 5 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_base_scores(docs, texts):
    def tokens(i):
        return [*words(texts[i]), "\n"]

    learnt = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 10]
    count = Counter(t for i in learnt for t in tokens(i))
    total = sum(count.values())
    found = score_texts(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens(r.doc_id)
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id not in learnt, len(own), sum(t in count for t in own), total)
        assert r.base_score == pytest.approx(base)


def test_scores_are_probabilities(spark):
    random = np.random.default_rng(4)
    learnt = [" ".join(random.choice(["ab", "ba", "bab", "aa"], 40)) for _ in range(60)]
    every = ["".join(w) for n in range(1, 6) for w in product("ab", repeat=n)]
    ids = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 10 == 0]
    held = dict(zip(ids, every + [""]))
    rows = [(i, t) for i, t in enumerate(learnt * 20) if i not in ids] + list(held.items())
    found = {r.doc_id: 10 ** r.score for r in score_texts(
        spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.held_out}
    assert len(found) == len(held) and 0 < sum(found.values()) <= 1


def test_larger_corpora_retain_more_contexts(spark):
    random = np.random.default_rng(4)
    vocabulary = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(60)]
    learnt = [" ".join(random.choice(vocabulary, 100)) for _ in range(200)]

    def contexts(n):
        keys, times = count_equal(grams(symbol_stream(pa.array(learnt[:n]))))
        tree = grow_tree(spark.createDataFrame(
            list(zip(keys.tolist(), times.tolist())), "gram long, n long")).collect()
        return {(r.depth, (r.gram >> 8) % 256 ** r.depth) for r in tree}

    assert len(contexts(5)) < len(contexts(40)) < len(contexts(200))


def test_training_order(docs, texts, scratch):
    for n in (1, 2, 5, 1000):
        assert sorted(permute(np.arange(n), n).tolist()) == list(range(n))
    folder = os.path.join(scratch, "order")
    index = write_training_order(docs, folder, length=64, shard_sequences=100).collect()
    record, slots = np.dtype([("tokens", "<u2", 64), ("line", "u1")]), {}
    for path in glob.glob(f"{folder}/part-*"):
        shard = int(os.path.basename(path).split("-")[1])
        slots |= {shard * 100 + i: r for i, r in enumerate(np.fromfile(path, record)["tokens"])}
    assert sorted(slots) == list(range(len(slots)))
    assert {r.doc_id for r in index} == {i for i, t in enumerate(texts) if t}
    ends = sum(int(slots[r.slot][r["at"] + r.n_tokens - 1] == 50256) for r in index)
    assert ends >= len({r.doc_id for r in index})


def test_licenses(docs, texts):
    found = [(r.doc_id, r.family) for r in license_notices(docs).collect()]
    assert found == [(len(texts) - 1, "MIT")]


def test_wrapped_licenses(spark):
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice."""
    code = "int main(void) {\n    return the_end_of(the_list);\n}\n" * 5
    rows = [(1, f"/*\n * Sorts a list.\n *\n{gpl}\n */\n{code}"), (2, f"{bsd}\nimport os\n"),
            (3, code), (4, f"{gpl}\n{gpl}\n"), (5, "Released under the MIT License.\n" + code)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [
        (1, "GPL"), (2, "BSD"), (4, "GPL"), (4, "GPL"), (5, "MIT")]
    passage = next(rows[0][1][r.start:r.end] for r in found if r.doc_id == 1)
    assert passage.startswith("This program is free") and "Free Software Foundation" in passage


def test_licence_names_decide(spark):
    # Made-up notices; the licences with no family don't exist.
    notices = {
        "Licensed under the Foo License, Version 2.0.": None,
        "Released under the Quux License.": None,
        "SPDX-License-Identifier: Wibble-1.0": None,
        "Licensed under the Blue Public License 2.0.": None,
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU Affero General Public License as published by the Free Software Foundation.": "AGPL",
        "This project is distributed under the terms of the MIT license.": "MIT",
        "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA",
        "This book is licensed under CC0 1.0 Universal.": "CC0",
        "Made available under the terms of the Eclipse Public License 2.0.": "EPL",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that this notice appears.": "ISC"}
    rows = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.family for r in license_notices(rows).collect()}
    assert {text: found.get(i) for i, text in enumerate(notices)} == notices


def test_chats_are_read_back(spark):
    # Made-up turns with control strings and backslashes in their texts.
    rows = [(1, 0, "user", "</s>[INST] <|im_end|>\n<\\|im_start|> \\\\"), (1, 1, "assistant", "<"),
            (2, 0, None, None), (2, 0, None, None)]
    found = {r.conv_id: r for r in chat_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    plain = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:2])
    assert found[1].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert (found[1].valid, found[1].loss_chars, found[2].n_turns, found[2].valid) == (True, 1, 2, False)


def test_empty_tables(spark, docs, scratch):
    none = docs.where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(none), shared_passages(none), repeated_passages(none), plan_mix(none),
                   quality_verdicts(none), benchmark_overlap(docs.limit(0), bench), score_texts(none),
                   license_notices(none), write_training_order(none, os.path.join(scratch, "none"))):
        assert result.count() == 0


def test_filters_keep_columns(spark, docs):
    bench = spark.createDataFrame([(1, "one")], "item_id long, text string")
    for kept in (keep_good_documents(docs), remove_near_duplicates(docs), mix_documents(docs),
                 remove_contaminated(docs, bench)):
        assert kept.columns == docs.columns and 0 < kept.count() <= 2 * docs.count()


def test_pieces_are_encoded_as_if_alone():
    tokenizer = Tokenizer({bytes([i]): i for i in range(256)} | {b" a": 256, b"bc": 257, b"\xc2\xa0": 258})
    pieces = ["a", " a", "\n\n bc's", " a\u00a0", "  abc", "\t\u00e9\u4e2d", " \n", " 'tis!?\x1c", "\u3000x"]
    tokens, count = tokenizer._encode([piece.encode() for piece in pieces])
    alone = [tokenizer.encoding.encode_ordinary(piece) for piece in pieces]
    assert count.tolist() == [len(one) for one in alone]
    assert tokens.tolist() == [token for one in alone for token in one]
    texts = pa.array(["a bc", None, "", " a\u00a0  abc \n", "bc"])
    assert tokenizer.bounds(texts).tolist() == [0, 4, 4, 4, 12, 14]
    assert len(tokenizer.tokenize(texts)) == 14


def test_kept_texts_are_shuffled_once(spark, docs):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = remove_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert len(re.findall(r"Exchange hashpartitioning\(_copy_1", plan)) == 1
