"""Personal data against the rules as plain patterns, and its weaker forms. All addresses and
numbers are made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pytest

from scorebook.llm.personal_data import (KINDS, LABELS, find_personal_data, fit_field, label_spans,
                                         pass_messages, ruled_spans)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def filler(random, n):
    return " ".join("".join(random.choice(list("abdehinorst"), int(k))) for k in random.integers(2, 9, n))


@pytest.fixture(scope="module")
def corpus():
    """Texts with numbers of each kind, and many that are nothing."""
    random = np.random.default_rng(8)
    texts = []
    for i in range(600):
        a, b, c = random.integers(100, 999, 3)
        piece = [f"+1 ({a}) 555-0{b}", f"x{i}.{a}@mail{i % 7}.example.com", f"{a % 256}.{b % 256}.{c % 256}.9",
                 "4539 1488 0343 6467", f"order {a}{b}{c}{a}", f"key{a}{b}{c}f", "version 3.1"][i % 7]
        texts.append(f"{filler(random, 8)} {piece} {filler(random, 8)}")
    return texts


@pytest.fixture(scope="module")
def field(spark, corpus):
    return fit_field(spark.createDataFrame([(t,) for t in corpus], "text string"))


def test_rules_equal_their_patterns():
    random = np.random.default_rng(1)
    signs = list("0123456789" * 3 + "+@..-- ()ab_%é")
    texts = ["".join(random.choice(signs, int(n))) for n in random.integers(0, 120, 4000)]
    texts += ["a@b.c_d@e.f", "@a.b", "a@b", "1.2.3.4.5.6.7.8", "0001.2.3.4", "999.1.1.1 1.1.1.1",
              "4539148803436467", "4539-1488-0343-6467 1", "+1 (212) 555-0100", "+1+12345678", ""]
    for text in texts:
        found = [(KINDS[s.label], s.start, s.end) for s in ruled_spans(text)[0]]
        assert found == plain(text), text


def test_repeated_number_gets_the_label_of_its_full_form(field):
    text = "Call +1 (212) 555-0100 today. " + "Nothing here. " * 500 + "As said, 212/5550100 is the number."
    alone = "As said, 212/5550100 is the number."
    labels = [[text[s.start:s.end] for s in spans if KINDS[s.label] == "phone"]
              for spans in label_spans([text], field)]
    assert labels == [["+1 (212) 555-0100", "212/5550100"]]
    assert label_spans([alone], field) == [[]]


def test_hidden_address(field):
    text = "write to jo.do@example.com or jo.do [at] example [dot] com"
    assert [text[s.start:s.end] for s in label_spans([text], field)[0]] == \
        ["jo.do@example.com", "jo.do [at] example [dot] com"]


def test_numbers_that_fail_a_check_stay(field):
    assert label_spans(["4539148803436468 and 300.1.2.3 and 4539148803436468"], field) == [[]]


def test_messages_equal_enumeration():
    """On a tree, message passing gives the exact probabilities."""
    random = np.random.default_rng(3)
    own = random.standard_normal((4, LABELS))
    edges = np.array([(0, 1), (1, 2), (1, 3)])
    factors = random.standard_normal((3, LABELS, LABELS))
    factors = factors + factors.transpose(0, 2, 1)
    joint = np.zeros((LABELS,) * 4)
    for at in np.ndindex(joint.shape):
        joint[at] = np.exp(sum(own[i, v] for i, v in enumerate(at))
                           + sum(f[at[a], at[b]] for (a, b), f in zip(edges, factors)))
    joint /= joint.sum()
    want = [joint.sum(axis=tuple(j for j in range(4) if j != i)) for i in range(4)]
    assert np.allclose(pass_messages(own, edges, factors, rounds=60), want, atol=1e-6)


def test_table_with_odd_rows(spark, corpus):
    def runs(n):
        return "9" * n + " " + "a" * n + " +" + "1 " * n + "." * n + "(" * n + " x@example.com"

    long = runs(2000)
    rows = [(i, t, "x", 1) for i, t in enumerate(corpus[:50])]
    rows += [(None, None, None, None), (60, "", "x", 1), (61, long, "x", 1),
             (62, runs(300_000), "x", 1), (0, corpus[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, key int")
    got = find_personal_data(docs, mask=True).collect()
    assert len(got) == len(rows)
    assert [s.kind for r in got if r.doc_id == 62 for s in r.spans] == ["email"]
    for row in got:
        if row.doc_id == 62:
            continue
        text = long if row.doc_id == 61 else dict((r[0], r[1]) for r in rows)[row.doc_id] or ""
        assert [(s.kind, s.start, s.end) for s in row.spans if s.by_rule] == plain(text)
        if row.doc_id == 1:
            (span,) = row.spans
            assert row.masked_text == text[:span.start] + "<email>" + text[span.end:]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
