"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rentscope.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return found


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(4, 9))) for _ in range(400)]
    chain = ["lantern"] * 40 + ["lanterns"] * 20 + ["lanterms"] * 10 + ["lantirms"] * 5  # each is the form of the next
    tokens = pick.choices(words, k=6000) + chain + ["aaaaa"] * 300 + ["Straße", "STRAßE"] * 3
    pick.shuffle(tokens)
    return [", ".join(tokens[i:i + 50]) for i in range(0, len(tokens), 50)] + [None, "", "12 345", "ÀBCDE àBCDE àbcde"]


@pytest.mark.parametrize("crowd", [spelling.CROWD, 20, 1])
def test_variants_equal_a_comparison_of_all_pairs(spark, texts, crowd):
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
             for r in spelling.spelling_variants(documents, crowd=crowd).collect()}
    lowered = [w.encode().lower().decode() for text in texts for w in (text or "").replace(",", "").split()]
    counts = Counter(w for w in lowered if len(w) >= 5 and w.isalpha())
    expected = _expected({w: n for w, n in counts.items() if n >= 3})
    assert found == expected
    assert found["lantirms"][1] == "lantern"


def test_a_table_without_rows_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
