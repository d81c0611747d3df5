"""Language identification on made-up languages, with odd rows."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np

from rentscope.llm import language_id

SYLLABLES = {"aa": ["the", "ing", "wh", "ou", "er"], "bb": ["sch", "ung", "ei", "tz", "er"], "cc": ["eau", "ou", "qué", "er", "ment"]}


def _text(lang: str, seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words))


def test_unseen_documents_are_identified_with_honest_scores(spark):
    rows = [(i, _text(lang := random.Random(i).choice(["aa"] * 8 + ["bb", "cc"]), i, 1 + i % 30), lang) for i in range(1200)]
    rows += [(5000, None, "aa"), (5001, "", "aa"), (5002, "12 ?! ½", "bb"), (5003, "SCHTZ UNG", None), (5004, "ei " * 500_000, None)]
    documents = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in language_id.identify_unlabelled(documents).collect()}
    assert len(found) == len(rows)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (5000, 5001, 5002))
    assert found[5003].lang_pred == found[5004].lang_pred == "bb"
    unseen = [(found[i], lang) for i, _, lang in rows[:1200] if zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(unseen) == sum(r.held_out for r in found.values() if r.doc_id < 5000)
    right = np.mean([r.lang_pred == lang for r, lang in unseen])
    assert right > 0.95 and abs(right - np.mean([r.score for r, _ in unseen])) < 0.05


def test_nothing_labelled_gives_undetermined(spark):
    documents = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language_id.identify_unlabelled(documents).collect()} == {"und"}
    assert language_id.identify_unlabelled(documents.where("doc_id < 0")).count() == 0


def test_grams_are_counted_over_words_and_single_spaces():
    used, counts = language_id.gram_counts("Ab--1 b")  # a, b, space, b; ab, "b ", " b"; "ab ", "b b"
    assert counts.sum() == 9 and sorted(counts) == [1] * 7 + [2]
    assert np.array_equal(used, language_id.gram_counts("ab\tB")[0])
    assert len(language_id.gram_counts("123 !")[0]) == 0


def test_penalties_keep_useless_weights_at_zero():
    learner, pick = language_id.ProximalLearner(2, 50), np.random.default_rng(1)
    for _ in range(2000):
        target = int(pick.integers(2))
        learner.learn(np.array([target, 2 + pick.integers(48)]), np.array([1.0, 0.02]), target)
    weights = learner.weights()
    assert weights[0, 0] > 1 > 0 > weights[1, 0] and (weights[:, 2:] == 0).mean() > 0.5


def test_temperature_makes_scores_honest():
    pick = np.random.default_rng(2)
    targets = pick.integers(0, 2, 5000)
    told = np.where(pick.random(5000) < 0.8, targets, 1 - targets)  # right four times in five
    scores = np.zeros((2, 5000))
    scores[told, np.arange(5000)] = 10
    chance = language_id.softmax(np.array([10.0, 0]) / language_id.best_temperature(scores, targets))[0]
    assert math.isclose(chance, 0.8, abs_tol=0.02)
