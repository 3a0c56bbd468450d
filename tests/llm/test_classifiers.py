"""Toxicity and language on texts of invented words made for the tests."""

import itertools
import random

import numpy as np

from turnstile.llm import language_crf, toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ein", "ach"], "cc": ["eau", "ré", "ou", "ment"]}


def text(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_language_of_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(k, text(rng, lang), lang) for k, lang in enumerate(list(SYLLABLES) * 60)]
    model = language_crf.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = [text(rng, "aa", 70) + " " + text(rng, "bb", 30), text(rng, "cc", 5000), None, "", "12 !?", "漢字"]
    got = language_crf.with_language(spark.createDataFrame([(i, t, 1) for i, t in enumerate(mixed)], "doc_id long, text string, score int"), model)
    got = {r.doc_id: r for r in got.collect()}
    assert [got[i].lang_pred for i in range(5)] == ["aa", "cc", "und", "und", "und"]
    assert abs(got[0].score - 0.7) < 0.05 and got[1].score > 0.98 and got[5].lang_pred in SYLLABLES
    assert language_crf.with_language(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_forward_backward_equals_a_sum_over_all_paths():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3))
    present = np.array([[True] * 4, [True, True, False, False]])
    got, expected = language_crf.posteriors(scores, present, moves, count=True)
    want, counted = np.zeros((2, 4, 3)), np.zeros((3, 3))
    for row, n in enumerate((4, 2)):
        paths = list(itertools.product(range(3), repeat=n))
        weight = np.exp([sum(scores[row, t, p[t]] for t in range(n)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, w in zip(paths, weight / weight.sum()):
            for t, k in enumerate(path):
                want[row, t, k] += w
            for a, b in zip(path, path[1:]):
                counted[a, b] += w
    assert np.allclose(got[present], want[present]) and np.allclose(expected, counted)


def test_toxic_words_are_learned(spark):
    rng = random.Random(3)
    rows = []
    for k in range(600):
        toxic = k % 3 == 0
        rows.append((k, text(rng, "aa", 60) + (" grobian " if toxic else " ") + text(rng, "aa", 30), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9999, 1), (None, 0), (3, None)], "doc_id long, toxic int")
    network = toxicity.learn(docs, labels)
    fresh = [text(rng, "aa", 90), text(rng, "aa", 3000) + " grobian", None, ""]
    got = toxicity.with_toxicity(spark.createDataFrame([(i, t, "s") for i, t in enumerate(fresh)], "doc_id long, text string, score string"), network)
    score = {r.doc_id: r.score for r in got.collect()}
    assert score[0] < 0.5 < score[1] and score[2] == score[3] < 0.5
    assert toxicity.with_toxicity(docs.limit(0), network).count() == 0
