"""Nearest examples against all cosines computed, and held-out accuracy."""

import random

import numpy as np

from tickerlake.llm import toxicity
from tickerlake.llm.toxicity import fit, learn, term_counts, with_toxicity, without_toxic


def made_up_examples(rng, count, first=0):
    """Random words; those labelled 1 also hold some of a few rude stand-ins."""
    words = [f"{a}{b}" for a in "balo miru teka sopi vona".split() for b in "ne ru ki sta mo la".split()]
    rows = []
    for i in range(first, first + count):
        label = rng.random() < 0.3
        text = rng.choices(words, k=rng.choice([5, 40, 120]))
        if label:
            text += rng.choices(["grobian", "grobianen", "mufflig", "stinkt"], k=rng.randint(2, 5))
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(label)))
    return rows


def test_nearest_examples_are_exact():
    rng = random.Random(1)
    examples = made_up_examples(rng, 500)
    terms, counts = np.unique(np.concatenate([term_counts(t)[0] for _, t, _ in examples]), return_counts=True)
    index = fit(examples, {0: 0.7, 1: 0.3}, terms, counts, 500)
    every = np.zeros((len(terms), 500))
    for i, (_, text, _) in enumerate(sorted(examples, key=lambda e: (e[2], e[0]))):
        at, weights, _ = index.vector(*term_counts(text))
        every[at, i] = weights / np.linalg.norm(weights)
    for _, text, _ in made_up_examples(rng, 60):
        at, weights, _ = index.vector(*term_counts(text))
        weights /= np.linalg.norm(weights)
        places, cosines = index.nearest(at, weights, index.common_products([(at, weights)])[0])
        expected = np.sort(weights @ every[at])[::-1][: index.neighbours]
        assert np.allclose(cosines, expected[expected > 1e-9], atol=1e-6)
        assert np.allclose(weights @ every[at][:, places], cosines, atol=1e-6)


def test_all_words_of_a_text_count(spark, monkeypatch):
    rng = random.Random(3)
    train = made_up_examples(rng, 400)
    # Made-up words that no example has, around one rude stand-in.
    letters = "abcdefghij"
    clean = " ".join(f"zu{a}{b}{c}" for a in letters for b in letters for c in letters[:4])
    rows = [(1000, "grobian mufflig"), (1001, f"{clean} grobian mufflig"), (1002, clean), (1003, None)]
    docs = spark.createDataFrame([r[:2] for r in train] + rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, l) for i, _, l in train], "doc_id long, label int")
    every = learn(docs, labels)
    scores = {r.doc_id: r.score for r in with_toxicity(docs, every).collect()}
    assert scores[1000] > 0.5 > scores[1001]
    monkeypatch.setattr(toxicity, "SENT_TERMS", 0)
    joined = learn(docs, labels)
    assert joined.frequencies and len(joined.terms) < len(every.terms)
    again = {r.doc_id: r.score for r in with_toxicity(docs, joined).collect()}
    assert again.keys() == scores.keys() and all(abs(again[i] - scores[i]) < 1e-6 for i in scores)
    kept = {r.doc_id for r in without_toxic(docs, joined).collect()}
    assert kept == {i for i, s in scores.items() if s < 0.5}


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    train, test = made_up_examples(rng, 400), made_up_examples(rng, 200, 1000)
    docs = spark.createDataFrame([r[:2] for r in train], "doc_id long, text string")
    labels = spark.createDataFrame([(i, l) for i, _, l in train] + [(1, None), (77777, 1)], "doc_id long, label int")
    index = learn(docs, labels)
    rows = test + [(1, None, 0), (2, "", 0), (2, "", 0), (None, "x", 0)]
    got = with_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score int"), index).collect()
    assert len(got) == len(rows)
    scores = {r.doc_id: r.score for r in got}
    right = sum((scores[i] >= 0.5) == bool(label) for i, _, label in test)
    assert right >= 0.97 * len(test)
    assert scores[1] == scores[2] < 0.5
    nothing = learn(docs.limit(0), labels.limit(0))
    assert {r.score for r in with_toxicity(docs.limit(3), nothing).collect()} == {0.5}
