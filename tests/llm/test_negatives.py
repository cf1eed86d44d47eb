"""Exact scores and the choice of hard negatives, against plain loops."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from tickerlake.llm import negatives
from tickerlake.llm.negatives import exact_scores, hard_negatives, residue_primes, residues


@pytest.mark.parametrize(("components", "size"), [(1, 3), (64, 256), (700, 150_000), (3, 2_000_000)])
def test_scores_are_exact(components, size):
    rng = np.random.default_rng(components)
    one, other = (rng.integers(-size, size + 1, (n, components)) for n in (7, 50))
    one[0], other[0], other[1] = size, size, -size
    primes = residue_primes(components * size * size, components)
    found = exact_scores(residues(one, primes), residues(other, primes), primes)
    expected = [[sum(x * y for x, y in zip(a, b)) for b in other.tolist()] for a in one.tolist()]
    assert found.tolist() == expected


def plain_negatives(rows, positives=5, most=10, low=30, high=90):
    def whole(vector):
        if vector is None or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(256 * x) for x in vector]

    known = [(i, vec_id, label, whole(v)) for i, (vec_id, v, label) in enumerate(rows)]
    known = [r for r in known if None not in r]
    for place, anchor_id, anchor_label, anchor in known:
        if anchor_id % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, p, label) for p, i, label, v in known if p != place)
        for score, positive_id, _, _ in [s for s in scored if s[3] == anchor_label][:positives]:
            fits = [s for s in scored if s[3] != anchor_label and low * -score <= 100 * -s[0] <= high * -score]
            for rank, (negative_score, negative_id, _, _) in enumerate(fits[:most], 1):
                yield anchor_id, positive_id, rank, negative_id, -score, -negative_score


def test_choice_equals_a_plain_search(spark, monkeypatch):
    # Small groups, so that rows and anchors meet in many tasks.
    for name, size in {"GROUP_ROWS": 90, "GROUP_ANCHORS": 12, "ROWS_AT_ONCE": 32, "ANCHORS_AT_ONCE": 5}.items():
        monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 6)).round(1)  # coarse values make many ties
    rows = [(i, v.tolist(), int(label)) for i, v, label in zip(range(400), vectors, rng.choice(4, 400, p=[0.7, 0.1, 0.1, 0.1]))]
    odd = [(400, None, 1), (410, [1.0, None], 1), (420, [float("nan")] * 6, 0), (430, [float("inf")] * 6, 0), (440, [1.0] * 6, None)]
    odd += [(None, [1.0] * 6, 1), (450, [], 2), (460, [0.5, -1.0], 0), (470, [0.0] * 6, 9), (480, [-1e-9] * 6, 3)]
    schema = "vec_id long, embedding array<double>, label int"
    table = spark.createDataFrame(rows + odd, schema).withColumn("place", F.lit("x")).withColumn("rank", F.lit(0))
    found = hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows + odd))
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(table, F.col("vec_id") < 0).count() == 0


def test_copies_take_part_each(spark):
    rows = [(10, [1.0, 0.0], 1)] * 2 + [(11, [1.0, 0.5], 1)] + [(3, [0.5, 0.0], 2)] * 12
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), F.col("vec_id") == 10)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows))
