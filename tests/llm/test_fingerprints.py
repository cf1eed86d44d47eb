"""Fingerprint likeness against the true share of common shingles."""

import random

from pyspark.sql import functions as F

from tickerlake.llm.fingerprints import fingerprint, likeness, shown


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_follows_common_shingles(spark):
    rng = random.Random(8)
    rows = []
    for n in (12, 40, 150, 600, 4000):
        for share in (0.0, 0.3, 0.7, 0.9, 1.0):
            for _ in range(6):
                words = [str(rng.randrange(10**6)) for _ in range(n)]
                other = words[: round(n * share)] + [str(rng.randrange(10**6)) for _ in range(n - round(n * share))]
                rows.append((" ".join(words), " ".join(other)))
    docs = spark.createDataFrame(rows, "a string, b string")
    got = docs.select("a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    errors = []
    for r in got:
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
    assert max(map(abs, errors)) < 0.3
    assert sum(map(abs, errors)) / len(errors) < 0.05
    assert abs(sum(errors)) / len(errors) < 0.02


def test_equal_empty_and_short_texts(spark):
    texts = [None, "", " \n", "one", "one  two", "one two", "one two three four five"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.p for r in docs.select(shown(fingerprint(F.col("text"))).alias("p")).collect()]
    assert got[0] == got[1] == got[2] != got[3]
    assert got[4] == got[5] != got[6]
    assert {len(p) for p in got} == {256}
    alike = docs.select(likeness(fingerprint(F.col("text")), fingerprint(F.lit("one"))).alias("near")).collect()
    assert [r.near > 0.9 for r in alike] == [False, False, False, True, False, False, False]
