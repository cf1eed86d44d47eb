"""Repeated passages against a plain search through all windows."""

import random

from tickerlake.llm import passages
from tickerlake.llm.passages import without_repeated_passages


def plain(rows, window):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        result[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return result


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(passages, "WORDS_AT_ONCE", 900)
    rng = random.Random(11)
    word = lambda: rng.choice("the of and to a in é".split()) if rng.random() < 0.3 else f"w{rng.randrange(400)}"
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 60)]
    rows = []
    for i in range(150):
        words = [word() for _ in range(rng.choice([0, 5, 19, 20, 90]))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        rows.append((i * 37 % 151, " ".join(words)))
    rows += [(900, rows[3][1]), (901, rows[3][1]), (902, "x " * 70), (903, "a b c " * 30), (904, None), (905, "")]
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id long, text string, n_words int, place string")
    got = without_repeated_passages(docs.repartition(5), 20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == plain(rows, 20)
    assert {r.place for r in got} == {"p"}
    assert without_repeated_passages(docs.limit(0)).count() == 0
