"""Repeated lines against all lines compared with a plain edit distance."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa

from tickerlake.llm import lines
from tickerlake.llm.lines import keys_by_runs, letter_signs, pair_signs, probes, rarest, segments, within_edits, without_repeated_lines


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng, line, edits, letters):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        if rng.random() < 0.3:
            line[at:at] = rng.choice(letters)
        else:
            line[at : at + 1] = rng.choice([[], [rng.choice(letters)]])
    return "".join(line)


def test_banded_distance_equals_the_plain_one():
    rng = random.Random(6)
    for _ in range(6000):
        a = "".join(rng.choices("abé", k=rng.randrange(14)))
        b = edited(rng, a, rng.randrange(6), "abé")
        for edits in (1, 2, 3):
            assert within_edits(a, b, edits) == (edit_distance(a, b) <= edits), (a, b, edits)


def test_lines_within_reach_share_a_segment():
    rng = random.Random(7)
    for _ in range(4000):
        edits = rng.choice([1, 2, 3])
        a = "".join(rng.choices("ab", k=rng.randrange(edits + 1, 25)))
        b = edited(rng, a, edits, "ab")
        a, b = sorted((a, b), key=len)
        if len(a) > edits and edit_distance(a, b) <= edits:
            indexed = {(len(a), i, a[at : at + n]) for i, (at, n) in enumerate(segments(len(a), edits))}
            assert indexed & {(length, i, b[at : at + n]) for length, i, at, n in probes(len(b), edits)}, (a, b)


def test_lines_within_reach_share_a_rare_run():
    rng = random.Random(8)
    counts = np.array(rng.choices(range(50), k=lines.COUNTERS))
    for _ in range(4000):
        edits = rng.choice([1, 2, 3])
        a = "".join(rng.choices("abcdé", k=rng.randrange(1, 40)))
        b = edited(rng, a, edits, "abcdé")
        own, other = (set(rarest(keys_by_runs(5, x), counts, edits).tolist()) for x in (a, b))
        assert own & other, (a, b, edits)
        if len(a) > 1 and len(b) > 1:
            for signs, most in ((letter_signs, 2), (pair_signs, 4)):
                assert ((signs(a) ^ signs(b)) % 2**64).bit_count() <= most * edits, (a, b, edits)


def test_rows_of_a_key_stay_together_and_crowds_come_in_parts():
    rng = random.Random(1)
    for _ in range(500):
        keys = sorted(rng.choices(range(6), k=rng.randrange(1, 40)))
        rows = np.zeros((len(keys), len(lines.ROW)), np.int64)
        rows[:, 0], rows[:, 1] = keys, range(len(keys))
        cuts = sorted({0, len(keys), *rng.choices(range(len(keys) + 1), k=4)})
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in rows[a:b].T], lines.ROW) for a, b in zip(cuts, cuts[1:])]
        found, crowds = {}, set()
        for part, crowd in lines._runs(iter(batches), 5):
            found.setdefault(part[0, 0], []).extend(part[:, :2].tolist())
            crowds |= {part[0, 0]} if crowd else set()
        assert found == {k: [[k, i] for i, x in enumerate(keys) if x == k] for k in keys if keys.count(k) > 1}
        assert crowds == {k for k in keys if keys.count(k) > 5}


def test_many_lines_of_one_template(spark):
    rng = random.Random(4)
    numbers = [f"{rng.randrange(10**12):012}" for _ in range(19_000)]
    numbers += [edited(rng, rng.choice(numbers), 2, "0123456789") for _ in range(1000)]
    rng.shuffle(numbers)
    rows = [(i, f"The parcel with number {n} has left our house.") for i, n in enumerate(numbers)]
    # Numbers within two edits are equal after at most two of each one's digits are left out.
    without: dict[str, list[int]] = {}
    expected = set()
    for i, n in enumerate(numbers):
        left = {"".join(n[x:y] for x, y in zip((0, *(c + 1 for c in cut)), (*cut, len(n)))) for k in range(3) for cut in combinations(range(len(n)), k)}
        near = {j for part in left for j in without.get(part, ())}
        if any(edit_distance(numbers[j], n) <= 2 for j in near):
            expected.add(i)
        for part in left:
            without.setdefault(part, []).append(i)
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert {r.doc_id for r in found.where("n_lines_removed > 0").collect()} == expected
    assert len(expected) > 900


def test_equals_all_lines_compared(spark, monkeypatch):
    monkeypatch.setattr(lines, "LINES_AT_ONCE", 40)
    rng = random.Random(9)
    known = ["".join(rng.choices("abcdefg é", k=rng.randrange(3, 60))).strip() + "." for _ in range(40)]
    rows = []
    for i in range(90):
        own = [edited(rng, rng.choice(known), rng.choice([0, 0, 1, 2, 3, 6]), "abcxyz") for _ in range(rng.randrange(6))]
        rows.append((i * 31 % 97, "\n".join(own + [" "] * rng.randrange(2))))
    rows += [(500, None), (501, ""), (502, rows[0][1]), (503, "x\nx\n\nx\n")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, place int")
    earlier, expected = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            near = any(line == e or min(len(line), len(e)) >= 20 and edit_distance(line, e) <= 2 for e in earlier)
            if not line.strip():
                kept.append(line)
                continue
            if not near:
                kept.append(line)
            if line not in earlier:
                earlier.append(line)
        expected[doc_id] = None if text is None else "\n".join(kept)
    got = without_repeated_lines(docs.repartition(4)).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert sum(r.n_lines_removed for r in got) > 100
    dealt = without_repeated_lines(docs.repartition(4), crowd=3).collect()
    assert {r.doc_id: r.text for r in dealt} == expected
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_keep_their_own_lines(spark):
    rows = [(1, "alpha\nbeta"), (1, "gamma\nalpha\ndelta"), (None, "one\ndelta"), (None, "two\none\ntwo"), (2, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, zlib.crc32((r[1] or "").encode()))):
        kept = []
        for line in (text or "").split("\n"):
            if line not in seen or not line:
                kept.append(line)
            seen.add(line)
        expected.append((doc_id, None if text is None else "\n".join(kept)))
    found = without_repeated_lines(docs.repartition(3)).select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_very_many_repeated_lines(spark):
    text = "\n".join(["the same"] * 60_000 + ["another"])
    found = without_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found.text, found.n_lines_removed) == ("the same\nanother", 59_999)
