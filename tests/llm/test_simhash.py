"""SimHash groups against every pair compared, and component search."""

import random
from itertools import combinations

import xxhash

from tickerlake.llm.components import connected_components
from tickerlake.llm.simhash import keep_one_of_each_group, near_duplicate_groups, simhash64


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, edges):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_groups_equal_all_pairs_compared(spark):
    rng = random.Random(5)
    vocabulary = [f"Word{i}é" for i in range(300)]  # made up for the test
    rows = []
    for family in range(25):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 30, 200, 900]))
        for _ in range(rng.choice([1, 3, 12])):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, " ".join(words), "x"))
    rows += [(2001, None, "x"), (2002, "", None), (2003, " \n\t", "x"), (2004, "a b", "x"), (2005, "A B  c", "x")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, simhash string")).collect()
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    assert {r.doc_id: r.simhash % 2**64 for r in got} == prints
    edges = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(edges) > 50
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(prints, edges)


def test_every_fingerprint_within_reach_meets(spark):
    """Random fingerprints with 0 to 5 flipped bits: linked up to 3, whatever
    the place of the flips."""
    from pyspark.sql import functions as F

    from tickerlake.llm.simhash import _chain_keys

    rng = random.Random(2)
    for distance in (1, 2, 3, 5, 7):
        pairs = []
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), distance):
                b ^= 1 << bit
            pairs.append([x - (1 << 64) if x >> 63 else x for x in (a, b)])
        meet = F.arrays_overlap(_chain_keys(F.col("a"), distance), _chain_keys(F.col("b"), distance))
        assert spark.createDataFrame(pairs, "a long, b long").where(~meet).count() == 0


def test_components_of_paths_stars_and_nothing(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(500, i) for i in range(400, 460)]
    odd = [(7, 7), (3, 2), (2, 3), (None, 4)]
    got = connected_components(spark.createDataFrame(path + star + odd, "a long, b long")).collect()
    assert len(got) == 60 + 61
    assert {(r.node, r.component) for r in got} == {(i, 1) for i in range(1, 61)} | {(i, 400) for i in [*range(400, 460), 500]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(5, text, "de"), (3, text.upper(), "en"), (9, "something else entirely here", None), (1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, later_id string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 9]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_short_texts():
    assert simhash64(None) == simhash64(" \t") == 0
    assert simhash64("A b") == xxhash.xxh64_intdigest(b"a b", 42)
