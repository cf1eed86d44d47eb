"""Near-duplicate texts by SimHash fingerprints within a few bits.

Candidates come from the pigeonring principle. A 64-bit fingerprint is a ring
of eight segments of eight bits. If two fingerprints differ in at most ``d``
bits, some segment starts a chain in which every run of ``l`` segments differs
in at most ``l * d / 8`` bits. The first segments of the chain must therefore
be equal and the following ones may hold a single difference, so all but one
of them are equal too: those equal bits are the key on which candidates meet.
Of the pairs that meet, the whole chain is tested before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.stored import stored
from tickerlake.llm.worker_memory import hold
from tickerlake.operators.joins import broadcast_if_within

SEGMENTS, SEGMENT_BITS = 8, 8
SHINGLES_AT_ONCE = 200_000


def simhash64(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of ``text``, unsigned; zero without a word.

    Words are what white space separates, with A-Z in lower case. A bit is set
    if more than half of the shingles' XXH64 values have it; repeated
    shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash`` (the 64 bits as a signed long) of every row."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold("fingerprints")
        for batch in batches:
            found = np.fromiter((simhash64(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), F.col(text)).mapInArrow(fingerprints, "doc_id long, simhash long")


def chain_budgets(max_distance: int) -> list[int]:
    """Most differing bits in the first 1, 2, ... segments of a chain."""
    return [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _chain_keys(simhash: Column, max_distance: int) -> Column:
    """The keys on which a fingerprint meets all that may be within reach."""
    budgets = chain_budgets(max_distance)
    equal, at_most_one = budgets.count(0), budgets.count(0) + budgets.count(1)
    keys = []
    for start in range(SEGMENTS):
        turned = simhash
        if start:
            bits = SEGMENT_BITS * start
            turned = F.shiftleft(simhash, bits).bitwiseOR(F.shiftrightunsigned(simhash, 64 - bits))
        for odd in range(equal, max(at_most_one, equal + 1)):
            used = [s for s in range(at_most_one) if s != odd]
            mask = sum(0xFF << (64 - SEGMENT_BITS * (s + 1)) for s in used)
            mask = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.xxhash64(turned.bitwiseAND(F.lit(mask)), F.lit(start), F.lit(odd)))
    return F.array(*keys)


def linked(one: np.ndarray, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of ``others`` differ from ``one`` in at most ``max_distance`` bits."""
    differing = np.bitwise_xor(others, one)
    per_segment = np.bitwise_count(differing.view(np.uint8).reshape(-1, SEGMENTS)).astype(np.int16)
    # The chain may start at any segment and run on over the end of the ring.
    ring = np.concatenate([per_segment, per_segment], axis=1).cumsum(axis=1)
    fits = np.zeros(len(others), dtype=bool)
    for start in range(SEGMENTS):
        before = ring[:, start - 1] if start else 0
        chain = np.ones(len(others), dtype=bool)
        for length, budget in enumerate(chain_budgets(max_distance)[:-1], 1):
            chain &= ring[:, start + length - 1] - before <= budget
        fits |= chain
    found = np.flatnonzero(fits)
    near = np.bitwise_count(differing[found]) <= max_distance
    return found[near]


def _spanning_links(prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among one key's fingerprints: one
    fewer than members for each connected part, not one for every pair."""
    left = np.arange(len(prints))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = linked(prints[at], prints[left], max_distance)
            for other in left[near]:
                yield int(nodes[at]), int(nodes[other])
            frontier.extend(left[near])
            left = np.delete(left, near)


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal keys; rows come sorted by key."""
    rest = np.empty((0, 3), dtype=np.int64)

    def within(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]]) if len(rows) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(rows)])
        pairs = starts[sizes == 2]
        near = np.bitwise_count((rows[pairs, 1] ^ rows[pairs + 1, 1]).view(np.uint64)) <= max_distance
        found = [np.column_stack([rows[pairs[near], 2], rows[pairs[near] + 1, 2]])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            run = rows[start : start + size]
            if links := list(_spanning_links(run[:, 1].astype(np.uint64), run[:, 2], max_distance)):
                found.append(np.array(links, dtype=np.int64))
        edges = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])

    for batch in batches:
        new = np.column_stack([c.to_numpy() for c in batch.columns])
        rows = np.concatenate([rest, new])
        # The last run may go on in the next batch.
        open_from = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
        rest = rows[open_from:]
        yield within(rows[:open_from])
    yield within(rest)


def near_duplicate_groups(docs: DataFrame, text: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` (1 to 7)
    bits are linked; ``component_id`` is the smallest ``doc_id`` reachable
    over links, itself included. Equal fingerprints count as one node from the
    start, so copies cost nothing further on. Null and empty texts have
    fingerprint zero and are linked like any other; repeated rows stay; other
    columns are ignored; an empty table gives an empty one. Rows without a
    ``doc_id`` take part in the fingerprints but name no component.
    """
    prints = stored(with_simhash(docs, text, shingle_words), "simhash")
    nodes = prints.groupBy("simhash").agg(F.min("doc_id").alias("node"))
    named = nodes.where("node IS NOT NULL")
    keys = named.select(F.explode(_chain_keys(F.col("simhash"), max_distance)).alias("key"), "simhash", "node")
    links = (
        keys.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long")
    )
    roots = connected_components(links).withColumnRenamed("node", "found")
    groups = nodes.join(roots, nodes.node == roots.found, "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with only the first document (smallest id) of each group of
    near duplicates. All columns stay as they are, and so do rows without a
    ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_distance=max_distance)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("later_id"))
    later = broadcast_if_within(stored(later, "simhash"))
    return docs.join(later, docs.doc_id == later.later_id, "left_anti")
