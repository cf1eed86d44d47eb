"""Hard negatives for contrastive training, by exact integer scores.

Vectors are rounded to integers, so that scores and their ties don't depend on
the order of summation. Inner products of integers are computed in single
precision all the same: modulo a few small primes every sum stays below the
24 bits that are exact there, and the Chinese remainder theorem puts the
signed score together again.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored

# Squared length of the longest integer vector. Scores then fit, with a row's
# place in its group, in 64 bits.
MOST_SQUARED = 1 << 44
# Components summed between two reductions, exactly in single precision.
COMPONENTS_AT_ONCE = 256
# Rows and anchors that one task compares, and how many of each at once.
GROUP_ROWS, GROUP_ANCHORS = 32_768, 8_192
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 8_192, 256
NONE = np.iinfo(np.int64).min


def residue_primes(most: int, components: int) -> list[int]:
    """The largest primes that keep sums over ``components`` exact, as many as
    tell all scores from ``-most`` to ``most`` apart."""
    half = isqrt((1 << 24) // max(1, min(components, COMPONENTS_AT_ONCE)))
    candidate, product, primes = 2 * half + 1, 1, []
    while product <= 2 * most:
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            primes.append(candidate)
            product *= candidate
        candidate -= 1
    return primes


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """``vectors`` modulo each prime, as near to zero as can be."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(one: list[np.ndarray], other: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``one`` with all rows of ``other``, both
    given by their residues."""
    scores, product = np.zeros((len(one[0]), len(other[0])), np.int64), 1
    for p, a, b in zip(primes, one, other):
        found = np.zeros_like(scores)
        for at in range(0, a.shape[1], COMPONENTS_AT_ONCE):
            found += (a[:, at : at + COMPONENTS_AT_ONCE] @ b[:, at : at + COMPONENTS_AT_ONCE].T).astype(np.int64)
        scores += (found - scores) * pow(product, -1, p) % p * product
        product *= p
    scores[2 * scores > product] -= product
    return scores


def matrix(column: pa.ChunkedArray, components: int) -> np.ndarray:
    """Lists as rows of a matrix, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    found = np.zeros((len(lists), components), np.int64)
    lengths = np.asarray(lists.value_lengths())
    found[np.arange(components) < lengths[:, None]] = np.asarray(lists.flatten())
    return found


class Group:
    """Rows that one task compares with anchors, by ascending id.

    A score and a row's place become one number, ``key``, which is larger for
    the higher score, and among equal scores for the smaller id.
    """

    def __init__(self, rows: pa.Table, components: int, primes: list[int]) -> None:
        self.rows = rows.sort_by([("id", "ascending"), ("place", "ascending")])
        self.size = max(1, rows.num_rows)
        self.place, self.label = (self.rows[c].to_numpy() for c in ("place", "label"))
        self.residues = residues(matrix(self.rows["vector"], components), primes)
        self.primes = primes

    def keys(self, anchors: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        scores = exact_scores(anchors, [r[at] for r in self.residues], self.primes)
        return scores * self.size + (self.size - 1 - at)

    def named(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Score, id and place of the rows behind ``keys``."""
        at = self.size - 1 - keys % self.size
        return {"score": keys // self.size, "id": self.rows["id"].to_numpy()[at], "place": self.place[at]}


def highest(keys: np.ndarray, count: int) -> np.ndarray:
    return keys if keys.shape[1] <= count else np.partition(keys, -count, axis=1)[:, -count:]


def _anchors_at_once(anchors: pa.Table, components: int, primes: list[int]) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
    for at in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
        some = anchors.slice(at, ANCHORS_AT_ONCE)
        yield some, residues(matrix(some["vector"], components), primes)


FOUND = "anchor long, score long, id long, place long"


def _positives(anchors: pa.Table, group: Group, components: int, count: int) -> Iterator[dict[str, np.ndarray]]:
    """Each anchor's ``count`` best rows of its own label within ``group``."""
    of_label = {label: np.flatnonzero(group.label == label) for label in np.unique(anchors["label"].to_numpy())}
    anchors = anchors.sort_by("label")
    for some, vectors in _anchors_at_once(anchors, components, group.primes):
        places, labels = some["place"].to_numpy(), some["label"].to_numpy()
        for label in np.unique(labels):
            mine, best = np.flatnonzero(labels == label), np.empty((np.count_nonzero(labels == label), 0), np.int64)
            for at in range(0, len(of_label[label]), ROWS_AT_ONCE):
                rows = of_label[label][at : at + ROWS_AT_ONCE]
                keys = group.keys([v[mine] for v in vectors], rows)
                keys[places[mine][:, None] == group.place[rows]] = NONE  # the anchor itself
                best = highest(np.concatenate([best, keys], axis=1), count)
            anchor, kept = np.repeat(places[mine], best.shape[1]), best.ravel()
            yield {"anchor": anchor[kept != NONE], **group.named(kept[kept != NONE])}


def _negatives(
    anchors: pa.Table, group: Group, components: int, count: int, window: tuple[int, int]
) -> Iterator[dict[str, np.ndarray]]:
    """For each anchor and positive, the ``count`` best rows of other labels
    within ``group`` whose score lies within ``window``."""
    for some, vectors in _anchors_at_once(anchors, components, group.primes):
        places, labels = some["place"].to_numpy(), some["label"].to_numpy()
        positives = some["positives"].to_pylist()
        # Lowest and highest key of each window; -(-x // 100) rounds up.
        bounds = [
            np.array([(-(-window[0] * p["score"] // 100) * group.size, (window[1] * p["score"] // 100 + 1) * group.size) for p in own])
            for own in positives
        ]
        best = [[np.empty(0, np.int64)] * len(own) for own in positives]
        for at in range(0, group.rows.num_rows, ROWS_AT_ONCE):
            rows = np.arange(at, min(at + ROWS_AT_ONCE, group.rows.num_rows))
            keys = group.keys(vectors, rows)
            keys[labels[:, None] == group.label[rows]] = NONE
            keys.sort(axis=1)
            for i, (own, limits) in enumerate(zip(keys, bounds)):
                for j, (start, end) in enumerate(np.searchsorted(own, limits)):
                    if start < end:
                        best[i][j] = np.sort(np.concatenate([best[i][j], own[max(start, end - count) : end]]))[-count:]
        for place, own, kept in zip(places, positives, best):
            for positive, keys in zip(own, kept):
                yield {
                    "anchor": np.full(len(keys), place),
                    **group.named(keys),
                    "positive": np.full(len(keys), positive["place"]),
                }


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives``
    whose score is from ``window[0]`` to ``window[1]`` percent of the positive's.

    ``rows`` has ``vec_id``, an integer ``label`` and ``vector``. A component x
    counts as the integer at or below ``scale * x``, a score is the inner
    product with the anchor. A positive is another row of the anchor's label, a
    negative one of another label. Higher scores come first, then smaller ids;
    ``rank`` counts the negatives from 1. Anchors and positives without
    negatives have no rows.

    Rows without an id, a label or a vector take no part, nor do those with a
    null or non-finite component or longer than 16,384 (at a scale of 256).
    Shorter vectors end in zeros. Rows that repeat an id are rows like any
    other; columns besides those named are ignored.

    All anchors are compared with all rows, in groups of bounded size.
    """
    limit = float(MOST_SQUARED) ** 0.5 / scale
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("place"),
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    known = stored(known.withColumn("squared", squared).where(F.col("squared") < MOST_SQUARED), "negatives")
    count, n_anchors, components, longest = known.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.max("squared")
    ).first()
    components, primes = components or 1, residue_primes(int(longest or 0), components or 1)
    row_groups, anchor_groups = -(-count // GROUP_ROWS) or 1, -(-n_anchors // GROUP_ANCHORS) or 1

    # Every group of rows meets every group of anchors in one task.
    def dealt(some: DataFrame, own: str, groups: int, others: str, other_groups: int) -> DataFrame:
        met = F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1)))
        return some.withColumn(own, F.pmod("place", F.lit(groups)).cast("int")).withColumn(others, met)

    all_rows = dealt(known.select("place", "id", "label", "vector"), "rows", row_groups, "anchors", anchor_groups)

    def compared(anchors: DataFrame, search, schema: str, *args) -> DataFrame:
        def found(some: pa.Table, group: pa.Table) -> pa.Table:
            results = list(search(some, Group(group, components, primes), components, *args)) if some.num_rows else []
            names = [field.split()[0] for field in schema.split(", ")]
            return pa.table({n: np.concatenate([np.empty(0, np.int64), *(r[n] for r in results)]) for n in names})

        anchors = dealt(anchors, "anchors", anchor_groups, "rows", row_groups)
        groups = anchors.groupBy("rows", "anchors"), all_rows.groupBy("rows", "anchors")
        return groups[0].cogroup(groups[1]).applyInArrow(found, schema)

    def ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "place")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = stored(known.where("is_anchor").select("place", F.col("id").alias("anchor_id"), "label", "vector"), "negatives")
    partners = ranked(compared(anchors.drop("anchor_id"), _positives, FOUND, positives), ["anchor"], positives)
    partners = stored(partners.select("anchor", "score", "id", "place"), "negatives")
    own = partners.groupBy("anchor").agg(F.collect_list(F.struct("score", "place")).alias("positives"))
    asked = anchors.join(own, anchors.place == own.anchor).drop("anchor", "anchor_id")
    found = compared(asked, _negatives, f"{FOUND}, positive long", negatives, window)
    best = ranked(found, ["anchor", "positive"], negatives).select(
        "anchor", "positive", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    named = partners.join(anchors.select(F.col("place").alias("anchor"), "anchor_id"), "anchor").select(
        "anchor", "anchor_id", F.col("place").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return best.join(named, ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
