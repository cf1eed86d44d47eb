"""Removing passages that stand earlier in the corpus, word for word.

A passage is any window of so many consecutive words. Counting all of them
exactly would shuffle every word of the corpus many times over, so a count-min
sketch comes first: parts of the corpus sketch their windows, the sketches are
added up, and only windows whose estimated count is two or more are grouped
exactly. An estimate is never too low, so none is lost.

Windows enter the sketch by their anchor, the five-word sequence in them with
the smallest hash: equal windows have equal anchors, and neighbouring windows
mostly share one, so there are far fewer to count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two rows of counters of which only "at least two" is passed on, as 32 MB of
# bits whatever the size of the corpus. A corpus of many billion words needs
# more bits to keep the exact pass small; its result is the same.
SKETCH_BITS, SLICE_BITS = 27, 22
ANCHOR_WORDS = 5
WORDS_AT_ONCE = 1_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], dtype=np.uint64)
LAST_ID = 2**63 - 1


class Words(NamedTuple):
    """Word hashes of some documents in the order of their ids."""

    doc_ids: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    ids, words, size = [], [], 0

    def taken() -> Words:
        order = np.argsort(np.array(ids, dtype=np.int64), kind="stable")
        starts = np.cumsum([0, *(len(words[i]) for i in order)])
        return Words(np.array(ids, dtype=np.int64)[order], starts, np.concatenate([words[i] for i in order]))

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = (text.as_py() or "").encode().split()
            ids.append(doc_id)
            words.append(np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)))
            size += len(own)
            if size >= WORDS_AT_ONCE:
                yield taken()
                ids, words, size = [], [], 0
    if size:
        yield taken()


def _rolling(hashes: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A hash of each run of ``length`` values."""
    total = np.zeros(max(0, len(hashes) - length + 1), dtype=np.uint64)
    for i in range(length):
        total = total * factor + hashes[i : i + len(total)]
    return (total ^ (total >> np.uint64(32))) * factor


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``length`` values."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each five-word sequence, the smallest one in each window,
    and which windows lie within one document."""
    grams = _rolling(words.hashes, ANCHOR_WORDS, FACTORS[0])
    span = window - ANCHOR_WORDS + 1
    if len(grams) < span:
        return grams, grams[:0], np.zeros(0, dtype=bool)
    least = _sliding(grams, span, np.minimum)
    ends = np.repeat(words.starts[1:], np.diff(words.starts))
    return grams, least, np.arange(len(least)) + window <= ends[: len(least)]


def _cells(anchors: np.ndarray) -> Iterator[np.ndarray]:
    """The counter of each anchor in both rows of the sketch."""
    for factor in FACTORS[1:]:
        yield (anchors * factor) >> np.uint64(64 - SKETCH_BITS)


def _sketches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Sparse sketches: by slice, the counters to raise, twice at most."""
    for words in _gathered(batches):
        grams, least, inside = _anchors(words, window)
        if not inside.any():
            continue
        span = window - ANCHOR_WORDS + 1
        around = np.concatenate([np.zeros(span - 1, np.uint64), np.where(inside, least, 0), np.zeros(span - 1, np.uint64)])
        anchors = grams[_sliding(around, span, np.maximum) == grams]
        slices, raised = [], []
        for row, cells in enumerate(_cells(anchors)):
            cells, times = np.unique(cells, return_counts=True)
            cells = np.repeat(cells, np.minimum(times, 2))
            of = cells >> np.uint64(SLICE_BITS)
            for part in np.unique(of):
                own = cells[np.searchsorted(of, part) : np.searchsorted(of, part, "right")]
                slices.append((row << (SKETCH_BITS - SLICE_BITS)) + int(part))
                raised.append((own & np.uint64((1 << SLICE_BITS) - 1)).astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(raised, pa.binary())], ["slice", "cells"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of each slice; a bit for each count of two or more."""
    now, counts = None, np.zeros(1 << SLICE_BITS, dtype=np.uint8)

    def summed() -> pa.RecordBatch:
        bits = np.packbits(counts >= 2).tobytes()
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([bits], pa.binary())], ["slice", "cells"])

    for batch in batches:
        for part, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if part != now:
                if now is not None:
                    yield summed()
                now = part
                counts[:] = 0
            raised = np.frombuffer(cells.as_buffer(), dtype="<u4")
            twice = raised[1:][raised[1:] == raised[:-1]]
            counts[raised] = np.minimum(counts[raised] + 1, 2)
            counts[twice] = 2
    if now is not None:
        yield summed()


def repeated_cells(docs: DataFrame, window: int) -> np.ndarray:
    """Two rows of bits: the counters that reach two over all of ``docs``."""
    schema = "slice int, cells binary"
    sketches = docs.mapInArrow(lambda batches: _sketches(batches, window), schema)
    merged = sketches.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merged, schema)
    bits = np.zeros((2 << (SKETCH_BITS - SLICE_BITS), 1 << (SLICE_BITS - 3)), dtype=np.uint8)
    for row in merged.toLocalIterator():
        bits[row.slice] = np.frombuffer(row.cells, dtype=np.uint8)
    return bits.reshape(2, -1)


def _candidates(batches: Iterator[pa.RecordBatch], window: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows that may be repeated: of those equal to each other here, only
    the first goes on to be grouped; runs of the others are known repeats."""
    for words in _gathered(batches):
        _, least, inside = _anchors(words, window)
        often = inside.copy()
        for row, cells in zip(bits, _cells(least)):
            often &= (row[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero(often)
        one, two = (_rolling(words.hashes, window, f)[at] for f in FACTORS[:2])
        doc = np.searchsorted(words.starts, at, side="right") - 1
        doc_ids, places = words.doc_ids[doc], at - words.starts[doc]
        order = np.lexsort((two, one))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] if len(at) else order
        later = np.zeros(len(at), dtype=bool)
        later[order] = (doc_ids[order] != doc_ids[first]) | (places[order] != places[first])
        # Repeats in a row become one row.
        known = np.flatnonzero(later)
        begins = np.ones(len(known), dtype=bool)
        begins[1:] = (np.diff(at[known]) != 1) | (np.diff(doc[known]) != 0)
        begins = np.flatnonzero(begins)
        runs = np.diff(np.r_[begins, len(known)])
        heads, lone = known[begins], order[new]
        spread = (at[heads].astype(np.uint64) + np.uint64(1)) * FACTORS[0] ^ one[heads]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.r_[one[lone], spread].view(np.int64)),
                pa.array(np.r_[two[lone], two[heads]].view(np.int64)),
                pa.array(np.r_[doc_ids[lone], doc_ids[heads]]),
                pa.array(np.r_[places[lone], places[heads]]),
                pa.array(np.r_[np.zeros(len(lone), np.int64), runs]),
            ],
            ["one", "two", "doc", "place", "run"],
        )


def later_of_equals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by window, document and place, those after the first of
    each window; known repeats (with a run) pass."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        one, two, doc, place, run = (c.to_numpy() for c in batch.columns)
        rows = np.column_stack([one, two, run > 0, doc, place])
        rows = rows if before is None else np.concatenate([before, rows])
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
        first = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
        before = first[-1:]
        later = (rows != first).any(axis=1)[len(rows) - len(run) :] | (run > 0)
        found = [doc[later], place[later], np.maximum(run[later], 1)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc", "place", "run"])


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words
    left, joined by spaces.

    A word goes if it lies in a window of ``window`` (5 or more) words that
    also starts earlier: in a document with a smaller ``doc_id``, or before in
    the same one. Windows are judged on the texts as given. Null and empty
    texts have no words. Rows with the same ``doc_id`` and text count as one
    document; those without an id come last. An empty table gives an empty one.
    """
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), "text")
    bits = docs.sparkSession.sparkContext.broadcast(repeated_cells(named, window))
    candidates = named.mapInArrow(
        lambda batches: _candidates(batches, window, bits.value), "one long, two long, doc long, place long, run long"
    )
    spans = (
        candidates.repartition("one", "two")
        .sortWithinPartitions("one", "two", "run", "doc", "place")
        .mapInArrow(later_of_equals, "doc long, place long, run long")
        .groupBy("doc")
        .agg(F.collect_list("place").alias("places"), F.collect_list("run").alias("runs"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, places, runs in zip(*(batch.column(i) for i in (-3, -2, -1))):
                words = (text.as_py() or "").encode().split()
                kept = np.ones(len(words), dtype=bool)
                if places.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = places.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + runs.values.to_numpy() + window - 1, -1)
                    kept = np.cumsum(change[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(kept.sum()))
                texts.append(b" ".join(w for w, k in zip(words, kept) if k).decode())
            added = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *added], schema=None, names=names)

    others = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    names = [*others, "n_words", "n_removed", "kept_text"]
    joined = docs.join(spans, F.coalesce(docs.doc_id.cast("long"), F.lit(LAST_ID)) == spans.doc, "left")
    schema = docs.select(others).schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    columns = [*(docs[c] for c in others), docs.text.alias("own_text"), spans.places, spans.runs]
    return joined.select(columns).mapInArrow(cut, schema)
