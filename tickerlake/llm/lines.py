"""Removing lines that stand earlier in the corpus, equal or nearly so.

Equal lines meet by their hash. Nearly equal ones, within a few edits, are
found by a segment-partition join: a line is split into one segment more than
edits are allowed, so one segment survives in any line within reach. Lines are
indexed by their segments, and each line looks up those of its substrings that
can be such a segment in a line of its own length or slightly less. Lines that
find company are fetched with their text, and a banded bit-parallel edit
distance decides. No pairs are passed on: a line only needs one earlier match.

Lines from one template, which differ in a number only, share a segment by the
thousand. Such a crowd is dealt out anew by its lines' rarest runs of three
characters, of which lines within reach share one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickerlake.llm.passages import LAST_ID, later_of_equals
from tickerlake.llm.stored import stored
from tickerlake.llm.worker_memory import hold
from tickerlake.operators.joins import broadcast_if_within

SPACES = " \t\n\v\f\r"
LINES_AT_ONCE = 50_000
SEGMENTED_AT_ONCE = 5_000
COMPARED_AT_ONCE = 2048
# Lines with one key that are compared as they are; more are dealt out anew, a
# few times at most. Lines that stay together even then have much in common, and
# are compared all the same.
CROWD = 10_000
TIMES_DEALT = 3
# Fewer candidates than this are compared without looking at their pairs of characters.
FEW = 8
# Counters of runs of characters. Any order of the runs gives right results, so
# those that share a counter cost time at most.
COUNTERS = 1 << 20
# A line's place is its number, below a checksum of its text in the higher bits:
# rows that repeat an id with another text keep their own lines.
NUMBER_BITS = 31
ROW = ["key", "line", "signs", "role", "doc", "place"]


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """(start, length) of the ``edits + 1`` even segments of a line."""
    parts = edits + 1
    ends = [length * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def probes(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """(indexed length, segment, start, length) of the substrings that a line
    of ``length`` looks up. Edits before a segment shift it, and so do those
    after it; only starts that leave enough edits for both sides count."""
    found = []
    for shorter in range(min(edits, length - edits - 1) + 1):
        for i, (start, size) in enumerate(segments(length - shorter, edits)):
            low = max(0, start - i, start + shorter - (edits - i))
            high = min(length - size, start + i, start + shorter + (edits - i))
            found += [(length - shorter, i, at, size) for at in range(low, high + 1)]
    return found


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn
    ``a`` into ``b``.

    Differences between neighbouring rows of the distance table are bits; of
    each column only the ``2 * edits + 1`` rows around the diagonal are kept.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return True
    band = (1 << (2 * edits + 1)) - 1
    where: dict[str, int] = {}
    for row, letter in enumerate(a):
        where[letter] = where.get(letter, 0) | 1 << (row + edits)
    rises, falls = band & ~((1 << edits) - 1), 0
    distance = min(edits, len(a))
    for column, letter in enumerate(b):
        same = (where.get(letter, 0) >> column) & band
        level = ((((same & rises) + rises) ^ rises) | same | falls) & band
        up, down = (falls | ~(level | rises)) & band, level & rises
        if column + 1 + edits <= len(a):  # along the lower edge of the band
            distance += not level >> (2 * edits) & 1
        else:  # along the last row
            last = len(a) - 1 - column + edits
            distance += (up >> last & 1) - (down >> last & 1)
        if distance > 3 * edits:  # the last row takes back 2 * edits at most
            return False
        level >>= 1
        rises, falls = (down | ~(level | up)) & band, level & up
    return distance <= edits


def letter_signs(line: str) -> int:
    """64 bits: whether each class of characters occurs an odd number of times.
    An edit changes two of them at most."""
    letters = np.frombuffer(line.encode("utf-32-le"), dtype="<u4") & 63
    return int(np.packbits(np.bincount(letters, minlength=64) & 1, bitorder="little").view("<i8")[0])


def pair_signs(line: str) -> int:
    """The same of neighbouring characters. An edit changes four bits at most."""
    letters = np.frombuffer(line.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    pairs = (letters[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(58)
    return int(np.packbits(np.bincount(pairs.astype(np.int64), minlength=64) & 1, bitorder="little").view("<i8")[0])


def keys_by_runs(key: int, line: str) -> np.ndarray:
    """A key for each distinct run of three characters, ends included."""
    letters = np.frombuffer(f"\0\0{line}\0\0".encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    mixed = np.full(len(letters) - 2, key % 2**64, np.uint64)
    for i in range(3):
        mixed = (mixed ^ letters[i : len(letters) - 2 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def rarest(keys: np.ndarray, counts: np.ndarray, edits: int) -> np.ndarray:
    """Those of a line's ``keys`` that it is found by: of two lines within
    reach, each lacks at most ``3 * edits`` of the other's, so the first that
    they share, in an order by their counts, is among this many. Lines with so
    few that they need not share any also have key 0 in common."""
    few = 3 * edits + 1
    if len(keys) < few:
        return np.r_[keys, 0]
    return keys[np.lexsort([keys, counts[keys % COUNTERS]])[:few]]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[tuple[int, int]]]]:
    """The places (document, line number) of each distinct line with a word."""
    hold("lines")
    lines: dict[str, list[tuple[int, int]]] = {}
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            for place, line in enumerate(text.split("\n"), zlib.crc32(text.encode()) << NUMBER_BITS):
                if line.strip(SPACES):
                    lines.setdefault(line, []).append((doc, place))
            if len(lines) >= LINES_AT_ONCE:
                yield lines
                lines = {}
    yield lines


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(names)).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each distinct line here, the first place goes on to be compared with
    those elsewhere; the others are known repeats."""
    for lines in _gathered(batches):
        rows = []
        for line, places in lines.items():
            own, first = line.encode(), min(places)
            one, two = (_signed(xxhash.xxh64_intdigest(own, seed)) for seed in (1, 2))
            rows.append((one, two, *first, 0))
            # Known repeats are spread by place, so a common line is no hot key.
            rows += [(_signed(hash(p) % 2**64), two, *p, 1) for p in places if p != first]
        yield _batch(rows, ["one", "two", "doc", "place", "run"])


@lru_cache(maxsize=2_000)
def _cuts(length: int, edits: int) -> tuple[list[tuple[int, int, int]], list[int]]:
    """(start, end, seed) of the substrings that a line of ``length`` is
    indexed by and looks up, and the role of each: 0 or 1."""
    indexed = [(length, i, at, size) for i, (at, size) in enumerate(segments(length, edits))]
    asked = probes(length, edits)
    cuts = [(at, at + size, of * (edits + 1) + i) for of, i, at, size in indexed + asked]
    return cuts, [0] * len(indexed) + [1] * len(asked)


def _segment_rows(batches: Iterator[pa.RecordBatch], edits: int, least: int) -> Iterator[pa.RecordBatch]:
    """Index rows (role 0) and look-ups (role 1) of each distinct line."""
    for lines in map(dict.items, _gathered(batches)):
        lines = iter(lines)
        while some := list(islice(lines, SEGMENTED_AT_ONCE)):
            keys, roles, own = [], [], []
            for line, places in some:
                if len(line) >= least:
                    cuts, role = _cuts(len(line), edits)
                    keys += [xxhash.xxh64_intdigest(line[a:b], seed) for a, b, seed in cuts]
                    roles += role
                    whole = _signed(xxhash.xxh64_intdigest(line))
                    own.append((len(cuts), whole, letter_signs(line), *min(places)))
            times, whole, signs, doc, place = np.array(own, dtype=np.int64).reshape(-1, 5).T
            columns = [np.array(keys, dtype=np.uint64).view(np.int64), *(np.repeat(c, times) for c in (whole, signs))]
            columns += [np.array(roles, dtype=np.int64), *(np.repeat(c, times) for c in (doc, place))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ROW)


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, bool]]:
    """Rows with equal first columns, from batches sorted by it, and whether
    there are more than ``most`` of them; those come in parts."""
    rest, crowd = np.empty((0, len(ROW)), np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
        last = np.searchsorted(rows[:, 0], rows[-1, 0])
        done, rest = rows[:last], rows[last:]
        starts = np.r_[0, np.flatnonzero(np.diff(done[:, 0])) + 1]
        sizes = np.diff(np.r_[starts, len(done)])
        if len(done) and done[0, 0] == crowd:
            yield done[: sizes[0]], True
            sizes[0] = 0
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            yield done[start : start + size], size > most
        if len(rest) > most:
            crowd = rest[0, 0]
            yield rest, True
            rest = rest[:0]
    if len(rest) and (len(rest) > 1 or rest[0, 0] == crowd):
        yield rest, len(rest) > most or rest[0, 0] == crowd


def _in_company(batches: Iterator[pa.RecordBatch], edits: int, most: int) -> Iterator[pa.RecordBatch]:
    """Lines that meet another line whose letters allow for a match. Where more
    than ``most`` rows meet, all count, and the comparison is left for later."""
    found: list[np.ndarray] = []
    waiting = 0
    for rows, crowd in _runs(batches, most):
        if not crowd and (rows[:, 1] == rows[0, 1]).all():
            continue
        near = np.full(len(rows), crowd)
        indexed, asking = (np.flatnonzero(rows[:, 3] == role) if not crowd else [] for role in (0, 1))
        signs = rows[:, 2].astype(np.uint64)
        for i in range(0, len(indexed), COMPARED_AT_ONCE):
            a = indexed[i : i + COMPARED_AT_ONCE]
            for j in range(0, len(asking), COMPARED_AT_ONCE):
                b = asking[j : j + COMPARED_AT_ONCE]
                fit = np.bitwise_count(signs[a][:, None] ^ signs[b]) <= 2 * edits
                fit &= rows[a, 1][:, None] != rows[b, 1]
                near[a] |= fit.any(axis=1)
                near[b] |= fit.any(axis=0)
        if near.any():
            found.append(rows[near][:, [0, 4, 5]])
            waiting += len(found[-1])
        if waiting > 10_000:
            yield _batch(np.concatenate(found), ["key", "doc", "place"])
            found, waiting = [], 0
    if found:
        yield _batch(np.concatenate(found), ["key", "doc", "place"])


def _with_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach the text of the lines asked for."""
    for batch in batches:
        rows = []
        for doc, text, asked in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            lines = text.as_py().split("\n")
            rows += [(a["key"], doc, a["place"], lines[a["place"] % (1 << NUMBER_BITS)]) for a in asked.as_py()]
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, ["key", "doc", "place", "line"])


def _crowded(keys: DataFrame, most: int) -> DataFrame:
    """The keys that more than ``most`` rows have."""
    return stored(keys.groupBy("key").count().where(F.col("count") > most).select("key"), "crowds")


def _dealt_anew(rows: DataFrame, edits: int) -> DataFrame:
    """``rows`` (``key``, ``doc``, ``place``, ``line``) with keys that fewer of
    them share. Lines within reach that shared a key share a new one. The driver
    gets ``COUNTERS`` counts at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                np.add.at(counts, keys_by_runs(key, line) % COUNTERS, 1)
        own = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[own])], ["counter", "times"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = zip(batch.column("key").to_pylist(), batch.column("line").to_pylist())
            keys = [rarest(keys_by_runs(key, line), shared.value, edits) for key, line in lines]
            own = batch.take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
            yield own.set_column(0, "key", pa.array(np.concatenate([np.empty(0, np.int64), *keys])))

    found = rows.select("key", "line").mapInArrow(counted, "counter long, times long")
    found = found.groupBy("counter").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["times"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(counts)
    return rows.mapInArrow(dealt, rows.schema)


def _without_crowds(rows: DataFrame, crowds: DataFrame, edits: int, most: int) -> DataFrame:
    """``rows`` with those that share one of the keys ``crowds`` dealt out anew."""
    parts = []
    for _ in range(TIMES_DEALT):
        if crowds.isEmpty():
            break
        keys = broadcast_if_within(crowds)
        parts.append(rows.join(keys, "key", "left_anti"))
        crowd = stored(rows.join(keys, "key", "left_semi"), "lines")
        rows = stored(_dealt_anew(crowd, edits), "lines")
        crowds = _crowded(rows, most)
    return reduce(DataFrame.unionByName, parts, rows)


def _later_matches(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Lines with an earlier one within reach; rows sorted by key and place."""
    now, earlier, texts = None, set(), []
    letters = pairs = np.empty(0, np.uint64)
    for batch in batches:
        found = []
        for key, doc, place, line in zip(*(c.to_pylist() for c in batch.columns)):
            if key != now:
                now, earlier, texts, paired = key, set(), [], 0
            if line in earlier:
                continue
            own, used = np.uint64(letter_signs(line) % 2**64), len(texts)
            fit = np.flatnonzero(np.bitwise_count(letters[:used] ^ own) <= 2 * edits)
            if len(fit) >= FEW:
                pairs[paired:used] = [pair_signs(t) % 2**64 for t in texts[paired:]]
                paired = used
                fit = fit[np.bitwise_count(pairs[fit] ^ np.uint64(pair_signs(line) % 2**64)) <= 4 * edits]
            for i in fit:
                if within_edits(texts[i], line, edits):
                    found.append((doc, place, xxhash.xxh64_intdigest(line.encode()) >> 1))
                    break
            if used == len(letters):
                letters, pairs = (np.concatenate([s, np.zeros(used + 16, np.uint64)]) for s in (letters, pairs))
            letters[used] = own
            earlier.add(line)
            texts.append(line)
        yield _batch(found, ["doc", "place", "line"])


def _text_of(place: str) -> Column:
    """The checksum of the text that a line's place belongs to."""
    return F.shiftright(place, NUMBER_BITS).alias("checksum")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    """Each text without the lines of these numbers, where there are any."""
    found = []
    for text, own in zip(texts, numbers):
        gone = set() if own is None else set(own)
        found.append("\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone]) if gone else None)
    return pd.Series(found, dtype=object)


def repeated_lines(docs: DataFrame, edits: int = 2, least: int = 20, crowd: int = CROWD) -> DataFrame:
    """``doc`` and ``place`` of every line with an equal one, or one within
    ``edits``, earlier: in a smaller ``doc``, or before in the same text. A
    place has the line's number in its lower ``NUMBER_BITS``. More than ``crowd``
    lines with one key are dealt out anew. ``docs`` has ``doc`` and ``text``."""
    equal = (
        docs.mapInArrow(_places, "one long, two long, doc long, place long, run long")
        .repartition("one")
        .sortWithinPartitions("one", "two", "run", "doc", "place")
        .mapInArrow(later_of_equals, "doc long, place long, run long")
        .select("doc", "place")
    )
    company = (
        docs.mapInArrow(lambda b: _segment_rows(b, edits, least), ", ".join(f"{c} long" for c in ROW))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda b: _in_company(b, edits, 5 * crowd), "key long, doc long, place long")
        .groupBy("doc", _text_of("place"))
        .agg(F.collect_set(F.struct("key", "place")).alias("asked"))
    )
    company = stored(company, "lines")
    rows = (
        docs.withColumn("checksum", F.crc32("text"))
        .join(broadcast_if_within(company), ["doc", "checksum"])
        .select("doc", "text", "asked")
        .mapInArrow(_with_lines, "key long, doc long, place long, line string")
    )
    crowds = _crowded(company.select(F.explode("asked.key").alias("key")), crowd)
    near = (
        _without_crowds(rows, crowds, edits, crowd)
        .repartition("key")
        .sortWithinPartitions("key", "doc", "place")
        .mapInArrow(lambda b: _later_matches(b, edits), "doc long, place long, line long")
    )
    return equal.unionByName(near.select("doc", "place"))


def without_repeated_lines(docs: DataFrame, edits: int = 2, least: int = 20, crowd: int = CROWD) -> DataFrame:
    """``docs`` with such lines taken out of ``text``, and ``n_lines_removed``.

    A line goes if the corpus has it earlier, or, where it has ``least``
    characters or more, has one within ``edits``: in a document with a smaller
    ``doc_id``, or before in the same one. Lines are judged on the texts as
    given. Lines without a word always stay. Null texts stay null; rows without
    an id come last. Rows that repeat an id come in a fixed order by their texts,
    and those with the same text lose the same lines. An empty table gives an
    empty one.
    """
    ids = F.coalesce(docs.doc_id.cast("long"), F.lit(LAST_ID))
    gone = repeated_lines(docs.select(ids.alias("doc"), "text"), edits, least, crowd)
    number = F.col("place").bitwiseAND(F.lit((1 << NUMBER_BITS) - 1))
    gone = gone.groupBy("doc", _text_of("place")).agg(F.collect_set(number).alias("numbers"))
    gone = broadcast_if_within(stored(gone, "lines"))

    affected = F.when(gone.numbers.isNotNull(), docs.text)
    text = F.when(gone.numbers.isNull(), docs.text).otherwise(_without(affected, gone.numbers))
    others = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "n_lines_removed"]
    removed = F.coalesce(F.size(gone.numbers), F.lit(0)).alias("n_lines_removed")
    own = (ids == gone.doc) & (F.crc32(docs.text) == gone.checksum)
    return docs.join(gone, own, "left").select(*others, removed)
