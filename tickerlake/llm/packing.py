"""Packing tokenized documents into fixed-length training sequences.

Best-fit decreasing: pieces go from the longest to the shortest, each into the
open sequence that it leaves with the least room. The open sequences stand
under a segment tree over the room that is left, so the tightest fit is found
in logarithmic time. Pieces are dealt at random into groups of thousands that
are packed independently; a group leaves about one sequence partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tokens import word_tokenizer
from tickerlake.llm.worker_memory import hold

# Pieces packed together by one task, as an upper bound.
GROUP_PIECES = 16_384


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``length`` tokens: full ones, after a
    first one that may be shorter."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most
    ``capacity``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), word_tokenizer(tokenizer).encode(texts)):
                ids = memoryview(ids + end)
                for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, number, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), F.col(text)).mapInArrow(pieces, schema)


class OpenSequences:
    """Open sequences by the room left in them, under a segment tree that
    counts them, to find the least room that suffices."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room >= length."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # up, until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.at[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece; sequences are numbered from 0."""
    open_sequences, places, sequences = OpenSequences(capacity), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_sequences.take_tightest(lengths[i])
        if found is None:
            found = capacity, sequences
            sequences += 1
        room, sequence = found
        places[i] = sequence, capacity - room
        if room > lengths[i]:
            open_sequences.put(room - lengths[i], sequence)
    return places


def pack(pieces: DataFrame, capacity: int, most_pieces: int) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length`` from 1 to
    ``capacity``) with ``sequence_id`` and ``offset`` of each.

    ``most_pieces`` is an upper bound on their number, from which the number
    of groups follows. Offsets have no gaps, and no sequence holds more than
    ``capacity`` tokens.
    """
    groups = -(-most_pieces // GROUP_PIECES) or 1

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        hold("packing")  # the words aren't needed any more
        group = group.sort_values(["length", "doc_id", "piece"], ascending=False)
        places = np.array(best_fit_decreasing(group["length"].tolist(), capacity), dtype=np.int64)
        return group.drop(columns="packed_in").assign(sequence_id=(key[0] << 32) + places[:, 0], offset=places[:, 1])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    dealt = pieces.withColumn("packed_in", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("packed_in").applyInPandas(packed, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, text: str = "text"
) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of
    at most ``capacity``: one row for each piece.

    Only documents longer than ``capacity`` are cut. Null and empty texts hold
    the end id alone. Repeated rows are packed each; rows without a ``doc_id``
    too. Other columns are ignored; an empty table gives an empty one.
    """
    count, size = docs.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    # A token has a byte at least, and only one piece of a document isn't full.
    most = count + (size or 0) // capacity
    return pack(tokenized_pieces(docs, tokenizer, capacity, end_id, text), capacity, most)
