"""Alignment of two tokenizers' tokens over the same texts.

Two vocabularies cut a text at different places. Where tokens of both end at
the same byte, the text falls into groups; within a group, every token of one
side is linked to every token of the other. How many documents hold a link
between two ids tells which tokens correspond, for example to carry embeddings
or teacher scores over from one vocabulary to the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored
from tickerlake.llm.tokens import SPLIT, byte_ranks

# No token of either kind runs on from a visible character into a space or a
# line end, so the parts between such places can be aligned one by one.
PARTS = re.compile(r"[ \n]\s*+(?:\S++(?:[^\S \n]\s*+)?+)*+")
TEXTS_AT_ONCE = 256
# Distinct parts remembered by one worker, some 500 bytes each.
CACHED_PARTS = 250_000
# Links of the documents that share one table of distinct links.
LINKS_AT_ONCE = 1_000_000


def coalesced(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start, and each one's group in that order.

    Intervals that overlap, directly or through others, share a group; one that
    starts where all before it have ended opens the next.
    """
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.r_[True, starts[order][1:] >= reach[:-1]] if len(order) else np.empty(0, bool)
    return order, np.cumsum(opens) - 1


def linked_ids(ids: np.ndarray, group: np.ndarray, is_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of an A and a B token of one group, as ``a << 32 | b``, and
    its group. Tokens come sorted by group, those of A before those of B."""
    groups = int(group[-1]) + 1 if len(group) else 0
    a, b = np.flatnonzero(~is_b), np.flatnonzero(is_b)
    b_count = np.bincount(group[b], minlength=groups)
    partners = b_count[group[a]]
    first_b = (np.cumsum(b_count) - b_count)[group[a]]
    within = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    partner = b[np.repeat(first_b, partners) + within]
    return np.repeat(ids[a], partners) << 32 | ids[partner], np.repeat(group[a], partners)


class Aligner:
    """Aligns texts, each with a space before it, part by part; a distinct part
    is tokenized and aligned once."""

    def __init__(self, tokenizer_a: str, tokenizer_b: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        ranks = byte_ranks(Tokenizer.from_file(tokenizer_a).get_vocab(with_added_tokens=False))
        self.a = Encoding(tokenizer_a, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=tokenizer_b)
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b_bytes = {i: self._piece_bytes(i) for i in range(self.b.get_piece_size())}
        # Tokens of either side, groups, text of the groups, and links; None
        # where the tokens don't give the part's bytes.
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _pieces(self, text: str) -> list[int]:
        """B's ids of ``text`` as it stands; the model puts a space before what
        it encodes, which replaces the text's own one or is taken off again."""
        if text == " ":
            return [self.b.piece_to_id("▁")]
        return self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]

    def _learn(self, parts: list[str]) -> None:
        """Align ``parts``, which are tokenized as one text."""
        text = "".join(parts)
        a, b = self.a.encode_ordinary(text), self._pieces(text)
        a_tokens, b_tokens = list(map(self.a_bytes.__getitem__, a)), list(map(self.b_bytes.__getitem__, b))
        if not b"".join(a_tokens) == text.encode() == b"".join(b_tokens):
            if len(parts) == 1:
                self.known[text] = None
            else:  # find the parts that are at fault
                self._learn(parts[: len(parts) // 2])
                self._learn(parts[len(parts) // 2 :])
            return
        ids, is_b = np.array(a + b, np.int64), np.repeat([False, True], [len(a), len(b)])
        lengths = np.fromiter(map(len, a_tokens + b_tokens), np.int64)
        ends = np.concatenate([np.cumsum(lengths[: len(a)]), np.cumsum(lengths[len(a) :])])
        order, group = coalesced(ends - lengths, ends)
        by_side = np.lexsort((is_b[order], group))
        order, group = order[by_side], group[by_side]
        ids, is_b, starts = ids[order], is_b[order], (ends - lengths)[order]
        part_starts = np.cumsum([0, *(len(part.encode()) for part in parts[:-1])])
        part = np.searchsorted(part_starts, starts, side="right") - 1
        n_a, n_b = np.bincount(part[~is_b]).tolist(), np.bincount(part[is_b]).tolist()
        opens = np.r_[True, group[1:] != group[:-1]]
        n_groups = np.bincount(part[opens]).tolist()
        links, link_group = linked_ids(ids, group, is_b)
        link_ends = (8 * np.cumsum(np.bincount(part[opens][link_group]))).tolist()
        # A mark before each token: of a new part, a new group, the other side,
        # or the same side.
        marks = np.where(is_b & ~np.r_[False, is_b[:-1]], "|", ",")
        marks[opens] = ";"
        marks[np.r_[True, part[1:] != part[:-1]]] = "\n"
        groups = "".join(chain.from_iterable(zip(marks.tolist(), map(str, ids.tolist())))).split("\n")[1:]
        data, link_starts = links.tobytes(), [0, *link_ends]
        own_links = [data[start:end] for start, end in zip(link_starts, link_ends)]
        self.known.update(zip(parts, zip(n_a, n_b, n_groups, groups, own_links)))

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text its tokens of A and of B, groups, the groups as text,
        and all links."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS_AT_ONCE)):
            cut = [PARTS.findall(" " + text) if text else [] for text in some]
            used = set(chain.from_iterable(cut))
            if len(self.known) > CACHED_PARTS:  # frequent parts are in use now, too
                self.known = {part: self.known[part] for part in used.intersection(self.known)}
            if new := list(used.difference(self.known)):
                # White space at the end of a text would join what follows it.
                for part in [part for part in new if part[-1].isspace()]:
                    self._learn([part])
                if new := [part for part in new if not part[-1].isspace()]:
                    self._learn(new)
            for parts in cut:
                found = list(map(self.known.__getitem__, parts))
                if not found or not all(found):
                    yield 0, 0, 0, "", np.empty(0, np.int64)
                    continue
                n_a, n_b, n_groups, groups, links = zip(*found)
                yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def aligner(tokenizer_a: str, tokenizer_b: str) -> Aligner:
    """One aligner per worker process, so that its parts outlive a task."""
    return Aligner(tokenizer_a, tokenizer_b)


def packed(numbers: np.ndarray) -> bytes:
    """Ascending numbers as steps, with the bytes of equal weight together, so
    that the mostly empty high ones compress to nearly nothing."""
    steps = np.diff(numbers, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


LINK_COLUMNS = {
    "chunk": "long",  # documents that share a table of distinct links
    "link_at": "binary",  # places of a document's distinct links in that table
    "link_times": "binary",  # how often the document has each, from the last link on
    "chunk_links": "array<long>",  # the table itself, in the chunk's first row
    "chunk_holders": "array<long>",  # how many of the chunk's documents hold each
}
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, text: str = "text") -> DataFrame:
    """``doc_id``, how many tokens, groups and links each text has, and its
    ``groups``: "a1,a2|b1;a3|b2,b3" with the ids of A and B in order.

    ``tokenizer_a`` is a byte-level vocabulary of the tokenizers library,
    ``tokenizer_b`` a sentencepiece model with byte fallback; both see the text
    with one space before it. Null and empty texts have no tokens, nor have
    those whose tokens don't give back their bytes. Repeated rows and rows
    without a ``doc_id`` count each; other columns are ignored. The remaining
    columns are for :func:`with_link_support`.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(tokenizer_a, tokenizer_b).align
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, links = [], 0
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, (*counts, groups, all_links) in zip(batch.column(0).to_pylist(), align(texts)):
                distinct, times = np.unique(all_links, return_counts=True)
                rows.append((doc_id, *counts, len(all_links), groups, distinct, times))
                links += len(distinct)
                if links > LINKS_AT_ONCE:
                    yield chunk(number, rows)
                    number, rows, links = number + 1, [], 0
            if rows:
                yield chunk(number, rows)
                number += 1

    def chunk(number: int, rows: list[tuple]) -> pa.RecordBatch:
        *plain, distinct, times = zip(*rows)
        table, at, holders = np.unique(np.concatenate(distinct), return_inverse=True, return_counts=True)
        places = np.split(at, np.cumsum([len(d) for d in distinct])[:-1])
        rest = [None] * (len(rows) - 1)
        columns = [
            *plain,
            [number] * len(rows),
            [packed(p) for p in places],
            [packed(np.cumsum(t)) for t in times],
            [table, *rest],
            [holders, *rest],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["doc_id", *COUNTS, "groups", *LINK_COLUMNS]
    kinds = [pa.int64()] * 5 + [pa.string(), pa.int64(), pa.binary(), pa.binary()] + [pa.list_(pa.int64())] * 2
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "groups string"])
    schema += "".join(f", {name} {kind}" for name, kind in LINK_COLUMNS.items())
    return docs.select(F.col("doc_id").cast("long"), F.col(text)).mapInArrow(aligned, schema)


def link_support(links: DataFrame) -> DataFrame:
    """``link``, ``support`` (how many documents hold it) and ``is_best``
    (whether no other link of its A id has more) from rows of ``link`` and
    ``holders``."""
    support = links.groupBy("link").agg(F.sum("holders").alias("support"))
    support = support.withColumn("a_id", F.shiftright("link", 32))
    most = support.groupBy("a_id").agg(F.max("support").alias("most"))
    return support.join(most, "a_id").select("link", "support", (F.col("support") == F.col("most")).alias("is_best"))


def with_link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` (from :func:`align_tokens`) with ``n_best``, the links that
    are the best supported of their A id, ties included, and ``count_sum``, the
    number of documents that hold a link, summed over the document's links.

    Documents are handled in chunks that share a table of distinct links. Only
    these tables are counted and joined, so a link that nearly every document
    holds is a row for each chunk, not for each document.
    """
    aligned = stored(aligned, "alignment")
    tables = aligned.where("chunk_links IS NOT NULL").select(
        "chunk", F.posexplode(F.arrays_zip("chunk_links", "chunk_holders")).alias("at", "entry")
    )
    tables = tables.select("chunk", "at", F.col("entry.chunk_links").alias("link"), F.col("entry.chunk_holders").alias("holders"))
    known = tables.join(link_support(tables), "link").select(F.col("chunk").alias("in_chunk"), "at", "support", "is_best")
    kept = [c for c in aligned.columns if c not in LINK_COLUMNS]

    def summed(docs: pa.Table, known: pa.Table) -> pa.Table:
        support, is_best = np.zeros((2, known.num_rows), np.int64)
        at = known["at"].to_numpy()
        support[at], is_best[at] = known["support"].to_numpy(), known["is_best"].to_numpy()
        best, total = [], []
        for places, times in zip(docs["link_at"], docs["link_times"]):
            places, times = unpacked(places.as_py()), np.diff(unpacked(times.as_py()), prepend=0)
            best.append(int(times @ is_best[places]))
            total.append(int(times @ support[places]))
        return docs.select(kept).append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64()))

    schema = aligned.select(kept).schema.add("n_best", "long").add("count_sum", "long")
    docs = aligned.drop("chunk_links", "chunk_holders")
    return docs.groupBy("chunk").cogroup(known.groupBy("in_chunk")).applyInArrow(summed, schema)
