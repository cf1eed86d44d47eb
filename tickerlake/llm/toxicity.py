"""Toxicity from the nearest labelled examples.

A bounded sample of labelled documents becomes an inverted index of TF-IDF
vectors over all of their terms. A document is compared with every example
that shares a term with it, so the nearest ones are exact. They vote with
their cosine as weight, and a logistic curve fitted on the examples
themselves, each judged by the others, turns the votes into probabilities.

Each term weighs by its frequency over all documents and by how differently
the labels use it: by frequency alone, subject and language would choose the
neighbours. The most frequent terms are sent around with the index; a
document's rarer ones only add to its length, which a join with the counted
frequencies completes.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored
from tickerlake.llm.worker_memory import hold, release
from tickerlake.operators.joins import broadcast_if_within
from tickerlake.session import new_run_dir

WORDS = re.compile(r"[^\W\d_]+")
# Inflected and compounded forms share their beginning.
PREFIX_LETTERS = (4, 5)
PACKED = [struct.Struct(f"<{n}q").pack for n in range(len(PREFIX_LETTERS) + 2)]
# Distinct words remembered by one worker; beyond this it starts anew.
CACHED_WORDS = 300_000
TERMS_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 64
# Terms whose frequencies every worker holds, besides those of the examples.
SENT_TERMS = 1_000_000
# Bits that tell which other terms occur in several documents. A term without
# its bit occurs in one, so its frequency needs no look-up; the bits are shared,
# and the look-up is exact, so too few of them cost time and nothing else.
REPEATED_BITS = 1 << 25
# What a term weighs that both labels use alike, or no example has.
UNTELLING = 1.0
# Terms in at least this share of the examples have a row for all of them.
COMMON = 0.04
# Neighbours vote by the share of label 1 in their cosines, with this added to
# the cosines' sum: fewer and more distant ones count less.
DISTANT = 3.0


def terms_of(word: str) -> tuple[str, ...]:
    return (word, *(word[:n] + "-" for n in PREFIX_LETTERS if len(word) >= n))


class TermHashes(dict):
    """The hashed terms of each word as 64-bit integers, computed once."""

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        terms = terms_of(word)
        found = self[word] = PACKED[len(terms)](*[xxhash.xxh64_intdigest(t) >> 1 for t in terms])
        return found


HASHES = TermHashes()


def hashed_terms(words: Iterable[str]) -> np.ndarray:
    return np.frombuffer(b"".join(map(HASHES.__getitem__, words)), np.int64)


def distinct_terms(text: str | None) -> np.ndarray:
    return np.unique(hashed_terms(set(WORDS.findall((text or "").lower()))))


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of ``text`` in order, and how often each occurs."""
    return np.unique(hashed_terms(WORDS.findall((text or "").lower())), return_counts=True)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, by term."""

    terms: np.ndarray  # in order
    worth: np.ndarray  # of one occurrence of each term
    labels: np.ndarray
    ids: np.ndarray
    documents: int  # that the frequencies were counted over
    frequencies: str | None = None  # table of all terms, if ``terms`` lacks some
    repeated: np.ndarray | None = None  # bits of those among them in several documents
    neighbours: int = 15
    curve: tuple[float, float] = (0.0, 0.0)  # log-odds = first + second * vote

    def post(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Store the examples' vectors by term."""
        at = np.concatenate([np.empty(0, np.int64), *(at for at, _ in vectors)])
        weights = np.concatenate([np.empty(0), *(w for _, w in vectors)])
        places = np.repeat(np.arange(len(vectors)), [len(at) for at, _ in vectors])
        have = np.bincount(at, minlength=len(self.terms))
        common = np.flatnonzero(have > COMMON * len(vectors))
        self.row = np.full(len(self.terms), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(vectors)), np.float32)
        dense = self.row[at] >= 0
        self.rows[self.row[at[dense]], places[dense]] = weights[dense]
        have[common] = 0
        self.starts = np.r_[0, np.cumsum(have)]
        order = np.flatnonzero(~dense)[np.argsort(at[~dense], kind="stable")]
        self.places, self.weights = places[order].astype(np.int32), weights[order].astype(np.float32)

    def vector(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places and weights of the known ``terms``, and which these are."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0), np.zeros(len(terms), bool)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        return at[known], (1 + np.log(times[known])) * self.worth[at[known]], known

    def common_products(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common terms add to each vector's products with all
        examples."""
        own = np.zeros((len(vectors), len(self.rows)), np.float32)
        for mine, (at, weights) in zip(own, vectors):
            common = self.row[at] >= 0
            mine[self.row[at[common]]] = weights[common]
        return own @ self.rows

    def nearest(
        self, at: np.ndarray, weights: np.ndarray, products: np.ndarray, leave_out: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Places of the nearest examples that share a term, and the products
        of their vectors with the one given, whose common ones are known."""
        first, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        postings = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        shared = np.repeat(weights, sizes) * self.weights[postings]
        products = products + np.bincount(self.places[postings], shared, len(self.labels))
        if leave_out >= 0:
            products[leave_out] = 0
        last = np.partition(products, -self.neighbours)[-self.neighbours] if len(products) > self.neighbours else 0
        best = np.flatnonzero((products >= last) & (products > 1e-9))
        best = best[np.argsort(-products[best], kind="stable")[: self.neighbours]]
        return best, products[best]

    def looked_up(self, terms: np.ndarray) -> np.ndarray:
        """Which of the ``terms`` that the index lacks need their frequency."""
        if self.repeated is None:
            return np.zeros(len(terms), bool)
        at = terms % REPEATED_BITS
        return (self.repeated[at >> 5] >> (at & 31)) & 1 == 1

    def compare(self, texts: list[str | None]) -> Iterator[tuple[float, float, float, list[int], list[tuple[int, float]]]]:
        """For each text its products with the nearest examples of label 1 and
        with all nearest ones, its squared length over the known terms, the ids
        of the nearest examples, and the other terms with their squared weights
        before their frequency counts."""
        found = [term_counts(text) for text in texts]
        vectors = [self.vector(*f) for f in found]
        common = self.common_products([v[:2] for v in vectors])
        for (terms, times), (at, weights, known), products in zip(found, vectors, common):
            places, products = self.nearest(at, weights, products)
            others = (UNTELLING * (1 + np.log(times[~known]))) ** 2
            terms, again = terms[~known], self.looked_up(terms[~known])
            # The rest are in one document or none, so as rare as can be.
            squares = float(weights @ weights) + float(others[~again].sum()) * np.log1p(self.documents) ** 2
            rest = list(zip(terms[again].tolist(), others[again].tolist()))
            yield float(products @ self.labels[places]), float(products.sum()), squares, self.ids[places].tolist(), rest


def _logistic(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression of labels on votes, slightly damped."""
    x, line = np.column_stack([np.ones_like(votes), votes]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ line))
        slope = x.T @ (weights * (labels - p)) - 1e-2 * line
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(line[0]), float(line[1])


def _telling(vectors: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """How far apart the labels' shares of examples with each term are, as a
    difference of logarithms."""
    logs = []
    for label in (0, 1):
        own = [at for at, l in zip(vectors, labels) if l == label]
        have = np.bincount(np.concatenate([np.empty(0, np.int64), *own]), minlength=size)
        logs.append(np.log(have / max(1, len(own)) + 2 / max(1, len(labels))))
    return np.abs(logs[1] - logs[0])


def fit(
    examples: list[tuple[int, str | None, int]],
    shares: dict[int, float],
    terms: np.ndarray,
    counts: np.ndarray,
    documents: int,
    frequencies: str | None = None,
    repeated: np.ndarray | None = None,
) -> ExampleIndex:
    """Index ``examples`` (id, text, label). ``shares`` are the labels' shares
    among all labelled documents, for probabilities that hold there. ``terms``,
    in order, are those of the examples and perhaps others; ``counts`` of all
    ``documents`` have them."""
    examples = sorted(examples, key=lambda e: (e[2], e[0]))
    labels = np.array([e[2] for e in examples], dtype=float)
    ids = np.array([e[0] for e in examples], dtype=np.int64)
    index = ExampleIndex(terms, np.log1p(documents / counts), labels, ids, documents, frequencies, repeated)
    found = [term_counts(text) for _, text, _ in examples]
    index.worth *= UNTELLING + _telling([index.vector(*f)[0] for f in found], labels, len(terms))
    vectors = [index.vector(*f)[:2] for f in found]
    vectors = [(at, weights / max(np.linalg.norm(weights), 1e-300)) for at, weights in vectors]
    index.post(vectors)
    if examples:
        common = index.common_products(vectors)
        near = [index.nearest(*v, common[i], leave_out=i) for i, v in enumerate(vectors)]
        votes = np.array([p @ labels[at] / (p.sum() + DISTANT) for at, p in near])
        index.curve = _logistic(votes, labels, np.array([shares[int(x)] / (labels == x).mean() for x in labels]))
    return index


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``term`` (hashed) and ``documents``, the number of texts that have it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold("terms", HASHES.clear)
        own, size = [], 0
        for text in chain.from_iterable(batch.column(0) for batch in batches):
            own.append(distinct_terms(text.as_py()))
            size += len(own[-1])
            if size >= TERMS_AT_ONCE:
                yield counts(own)
                own, size = [], 0
        if own:
            yield counts(own)
        del own
        release()

    def counts(own: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(np.concatenate(own), return_counts=True)], names)

    names = ["term", "documents"]
    return docs.select("text").mapInArrow(counted, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def repeated_terms(counted: DataFrame) -> np.ndarray:
    """The bits of all terms in several documents, in 32-bit words. However many
    terms there are, the driver gets ``REPEATED_BITS`` at most."""
    at = F.pmod("term", F.lit(REPEATED_BITS))
    words = counted.where("documents > 1").groupBy(F.shiftright(at, 5).cast("int").alias("word"))
    found = words.agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(term, {REPEATED_BITS}) & 31 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(REPEATED_BITS // 32, np.uint32)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = 3000) -> ExampleIndex:
    """Fit on at most ``max_examples`` documents of those that ``labels``
    (``doc_id`` and ``label``, 0 or 1) has, half with either label where there
    are so many, chosen by a hash of the id. Other labels are left out.

    The examples are chosen before their texts are read, so no text is
    shuffled, and what is sent around is bounded by their number and
    ``SENT_TERMS``.
    """
    spark = docs.sparkSession
    known = labels.where("label IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = []
    for label in sorted(totals):
        own = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples // 2)
        chosen += [(r.doc_id, r.label) for r in own.collect()]
    wanted = F.broadcast(spark.createDataFrame(chosen, "wanted_id long, wanted_label int"))
    texts = docs.select("doc_id", "text")
    found = texts.join(wanted, texts.doc_id == wanted.wanted_id).select("wanted_id", "text", "wanted_label")
    examples = [tuple(r) for r in found.collect()]

    path = new_run_dir(spark, "term-frequencies")
    term_frequencies(docs).write.parquet(path)
    counted = spark.read.schema("term long, documents long").parquet(path)
    least, sent = 1 << 62, 0
    by_count = sorted(((r.documents, r["count"]) for r in counted.groupBy("documents").count().collect()), reverse=True)
    for documents, terms in by_count:
        if sent + terms > SENT_TERMS:
            break
        least, sent = documents, sent + terms
    own = np.unique(np.concatenate([np.empty(0, np.int64), *(distinct_terms(t) for _, t, _ in examples)]))
    theirs = pa.table({"own": own})
    theirs = F.broadcast(spark.createDataFrame(theirs))
    held = counted.join(theirs, counted.term == theirs.own, "left").where((F.col("documents") >= least) | F.col("own").isNotNull())
    held = held.select("term", "documents").toArrow()
    terms, counts = (held.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(terms)
    all_held = len(terms) == sum(n for _, n in by_count)
    shares = {k: n / sum(totals.values()) for k, n in totals.items()}
    rarer = None if all_held else repeated_terms(counted.where(F.col("documents") < least))
    index = fit(examples, shares, terms[order], counts[order], docs.count(), None if all_held else path, rarer)
    HASHES.clear()
    return index


def with_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` (probability of label 1) and ``evidence`` (ids of
    the examples that decided) of every document, by its whole text alone.

    A text that shares no term with an example, a null or an empty one gets the
    probability that goes with no toxic neighbour. Without examples every score
    is 0.5. Repeated rows are scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold("terms", HASHES.clear)
        for batch in chain.from_iterable(map(in_pieces, batches)):
            columns = zip(*shared.value.compare(batch.column(1).to_pylist()))
            arrays = [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "toxic", "near", "squares", "evidence", "rest"])
        release()

    def in_pieces(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE)]

    kinds = [pa.float64()] * 3 + [pa.list_(pa.int64()), pa.map_(pa.int64(), pa.float64())]
    schema = "doc_id long, toxic double, near double, squares double, evidence array<long>, rest map<long, double>"
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compared, schema)
    squares = F.col("squares")
    if index.frequencies:
        found = stored(found.withColumn("row", F.monotonically_increasing_id()), "toxicity")
        counted = spark.read.schema("term long, documents long").parquet(index.frequencies)
        idf = F.log1p(F.lit(float(index.documents)) / F.coalesce("documents", F.lit(1)))
        # Terms without a frequency are in one document, as most are; those aren't shuffled.
        several = counted.where("documents > 1")
        rest = found.select("row", F.explode("rest").alias("term", "square")).join(several, "term", "left")
        rest = rest.groupBy("row").agg(F.sum(F.col("square") * idf * idf).alias("others"))
        found = found.join(rest, "row", "left")
        squares = squares + F.coalesce("others", F.lit(0.0))
    # Divided by the document's length, the products are cosines.
    vote = F.when(F.col("near") > 0, F.col("toxic") / (F.col("near") + DISTANT * F.sqrt(squares))).otherwise(0.0)
    score = 1 / (1 + F.exp(-(index.curve[0] + index.curve[1] * vote)))
    return found.select("doc_id", score.alias("score"), "evidence")


def without_toxic(docs: DataFrame, index: ExampleIndex, least: float = 0.5) -> DataFrame:
    """``docs`` but for those that score ``least`` or more. Equal texts go
    together, whatever their ids."""
    scored = with_toxicity(docs.select(F.xxhash64("text").alias("doc_id"), "text"), index)
    toxic = stored(scored.where(F.col("score") >= least).select(F.col("doc_id").alias("toxic_text")).distinct(), "toxic")
    return docs.join(broadcast_if_within(toxic), F.xxhash64(docs.text) == toxic.toxic_text, "left_anti")
