"""Sampling a corpus so that sources, languages and topics get target shares.

The tokens in each combination of source, language and topic are raked
(iterative proportional fitting): scaled towards the target shares of one
dimension after the other until all of them hold. A document is then kept with
the probability that its combination needs, so the shares of the sample's
tokens are the targets, and nothing is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tokens import token_counter
from tickerlake.operators.joins import broadcast_if_within

DIMENSIONS = ("source", "lang", "topic")
ROUNDS, TOLERANCE = 200, 1e-6

# What a document is about, by the words that its first match has.
TOPICS = {
    "licences": r"(?i)\b(?:licen[sc]ed? under|copyright|all rights reserved|warranty)\b",
    "code": r"(?i)\b(?:def|return|import|function|public static|select .{1,80} from)\b.{0,80}[({;=]",
    "tables": r"\|[^|\n]{1,80}\|[^|\n]{1,80}\|",
}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first of ``topics`` (name to pattern) found in ``text``, or prose."""
    found = F.lit("prose")
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def rake(tokens: np.ndarray, categories: list[np.ndarray], targets: list[np.ndarray], keep: float) -> np.ndarray:
    """Probabilities by which a sample of the cells with so many ``tokens`` has
    a share ``keep`` of all tokens and meets the ``targets``: one array of
    shares for each dimension. ``categories`` has, for each dimension, the
    place of every cell's category in it; only cells that occur are listed.

    No cell gives more tokens than it has; the others make up for it. Where
    the targets can't all hold even so, the sample comes as close as the
    rounds bring it.
    """
    total = keep * tokens.sum()
    fitted = tokens * keep
    for _ in range(ROUNDS):
        furthest = 0.0
        for category, target in zip(categories, targets):
            now = np.bincount(category, fitted, len(target))
            scale = np.divide(total * target, now, out=np.ones(len(now)), where=now > 0)
            furthest = max(furthest, float(np.abs(scale - 1).max(initial=0)))
            fitted = np.minimum(fitted * scale[category], tokens)
        if furthest < TOLERANCE:
            break
    return np.divide(fitted, tokens, out=np.zeros_like(fitted), where=tokens > 0)


def smoothed(tokens: np.ndarray, temperature: float) -> np.ndarray:
    """Shares in proportion to a power of the present ones: 1 keeps them, 0
    makes all categories equal."""
    shares = np.where(tokens > 0, np.power(np.maximum(tokens, 1e-300), temperature), 0.0)
    return shares / max(shares.sum(), 1e-300)


def target_shares(names: list[str], tokens: np.ndarray, wanted: dict[str, float], temperature: float) -> np.ndarray:
    """The share that each category should have. Those that ``wanted`` leaves
    out keep their present share, and the others divide the rest as it says;
    without any of them, the present shares are smoothed."""
    asked = np.array([wanted.get(n, 0.0) for n in names])
    if not asked.sum():
        return smoothed(tokens, temperature)
    present = np.where([n in wanted for n in names], 0.0, tokens / max(tokens.sum(), 1e-300))
    return present + asked / asked.sum() * (1 - present.sum())


def _with_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs``, ending with ``text``, with the number of its ``tokens`` and an
    end id in its place."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer)
        for batch in batches:
            tokens = [count(t.as_py() or "") + 1 for t in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens, pa.int64())], [*names, "tokens"])

    names = docs.columns[:-1]
    return docs.mapInArrow(counted, ", ".join([*(f"{n} string" for n in names), "tokens long"]))


def keep_probabilities(
    docs: DataFrame,
    tokenizer: str,
    targets: dict[str, dict[str, float]] | None = None,
    keep: float = 0.7,
    temperature: float = 0.9,
) -> DataFrame:
    """``docs`` with ``mix_topic`` and ``mix_probability``, with which a sample
    has the target shares of tokens, as the file ``tokenizer`` makes them.

    ``targets`` gives shares by category for "source", "lang" or "topic"; a
    dimension without any gets its present shares, smoothed, and a category that
    is left out keeps its present share. Null is a category
    of its own. The sample has about a share ``keep`` of all tokens.
    """
    told = docs.withColumn("mix_topic", topic_of(F.coalesce("text", F.lit(""))))
    column = {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col("mix_topic")}
    column = {d: F.coalesce(c.cast("string"), F.lit("\x00null")) for d, c in column.items()}
    counted = _with_tokens(told.select(*(column[d].alias(d) for d in DIMENSIONS), "text"), tokenizer)
    cells = counted.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells = cells.toArrow()
    tokens = cells["tokens"].to_numpy().astype(float)
    categories, shares = [], []
    for d in DIMENSIONS:
        coded = cells[d].combine_chunks().dictionary_encode()
        categories.append(coded.indices.to_numpy())
        names = coded.dictionary.to_pylist()
        now = np.bincount(categories[-1], tokens, len(names))
        shares.append(target_shares(names, now, (targets or {}).get(d, {}), temperature))
    chances = pa.array(rake(tokens, categories, shares, keep), pa.float64())
    weights = pa.table([*(cells[d] for d in DIMENSIONS), chances], ["mix_source", "mix_lang", "mix_cell_topic", "mix_probability"])
    weights = broadcast_if_within(docs.sparkSession.createDataFrame(weights))
    on = [column[d] == weights[c] for d, c in zip(DIMENSIONS, weights.columns)]
    return told.join(weights, on, "left").drop(*weights.columns[:3])


def mixed(
    docs: DataFrame,
    tokenizer: str,
    targets: dict[str, dict[str, float]] | None = None,
    keep: float = 0.7,
    temperature: float = 0.9,
    seed: int = 17,
) -> DataFrame:
    """The sampled documents, with the columns of ``docs``.

    Whether one stays depends on its ``doc_id`` and ``seed`` alone, so a task
    that runs again decides alike, and rows with one id stay or go together.
    Empty texts count one token. An empty table gives an empty one.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return keep_probabilities(docs, tokenizer, targets, keep, temperature).where(draw < F.col("mix_probability")).select(*docs.columns)
