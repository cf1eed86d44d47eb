"""Quality rules from how a public vocabulary splits a document.

Text that a tokenizer splits into unusually many or unusually few tokens, that
falls back to single bytes, or that repeats the same tokens, is rarely prose in
the language it claims to be. What is usual differs by language, so the bands
are measured on the corpus itself, for each language over all its documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored
from tickerlake.operators.joins import broadcast_if_within

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CACHED_WORDS = 800_000

# Width of a band on either side of the median: four standard deviations, taken
# from the quartiles so that outliers don't widen it, and at least so much.
DEVIATIONS, QUARTILES_APART = 4.0, 1.349
LEAST_WIDTH = {"chars_per_token": 0.1, "fallback_share": 0.1, "token_entropy": 0.2}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in
    three-word windows that the text has more than once."""
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    word_chars = len(text) - sum(map(text.count, SPACES))
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


class WordPieces:
    """Pieces of single words; each distinct word is split once."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.fallback = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.known: dict[bytes, bytes] = {}

    def measure(self, text: str) -> tuple[float, float, float]:
        """Characters per token, share of byte tokens, and the entropy of the
        tokens relative to that of as many different ones."""
        words = text.encode().split()
        if not words:
            return 0.0, 0.0, 0.0
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if new := list(set(words).difference(self.known)):
            ids = self.model.encode([w.decode() for w in new], num_threads=1)
            self.known.update(zip(new, (np.array(x, dtype="<u2").tobytes() for x in ids)))
        tokens = np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u2")
        if not len(tokens):
            return 0.0, 0.0, 0.0
        times = np.bincount(tokens)
        shares = times[times > 0] / len(tokens)
        entropy = -float(shares @ np.log2(shares)) / max(1.0, float(np.log2(len(tokens))))
        chars = len(text) - sum(map(text.count, SPACES))
        return chars / len(tokens), float(self.fallback[tokens].mean()), entropy


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    return WordPieces(path)


def with_measures(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``lang``, the text counts and the three token measures."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(vocabulary)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(2)]
            rows = [(*text_counts(t), *pieces.measure(t)) for t in texts]
            columns = zip(*rows) if rows else [[]] * 8
            kinds = chain([pa.int64()] * 5, [pa.float64()] * 3)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names)

    names = ["doc_id", "lang", *COUNTS, *LEAST_WIDTH]
    schema = "doc_id long, lang string, " + ", ".join([f"{c} long" for c in COUNTS] + [f"{m} double" for m in LEAST_WIDTH])
    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(measured, schema)


def usual_bands(measured: DataFrame) -> DataFrame:
    """For each language, the lowest and highest usual value of each measure,
    from the quartiles of all its documents."""
    found = measured.groupBy("lang").agg(
        *(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in LEAST_WIDTH)
    )
    bands = []
    for measure, least in LEAST_WIDTH.items():
        low, mid, high = (F.get(measure, i) for i in range(3))
        width = F.greatest(DEVIATIONS * (high - low) / QUARTILES_APART, F.lit(least))
        bands += [(mid - width).alias(f"{measure}_from"), (mid + width).alias(f"{measure}_to")]
    return found.select(F.col("lang").alias("band_lang"), *bands)


def quality_verdicts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The counts and measures of every document, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or if more than
    half of its words stand in repeated three-word windows. Otherwise it is
    kept if every measure lies within its language's band. Documents without
    a language share a band. Null texts count as empty and fail; repeated
    rows are judged each; other columns are ignored; no rows give no rows.
    """
    measured = stored(with_measures(docs, vocabulary), "fertility")
    bands = broadcast_if_within(usual_bands(measured.where("n_words >= 50")))
    usual = F.lit(True)
    for measure in LEAST_WIDTH:
        usual = usual & F.col(measure).between(F.col(f"{measure}_from"), F.col(f"{measure}_to"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.join(bands, measured.lang.eqNullSafe(bands.band_lang), "left")
    return judged.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept"), *LEAST_WIDTH
    )
