"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, drops or shortens
some, and passes the rest on through a Parquet table in the shared work folder;
a lost executor or a restart costs one stage at most. The last stage places
the remaining documents' tokens in sequences.

    python corpus_pipeline.py /data/corpus /data/sequences
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import lines, mixing, packing, simhash, toxicity
from tickerlake.llm.queries import documents, toxicity_labels
from tickerlake.llm.stored import stored
from tickerlake.llm.tokens import tokenizer_path
from tickerlake.session import build_session

# Documents that are toxic with at least this probability go.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that their nearest labelled examples don't call toxic."""
    index = toxicity.learn(documents(spark, sf_dir), toxicity_labels(spark, sf_dir))
    return toxicity.without_toxic(docs, index, TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that stand earlier, equal or within two
    edits. A document of which no words are left goes; one that had none stays."""
    found = lines.without_repeated_lines(docs, edits=2)
    emptied = (F.col("n_lines_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return found.where(~F.coalesce(emptied, F.lit(False))).select(*_with_length(docs.columns))


def _with_length(columns: list[str]) -> list:
    """``columns``, with ``n_chars`` as it is after a change of ``text``."""
    return [F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns]


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with more even sources, languages and topics."""
    return mixing.mixed(docs, tokenizer_path("byte_bpe_50k.json"), temperature=0.3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the last result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
