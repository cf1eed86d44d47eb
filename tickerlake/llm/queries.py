"""Corpus queries over a folder of tables, one function (spark, folder) each.

They apply the operators of this package to whole tables with production
settings and return one narrow row per document, piece or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    alignment,
    fertility,
    lines,
    mixing,
    packing,
    passages,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from tickerlake.llm.tokens import tokenizer_path
from tickerlake.session import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def is_held_out() -> Column:
    """A fifth of all documents, by their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``label`` (1 for toxic) of the labelled documents."""
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles
    are linked by at most three differing bits."""
    groups = simhash.near_duplicate_groups(documents(spark, folder), shingle_words=3, max_distance=3)
    shown = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return groups.select("doc_id", shown.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 2048."""
    path = tokenizer_path("byte_bpe_50k.json")
    return packing.pack_documents(documents(spark, folder), path, capacity=2048, end_id=0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from labelled documents but for a
    fifth of all ids, which are held out for judging the scores."""
    docs, held_out = documents(spark, folder), is_held_out()
    index = toxicity.learn(docs, toxicity_labels(spark, folder).where(~held_out))
    scored = toxicity.with_toxicity(docs, index)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "evidence")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents keep to the quality rules, with what the rules count."""
    return fertility.quality_verdicts(documents(spark, folder), tokenizer_path("piece_bpe_32k.model"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled towards more even sources, languages and topics."""
    return mixing.mixed(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), temperature=0.3)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 20-word passages that stand
    earlier in the corpus."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = passages.without_repeated_passages(docs, window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from the
    compact token files written for all of them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that stand earlier in the corpus, equal
    or within two edits."""
    found = lines.without_repeated_lines(documents(spark, folder), edits=2)
    return found.select("doc_id", "n_lines_removed", "text")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two public vocabularies split each document, where their tokens
    correspond, and how well the corpus supports the links between them."""
    found = alignment.align_tokens(
        documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_link_support(found.withColumn("groups_sha256", digest).drop("groups"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 equal shards, and its shard if there were 25."""
    docs, text = documents(spark, folder), F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), dict.fromkeys(range(24), 1.0)).alias("shard"),
        sharding.shard_of(F.col("doc_id"), dict.fromkeys(range(25), 1.0)).alias("grown_shard"),
    )
    slotted = sharding.with_slots(placed)
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
