"""Tokenized corpora in compact files, in the order of document ids.

A file set is a Parquet folder. Each row is a stripe: the ids of some whole
documents, in independently coded and checksummed blocks, beside the
documents' ids and lengths. Shards and stripes are numbered in order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.id_coder import BLOCK, decode, encode
from tickerlake.llm.tokens import word_tokenizer

STRIPE_TOKENS = 2048 * BLOCK
STRIPE = pa.schema(
    {
        "shard": pa.int32(),
        "stripe": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
        "checksums": pa.list_(pa.int64()),
    }
)
STRIPE_COLUMNS = (
    "shard int, stripe int, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "blocks array<binary>, checksums array<long>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text") -> None:
    """Write every document's ids and ``end_id`` to the new folder ``path``.

    Null texts count as empty. Rows without a ``doc_id`` come first; repeated
    ids stand side by side; other columns are ignored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def stripe() -> pa.RecordBatch:
            blocks, sums = encode(np.frombuffer(b"".join(ids), dtype="<u4"))
            row = [shard, number, size, doc_ids, [len(x) // 4 for x in ids], blocks, sums]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, STRIPE)], schema=STRIPE)

        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            for doc_id, found in zip(batch.column(0).to_pylist(), word_tokenizer(tokenizer).encode(texts)):
                doc_ids.append(doc_id)
                ids.append(found + end)
                size += len(ids[-1]) // 4
                if size >= STRIPE_TOKENS:
                    yield stripe()
                    number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield stripe()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col(text)).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(stripes, STRIPE_COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a file set: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32``.

    Raises an error if a block is damaged.
    """
    files = spark.read.schema(STRIPE_COLUMNS).parquet(path)
    # A row for each four million tokens.
    before = Window.orderBy("shard", "stripe").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("shard", "stripe", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                ids = memoryview(decode(row["blocks"], row["checksums"], row["n_tokens"]).tobytes())
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins, ends)]
                columns = [row["doc_ids"], row["start"] + begins, row["lengths"], sums]
                arrays = [pa.array(c, pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.join(starts, ["shard", "stripe"]).mapInArrow(documents, schema)
