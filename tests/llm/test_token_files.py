"""Token files: exact round trips and damaged blocks."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerlake.llm import token_files
from tickerlake.llm.id_coder import BLOCK, decode, encode
from tickerlake.llm.tokens import tokenizer_path


@pytest.mark.parametrize("kind", ["none", "one", "same", "random", "skewed", "periodic", "highest"])
def test_coder_round_trip(kind):
    rng = np.random.default_rng(4)
    n = 5 * BLOCK + 77
    ids = {
        "none": np.empty(0, np.uint32),
        "one": np.array([7]),
        "same": np.zeros(n),
        "random": rng.integers(0, 65536, n),
        "skewed": np.minimum(rng.zipf(1.3, n), 65535),
        "periodic": np.arange(n) % 50 * 999,
        "highest": np.full(n, 65535),
    }[kind].astype("<u4")
    coded, sums = encode(ids)
    assert (decode(coded, sums, len(ids)) == ids).all()
    size = sum(map(len, coded))
    assert size <= 2.3 * len(ids) + 12 * len(coded) + 64  # the last block is filled up
    if kind in ("same", "periodic"):
        assert size < 0.4 * len(ids)
    if coded:  # blocks stand alone, and damage is noticed
        last = decode(coded[-1:], sums[-1:], len(ids) - BLOCK * (len(coded) - 1))
        assert (last == ids[BLOCK * (len(coded) - 1) :]).all()
        with pytest.raises(ValueError):
            decode([b"\x5a" * len(coded[0]), *coded[1:]], [sums[0] ^ 1, *sums[1:]], len(ids))


def test_files_hold_every_document_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "STRIPE_TOKENS", 300)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("some Words, here é 12 !".split(), k=rng.choice([0, 4, 90]))) for _ in range(80)] + [None]
    rows = [(i * 13 % 83, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", path, end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    for (doc_id, text, _), r in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
