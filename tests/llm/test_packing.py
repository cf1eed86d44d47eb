"""Packing: every token placed once, without gaps, in few sequences."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerlake.llm import tokens
from tickerlake.llm.packing import best_fit_decreasing, cut, pack_documents
from tickerlake.llm.tokens import WordTokenizer, tokenizer_path

ODD_TEXTS = [  # made up for the test
    "a  b\n\n\nc \n d\t\t", "  x", " ", "", "  a　 b\n \nc", "don't 'S 12 3, <|endoftext|>z", "one <|EndOfText|> two <|endoftext|>\n<|startoftext|>", "a\x1cb \x1f c",
    "É́ x", "x\u0085y  z", "ΑΣ ΑΣ. İx x.\nY z\n", "it's.\nA", "a.\n", "\n", ".\n.", "x!\n!y", "naïve, 漢字 🙂! Wörd.",
]


def test_cached_words_give_the_tokenizers_ids():
    rng = random.Random(1)
    mixed = ["".join(rng.choices("ab Cé.\n'1!  \t", k=40)) for _ in range(500)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own, plain = WordTokenizer(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        for text, ids in zip(ODD_TEXTS + mixed, own.encode(ODD_TEXTS + mixed)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_few_remembered_words_give_the_tokenizers_ids(monkeypatch, name):
    # Made-up words that end in signs, carry accents or hold a null character.
    texts = ["Été!!! ÎLE%%% naïve.*** (x)... İZ ΣΑΣ. ﬁn&& a\0b \0 c", "don't. 'll!! 12,5$ e\u0301t\u0301. Ǆ ſ µ.", "x.\nÀ y\n", "", " ", "a "]
    monkeypatch.setattr(tokens, "CACHED_WORDS", 5)
    cached = WordTokenizer(tokenizer_path(name))
    for text, ids in zip(texts, cached.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == cached.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(cached.known) <= 5


def test_best_fit_equals_a_plain_search():
    rng = random.Random(3)
    for capacity in (1, 7, 64, 100):
        lengths = [rng.randint(1, capacity) for _ in range(300)]
        room, expected = [], {}
        for i in sorted(range(300), key=lambda i: -lengths[i]):
            fits = [r for r in room if r >= lengths[i]]
            if fits:
                room.remove(min(fits))
            left = (min(fits) if fits else capacity) - lengths[i]
            room.append(left)
            expected[i] = capacity - left - lengths[i]
        places = best_fit_decreasing(lengths, capacity)
        assert {i: offset for i, (_, offset) in enumerate(places)} == expected
        assert len({s for s, _ in places}) == len(room)


def test_pieces_cover_documents_and_sequences(spark):
    rng = random.Random(4)
    texts = ["word " * rng.choice([0, 3, 40, 700]) for _ in range(120)] + ODD_TEXTS + [None]
    docs = spark.createDataFrame([(i, t, 5, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, piece int, offset double")
    path, capacity = tokenizer_path("byte_bpe_50k.json"), 64
    rows = sorted(pack_documents(docs, path, capacity).collect(), key=lambda r: (r.doc_id, r.piece))
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = [r for r in rows if r.doc_id == doc_id]
        assert [(r.start, r.length) for r in own] == cut(len(ids), capacity)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
        assert all(r.length == capacity for r in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) == 1 + max(s for s, _ in best_fit_decreasing([r.length for r in rows], capacity))
    assert pack_documents(docs.limit(0), path).count() == 0
