"""Aligned tokens of two vocabularies, against plain loops over their byte ends."""

import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerlake.llm.alignment import Aligner, align_tokens, coalesced, packed, unpacked, with_link_support
from tickerlake.llm.tokens import byte_letters, tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD_TEXTS = [  # made up for the test
    "a  b\n\n\nc \n d\t\t", "  x", " ", "", None, "\n", " \n", "\r\n a\r\nb\r b", "a　 b\n \nc", "a\x1cb \x1f c", "▁", "▁a b",
    "don't 'S 12 3, <|endoftext|>z <s> </s> <unk> <0x0A>", "É́ x", "x\u0085y  z", "x\x00y", "naïve, 漢字 🙂! Wörd.", "ab " * 40_000,
]


def plain_alignment(texts):
    """(A tokens, B tokens, groups) of each text, token by token."""
    a, b = Tokenizer.from_file(tokenizer_path(A)), SentencePieceProcessor(model_file=tokenizer_path(B))
    a.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}

    def a_bytes(i):
        return bytes(letters[c] for c in a.id_to_token(i))

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        sides = []
        for ids, as_bytes in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes), (b.encode(text or ""), b_bytes)):
            tokens = [as_bytes(i) for i in ids]
            sides.append((ids, np.cumsum([len(t) for t in tokens]).tolist(), b"".join(tokens)))
        if not text or any(joined != (" " + text).encode() for _, _, joined in sides):
            yield [], [], []
            continue
        cuts = sorted(set(sides[0][1]) & set(sides[1][1]))
        groups, starts = [], [0, 0]
        for cut in cuts:
            group = []
            for side, (ids, ends, _) in enumerate(sides):
                end = ends.index(cut, starts[side]) + 1
                group.append(ids[starts[side] : end])
                starts[side] = end
            groups.append(group)
        yield sides[0][0], sides[1][0], groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_overlapping_intervals_share_a_group():
    starts, ends = np.array([5, 0, 2, 6, 5, 9]), np.array([6, 3, 5, 8, 9, 10])
    order, group = coalesced(starts, ends)
    assert [(int(starts[i]), int(g)) for i, g in zip(order, group)] == [(0, 0), (2, 0), (5, 1), (5, 1), (6, 1), (9, 2)]
    assert [len(x) for x in coalesced(np.empty(0, int), np.empty(0, int))] == [0, 0]


def test_packed_numbers_come_back():
    for numbers in ([], [0], [0, 1, 300, 70_000, 20_000_000]):
        assert unpacked(packed(np.array(numbers, np.int64))).tolist() == numbers


def test_parts_align_as_whole_texts_do():
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("ab Cé.\n'1!  \t\r漢\x1c" * 8 + "▁", k=30)) for _ in range(1500)]
    own = Aligner(tokenizer_path(A), tokenizer_path(B))
    for text, found, (a, b, groups) in zip(texts, own.align(texts), plain_alignment(texts)):
        assert found[:4] == (len(a), len(b), len(groups), as_text(groups)), repr(text)
        assert sorted(found[4].tolist()) == sorted(x << 32 | y for xs, ys in groups for x in xs for y in ys)


def test_links_are_supported_by_documents(spark, monkeypatch):
    monkeypatch.setattr("tickerlake.llm.alignment.LINKS_AT_ONCE", 50)
    rng = random.Random(6)
    words = ["unlikely", "tokens", "Überzug", "12,5", "don't", "漢字", "\nA"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(150)] + ["tokens"] * 80
    rows = [(None if i == 3 else i, text, i, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, link long, groups string").repartition(5)
    aligned = list(plain_alignment(texts))
    pairs = [Counter((x, y) for xs, ys in groups for x in xs for y in ys) for _, _, groups in aligned]
    support, most = Counter(pair for counted in pairs for pair in counted), defaultdict(int)
    for (a, _), n in support.items():
        most[a] = max(most[a], n)
    expected = [
        (
            None if i == 3 else i,
            len(a),
            len(b),
            len(groups),
            sum(counted.values()),
            as_text(groups),
            sum(n for pair, n in counted.items() if support[pair] == most[pair[0]]),
            sum(n * support[pair] for pair, n in counted.items()),
        )
        for i, ((a, b, groups), counted) in enumerate(zip(aligned, pairs))
    ]
    found = with_link_support(align_tokens(docs, tokenizer_path(A), tokenizer_path(B)))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_documents_or_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    for some, rows in ((docs, 2), (docs.limit(0), 0)):
        found = with_link_support(align_tokens(some, tokenizer_path(A), tokenizer_path(B))).collect()
        assert len(found) == rows and all(r.n_links == r.n_best == r.count_sum == 0 and r.groups == "" for r in found)
