"""Token ids of whole texts, with each distinct word encoded once.

The tokenizers used here never merge across the white space between words, nor
across a change between letters and punctuation, so a text's ids are the ids
of these parts in a row. Words repeat far more often than they are new, and
looking a word up costs a fraction of encoding it.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from tickerlake.llm.worker_memory import hold

# Distinct words remembered by one worker (about 200 bytes each); beyond this
# the memory is emptied and filled again.
CACHED_WORDS = 800_000
# Signs that often end a word; a run of them is split from the letters before it.
MARKS = ".,;:!?#$%&*"
# Letters below this are normalized one by one, whatever stands beside them.
LATIN_END = "\u0250"

WHITE_RUN = re.compile(r"\s\s")
# A word takes the one white-space character before it; the rest of a longer
# run stands alone, as the byte-level split treats it.
SPACED_WORDS = re.compile(r"\s?\S+|\s+(?!\S)")
# Python counts these as white space, the tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
# How byte-level vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the folder that
    the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level
    vocabulary: printable Latin-1 characters for themselves, the others in
    turn from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class KnownWords(dict):
    """The ids of each word, computed once."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self.encode(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


class WordTokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids, exactly as
    ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Nothing matches where a vocabulary has no such tokens.
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)", re.IGNORECASE)
        self.letters = byte_letters()
        # A vocabulary with word ends drops white space; others encode it.
        self.drops_space = not self._whole(" ")
        if normalizer := self.tokenizer.normalizer:
            latin = filter(str.isalpha, map(chr, range(ord(LATIN_END))))
            self.latin = {ord(letter): normalizer.normalize_str(letter) for letter in latin}
        self.known = KnownWords(self._word)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _parts(self, text: str) -> list[str]:
        if SEPARATORS.search(text):
            return [text]
        if self.drops_space:
            return text.split()
        if "\0" in text or WHITE_RUN.search(text):
            return SPACED_WORDS.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def _word(self, word: str) -> bytes:
        """Ids of one part, itself composed of known parts where it can be."""
        body = word[1:] if word[:1] == " " else word
        if body.isalpha():
            return self._letters_only(word)
        letters = body.rstrip(MARKS)
        if letters.isalpha():
            end = len(letters) - len(body)
            return self.known[word[:end]] + self.known[word[end:]]
        if "\n" in body and not WHITE_RUN.search(word):
            line, _, rest = word.partition("\n")
            if line + rest:
                return self.known[line] + self.known["\n"] + self.known[rest]
        return self._whole(word)

    def _letters_only(self, word: str) -> bytes:
        """The merges of a single run of letters, without the splitting rules."""
        if self.tokenizer.normalizer is not None:
            word = word.translate(self.latin) if max(word) < LATIN_END else self.tokenizer.normalizer.normalize_str(word)
            if not word.isalpha():
                return self._whole(word)
        shown = word if word.isascii() and word[0] != " " else word.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.tokenizer.model.tokenize(shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            # A special token's string in a text becomes that token, across words.
            if self.special.search(text):
                yield self._whole(text)
            else:
                yield b"".join(map(self.known.__getitem__, self._parts(text)))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file, so its words outlive a task."""
    found = _tokenizer(path)
    hold(f"words of {path}", found.known.clear)
    return found


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary by the bytes that they stand for."""
    letters = {letter: byte for byte, letter in byte_letters().items()}
    return {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()}


@lru_cache(maxsize=1)
def _byte_level(path: str):
    """A fast encoding with a byte-level vocabulary; None for other kinds."""
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    splits = found["pre_tokenizer"] or {}
    if found["normalizer"] or {k: splits.get(k) for k in BYTE_LEVEL} != BYTE_LEVEL:
        return None
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    ranks = byte_ranks({t: i for t, i in found["model"]["vocab"].items() if t not in special})
    return Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_counter(path: str) -> Callable[[str], int]:
    """Counts the ids that ``WordTokenizer`` gives a text. With a byte-level
    vocabulary, whole texts are encoded anew: that is faster than looking their
    words up, and no words are remembered."""
    if encoding := _byte_level(path):
        hold("token counts")
        return lambda text: len(encoding.encode(text, allowed_special="all"))
    tokenizer = word_tokenizer(path)
    return lambda text: len(next(tokenizer.encode([text]))) // 4
