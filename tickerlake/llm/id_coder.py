"""Adaptive context-mixing range coder for token ids below 65,536.

Ids are coded in blocks that start from nothing, each with a checksum, so any
block can be read alone. For each id three predictions are mixed: the id that
last followed the two ids before it, the one that last followed the single id
before it, each weighted by how often it has been right, and how often ids of
each range of 256 occurred in the block. The mix divides the coder's range.

All blocks of a call are coded side by side, one id of each at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
# The parts of a mix, in 64ths, for a prediction that was right 0, 1, ... times
# since it was last replaced.
WEIGHTS = np.array([0, 12, 28, 40, 46, 50, 53, 56], dtype=np.uint64)
PARTS, ID_BITS = 64, 18
TOTAL_BITS = 24
CONTEXT_BITS = 10
RANGES, SLOTS = 256, 1024
U = np.uint64


class Model:
    """What a row of blocks has seen so far."""

    def __init__(self, blocks: int) -> None:
        self.rows = np.arange(blocks)
        self.followers = np.zeros((2, blocks << CONTEXT_BITS), dtype=np.uint32)
        self.seen = np.zeros((blocks, RANGES), dtype=np.int64)
        self.last = np.zeros((2, blocks), dtype=np.uint64)
        self.coded = 0
        self._share()

    def _share(self) -> None:
        """Divide 1024 slots among the ranges of ids, one at least to each."""
        total = np.maximum(self.seen.sum(axis=1, keepdims=True), 1)
        slots = 1 + self.seen * (SLOTS - RANGES) // total
        slots[self.rows, slots.argmax(axis=1)] += SLOTS - slots.sum(axis=1)
        self.slots = slots.astype(np.uint64).ravel()
        self.before = (slots.cumsum(axis=1) - slots).astype(np.uint64).ravel()
        self.range_of = np.repeat(np.tile(np.arange(RANGES, dtype=np.uint64), len(self.rows)), slots.ravel())

    def predict(self) -> None:
        one, two = self.last
        contexts = (one * U(0x9E3779B1), (one * U(0x85EBCA77)) ^ (two * U(0xC2B2AE3D)))
        self.at = [((c & U(0xFFFFFFFF)) >> U(32 - CONTEXT_BITS)).astype(np.int64) + (self.rows << CONTEXT_BITS) for c in contexts]
        self.entries = [f[at] for f, at in zip(self.followers, self.at)]
        self.guess = [(e >> 3).astype(np.uint64) for e in self.entries]
        self.second = WEIGHTS[self.entries[1] & 7]
        self.first = (U(PARTS) - self.second) * WEIGHTS[self.entries[0] & 7] >> U(6)
        self.guessed = self.first + self.second
        self.rest = U(PARTS) - self.guessed

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the mix has ``ids``: start and width out of 2**24."""
        at = (ids >> U(8)).astype(np.int64) + self.rows * RANGES
        slots = self.slots[at]
        start = (self.guessed << U(ID_BITS)) + self.rest * ((self.before[at] << U(8)) + slots * (ids & U(255)))
        width = self.rest * slots
        for guess, begin, part in ((self.guess[0], self.second, self.first), (self.guess[1], U(0), self.second)):
            hit = (ids == guess) & (part > 0)
            start = np.where(hit, begin << U(ID_BITS), start)
            width = np.where(hit, part << U(ID_BITS), width)
        return start, width

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold ``value``."""
        part = value >> U(ID_BITS)
        below = np.minimum(self.guessed << U(ID_BITS), value)
        place = np.minimum((value - below) // self.rest, U((1 << ID_BITS) - 1))
        high = self.range_of[(place >> U(8)).astype(np.int64) + self.rows * SLOTS]
        at = high.astype(np.int64) + self.rows * RANGES
        low = (place - np.minimum(self.before[at] << U(8), place)) // self.slots[at]
        ids = (high << U(8)) + np.minimum(low, U(255))
        return np.where(part < self.second, self.guess[1], np.where(part < self.guessed, self.guess[0], ids))

    def learn(self, ids: np.ndarray) -> None:
        new = (ids.astype(np.uint32) << 3) | 1
        for follower, at, entry, guess in zip(self.followers, self.at, self.entries, self.guess):
            follower[at] = np.where(guess == ids, entry + ((entry & 7) < 7), new)
        self.seen[self.rows, (ids >> U(8)).astype(np.int64)] += 1
        self.last = np.stack([ids, self.last[0]])
        self.coded += 1
        if self.coded >= 32 and self.coded & (self.coded - 1) == 0:
            self._share()


def encode(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The coded blocks of ``ids`` and the CRC-32 of each block's ids."""
    if len(ids) and int(ids.max()) >= 1 << 16:
        raise ValueError("ids must be below 65,536")
    blocks = -(-len(ids) // BLOCK)
    sums = [zlib.crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    if not blocks:
        return [], []
    padded = np.zeros((blocks, BLOCK), dtype=np.uint64)
    padded.ravel()[: len(ids)] = ids
    model, rows = Model(blocks), np.arange(blocks)
    low, width = np.zeros(blocks, dtype=np.uint64), np.full(blocks, 2**64 - 1, dtype=np.uint64)
    words, used = np.zeros((blocks, BLOCK + 3), dtype=np.uint32), np.ones(blocks, dtype=np.int64)
    for own in np.ascontiguousarray(padded.T):
        model.predict()
        start, share = model.interval(own)
        unit = width >> U(TOTAL_BITS)
        moved = low + start * unit
        carry = np.flatnonzero(moved < low)
        at = used[carry] - 1
        while len(carry):  # into the words before, over those that are full
            words[carry, at] += 1
            full = words[carry, at] == 0
            carry, at = carry[full], at[full] - 1
        low, width = moved, share * unit
        short = np.flatnonzero(width < U(1 << 32))
        words[short, used[short]] = low[short] >> U(32)
        used[short] += 1
        low[short] <<= U(32)
        width[short] <<= U(32)
        model.learn(own)
    words[rows, used], words[rows, used + 1] = low >> U(32), low & U(0xFFFFFFFF)
    # The first word only takes a carry, which can't come: the whole is below 1.
    return [w[1 : n + 2].astype("<u4").tobytes() for w, n in zip(words, used)], sums


def decode(coded: list[bytes], sums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids of blocks from ``encode``; raises ValueError if a
    block doesn't match its checksum."""
    blocks = len(coded)
    if not blocks:
        return np.empty(0, dtype="<u4")
    words = np.zeros((blocks, BLOCK + 4), dtype=np.uint64)
    for row, block in zip(words, coded):
        row[: len(block) // 4] = np.frombuffer(block, dtype="<u4")
    model = Model(blocks)
    value, width = words[:, 0] << U(32) | words[:, 1], np.full(blocks, 2**64 - 1, dtype=np.uint64)
    used, ids = np.full(blocks, 2), np.empty((BLOCK, blocks), dtype="<u4")
    for i in range(BLOCK):
        model.predict()
        unit = width >> U(TOTAL_BITS)
        own = model.find(np.minimum(value // unit, U((1 << TOTAL_BITS) - 1)))
        start, share = model.interval(own)
        value, width = value - start * unit, share * unit
        short = np.flatnonzero(width < U(1 << 32))
        value[short] = value[short] << U(32) | words[short, np.minimum(used[short], BLOCK + 3)]
        used[short] += 1
        width[short] <<= U(32)
        model.learn(own)
        ids[i] = own
    found = np.ascontiguousarray(ids.T).ravel()[:count]
    for i, expected in enumerate(sums):
        if zlib.crc32(found[i * BLOCK : (i + 1) * BLOCK].tobytes()) != expected:
            raise ValueError(f"block {i} doesn't match its checksum")
    return found
