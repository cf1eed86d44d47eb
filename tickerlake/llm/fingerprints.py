"""Fixed-size document fingerprints by one-permutation MinHash.

One hash of each five-word shingle serves all bins: its top bits name the bin,
and the bin keeps its smallest hash. An empty bin copies a filled one, drawn
at random for that bin but alike in all documents (optimal densification). Of
each bin the low eight bits are stored; two unequal bins agree in them once in
256 times, which the likeness is corrected for. Everything is expressed in
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS, BIN_BITS, KEPT_BITS = 128, 7, 8
BINS_PER_LONG = 64 // KEPT_BITS
WORD_GAPS = r"[\x20\x09-\x0D]+"


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    """A hash of each shingle; of the whole sequence if it has fewer words."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAPS), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - shingle_words)
        each = F.transform(at, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(shingle_words))))
        return F.when(F.size(h) >= shingle_words, each).otherwise(F.array(F.xxhash64(h)))

    return _given(hashes, shingles)


def _filled_bins(hashes: Column) -> Column:
    """The smallest hash of each filled bin, in the order of bins, as
    ``bin << 8 | low bits``."""

    def smallest(h: Column) -> Column:
        bin_of = lambda x: F.shiftright(x, 64 - BIN_BITS)
        first = F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1))))
        low = (1 << KEPT_BITS) - 1
        return F.transform(
            first, lambda x: F.shiftleft(bin_of(x) + BINS // 2, KEPT_BITS).bitwiseOR(x.bitwiseAND(F.lit(low)))
        )

    return _given(F.array_sort(hashes), smallest)


def _all_bins(filled: Column) -> Column:
    """The kept bits of every bin, empty ones copied from filled ones."""
    low = (1 << KEPT_BITS) - 1

    def drawn(f: Column, empty: Column) -> Column:
        # The filled bin that comes first in the empty bin's own random order.
        ranked = F.transform(
            f,
            lambda x: F.xxhash64(empty, F.shiftright(x, KEPT_BITS))
            .bitwiseAND(F.lit(~low))
            .bitwiseOR(x.bitwiseAND(F.lit(low))),
        )
        return F.array_min(ranked).bitwiseAND(F.lit(low))

    def dense(f: Column) -> Column:
        def one(bins: Column) -> Column:
            def value(j: Column) -> Column:
                own = F.array_position(bins, j)
                kept = F.get(f, (own - 1).cast("int")).bitwiseAND(F.lit(low))
                return F.when(own > 0, kept).otherwise(drawn(f, j))

            return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), value)

        full = F.transform(f, lambda x: x.bitwiseAND(F.lit(low)))
        some = _given(F.transform(f, lambda x: F.shiftright(x, KEPT_BITS)), one)
        return F.when(F.size(f) == BINS, full).otherwise(some)

    return _given(filled, dense)


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """The fingerprint of ``text`` as an array of 16 longs, eight bins each.

    Words are what white space separates, unchanged. Equal texts have equal
    fingerprints; null counts as empty, and empty texts are alike. Length
    doesn't matter: long texts are hashed whole.
    """

    def packed(bins: Column) -> Column:
        def pack(k: Column) -> Column:
            own = F.slice(bins, k * BINS_PER_LONG + 1, BINS_PER_LONG)
            return F.aggregate(own, F.lit(0).cast("long"), lambda a, v: F.shiftleft(a, KEPT_BITS).bitwiseOR(v))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // BINS_PER_LONG - 1)), pack)

    return _given(_all_bins(_filled_bins(_shingle_hashes(text, shingle_words))), packed)


def shown(print_: Column) -> Column:
    """A fingerprint as 256 lowercase hexadecimal digits."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of shingles that two texts have in common, from 0 to 1.

    The share of agreeing bins, less those expected to agree by chance.
    Null if either fingerprint is null.
    """

    def unequal(x: Column) -> Column:
        """How many of the eight bytes of ``x`` have a bit set."""
        for bits in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, bits))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    differing = F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b))
    same = 1 - F.aggregate(differing, F.lit(0), lambda n, x: n + unequal(x)) / F.lit(BINS)
    chance = 2.0**-KEPT_BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))
