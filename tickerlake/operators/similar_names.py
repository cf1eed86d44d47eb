"""Symbols whose company names are nearly alike.

A company listed under two spellings counts twice in its sector's average.
Names are compared as sets of three-character parts. Two names that share half
of their parts must share one among the rarest of each, so only those rare
parts are joined; common ones, such as those of "Holdings", never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_POINTS = 0x110000
# Names with one part that are compared with all others of that part in one task.
CROWD = 1000
# Names for each task of the comparison.
TASK_NAMES = 200


def plain_name(name: Column) -> Column:
    """Lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def name_parts(name: Column) -> Column:
    """The distinct runs of three characters; a shorter name is its own part."""
    runs = F.transform(F.sequence(F.lit(1), F.char_length(name) - 2), lambda i: F.substring(name, i, F.lit(3)))
    return F.when(F.char_length(name) < 3, F.array(name)).otherwise(F.array_distinct(runs))


def part_number(part: Column) -> Column:
    """A number of its own for each text of up to three characters, which
    compares faster than the text."""
    points = [F.ascii(F.substring(part, i, 1)).cast("long") for i in (1, 2, 3)]
    return ((points[0] * CODE_POINTS + points[1]) * CODE_POINTS + points[2]) * 4 + F.char_length(part)


def similar_names(listings: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of different symbols with names of similarity ``least`` or more:
    parts in both names, divided by the distinct parts in either.

    A symbol with several names counts with the most similar ones. Rows without
    a symbol or a name are left out; repeated rows change nothing.
    """
    named = listings.where("symbol IS NOT NULL AND company_name IS NOT NULL")
    named = named.select("symbol", plain_name(F.col("company_name")).alias("name")).distinct()
    names = named.select("name").distinct().withColumn("part", F.explode(F.transform(name_parts(F.col("name")), part_number)))
    frequency = names.groupBy("part").agg(F.count("*").alias("names"))
    rarest_first = F.transform(F.array_sort(F.collect_list(F.struct("names", "part"))), lambda p: p.part)
    sets = names.join(frequency, "part").groupBy("name").agg(rarest_first.alias("parts"))
    # Without any of these, fewer than ``least`` of the parts can be shared.
    prefix = F.slice("parts", F.lit(1), F.size("parts") - F.ceil(F.size("parts") * F.lit(least)).cast("int") + 1)
    keyed = sets.select("name", "parts", F.posexplode(prefix).alias("place", "key")).withColumn("left", F.size("parts") - F.col("place"))
    # A part of very many names is dealt out: each share of them meets all.
    crowds = keyed.groupBy("key").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("shares"))
    keyed = keyed.join(crowds, "key")
    share = F.pmod(F.xxhash64("name"), F.col("shares")).cast("int")
    every_share = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    a, b = (
        keyed.select("key", to.alias("share"), *(F.col(c).alias(f"{c}_{s}") for c in ("name", "parts", "left")))
        for s, to in (("a", share), ("b", every_share))
    )
    a = a.repartition(1 + named.count() // TASK_NAMES, "key", "share")
    # If the key is the first part that both have, they share at most what is left of either.
    size_a, size_b = F.size("parts_a"), F.size("parts_b")
    enough = F.least("left_a", "left_b") * (1 + least) >= least * (size_a + size_b) - 1e-9
    shared = F.size(F.array_intersect("parts_a", "parts_b"))
    pairs = a.join(b, ["key", "share"]).where(enough & (F.col("name_a") < F.col("name_b")))
    pairs = pairs.select("name_a", "name_b", (shared / (size_a + size_b - shared)).alias("similarity"))
    pairs = pairs.where(F.col("similarity") >= least).distinct()
    both_ways = pairs.unionByName(pairs.select(F.col("name_b").alias("name_a"), F.col("name_a").alias("name_b"), "similarity"))
    alike = both_ways.unionByName(sets.select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("similarity")))
    of_a, of_b = (named.select(F.col("symbol").alias(f"symbol_{s}"), F.col("name").alias(f"name_{s}")) for s in "ab")
    found = alike.join(of_a, "name_a").join(of_b, "name_b").where("symbol_a < symbol_b")
    return found.groupBy("symbol_a", "symbol_b").agg(F.max("similarity").alias("similarity"))
