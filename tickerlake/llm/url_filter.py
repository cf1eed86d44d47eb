"""URL filtering by the lists as they were when a page was fetched.

List entries are dated: a host or a path is added, removed, perhaps added
again. They become intervals of validity, and a page is judged by the entries
that were valid at its fetch time, so a verdict can be repeated later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.joins import broadcast_if_within


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host in lower case, without user, port and closing dot, and the
    path without query and fragment. Both are empty if there is no host."""
    rest = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^\s]*)", 1)
    authority = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(?::\d*)?$", ""))
    return host, F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)


def covering_patterns(url: Column) -> Column:
    """Every pattern that covers ``url``: its host, the domains above it, and
    its host with each leading part of the path."""
    host, path = url_parts(url)
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(host, F.array_join(F.slice(folders, 1, i), "/"))
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def validity(entries: DataFrame) -> DataFrame:
    """One row for each list and pattern, with its ``spans`` of validity.

    ``entries`` has ``list_name``, ``pattern``, ``changed_at`` and ``listed``
    (true where the pattern is added, false where it is removed). A change
    holds from its time until the next one; of two at the same time, the one
    that lists wins. Case counts in a path, not in a host. Repeated entries
    change nothing. Entries with a null in these columns are left out.
    """
    given = F.trim("pattern")
    pattern = F.concat(F.lower(F.regexp_extract(given, r"^[^/]*", 0)), F.regexp_extract(given, r"(?s)/.*", 0))
    known = entries.select("list_name", pattern.alias("pattern"), "changed_at", "listed").dropna()
    at_once = known.groupBy("list_name", "pattern", "changed_at").agg(F.max("listed").alias("listed"))
    changes = at_once.groupBy("list_name", "pattern").agg(
        F.array_sort(F.collect_list(F.struct("changed_at", "listed"))).alias("changes")
    )
    spans = F.transform(
        "changes",
        lambda c, i: F.struct(
            c.changed_at.alias("since"), F.get("changes", i + 1).changed_at.alias("until"), c.listed.alias("listed")
        ),
    )
    return changes.select("list_name", "pattern", F.filter(spans, lambda s: s.listed).alias("spans"))


def judge_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with ``url`` and ``fetched_at``) with ``blocked`` and
    ``blocked_by``: the "list: pattern" entries valid at the fetch, in order.

    Each distinct URL and time is looked up once, and a pattern is one row, so
    neither a host with very many pages nor a pattern with many changes
    multiplies rows. Null or malformed URLs and unknown times are not blocked.
    Every row of ``captures`` is returned once, with all its columns.
    """
    asked = captures.select(F.col("url").alias("asked_url"), F.col("fetched_at").alias("asked_at")).dropna().distinct()
    wanted = asked.select("asked_url", "asked_at", F.explode(covering_patterns(F.col("asked_url"))).alias("asked_pattern"))
    lists = broadcast_if_within(validity(entries))
    active = F.exists(
        "spans", lambda s: (s.since <= F.col("asked_at")) & (s.until.isNull() | (F.col("asked_at") < s.until))
    )
    hits = (
        wanted.join(lists, wanted.asked_pattern == lists.pattern)
        .where(active)
        .groupBy("asked_url", "asked_at")
        .agg(F.array_sort(F.collect_set(F.concat_ws(": ", "list_name", "pattern"))).alias("blocked_by"))
    )
    found = captures.join(hits, (captures.url == hits.asked_url) & (captures.fetched_at == hits.asked_at), "left")
    by = F.coalesce(hits.blocked_by, F.array().cast("array<string>"))
    return found.select(*(captures[c] for c in captures.columns), (F.size(by) > 0).alias("blocked"), by.alias("blocked_by"))
