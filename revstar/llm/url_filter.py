"""URL filtering: host and path rules, then a cascade of Bloom filters for a list of hosts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.staging import stored

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY = 10
HASHES = 5


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (like ``example.net/en/``) that covers the host, or a domain
    above it, and starts the path; null without one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _positions(key: Column, level: int, n_words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * n_words)) for i in range(HASHES)]


def bloom_filter(keys: DataFrame, n_keys: int, level: int) -> tuple[DataFrame, int]:
    """One-row table with the filter of ``keys`` (key) as an array of 64-bit words, and its length."""
    n_words = max(1, math.ceil(n_keys * BITS_PER_KEY / 64))
    bits = keys.select(F.explode(F.array(*_positions(F.col("key"), level, n_words))).alias("bit")).select(
        F.floor(F.col("bit") / 64).alias("at"),
        F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("word"))
    blank = keys.sparkSession.range(n_words).select(F.col("id").alias("at"), F.lit(0).cast("bigint").alias("word"))
    words = bits.unionByName(blank).groupBy("at").agg(F.bit_or("word").alias("word"))
    entries = F.array_sort(F.collect_list(F.struct("at", "word")))
    return stored(words.agg(entries.getField("word").alias("words")), "url-filter"), n_words


def in_filter(key: Column, words: DataFrame, n_words: int, level: int) -> Column:
    """Whether ``key`` may be in the filter; the filter reaches the tasks as one constant."""
    array = words.select("words").scalar()
    found = F.lit(True)
    for bit in _positions(key, level, n_words):
        found = found & (F.getbit(F.get(array, F.floor(bit / 64).cast("int")), bit % 64) == 1)
    return found


class FilterCascade:
    """Exact membership in a list for every key of a known universe.

    The first filter holds the listed keys; each further one holds the keys that the
    filter before wrongly accepts, from the other side of the list in turn, until none is
    left. A key is listed if the first filter that rejects it has an even place. The size
    follows the number of listed keys, at about two bytes each.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """``universe`` and ``listed``: tables with a column key; nulls are left out."""
        sides = stored(
            universe.select("key", F.lit(False).alias("listed"))
            .unionByName(listed.select("key", F.lit(True).alias("listed")))
            .where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")
        inside, outside = sides.where("listed").select("key"), sides.where("not listed").select("key")
        self.filters: list[tuple[DataFrame, int]] = []
        while n_keys := inside.count():
            level = len(self.filters)
            words, n_words = bloom_filter(inside, n_keys, level)
            self.filters.append((words, n_words))
            accepted = outside.where(in_filter(F.col("key"), words, n_words, level))
            inside, outside = stored(accepted, "url-keys"), inside

    def contains(self, key: Column) -> Column:
        listed = F.lit(False)
        for level in reversed(range(len(self.filters))):
            listed = in_filter(key, *self.filters[level], level) & ~listed
        return listed


def hosts_naming(pages: DataFrame, words: list[str]) -> DataFrame:
    """Hosts of ``pages`` (url) with one of ``words`` between the dots and hyphens of their name."""
    host = url_host(F.col("url"))
    return (pages.select(host.alias("key"))
            .where(F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, words)))).distinct())


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    The longest fitting rule of ``rules`` (rule to ``allow`` or ``block``) decides; where none
    fits, a host of ``blocked_hosts`` (key) is blocked and any other allowed. A null url, or
    one without ``://``, has an empty host and path and is allowed unless the empty host is
    listed. Repeated rows are judged each, further columns are ignored, and an empty table
    gives no rows. Returns page_id, host, path, rule and verdict.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    cascade = FilterCascade(parts.select(F.col("host").alias("key")), blocked_hosts)
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    verdict = F.when(cascade.contains(F.col("host")), "block").otherwise("allow")
    for name, decision in rules.items():
        verdict = F.when(F.col("rule") == name, decision).otherwise(verdict)
    return parts.withColumn("rule", rule).withColumn("verdict", verdict)
