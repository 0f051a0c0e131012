"""Allow or block web addresses by host and path rules.

A rule names a host, with all its subdomains, and the beginning of a path. The longest
rule that fits an address decides. Every address is looked up by its *keys*: the ends of
its host joined to the beginnings of its path.

The listed keys are held in a cascade of Bloom filters. The first filter encodes the listed
keys, the second the other keys of the corpus that the first takes for listed, the third the
listed keys that the second catches wrongly, and so on until none is left. Because the
cascade has seen every key of the corpus, its answers are exact for all of them, and each
row is judged by itself: no rule list is joined to the addresses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.llm.text import constants, evaluated, filled, fold, stored

# Crawl scope by top-level domain and language folder: (verdict, host, path).
CRAWL_SCOPE = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
               ("block", "net", "/es/"), ("block", "net", "/fr/")]

# Every filter is sent to all tasks; a list that needs more than 128 MB is refused.
MAX_FILTER_BITS = 1 << 30


def crawl_scope(spark: SparkSession) -> DataFrame:
    """The default rules: verdict, host, path."""
    return spark.createDataFrame(CRAWL_SCOPE, "verdict string, host string, path string")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased, and path of an address; both are empty without a ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    return fold(F.regexp_extract(filled(url), pattern, 1)), F.regexp_extract(filled(url), pattern, 2)


def _labels(host: Column) -> Column:
    return F.char_length(host) - F.char_length(F.replace(host, F.lit("."), F.lit(""))) + 1


def address_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys under which a rule for this address may be listed.

    ``shapes`` holds the rules' numbers of host labels and path lengths; no other key can be listed.
    """
    keys = [F.when((_labels(host) >= labels) & (F.char_length(path) >= length),
                   F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))) for labels, length in shapes]
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


class BloomFilter:
    """A set of keys that is never missing one and sometimes holds others."""

    def __init__(self, keys: DataFrame, n: int, error: float, level: int):
        """``keys`` has ``n`` rows; about ``error`` of all other keys are taken for members."""
        self.hashes = max(1, round(-math.log2(error)))
        self.size = 64 * math.ceil(max(1, n) * -math.log2(error) / math.log(2) / 64 + 1)
        self.level = level
        if self.size > MAX_FILTER_BITS:
            raise ValueError(f"{n} keys need a filter of {self.size} bits, more than the {MAX_FILTER_BITS} sent to each task")
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place"))
        words = (places.groupBy(F.floor(F.col("place") / 64).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")))
        bits = [0] * (self.size // 64)
        for row in words.collect():  # at most ``MAX_FILTER_BITS`` / 64 rows
            bits[row["word"]] = row["bits"]
        self.bits = constants(bits, "bigint")

    def _places(self, key: Column) -> list[Column]:
        # Sums of two hashes, cut to 47 bits so that they can't overflow. Every level hashes anew:
        # keys that collide at one level must not do so at all others.
        half = F.lit((1 << 47) - 1)
        a, b = (F.xxhash64(key, F.lit(self.level), F.lit(part)).bitwiseAND(half) for part in range(2))
        return [(a + b * k) % self.size for k in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        """Whether the filter takes ``key`` for a member."""
        found = F.lit(True)
        for place in self._places(key):
            word = F.get(self.bits, F.floor(place / 64).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


def filter_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that together tell the ``listed`` keys (key) from all others of ``universe`` (key, repeats allowed)."""
    listed = stored(listed.distinct(), "listed-keys")
    n = listed.count()
    if not n:
        return []
    others = max(n, universe.agg(F.approx_count_distinct("key")).first()[0])
    # The first filter lets about as many other keys through as there are listed ones; the later ones halve what is left.
    levels = [BloomFilter(listed, n, n / (math.sqrt(2) * others), 0)]
    encoded = listed
    wrong = universe.where(levels[0].holds(F.col("key"))).distinct().join(listed, "key", "left_anti")
    while True:
        wrong = stored(wrong, "wrong-keys")
        n = wrong.count()
        if not n:
            return levels
        levels.append(BloomFilter(wrong, n, 0.5, len(levels)))
        encoded, wrong = wrong, encoded.where(levels[-1].holds(F.col("key")))


def listed_in(levels: list[BloomFilter], key: Column) -> Column:
    """Whether ``key``, one of the cascade's universe, is listed."""
    member = F.lit(False)
    for level in reversed(levels):
        member = level.holds(key) & ~member
    return member


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per page row: page_id, host, path, rule (host and path of the longest fitting one, else null), verdict.

    An address that no rule fits is in no list and is allowed, as are null and malformed ones.
    Of two equally long rules the one with the longer host counts, and a rule listed under both
    verdicts blocks. Rules with a null or without a host fit nothing.
    """
    rules = rules.where("host != '' and path is not null").select("verdict", fold(F.col("host")).alias("host"), "path")
    shapes = [(r["labels"], r["length"]) for r in rules.select(
        _labels(F.col("host")).alias("labels"), F.char_length("path").alias("length")).distinct().collect()]
    host, path = url_parts(F.col("url"))
    parts = evaluated(pages, ["page_id"], host=host, path=path)
    keyed = parts.select("*", address_keys(F.col("host"), F.col("path"), shapes).alias("keys"))
    universe = keyed.select(F.explode("keys").alias("key"))
    key = F.concat("host", "path").alias("key")
    cascades = {v: filter_cascade(rules.where(F.col("verdict") == v).select(key), universe) for v in ("block", "allow")}

    fitting = F.filter(F.transform("keys", lambda k: F.struct(
        F.char_length(k).alias("length"), F.char_length(F.substring_index(k, "/", 1)).alias("host_length"),
        listed_in(cascades["block"], k).alias("blocked"), listed_in(cascades["allow"], k).alias("allowed"), k.alias("rule"))),
        lambda k: k["blocked"] | k["allowed"])
    judged = evaluated(keyed, ["page_id", "host", "path"], longest=F.array_max(fitting))
    return judged.select("page_id", "host", "path", F.col("longest.rule").alias("rule"),
                         F.when(F.col("longest.blocked"), "block").otherwise("allow").alias("verdict"))
