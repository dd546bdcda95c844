"""Judge URLs by host and path rules, held in a cascade of Bloom filters.

A rule names a host and the start of a path; it fits that host, all its subdomains and every path
that starts so. For a URL, the keys that could be rules are few: one per number of host labels and
path length that any rule has. Whether a key is a rule is answered by a filter cascade. Its first
level holds the listed keys; the second holds the corpus's other keys that the first lets through
by mistake; the third the listed keys that the second wrongly claims; and so on until no mistake is
left. For every key that occurs in the corpus the answer is exact, and judging a URL needs no join.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.llm.bitmaps import bit_is_set, build_bitmap
from driftless.session import workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Filters travel inside the query plan, so the rule list is bounded. A level takes about 1.5 bits
# per key for each hash.
MAX_RULES = 100_000
# Hashes per key from the second level on: one foreign key in 32 passes.
LATER_HASHES = 5


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


# The rules of the crawl.
CRAWL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


class Level(NamedTuple):
    number: int
    hashes: int
    words: list[int]  # the filter's bits, 64 to a word

    def passes(self, key: Column) -> Column:
        return reduce(Column.__and__, (bit_is_set(self.words, b) for b in _bits(key, self.number, self.hashes, 64 * len(self.words))))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased, and then up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def candidate_keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The (length, host, path) of every key that could be a rule fitting the URL."""
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    keys = [
        F.when(
            (labels >= n) & (F.length(path) >= size),
            F.struct((F.length(F.substring_index(host, ".", -n)) + size).alias("length"), F.substring_index(host, ".", -n).alias("host"), F.substring(path, 1, size).alias("path")),
        )
        for n, size in shapes
    ]
    return F.array_compact(F.array(*keys))


def _bits(key: Column, level: int, hashes: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(f"{level}.{i}"), key), F.lit(n_bits)) for i in range(hashes)]


def _level(keys: DataFrame, number: int, count: int, hashes: int) -> Level:
    n_words = max(1, math.ceil(1.45 * hashes * count / 64))
    bits = keys.select(F.explode(F.array(*_bits(F.col("key"), number, hashes, 64 * n_words))).alias("bit"))
    return Level(number, hashes, build_bitmap(bits, n_words))


def build_cascade(listed: DataFrame, universe: DataFrame, universe_rows: int) -> list[Level]:
    """Filter levels that tell the ``key`` values of ``listed`` (at most MAX_RULES) from all other
    keys of ``universe``, which may repeat. The first level is sized so that about as many foreign
    keys pass as are listed; every later level is smaller still."""
    workspace(listed.sparkSession)
    count = listed.count()
    if not count:
        return []
    levels = [_level(listed, 1, count, max(LATER_HASHES, math.ceil(math.log2(max(2, universe_rows / count)))))]
    passed = universe.where(levels[0].passes(F.col("key"))).distinct().checkpoint()
    held, claimed = passed.join(F.broadcast(listed), "key", "left_semi"), passed.join(F.broadcast(listed), "key", "left_anti")
    while wrong := claimed.count():
        levels.append(_level(claimed, len(levels) + 1, wrong, LATER_HASHES))
        held, claimed = claimed, held.where(levels[-1].passes(F.col("key"))).checkpoint()
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the cascade's universe is listed: the first level that it fails decides."""
    if not levels:
        return F.lit(False)
    return levels[0].passes(key) & ~in_cascade(key, levels[1:])


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    The longest fitting rule decides (host plus path in characters; of equals the one with the
    later host in text order). A key listed with both verdicts is blocked. Without a fitting rule
    the rule is null and the page is allowed; that holds for null and malformed URLs too.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit the filters")
    rules = [Rule(r.verdict, r.host.translate(str.maketrans(UPPER, LOWER)), r.path) for r in rules]
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    key = lambda k: F.concat(k["host"], k["path"])
    urls = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), rules))
    universe = urls.select(F.explode(F.transform("keys", key)).alias("key"))
    universe_rows = urls.agg(F.sum(F.size("keys"))).first()[0] or 0
    spark = pages.sparkSession
    cascades = {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(k,) for k in sorted({r.host + r.path for r in rules if r.verdict == verdict})], "key string")
        cascades[verdict] = build_cascade(listed, universe, universe_rows)
    judged = F.transform(
        "keys",
        lambda k: F.when(in_cascade(key(k), cascades["block"]), F.struct(k["length"], k["host"], key(k).alias("rule"), F.lit("block").alias("verdict")))
        .when(in_cascade(key(k), cascades["allow"]), F.struct(k["length"], k["host"], key(k).alias("rule"), F.lit("allow").alias("verdict"))),
    )
    return urls.withColumn("best", F.array_max(judged)).select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of ``pages`` with the crawl rule that decides on it."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), CRAWL_RULES)
