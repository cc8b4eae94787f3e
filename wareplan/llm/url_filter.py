"""Exact allow and block lists for URLs, held in a cascade of Bloom filters.

A list entry is a host and the beginning of a path (``example.org/es/``); it
covers the host, its subdomains and every path that begins so. A URL thus has
a few keys that could be listed. A Bloom filter of the list answers "yes" for
all entries and for some other keys too; but the corpus is known, so those
false positives among all of its keys are known and go into a second filter.
The listed keys that the second one wrongly holds go into a third, and so on
until no error is left. For every key of this corpus the levels then answer
exactly, from a few bits an entry that travel with the plan: no URL is
shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_and_reload

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY, HASHES = 10, 5
#: Entries up to which the filters (10 bits an entry) are sent with the plan; longer lists are joined.
MAX_ENTRIES = 5_000_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def possible_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys under which a URL could be listed: for each shape, so many last labels of the host and
    so many first characters of the path."""
    labels = F.size(F.split(host, r"\."))
    keys = F.transform(
        F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("chars")) for n, m in shapes]),
        lambda s: F.when((labels >= s["labels"]) & (F.length(path) >= s["chars"]), F.concat(
            F.array_join(F.slice(F.split(host, r"\."), -s["labels"], s["labels"]), "."), F.substring(path, F.lit(1), s["chars"]))))
    return F.array_compact(keys)


def _bits(key: Column, level: int, words: int) -> Column:
    """The positions of a key's bits in the filter of ``level``."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(HASHES * level + i)), F.lit(64 * words)) for i in range(HASHES)])


def _in_level(key: Column, level: int, words: int, filled: Column) -> Column:
    return F.forall(_bits(key, level, words), lambda bit: F.getbit(
        F.get(filled, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1)


class Cascade:
    """Bloom filters that together hold ``listed`` exactly, as far as ``universe`` goes (both: column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[int, Column]] = []
        spark = listed.sparkSession
        store = lambda df: write_and_reload(spark, df, work_path(spark, "url-filter", unique=True))
        held, others = listed, None
        while True:
            number = held.count()
            if self.levels and not number:
                break
            level, words = len(self.levels), max(1, -(-number * BITS_PER_KEY // 64))
            bits = held.select(F.explode(_bits(F.col("key"), level, words)).alias("bit"))
            filled = (bits.select(F.shiftright("bit", 6).alias("word"),
                                  F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("bits"))
                      .union(spark.range(words).select("id", F.lit(0).cast("long")))
                      .groupBy("word").agg(F.expr("bit_or(bits)").alias("bits"))
                      .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))),
                                                    lambda w: w["bits"].cast("string")), ",")).first()[0])
            self.levels.append((words, F.split(F.lit(filled), ",").cast("array<long>")))  # folded into one literal
            passed = self._level(F.col("key"), level)
            if others is None:  # the whole universe is looked at once; later levels see errors only
                others = universe.where(passed).distinct().join(listed, "key", "left_anti")
            else:
                others = others.where(passed)
            held, others = store(others), held

    def _level(self, key: Column, level: int) -> Column:
        words, filled = self.levels[level]
        return _in_level(key, level, words, filled)

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: so it is if it stops at an odd level, or passes all to an even last one."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._level(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url",
               max_entries: int = MAX_ENTRIES) -> DataFrame:
    """Adds ``host, path, rule, verdict`` to pages.

    ``rules`` has ``host``, ``path`` (beginning with ``/``) and ``verdict``
    (``allow`` or ``block``). The longest rule that fits a URL gives the
    verdict, and ``rule`` names it; of two equally long ones the
    alphabetically last. URLs that no rule fits get ``default`` and a null
    rule, and so do null URLs and those without a ``://``, whose host and path
    are empty. Columns of these names that the pages already have are replaced.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    shapes = [tuple(r) for r in rules.select("labels", "chars").distinct().collect()]
    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = possible_keys(F.col("host"), F.col("path"), shapes)
    if rules.count() > max_entries:
        return _judge_by_join(parts, rules, keys, default)
    entries = F.flatten(F.transform(keys, lambda k: F.array(*[
        F.struct(F.length(k).alias("chars"), k.alias("rule"), F.lit(v).alias("verdict")) for v in ("allow", "block")])))
    name = lambda e: F.concat(e["verdict"], F.lit(" "), e["rule"])
    universe = parts.select(F.explode(F.transform(entries, name)).alias("key"))
    cascade = Cascade(rules.select(F.concat("verdict", F.lit(" "), "rule").alias("key")).distinct(), universe)
    best = F.array_max(F.filter(entries, lambda e: cascade.holds(name(e))))
    return (parts.withColumn("best", best)
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
            .drop("best"))


def _judge_by_join(parts: DataFrame, rules: DataFrame, keys: Column, default: str) -> DataFrame:
    """The same answer for lists that are too long to send about: a join on the keys of the distinct hosts and paths."""
    best = (parts.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("rule"))
            .join(rules.select("rule", "verdict"), "rule").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("chars"), "rule", "verdict")).alias("best")))
    kept = [c for c in parts.columns if c not in ("rule", "verdict")]
    return parts.select(*kept).join(best, ["host", "path"], "left").select(
        *kept, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
