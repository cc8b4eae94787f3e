"""Document fingerprints by one-permutation MinHash, from built-in functions only.

Every run of five words is hashed once. The top eight bits of a hash choose
one of 256 bins, and a bin keeps its smallest hash. An empty bin borrows from
a filled one: each bin has its own random order of all bins, and the first
filled bin in that order lends its value (optimal densification), so two
documents agree on a borrowed value as often as on an own one. Only the low
four bits of each value are kept, packed sixteen to a 64-bit word. Unequal
values agree on four bits once in sixteen times, which ``likeness`` corrects.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
PER_WORD = 64 // BITS
PROBES = 16  # bins tried one by one before all filled ones are compared
LOW_BIT_OF_EACH = int("1" * PER_WORD, 16)
#: Documents of one neighbourhood, which one task sorts.
ROWS_PER_RANGE = 50_000


#: Each bin's order of all bins: the first one and an odd step, modulo the number of bins.
_random = random.Random(1)
ORDERS = [(_random.randrange(BINS), _random.randrange(1, BINS, 2)) for _ in range(BINS)]


def _table(values: Iterable[int]) -> Column:
    """Whole numbers as one array literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often and however deep ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 56).cast("int")


def shingle_hashes(text: Column) -> Column:
    """A hash of every run of five words; a shorter text is one run, and one without words has a run of none."""
    words = F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return _let(words, lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(SHINGLE_WORDS)])))


def lowest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, null for empty ones: the first of each bin in a sorted list to which
    every bin's largest possible hash was added."""
    largest = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(
        b.cast("long"), 56).bitwiseOR(F.lit(2 ** 56 - 1)))
    firsts = _let(F.sort_array(F.concat(hashes, largest)), lambda h: F.filter(
        h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1)))))
    return F.transform(firsts, lambda x: F.when(x.bitwiseAND(F.lit(2 ** 56 - 1)) != 2 ** 56 - 1, x))


def densified(own: Column) -> Column:
    """One value for each bin: its own, or the one lent by the first filled bin in its order."""
    def value(x: Column, b: Column) -> Column:
        probes = [F.get(own, F.get(_table((start + step * n) % BINS for start, step in ORDERS), b))
                  for n in range(PROBES)]
        start, inverse = (F.get(_table(values), b) for values in (
            (start for start, _ in ORDERS), (pow(step, -1, BINS) for _, step in ORDERS)))
        first = F.array_min(F.transform(own, lambda v, d: F.when(v.isNotNull(), F.struct(
            F.pmod((d - start) * inverse, F.lit(BINS)).alias("place"), v.alias("value")))))["value"]
        return F.xxhash64(F.coalesce(x, *probes, first), b)  # so that one value gives each bin other low bits

    return F.transform(own, value)


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text as ``array<long>``. A null text counts as empty."""
    hashes = shingle_hashes(F.coalesce(text, F.lit("")))
    pack = lambda bins: F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_WORD - 1)), lambda w: F.aggregate(
        F.slice(bins, w * PER_WORD + 1, F.lit(PER_WORD)), F.lit(0).cast("long"),
        lambda packed, v: F.shiftleft(packed, BITS).bitwiseOR(v.bitwiseAND(F.lit(2 ** BITS - 1)))))
    return _let(_let(lowest_by_bin(hashes), densified), pack)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles of two fingerprints, 0 to 1, corrected for chance agreement."""
    def unequal(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        folded = d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseOR(F.shiftrightunsigned(d, 2)).bitwiseOR(
            F.shiftrightunsigned(d, 3))
        return F.bit_count(folded.bitwiseAND(F.lit(LOW_BIT_OF_EACH)))

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda acc, n: acc + n)
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), ((1 - differing / BINS) - chance) / (1 - chance))


def as_text(fingerprint: Column) -> Column:
    """256 hex digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda w: F.lower(F.lpad(F.hex(w), PER_WORD, "0"))), "")


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds ``next_<column>`` from the following row in descending order of ``key``; the last row is followed by the first.

    Rows are dealt into ranges of the key, each sorted by one task; the first
    row of a range is also given to the range before it, as the successor of
    its last row. Equal keys are ordered by a hash of the row; null keys come last.
    """
    lowest = F.lit(-2 ** 63)
    place = F.coalesce(F.col(key), lowest)
    number, least, most = docs.agg(F.count("*"), F.min(key), F.max(key)).first()
    width = max(1, -(-((most or 0) - (least or 0) + 1) * rows_per_range // max(number, 1)))
    ranged = docs.withColumns({"range": F.when(F.col(key).isNull(), -1).otherwise(
        F.floor((F.col(key) - F.lit(least or 0)) / F.lit(width))), "guest": F.lit(False)})
    firsts = ranged.groupBy("range").agg(F.max(place).alias("first"))
    order = Window.orderBy(F.desc("range"))
    before = firsts.select(F.col("first"), F.coalesce(F.lag("range").over(order), F.min("range").over(
        Window.partitionBy())).alias("before"))
    guests = (ranged.join(F.broadcast(before), place == F.col("first")).withColumns(
        {"range": F.col("before"), "guest": F.lit(True)}).select(*ranged.columns))
    rows = Window.partitionBy("range").orderBy("guest", F.desc(place), *[F.hash(c) for c in columns])
    return (ranged.unionByName(guests).withColumns({f"next_{c}": F.lead(c).over(rows) for c in columns})
            .where(~F.col("guest")).drop("range", "guest"))


def fingerprint_edits(docs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Fingerprints of every text, of an edited copy, and how alike they are.

    The edited copy has its last third (``floor(n_chars / 3)`` characters)
    replaced by the first characters of the next document in descending order
    of ``doc_id``. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A null text is empty; texts
    without words are alike. Repeated rows give repeated results.
    """
    own = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
           .withColumn("print", fingerprint(F.col("text"))))
    pairs = with_next(own, ["text", "print"], rows_per_range=rows_per_range)
    chars = F.length("text")
    cut = F.floor(chars / 3).cast("int")
    edited = pairs.withColumns({"n_chars": chars.cast("long"), "edited": F.concat(
        F.substring("text", F.lit(1), chars - cut), F.substring("next_text", F.lit(1), cut))}).drop("text", "next_text")
    both = edited.withColumn("edited_print", fingerprint(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
