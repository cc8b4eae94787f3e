"""Ranked lexical search for a set of items over all documents, scored once for each distinct bag of words.

Only the items' own terms matter for a score, so a document is reduced to how
often it holds each of them, and to a number ``m`` for its length. Documents
that agree in both are one class: classes are found by a hash and told apart
by their whole content, scored once, and only the best ones are expanded to
their documents again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_and_reload

#: Every ASCII byte but letters and digits separates terms; A-Z are lower-cased; other bytes stay.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
ITEM_CHARS = 1_000_000  # of the items looked up together; bounds their vocabulary
CLASSES_AT_ONCE = 4_000_000  # cells of the matrix of classes by terms


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """What a term counts that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Scores:
    """Scores of classes for all items at once, as whole numbers."""

    def __init__(self, weights: np.ndarray, wanted: np.ndarray):
        """``weights`` by term, and ``wanted``: how often each item (column) holds each term (row)."""
        self.weights = weights
        # Doubles multiply faster and are exact while no sum can reach 2^53.
        most = int((weights.max(initial=0) * 1_000_000) * wanted.sum(0).max(initial=0))
        self.wanted = wanted.astype("f8" if most < 2 ** 53 else "i8")

    def of(self, bags: list[np.ndarray], times: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """One row for each class (its terms, how often it has them, its ``m``), one column for each item."""
        rows = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        places, tf, m = np.concatenate(bags), np.concatenate(times).astype("i8"), lengths[rows]
        cells = np.zeros((len(bags), len(self.weights)), self.wanted.dtype)
        cells[rows, places] = self.weights[places] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
        return (cells @ self.wanted).astype("i8")


def best_rows(k: int, scores: np.ndarray, firsts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each column, equal scores by ascending ``firsts``."""
    order = np.lexsort((firsts, -scores), axis=0)[:k]
    return tuple(np.take_along_axis(a, order, 0) for a in (scores, firsts, keys))


def search_block(docs: DataFrame, items: list[tuple], k: int, item_type: str) -> DataFrame:
    """The result for some items: ``items`` has their ids and texts."""
    spark = docs.sparkSession
    store = lambda df, name: write_and_reload(spark, df, work_path(spark, name, unique=True))
    held = [Counter(terms(text)) for _, text in items]
    places = {term: i for i, term in enumerate(sorted(set().union(*held)))}
    vocabulary = spark.sparkContext.broadcast(places)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = vocabulary.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms(text)
                own = np.fromiter((p for p in map(place, found) if p is not None), "i4")
                rows.append((doc_id, len(found), *np.unique(own, return_counts=True)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"])

    ids = docs.select(F.col("doc_id").cast("string"), "text")  # as text, so that a null leaves long ids exact
    bags = store(ids.mapInPandas(reduce, "doc_id string, n long, terms array<int>, times array<int>").where("n > 0")
                 .withColumn("doc_id", F.col("doc_id").cast("long")), "bags")
    documents, total = bags.agg(F.count("*"), F.sum("n")).first()
    holding = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(places))], "i8")
    wanted = np.zeros((len(places), len(items)), "i8")
    for column, counts in enumerate(held):
        for term, times in counts.items():
            wanted[places[term], column] = times
    scorer = spark.sparkContext.broadcast(Scores(weights, wanted))

    of_class = ["hash", "m", "terms", "times"]
    bags = bags.where(F.size("terms") > 0).withColumn(
        "m", F.expr(f"75 + (25 * n * {documents}L) div {total or 1}L")).withColumn("hash", F.xxhash64("m", "terms", "times"))
    classes = store(bags.groupBy(*of_class).agg(F.coalesce(F.min("doc_id"), F.lit(2 ** 63 - 1)).alias("first"))
                    .withColumn("class", F.monotonically_increasing_id()), "bag-classes")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, best = scorer.value, None
        step = max(1, CLASSES_AT_ONCE // (len(scores.weights) + len(items)))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.iloc[start:start + step]
                found = scores.of(list(part["terms"]), list(part["times"]), part["m"].to_numpy())
                block = best_rows(k, found, *(np.broadcast_to(part[c].to_numpy()[:, None], found.shape) for c in ("first", "class")))
                best = block if best is None else best_rows(k, *(np.concatenate(pair) for pair in zip(best, block)))
        if best is not None:
            item = np.broadcast_to(np.arange(len(items)), best[0].shape)
            yield pd.DataFrame({"item": item.ravel(), "score": best[0].ravel(), "first": best[1].ravel(), "class": best[2].ravel()})

    rank = lambda by, *order: F.row_number().over(Window.partitionBy(by).orderBy(*order))
    chosen = store(classes.select("terms", "times", "m", "first", "class")
                   .mapInPandas(score, "item int, score long, first long, class long").where("score > 0")
                   .withColumn("place", rank("item", F.desc("score"), "first", "class")).where(F.col("place") <= k), "best-classes")
    # At most k classes an item are left; of each, the k smallest ids are enough.
    content = classes.join(F.broadcast(chosen.select("class").distinct()), "class").select("class", *of_class)
    members = (bags.join(F.broadcast(content), of_class).select("class", "doc_id")
               .withColumn("place", rank("class", F.asc_nulls_last("doc_id"))).where(F.col("place") <= k))
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item int, item_id {item_type}")
    return (chosen.select("item", "score", "class").join(members.select("class", "doc_id"), "class")
            .withColumn("rank", rank("item", F.desc("score"), F.asc_nulls_last("doc_id"))).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, item_chars: int = ITEM_CHARS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (``doc_id, text``) for every item (``item_id, text``).

    Terms are runs of ASCII letters, ASCII digits and all characters beyond
    ASCII, with A-Z lower-cased. A term counts more the fewer documents hold
    it, and the more often a document holds it, with less and less for each
    further time and less in long documents. Scores are whole numbers above 0;
    equal ones rank by ascending id, null ids last. A null text has no terms:
    such a document is never found, such an item finds nothing. Repeated
    documents are ranked each; a repeated item gets its ranks once for each
    of its rows. Other columns are ignored; an empty table gives no rows.
    Items are looked up in blocks of about ``item_chars`` characters.
    """
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, item_type = -(-chars // item_chars), items.schema["item_id"].dataType.simpleString()
    result = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        if any(terms(text) for _, text in some):
            found = search_block(docs, [tuple(row) for row in some], k, item_type)
            result = found if blocks == 1 else result.union(found)
    return result
