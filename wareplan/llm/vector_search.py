"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into a few segments, and each segment is summed up by its mean
and deviation. For a query q and a row x, the sum over segments of
``length * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2)`` never exceeds their
squared distance, and with both lengths known that bounds the inner product
from above. Each query first looks at four segments; rows whose bound cannot
reach the k-th best score seen so far are dropped, the rest are bounded again
with sixteen segments, and only survivors are scored exactly.

Queries and rows are dealt into blocks; every pair of a query block and a row
block is one group of bounded size, and its best k a query go on to the final
ranking.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESOLUTIONS = (4, 16)
QUERY_BLOCK, ROW_BLOCK = 4096, 16384


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled by the root of its length, side by side."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    return np.hstack([np.column_stack([p.mean(axis=1), p.std(axis=1)]) * np.sqrt(p.shape[1]) for p in parts])


def top_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` rows of a block for each query, ties to the smaller id; a row of the query's own id is left out.

    The bound on the squared distance ``|q|^2 + |x|^2 - 2 * S`` is kept in the form ``score <= S``, where S is
    the inner product of the segment statistics.
    """
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max())
    if slack > 1e-9 * 2 ** 52:  # beyond exact doubles: whole numbers of any size
        queries, rows = (np.array([[int(v) for v in x] for x in m], dtype=object) for m in (queries, rows))
        levels = []
    else:
        levels = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in RESOLUTIONS]
    found = []
    for i, query_id in enumerate(query_ids):
        left = np.flatnonzero(ids != query_id)
        for query_stats, row_stats in levels:
            if len(left) <= k:
                break
            bound = row_stats[left] @ query_stats[i]
            likely = left[np.argpartition(-bound, k - 1)[:k]]
            reached = np.min(rows[likely] @ queries[i])
            left = left[bound >= reached - slack]
        scores = rows[left] @ queries[i]
        best = np.lexsort((ids[left], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[left][best], "score": scores[best].astype("i8")}))
    return pd.concat(found)


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, key: str = "vec_id",
           vector: str = "embedding", query_block: int = QUERY_BLOCK, row_block: int = ROW_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products over all other rows.

    Components become ``floor(scale * x)``, so scores are whole numbers and
    must fit a long. Ties go to the smaller id. A query with fewer than ``k``
    other rows gets them all. Rows with a null id, a null or empty vector, or
    a null or non-finite component take no part; vectors meet only others of
    their own length. Rows that repeat an id are candidates for other queries
    each time they occur.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
             .select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("size"),
                     is_query.alias("is_query")))
    queries = valid.where("is_query").drop("is_query").distinct()
    rows = valid.drop("is_query")
    query_blocks, row_blocks = (max(1, -(-df.count() // n)) for df, n in ((queries, query_block), (rows, row_block)))
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.withColumn("q", deal(query_blocks)).withColumn("r", every(row_blocks))
    right = rows.withColumn("r", deal(row_blocks)).withColumn("q", every(query_blocks))

    def score(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")
        whole = lambda df: np.floor(scale * np.stack(df["v"].to_numpy()))
        return top_scores(queries["id"].to_numpy(), whole(queries), rows["id"].to_numpy(), whole(rows), k)

    keys = ["size", "q", "r"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
