"""Hashing in numpy, and bitmaps that tell which hashes are worth a second look."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
MAX_FILTER_BITS = 1 << 29


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scattered over their range."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def bit_filter(hashes: DataFrame, column: str, number: int) -> np.ndarray:
    """A bitmap of about ``number`` hashes by their low bits, never over 64 MB.

    It has every hash and a few others; the fuller it is, the more others, so
    whatever passes it must be checked by what follows.
    """
    bits = 1 << 15
    while bits < 16 * number and bits < MAX_FILTER_BITS:
        bits *= 2
    place = F.col(column).bitwiseAND(F.lit(bits - 1)) + 1
    rows = (hashes.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bitmap = np.zeros((bits >> 15, 4096), "u1")
    for row in rows:
        bitmap[row["bucket"] - 1] = np.frombuffer(row["bits"], "u1")
    return bitmap.ravel()


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = hashes & (8 * len(bitmap) - 1)
    return (bitmap[low >> 3] >> (low & 7) & 1).astype(bool)


def is_likely_among(column: str, wanted: DataFrame, name: str) -> Column:
    """True for every row whose ``column`` is in column ``name`` of ``wanted``, and for a few others."""
    hashes = wanted.select(F.xxhash64(name).alias("hash"))
    bitmap = wanted.sparkSession.sparkContext.broadcast(bit_filter(hashes, "hash", hashes.count()))

    @F.pandas_udf("boolean")
    def found(h: pd.Series) -> pd.Series:
        return pd.Series(in_filter(bitmap.value, h.to_numpy()))

    return found(F.xxhash64(column))


def likely_among(df: DataFrame, column: str, wanted: DataFrame, name: str) -> DataFrame:
    """Those rows of ``df``; a join with ``wanted`` then moves little else."""
    return df.where(is_likely_among(column, wanted, name))
