"""A filter of fixed size that tells which 64-bit keys a table may hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
BUCKET = 1 << 15


_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def xxhash64(keys: np.ndarray) -> np.ndarray:
    """What Spark's function of that name gives for longs."""
    turned = lambda x, by: (x << np.uint64(by)) | (x >> np.uint64(64 - by))
    h = (np.uint64(42 + 8) + _P5) ^ (turned(keys * _P2, 31) * _P1)
    h = turned(h, 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


class KeyFilter:
    """One bit for each of 2**26 remainders of the keys' hashes: 8 MB for any number of keys, and no key is missed."""

    def __init__(self, rows: list) -> None:
        self._bytes = np.zeros(BITS // 8, np.uint8)
        for bucket, bits in rows:
            self._bytes[bucket * BUCKET // 8 : (bucket + 1) * BUCKET // 8] = np.frombuffer(bits, np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = (xxhash64(keys) & np.uint64(BITS - 1)).astype(np.int64)
        return (self._bytes[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def key_filter(table: DataFrame, key: Column) -> KeyFilter:
    """Gather the filter of a table's keys: at most 2,048 rows of 4 KB come to the driver."""
    rest = table.select(F.xxhash64(key.cast("long")).bitwiseAND(F.lit(BITS - 1)).alias("rest"))
    buckets = rest.groupBy(F.floor(F.col("rest") / BUCKET).cast("int").alias("bucket"))
    return KeyFilter(buckets.agg(F.bitmap_construct_agg(F.col("rest") % BUCKET)).collect())
