"""A bit filter of fixed size (1 MB) for rows whose key may be wanted.

It spares work before an exact join; keys that fall together only let more rows by.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bit_of(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(BITS))


def collect_bits(wanted: DataFrame, key: str) -> np.ndarray:
    """Words of 32 bits, set for every ``key`` of ``wanted``."""
    rows = wanted.select(bit_of(key).alias("bit")).groupBy(F.expr("bit div 32").alias("word"))
    mask = np.zeros(BITS // 32, np.int64)
    for word, bits in rows.agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 32 AS INT))"))).collect():
        mask[word] = bits
    return mask


def may_be_wanted(mask: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (mask[bits // 32] >> (bits % 32)) & 1 == 1
