"""A filter of fixed size that tells which 64-bit keys can't be in a table.

Its size is a constant, so it can go to every executor whatever the table holds. It lets every key of the table
through and few others; a larger table only lets more others through, and a join settles those exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2 ** BITS bits (8 MB).
BITS = 26


class KeyFilter:
    """``filter(keys)`` is false only for keys that the table lacks."""

    def __init__(self, table: DataFrame, key: str):
        """``key`` names a column of longs; nulls are left out. Spark combines the bits, at most one row for 64 of them."""
        bit = F.col(key).bitwiseAND(2**BITS - 1)
        mask = F.bit_or(F.expr(f"shiftleft(1L, int({key} & 63))"))
        words = table.where(F.col(key).isNotNull()).groupBy(F.shiftright(bit, 6).alias("word")).agg(mask.alias("mask")).toPandas()
        bits = np.zeros(2**BITS // 64, np.int64)
        bits[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
        self._bits = table.sparkSession.sparkContext.broadcast(bits.view(np.uint8))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        low = keys.astype(np.uint64, copy=False) & np.uint64(2**BITS - 1)
        return (self._bits.value[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
