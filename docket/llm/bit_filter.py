"""A bit filter of 64-bit keys: 16 MB, however many keys it holds.

It never misses a key it holds. The fuller it is, the more other keys pass, so
whoever uses it checks again later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def filter_of(keys: DataFrame, column: str) -> np.ndarray:
    """The filter of one column of a table. The bits are combined per task before they are gathered."""
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    rows = (keys.select(F.floor(place / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(`{column}`, {FILTER_BITS}) % 64 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return bits.view(np.uint64)


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter."""
    place = keys.view(np.int64) % FILTER_BITS
    return (bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
