"""A broadcast filter of fixed size, which tells most keys that cannot match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB, whatever the number of keys; more keys only let more rows through to the exact join.
BITS = 1 << 26


def key_filter(keys: DataFrame, size: int = BITS) -> np.ndarray:
    """The filter of the ``bigint`` column ``hash``, gathered as words of 64 bits; ``size`` is a power of 2."""
    bit = F.col("hash").bitwiseAND(size - 1)
    rows = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(size // 64, np.int64)
    out[np.asarray(rows.column("at"))] = np.asarray(rows.column("bits"))
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among the filter's keys."""
    at = (hashes & np.uint64(len(bits) * 64 - 1)).astype(np.int64)
    return (bits[at >> 6] >> (at & 63)) & 1 == 1
