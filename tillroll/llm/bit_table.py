"""A table of bits that tells tasks which hashes are worth a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def bits_of(rows: DataFrame, *slots: Column) -> bytes:
    """``SLOTS`` bits, set at all ``slots`` (from 0) of all ``rows``. Its size is fixed; with more
    rows, more other hashes pass it, which the join with the rows then drops."""
    parts = (rows.select(F.explode(F.array(*slots)).alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas())
    table = np.zeros(SLOTS // 64, dtype="<i8")
    table[parts["at"].to_numpy(dtype="int64")] = parts["bits"].to_numpy(dtype="int64")
    return table.tobytes()
