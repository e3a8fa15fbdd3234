"""A small summary of a table's keys, to keep rows without a partner out of a join's shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, bits that one group packs, and most bits in all (8 MB).
PER_KEY = 8
SLICE = 2**20
LARGEST = 2**26


def member_test(table: DataFrame, key: Column) -> Callable[[np.ndarray], np.ndarray]:
    """A test for arrays of hashed keys, for use in tasks: true for every ``key`` of ``table``, false for most others.

    ``key`` is a 64-bit hash.  The summary has a largest size; beyond it more
    of the other keys pass, so a join has to follow.
    """
    size = min(LARGEST, 2 ** (PER_KEY * table.count() + SLICE - 1).bit_length())
    bits = np.zeros(size // 8, np.uint8)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        marked = np.zeros(SLICE, bool)
        marked[group["at"].to_numpy() % SLICE] = True
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "marked": [np.packbits(marked, bitorder="little").tobytes()]})

    at = table.select(key.bitwiseAND(size - 1).alias("at")).distinct()
    slices = at.withColumn("slice", F.floor(F.col("at") / SLICE)).groupBy("slice").applyInPandas(pack, "slice long, marked binary")
    for row in slices.collect():
        start = row["slice"] * SLICE // 8
        bits[start : start + SLICE // 8] = np.frombuffer(row["marked"], np.uint8)
    shared = table.sparkSession.sparkContext.broadcast(bits)

    def possible(hashes: np.ndarray) -> np.ndarray:
        at = hashes & (size - 1)
        return (shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    return possible


def possible_members(table: DataFrame, key: Column) -> Callable[[Column], Column]:
    """``member_test`` as a function of a column.

    A task that goes on in Python had better call the test there: for a
    column, Spark starts a second Python process beside it.
    """
    test = member_test(table, key)

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        return pd.Series(test(hashes.to_numpy(np.int64)))

    return possible
