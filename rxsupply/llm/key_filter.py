"""A filter that drops most rows without a join partner before they are moved.

The wanted keys set bits in a table of fixed size, which all tasks get. A row whose bit isn't set
has no partner. Some rows pass by chance, more of them the more keys are wanted, so the join still
has to follow; its result never depends on the filter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Eight megabytes of bits.
BITS = 1 << 26


def bit_table(keys: Column, rows: DataFrame) -> np.ndarray:
    """The bits of a column of 64-bit hashes, 64 to a number."""
    place = keys.bitwiseAND(F.lit(BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = rows.select(F.shiftright(place, 6).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table


def holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each hash: false where it surely isn't among the table's keys."""
    place = keys & (BITS - 1)
    return (table[place >> 6] >> (place & 63)) & 1 == 1


def may_be_in(table: np.ndarray) -> object:
    """A function of a hash column: false where the hash surely isn't among the table's keys."""

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        return pd.Series(holds(table, keys.to_numpy(np.int64)))

    return test
