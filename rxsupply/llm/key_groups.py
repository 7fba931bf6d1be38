"""Whole groups of rows inside a task, for row sets that are sorted by a group number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_by_side(df: DataFrame, group: str) -> DataFrame:
    """Rows of a group next to each other in one task; ``group`` must be a non-null long."""
    return df.repartition(group).sortWithinPartitions(group)


def meeting_groups(key: Column, member: Column, size: Column, most: int) -> Column:
    """Group numbers for a row so that all rows of a key meet pairwise, about ``2 * most`` at a time.

    A key of up to ``most`` rows is one group. A larger one is dealt into parts by a hash of
    ``member``, and each pair of parts forms a group: an exact way round one unbounded group.
    """
    parts = F.ceil(size / most)
    own = F.pmod(F.xxhash64(member), parts)
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64(key, F.least(own, other), F.greatest(own, other)))


def whole_groups(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the groups' borders, from batches sorted by ``group``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(group).to_numpy()
        if last is not None and keys[-1] == last:
            held.append(batch)
            continue
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        yield from _bordered([*held, batch.slice(0, cut)], group)
        held, last = [batch.slice(cut)], keys[-1]
    yield from _bordered(held, group)


def _bordered(parts: list[pa.RecordBatch], group: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    parts = [p for p in parts if p.num_rows]
    if parts:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(group).to_numpy()
        yield table, np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
