"""Dense, stable row numbers without funnelling rows through one partition.

``ROW_NUMBER() OVER (ORDER BY k)`` with no partition moves every row into a single task.
Instead the rows are range-partitioned and sorted on the (unique) order key, each row gets
its position inside its partition, the positions are fixed by a reliable checkpoint, and a
tiny table of per-partition counts (one row per partition, so its size is bounded by the
partition count) supplies each partition's starting offset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsupply.session import checkpoint_root

_POS = "__rx_pos"
_PART = "__rx_part"
_COUNT = "__rx_count"
_OFFSET = "__rx_offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def number_rows(df: DataFrame, order_by: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by``, which must be a unique, total order.

    The result is checkpointed (lineage cut in the session's shared checkpoint folder), so
    the numbers are stable across recomputation and executor loss.
    """
    checkpoint_root(df.sparkSession)
    # The range sort samples its input in a separate job; keep the input so the sample and
    # the sort do not both recompute it.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = kept.orderBy(*order_by).withColumn(_POS, F.monotonically_increasing_id())
    stable = ordered.checkpoint(eager=True)
    kept.unpersist()

    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = stable.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_COUNT))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(running), F.lit(0)).alias(_OFFSET))

    joined = stable.withColumn(_PART, part).join(offsets, _PART, "inner")
    number = (F.col(_OFFSET) + local + F.lit(1)).cast("bigint").alias(name)
    return joined.select(*[F.col(c) for c in df.columns], number)
