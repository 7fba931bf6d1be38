"""Mix sources to target sizes by Pareto order sampling.

Every source gets a target size: its weight's share of the wanted total, but never more than
``most`` times what it holds; the excess goes to the other sources by weight. A document is
then due an expected number of copies. The whole part of that number is certain. The rest is
the document's inclusion probability p in a sample of fixed size, drawn by Pareto order
sampling: with a uniform number u per document, the smallest values of
``(u / (1 - u)) / (p / (1 - p))`` are taken until the source's remaining size is met. The
numbers come from a hash of id and text, so reruns agree.

Documents that hold over 1/200 of their source are few in each source. They are drawn first, in
the same order, until their share is met; the one that would pass it is in with the chance that
its missing part has of its size. The others then fill what is missing, so a few very long
documents don't carry a source past its target. Only where the others can't make up for one of
the two outcomes is the outcome that ends nearer to the target taken. The order of the others is
cut by a histogram, never by sorting a whole source in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsupply.session import checkpoint_root

BINS = 65_536
LARGE = 200


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill(units: DataFrame, within: list[str], weight: str, limit: str, total: str, name: str) -> DataFrame:
    """Share ``total`` by ``weight`` over the rows of a group, none above its ``limit``.

    Rows reach their limit in the order of limit / weight, so the row at which the even level
    of what is left stays under that ratio fixes the level for all later rows.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(1))
    order = group.orderBy(F.col(limit) / F.col(weight), weight, limit)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col(total) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(weight).over(after)
    levelled = units.withColumn("_level", level).withColumn("_fits", F.col("_level") * F.col(weight) <= F.col(limit))
    first = F.min(F.when(F.col("_fits"), F.struct(F.col(limit) / F.col(weight), weight, limit, "_level"))).over(group)
    level = first.getField("_level")
    return levelled.withColumn(name, F.when(level.isNull(), F.col(limit)).otherwise(F.least(F.col(limit), level * F.col(weight)))).drop("_level", "_fits")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``; weights repeat over sources in code point order, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    units = sizes.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place + 1))
    units = units.withColumn("_limit", most * F.col("source_size")).withColumn("_total", share * F.sum("source_size").over(Window.partitionBy(F.lit(1))))
    return fill(units, [], "_weight", "_limit", "_total", "target").select("source", "source_size", "target")


def _draw_large(rows: pd.DataFrame) -> pd.DataFrame:
    """Draw a source's large documents; ``wanted`` is due from all its documents, ``fillers`` what the others hold."""
    rows = rows.sort_values(["odds", "id", "text_key"], na_position="last")
    due, taken, chosen = float((rows["size"] * rows["p"]).sum()), 0.0, []
    for size, chance, wanted, fillers in zip(rows["size"], rows["chance"], rows["wanted"], rows["fillers"], strict=True):
        # How far the source ends from its target with and without this document.
        off = [max(0.0, sum_ - wanted, wanted - sum_ - fillers) for sum_ in (taken + size, taken)]
        fits = taken + size <= due
        chosen.append(fits or (off[0] < off[1] if off[0] != off[1] else chance * size < due - taken))
        taken += size * chosen[-1]
        if not fits:
            due = min(due, taken)
    return rows.assign(extra=pd.Series(chosen, rows.index, dtype="int32"))[["id", "text_key", "extra", "size", "source"]]


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", preference: Column | None = None) -> DataFrame:
    """Per document ``id, text_key, source, size, source_size, target, copies``.

    ``preference`` (positive, default 1) makes some documents of a source likelier than
    others. Empty and null texts have size 0 and get one copy for each certain one. Rows that
    repeat id and text get the same number of copies. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    liking = F.lit(1.0) if preference is None else F.round(F.greatest(preference.cast("double"), F.lit(0.001)), 3)
    rows = documents.select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"), F.coalesce(liking, F.lit(1.0)).alias("liking")
    ).checkpoint()
    classes = rows.groupBy("source", "liking").agg(F.sum("size").cast("double").alias("held"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("held").alias("source_size")), weights, share, most).checkpoint()

    def with_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
        other = right.select([F.col(c).alias(f"_{c}") if c in ("source", *more) else F.col(c) for c in right.columns])
        same = F.lit(True)
        for c in ("source", *more):
            same = same & left[c].eqNullSafe(other[f"_{c}"])
        return left.join(other, same, "left").drop(*(f"_{c}" for c in ("source", *more)))

    due = with_source(classes, targets).withColumn("_weight", F.greatest(F.col("held") * F.col("liking"), F.lit(1e-9))).withColumn("_limit", most * F.col("held"))
    due = fill(due, ["source"], "_weight", "_limit", "target", "due").select("source", "liking", (F.col("due") / F.greatest("held", F.lit(1.0))).alias("expected"))
    planned = with_source(with_source(rows, targets), due, "liking")
    whole = F.floor(F.col("expected") + 1e-9)
    p = F.greatest(F.col("expected") - whole, F.lit(0.0))
    u = (F.pmod(F.xxhash64("id", "text_key", F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = F.when(p > 0, (u / (1 - u)) / (p / (1 - p)))
    planned = planned.select("id", "text_key", "source", "size", "source_size", "target", whole.cast("int").alias("whole"), p.alias("p"), odds.alias("odds")).checkpoint()

    open_ = planned.where("p > 0 and size > 0")
    is_large = F.col("size") * LARGE > F.col("source_size")
    large = open_.where(is_large)
    shares = open_.groupBy("source").agg(F.sum(F.col("size") * F.col("p")).alias("wanted"), F.sum(F.when(is_large, 0).otherwise(F.col("size"))).cast("double").alias("fillers"))
    chance = (F.pmod(F.xxhash64("id", "text_key", F.lit("last")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    large = with_source(large.select("id", "text_key", "source", "size", "p", "odds", chance.alias("chance")), shares)
    drawn = large.groupBy("source").applyInPandas(_draw_large, "id bigint, text_key bigint, extra int, size bigint, source string").checkpoint()
    small = open_.where(~is_large).withColumn("bin", F.floor(F.col("odds") / (1 + F.col("odds")) * BINS))
    got = drawn.groupBy("source").agg(F.sum(F.col("size") * F.col("extra")).alias("got"))
    missing = with_source(shares, got).select("source", (F.col("wanted") - F.coalesce("got", F.lit(0))).alias("missing"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = with_source(small.groupBy("source", "bin").agg(F.sum("size").alias("in_bin")).withColumn("before", F.coalesce(F.sum("in_bin").over(before), F.lit(0))), missing)
    cut = bins.where("before < missing").groupBy("source").agg(F.max(F.struct("bin", "before", "missing")).alias("cut")).select("source", "cut.*").withColumnRenamed("bin", "last")
    placed = with_source(small, cut)
    in_last = placed.where("bin = last").withColumn("reached", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("odds", "id", "text_key")))
    taken = placed.where("bin < last").select("id", "text_key").unionByName(in_last.where("reached - size / 2 <= missing").select("id", "text_key")).unionByName(drawn.where("extra = 1").select("id", "text_key"))
    extra = taken.distinct().select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.lit(1).alias("extra"))
    out = planned.join(extra, planned["id"].eqNullSafe(extra["_id"]) & (planned["text_key"] == extra["_key"]), "left")
    return out.select("id", "text_key", "source", "size", F.col("source_size").cast("bigint").alias("source_size"), "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))
