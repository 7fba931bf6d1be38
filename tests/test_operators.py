"""Operators against brute-force versions on small generated inputs."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxsupply.operators.components import connected_components
from rxsupply.operators.dedupe import keep_first
from rxsupply.operators.grouping import group_folded
from rxsupply.operators.numbering import number_rows
from rxsupply.operators.stats import describe_histogram, histogram, rank_quantiles


@settings(max_examples=5, deadline=None)
@given(
    keys=st.lists(st.sampled_from(["a", "b", "B", "c", None, "0001", " x"]), min_size=0, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
)
def test_number_rows_matches_global_row_number(spark, keys, parts):
    rows = [(k, i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, i bigint").repartition(parts)
    got = {r["i"]: r["n"] for r in number_rows(df, [F.col("k"), F.col("i")], "n").collect()}
    ordered = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1]))
    want = {r[1]: n + 1 for n, r in enumerate(ordered)}
    assert got == want


def test_keep_first_uses_the_order_not_physical_position(spark):
    df = spark.createDataFrame([("k", 3, "late"), ("k", 1, "first"), ("j", 2, "only")], "k string, o int, v string")
    got = sorted(tuple(r) for r in keep_first(df.repartition(3), ["k"], [F.col("o")]).collect())
    assert got == [("j", 2, "only"), ("k", 1, "first")]


def test_group_folded_shows_smallest_spelling(spark):
    df = spark.createDataFrame([("Acme",), ("ACME",), ("Acmé",), ("Other",), (None,)], "c string")
    got = sorted(group_folded(df, ["c"], aggs=[F.count(F.lit(1)).alias("n")]).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    assert [tuple(r) for r in got] == [("ACME", 3), ("Other", 1), (None, 1)]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)]
    # a long chain, so labels must travel far
    chain = [f"c{i:03d}" for i in range(40)]
    edges += list(zip(chain[1:], chain[:-1]))
    all_nodes = nodes + chain
    want = _union_find(all_nodes, edges)
    got = connected_components(
        spark.createDataFrame([(n,) for n in all_nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == want


def test_describe_histogram_matches_pandas(spark):
    rng = random.Random(3)
    values = [rng.randint(-50, 400) for _ in range(500)] + [7] * 40
    df = spark.createDataFrame([(v,) for v in values], "d bigint")
    got = describe_histogram(histogram(df, "d")).first().asDict()
    want = pd.Series(values).describe()
    assert got["count"] == want["count"]
    for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"), ("p50", "50%"), ("p75", "75%"), ("max", "max")):
        assert abs(got[ours] - want[theirs]) < 1e-9, ours


def test_rank_quantiles_are_taken_values_with_enough_mass(spark):
    values = [1, 1, 2, 5, 5, 5, 9, 10]
    df = spark.createDataFrame([("g", v) for v in values], "g string, d bigint")
    got = {r["quantile"]: r["value"] for r in rank_quantiles(histogram(df, "d", ["g"]), ["g"], [0.25, 0.5, 0.9]).collect()}
    assert got == {0.25: 1, 0.5: 5, 0.9: 10}


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange in a physical plan string."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i + 1 < len(lines):
            found.append(lines[i + 1].strip(" :+-"))
    return found


def test_number_rows_moves_only_partition_counts_through_one_partition(spark):
    df = spark.range(1000).select(F.col("id").alias("k"))
    plan = number_rows(df, [F.col("k")], "n")._jdf.queryExecution().executedPlan().toString()
    inputs = _single_partition_inputs(plan)
    assert inputs and all("HashAggregate" in op for op in inputs)
    unpartitioned = df.withColumn("n", F.row_number().over(Window.orderBy("k")))
    plan = unpartitioned._jdf.queryExecution().executedPlan().toString()
    assert any("HashAggregate" not in op for op in _single_partition_inputs(plan))
