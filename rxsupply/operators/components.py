"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled with itself; each
round a node takes the smallest label among itself and its neighbours, then jumps to the
label which that node had. Labels only decrease and always name a node of the same component,
so at the fixed point every node carries its component's smallest node. Pointer jumping makes
the number of rounds grow roughly with the logarithm of the component diameter rather than
the diameter itself. Each round's labels are stored as a table, which keeps lineage short,
makes the loop restartable on executor loss and tells Spark their size: labels of a small
graph are broadcast, which leaves one shuffle a round. A row remembers its label of the round
before, so whether anything changed needs no further join. The loop ends when nothing does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.session import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of the same type.
    Nodes that appear only in ``edges`` are included.
    """
    ends = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    both = stored(edges.where("src <> dst").select(F.inline(ends)).distinct(), "edges")
    linked = both.select(F.col("a").alias("node")).distinct()
    labels = stored(linked.select("node", F.col("node").alias("label")), "labels")
    while True:
        own = labels.select("node", "label", F.col("label").alias("was"))
        near = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("was"))
        stepped = own.unionByName(near).groupBy("node").agg(F.min("label").alias("label"), F.max("was").alias("was"))
        before = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = stored(stepped.join(before, "label").select("node", F.least("label", "further").alias("label"), "was"), "labels")
        labels = moved.select("node", "label")
        if moved.where("label <> was").isEmpty():
            break
    alone = nodes.select("node").where("node is not null").distinct().join(linked, "node", "left_anti")
    return labels.withColumnRenamed("label", "component").unionByName(alone.select("node", F.col("node").alias("component")))
