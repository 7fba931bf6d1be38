"""Near-duplicate documents through SetSketch registers.

A document's set holds its distinct shingles of ``k`` words. SetSketch keeps, for each of
``REGISTERS`` hash functions, the smallest exponential variate over the set, rounded to an
exponentially spaced grid and cut to the register's range. Registers of a union are the
maxima of the parts' registers, and two sets agree in a register about as often as they
overlap, so groups of registers ("bands") find candidates:

1. Documents with equal sets form one class at once; a class goes on with one sketch.
2. Classes sharing a band meet in a bucket. Comparing all pairs of a bucket would grow with
   its square, so first every member meets only the bucket's leader, the class that shares
   buckets with most others. That joins groups of copies around their original.
   A pair goes on if the likelihood of both sketches allows the wanted overlap, and links
   only after an exact count over both full sets.
3. Where a bucket still holds more than one component, sketches are compared across them
   inside the tasks. That names pairs of components that may belong together. Their members'
   full sets are then counted against each other, block by block, and only true links leave
   a task: the copies of one text may be many, but pairs of them never become rows.

With 32 bands of 5 registers a pair at similarity 0.8 is missed with a chance of about 3e-6.
Texts without words are linked with nothing. Rows with equal ids and texts count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.key_filter import bit_table, may_be_in
from rxsupply.llm.key_groups import meeting_groups, side_by_side, whole_groups
from rxsupply.llm.words import U64, mix, shingles, text_blocks, word_hashes
from rxsupply.operators.components import connected_components
from rxsupply.session import stored

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.02, 20.0, 65_535
SEEDS = np.random.default_rng(77).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * U64(2) + U64(1)
#: Candidates stay if the estimate is at most this many standard errors below the threshold.
SLACK = 4.0
#: The same for pairs across components, most of which are known to differ from a common original.
ACROSS_SLACK = 2.5
BLOCK = 8192
#: Shingles that meet at once in an exact comparison across components.
BLOCK_SHINGLES = 1_500_000


def registers(members: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set given by uniform 64-bit hashes of its members."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(members), 2048):
        part = SEEDS[:, None] * members[None, at : at + 2048]
        np.minimum(least, part.min(axis=1), out=least)
    uniform = (least.astype(np.float64) + 1.0) / 2.0**64
    variate = -np.log1p(-np.minimum(uniform, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1.0 - np.log(variate) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _agreement(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each pair that makes its registers' order most likely, given both sizes."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = REGISTERS - above - below
    u = n_a / (n_a + n_b)
    v = 1 - u
    best, value = np.zeros(len(a)), np.full(len(a), -np.inf)
    for share in np.linspace(0, 1, 101):
        j = np.minimum(share, np.minimum(u / v, v / u))
        more, less = _agreement(u - v * j), _agreement(v - u * j)
        equal = np.clip(1 - more - less, 1e-12, 1)
        now = above * np.log(np.maximum(more, 1e-12)) + below * np.log(np.maximum(less, 1e-12)) + same * np.log(equal)
        best, value = np.where(now > value, j, best), np.maximum(now, value)
    return best


def sketch(documents: DataFrame, id_col: str, text_col: str, k: int) -> DataFrame:
    """One row per document: ``id, text_key, n_shingles, set_key, bands, registers, brief``.

    ``set_key`` hashes the whole set to 64 bits and is null for an empty set. ``brief`` holds the
    registers' low bytes, which differ almost whenever the registers do.
    """
    band_seeds = [U64((2 * i + 1) * 0x9E3779B97F4A7C15 % (1 << 64)) for i in range(ROWS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2)):
                words, at = word_hashes(data, offsets)
                sizes, keys, bands, kept, brief = [], [], [], [], []
                for i in range(end - first):
                    members = shingles(words[at[i] : at[i + 1]], k)
                    sizes.append(len(members))
                    if not len(members):
                        keys.append(None), bands.append(None), kept.append(None), brief.append(None)
                        continue
                    own = registers(members)
                    grid = own.reshape(BANDS, ROWS).astype(np.uint64)
                    band = np.arange(1, BANDS + 1, dtype=np.uint64)
                    for column, seed in zip(grid.T, band_seeds, strict=True):
                        band = mix(band + (column + U64(1)) * seed)
                    keys.append(int(mix(members.sum(dtype=np.uint64, keepdims=True) + U64(len(members))).astype(np.int64)[0]))
                    bands.append(band.astype(np.int64))
                    kept.append(own.tobytes())
                    brief.append(own.astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(kept, pa.binary()), pa.array(brief, pa.binary())],
                    names=["id", "text_key", "n_shingles", "set_key", "bands", "registers", "brief"],
                )

    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, text_key bigint, n_shingles bigint, set_key bigint, bands array<bigint>, registers binary, brief binary")


def _plausible(similarity: float):
    margin = SLACK * np.sqrt(similarity * (1 - similarity) / REGISTERS)

    @F.pandas_udf("boolean")
    def test(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
        return pd.Series(likely_similarity(x, y, n_a.to_numpy(float), n_b.to_numpy(float)) >= similarity - margin)

    return test


def _overlap(k: int, percent: int):
    def sets(texts: pd.Series) -> dict[str, np.ndarray]:
        out = {}
        for text in set(texts):
            for _, _, data, offsets in text_blocks(pa.array([text], pa.large_string())):
                out[text] = shingles(word_hashes(data, offsets)[0], k)
        return out

    @F.pandas_udf("boolean")
    def test(a: pd.Series, b: pd.Series) -> pd.Series:
        linked = []
        for at in range(0, len(a), 256):
            left, right = a.iloc[at : at + 256], b.iloc[at : at + 256]
            known = sets(pd.concat([left, right]))
            for s, t in zip(left, right, strict=True):
                x, y = known[s], known[t]
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(linked, dtype=bool)

    return test


def _across(similarity: float):
    """Pairs of components in a bucket with members whose registers agree as often as similar sets' do."""
    least = REGISTERS * (similarity - ACROSS_SLACK * np.sqrt(similarity * (1 - similarity) / REGISTERS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, "meeting"):
            components, sizes = (table.column(c).to_numpy() for c in ("component", "n"))
            sketches = np.frombuffer(b"".join(table.column("brief").to_pylist()), np.uint8).reshape(-1, REGISTERS)
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                own, size = components[start:end], sizes[start:end]
                names, which, count = np.unique(own, return_inverse=True, return_counts=True)
                if len(names) < 2:
                    continue
                others = np.flatnonzero(which != count.argmax())
                columns = np.ascontiguousarray(sketches[start:end].T)
                met: set[tuple[int, int]] = set()
                for i in others:
                    mate = (own != own[i]) & (100 * np.minimum(size, size[i]) >= 100 * similarity * np.maximum(size, size[i]))
                    at = np.flatnonzero(mate)
                    agree = (columns[:, at] == columns[:, i, None]).sum(axis=0)
                    met.update((int(own[i]), other) for other in np.unique(own[at[agree >= least]]).tolist())
                if met:
                    pairs = np.array(sorted(met))
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

    return run


def _linked_across(k: int, percent: int):
    """True links between different components of a block, one for each member and component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, "meeting"):
            keys, components = table.column("set_key").to_numpy(), table.column("component").to_numpy()
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                names, which, count = np.unique(components[start:end], return_inverse=True, return_counts=True)
                if len(names) < 2:
                    continue
                sets: list[np.ndarray] = []
                for first, stop, data, offsets in text_blocks(table.column("text").slice(start, end - start)):
                    words, at = word_hashes(data, offsets)
                    sets += [shingles(words[at[i] : at[i + 1]], k) for i in range(stop - first)]
                sizes = np.array([len(s) for s in sets])
                begins = np.cumsum(sizes) - sizes
                known, number = np.unique(np.concatenate(sets), return_inverse=True)
                held = np.zeros(len(known), bool)
                for i in np.flatnonzero(which != count.argmax()).tolist():
                    own = number[begins[i] : begins[i] + sizes[i]]
                    held[own] = True
                    both = np.add.reduceat(held[number], begins, dtype=np.int64)
                    held[own] = False
                    near = np.flatnonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (which != which[i]))
                    if len(near):
                        _, one = np.unique(which[near], return_index=True)
                        found = start + near[one]
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), keys[start + i])), pa.array(keys[found])], names=["src", "dst"])

    return run


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 4, percent: int = 80) -> DataFrame:
    """Per document its ``id, text_key, n_shingles, component_id, kept``.

    Documents link if the intersection of their shingle sets is at least ``percent`` per cent
    of the union. ``component_id`` is the smallest id reachable over links (the id itself for
    a text without words); ``kept`` marks the rows that carry it. Ids should be unique; rows
    that repeat an id are answered by their own text. An empty table gives an empty result.
    """
    sketched = stored(sketch(documents, id_col, text_col, k), "sketches")
    classes = sketched.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("id", "text_key")).alias("owner"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers"), F.first("brief").alias("brief"), F.first("bands").alias("bands")
    )
    classes = stored(classes, "classes")
    rows = classes.select("set_key", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(rows.join(sizes, "band"), "buckets")
    traits = classes.drop("bands")

    central = shared.groupBy("set_key").agg(F.sum("size").alias("weight"))
    leaders = shared.join(central, "set_key").groupBy("band").agg(F.max(F.struct("weight", "set_key")).alias("leader"))
    first = shared.join(leaders, "band").select(F.col("leader.set_key").alias("a"), F.col("set_key").alias("b")).where("a <> b")
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def text_of(members: DataFrame) -> DataFrame:
        """``members`` (stored) with the text of the document that owns each set.

        Texts that no member wants are dropped before the join moves them.
        """
        wanted = may_be_in(bit_table(F.col("text_key"), members))
        same = (F.col("t.text_key") == F.col("w.text_key")) & F.col("t.id").eqNullSafe(F.col("w.id"))
        return texts.where(wanted("text_key")).alias("t").join(members.alias("w"), same).select("w.*", "t.text").dropDuplicates(["set_key"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets overlap enough."""
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for side in ("a", "b"):
            ordered = ordered.join(traits.select(F.col("set_key").alias(side), F.col("registers").alias(f"r_{side}"), F.col("n").alias(f"n_{side}")), side)
        close = ordered.where(F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")).where(_plausible(percent / 100)("r_a", "r_b", "n_a", "n_b")).select("a", "b")
        close = stored(close, "pairs")
        wanted = stored(close.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(traits.select("set_key", "owner.*"), "set_key"), "owners")
        found = stored(text_of(wanted).select("set_key", "text"), "texts")
        both = close.join(found.select(F.col("set_key").alias("a"), F.col("text").alias("text_a")), "a").join(found.select(F.col("set_key").alias("b"), F.col("text").alias("text_b")), "b")
        return stored(both.where(_overlap(k, percent)("text_a", "text_b")).select(F.col("a").alias("src"), F.col("b").alias("dst")), "links")

    nodes = shared.select(F.col("set_key").alias("node")).distinct()
    links = confirmed(first)
    joined = stored(connected_components(nodes, links), "components")
    placed = shared.join(joined.withColumnRenamed("node", "set_key"), "set_key")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
    rest = placed.join(mixed, "band").select("set_key", "component", F.explode(meeting_groups(F.col("band"), F.col("set_key"), F.col("size"), BLOCK)).alias("meeting"))
    rest = side_by_side(rest.join(traits.select("set_key", "n", "brief"), "set_key").drop("set_key"), "meeting")
    doubtful = stored(rest.mapInArrow(_across(percent / 100), "src bigint, dst bigint").distinct(), "doubts")
    if not doubtful.isEmpty():
        clusters = connected_components(doubtful.select(F.col("src").alias("node")), doubtful).withColumnRenamed("component", "cluster").withColumnRenamed("node", "component")
        inside = joined.withColumnRenamed("node", "set_key").join(clusters, "component").join(traits.select("set_key", "n", "owner"), "set_key")
        total = inside.groupBy("cluster").agg(F.sum("n").alias("total"))
        inside = inside.join(total, "cluster").select("set_key", "component", "owner.*", meeting_groups(F.col("cluster"), F.col("set_key"), F.col("total"), BLOCK_SHINGLES).alias("meetings"))
        told = text_of(stored(inside, "members")).withColumn("meeting", F.explode("meetings")).select("meeting", "set_key", "component", "text")
        more = stored(side_by_side(told, "meeting").mapInArrow(_linked_across(k, percent), "src bigint, dst bigint"), "links")
        joined = connected_components(nodes, links.unionByName(more))

    member = sketched.select("id", "text_key", "n_shingles", "set_key").join(joined.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = member.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    component: Column = F.coalesce("least", "id").alias("component_id")
    return member.join(least, "component", "left").select("id", "text_key", "n_shingles", component).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
