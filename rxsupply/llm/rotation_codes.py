"""Near-duplicate vectors through randomly rotated binary codes.

A vector is normalized, rotated at random and cut to the signs of its coordinates. The code
alone gives the inner product with another vector too small by a factor that the vector's own
inner product with its code corrects, so that factor is stored with the code. The corrected
estimate is unbiased and its error is bounded with known confidence: a pair whose estimate
plus bound stays under the threshold is dropped, every other pair is computed exactly in
double precision.

Vectors meet in buckets named by some signs of further rotations. The number of signs grows
with the logarithm of the number of vectors, which keeps buckets about equally large at any
size, and the number of tables follows from the wanted recall at the threshold. Equal vectors
are one with a count. A pair is counted in the first table in which it meets, so no list of
pairs is ever built or compared. Buckets with very many different vectors are dealt into
parts that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.key_groups import side_by_side, whole_groups
from rxsupply.operators.components import connected_components
from rxsupply.session import checkpoint_root

#: Chance to miss a pair right at the threshold, and the error bound's width in standard errors.
MISSED, CONFIDENCE = 0.001, 4.0
BUCKET, BLOCK = 512, 2048


@lru_cache(maxsize=8)
def rotation(dimension: int, number: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng([dimension, number]).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def tables_for(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs per table and number of tables for so many different vectors."""
    signs = min(16, max(3, ceil(log2(max(1, vectors) / BUCKET))))
    meet = (1 - acos(threshold) / pi) ** signs
    return signs, ceil(log(MISSED) / log(1 - meet))


def encode(vectors: np.ndarray, signs: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign codes, correction factors and bucket names (one column per table) of unit vectors."""
    n, d = vectors.shape
    turned = vectors @ rotation(d, 0)
    code = turned >= 0
    factor = np.abs(turned).sum(axis=1) / np.sqrt(d)
    names, at, number = np.zeros((n, tables), np.uint16), 0, 1
    bits = np.zeros((n, 0), bool)
    for table in range(tables):
        while bits.shape[1] - at < signs:
            bits, at, number = np.concatenate((bits[:, at:], vectors @ rotation(d, number) >= 0), axis=1), 0, number + 1
        names[:, table] = bits[:, at : at + signs] @ (1 << np.arange(signs))
        at += signs
    return np.packbits(code, axis=1), factor, names


def links(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j with a cosine of at least ``threshold``."""
    n, d = vectors.shape
    signs = (np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1) / np.sqrt(d)
    turned = (vectors @ rotation(d, 0)).astype(np.float32)
    bound = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factors**2)) / factors / np.sqrt(max(1, d - 1))
    left, right = [], []
    for at in range(0, n, 256):
        rows = slice(at, min(n, at + 256))
        hopeful = (signs[rows] @ turned.T) / factors[rows, None] + bound[rows, None] >= threshold
        i, j = np.nonzero(np.triu(hopeful, at + 1))
        i = i + at
        near = np.concatenate([np.einsum("ij,ij->i", vectors[i[k : k + 65536]], vectors[j[k : k + 65536]]) >= threshold for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
        left.append(i[near]), right.append(j[near])
    return np.concatenate(left), np.concatenate(right)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of n nodes over the edges (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low), np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _encoder(signs: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dimension").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x = _matrix(own.column("vector"))
                codes, factors, names = encode(x / np.linalg.norm(x, axis=1, keepdims=True), signs, tables)
                buckets = pa.array(names.astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array([c.tobytes() for c in codes]), pa.array(factors), buckets], names=[*batch.schema.names, "code", "factor", "buckets"])

    return run


def _linker(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, borders in whole_groups(batches, "meeting"):
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                if end - start < 2:
                    continue
                group = whole.slice(start, end - start)
                x = _matrix(group.column("vector"))
                codes = np.frombuffer(b"".join(group.column("code").to_pylist()), np.uint8).reshape(len(x), -1)
                i, j = links(x / np.linalg.norm(x, axis=1, keepdims=True), codes, group.column("factor").to_numpy(), threshold)
                keys, copies, part = (group.column(c).to_numpy() for c in ("key", "copies", "part"))
                names, table = np.array(group.column("buckets").to_pylist()), group.column("table")[0].as_py()
                new = (names[i, :table] != names[j, :table]).all(axis=1) & (group.column("alike")[0].as_py() | (part[i] != part[j]))
                i, j = i[new], j[new]
                if not len(i):
                    continue
                count = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
                met = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays([pa.array(keys[met]), pa.array(count[met].astype(np.int64)), pa.array(keys[_roots(len(x), i, j)[met]])], names=["key", "n", "root"])

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per vector ``id, n_links, component_id, kept``.

    Vectors of one label link if their cosine is at least ``threshold``. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id reachable and ``kept``
    marks the vectors that carry it. Vectors that are null, empty, zero, or hold null or
    non-finite components, and those without a label, link with nothing; nor do vectors of
    different length.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    sound = F.expr("label is not null and vector is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = rows.withColumn("key", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "vector")))
    distinct = rows.where("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.first("label").alias("label"), F.count(F.lit(1)).alias("copies")).withColumn("dimension", F.size("vector")).checkpoint()
    signs, tables = tables_for(distinct.count(), threshold)
    coded = distinct.select("key", "vector", "copies", "dimension", F.xxhash64("label", "dimension").alias("kind")).mapInArrow(
        _encoder(signs, tables), "key bigint, vector array<double>, copies bigint, dimension int, kind bigint, code binary, factor double, buckets array<int>"
    ).checkpoint()
    placed = coded.select("key", "kind", F.posexplode("buckets").alias("table", "name")).select("key", "table", F.xxhash64("kind", "table", "name").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").withColumn("parts", F.ceil(F.col("size") / BLOCK))
    own = placed.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("key"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own = own.select("key", "table", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "bucket")
    meetings = own.select("key", "table", "part", (F.col("low") == F.col("high")).alias("alike"), F.xxhash64("bucket", "low", "high").alias("meeting"))
    met = side_by_side(meetings.join(coded, "key").drop("dimension", "kind"), "meeting").mapInArrow(_linker(threshold), "key bigint, n bigint, root bigint").checkpoint()

    components = connected_components(distinct.select(F.col("key").alias("node")), met.select(F.col("key").alias("src"), F.col("root").alias("dst")).where("src <> dst").distinct())
    counts = met.groupBy("key").agg(F.sum("n").alias("n"))
    found = distinct.select("key", "copies").join(counts, "key", "left").join(components.withColumnRenamed("node", "key"), "key")
    joined = rows.select("id", "key").join(found, "key", "left")
    least = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    out = joined.join(least, "component", "left").select("id", F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component_id"))
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
