"""Remove long byte strings that occur more than once in a collection of documents.

Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else, in
another document or the same. Sorting all suffixes of a large collection is out of reach, so
the work is cut where texts can differ:

1. Each string of ``length`` bytes has an anchor, its short substring with the smallest hash.
   Equal strings have equal anchors at equal places, so only texts around equal anchors need
   to be held against each other. Anchors that occur once are done with.
2. The texts around an anchor ("contexts") hold every such string. Contexts that are equal as
   a whole repeat from end to end; of each kind one is looked at further.
3. The different contexts of an anchor are sorted column by column, from the last to the first:
   each round puts one more symbol before every context's suffix. The symbols in sorted order
   (the Burrows-Wheeler transform of that column) give the next order by a stable sort, and
   the common prefixes of neighbours follow from those of the round before. A suffix whose
   neighbour shares ``length`` symbols starts a repeated string.

Contexts travel through Spark's shuffle files, and a task holds a bounded number of columns
and rows. An anchor with very many contexts is dealt into parts that all meet pairwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.key_groups import meeting_groups, side_by_side, whole_groups
from rxsupply.llm.words import U64, mix, prefix_sums, range_hash, text_blocks
from rxsupply.session import stored

GRAM = 64
PART = 16_384


def _slide(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """Smallest or largest value of each full window of ``width``."""
    n = len(values)
    rows = np.full(-(-n // width) * width, fill, np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    ahead, back = best.accumulate(rows, axis=1).ravel(), best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: n - width + 1], ahead[width - 1 : n])


def anchors(values: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest value of some window of ``width`` places."""
    least = _slide(values, width, np.minimum, np.iinfo(np.uint64).max)
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    return np.flatnonzero(_slide(padded, width, np.maximum, 0) == values)


def repeated_starts(columns: np.ndarray, known: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which a string of ``length`` starts that another row of the group has there too; -1 if none.

    ``columns[k]`` holds the symbols of column k for all rows, ``known[k]`` whether there are any.
    """
    width, n = columns.shape
    low, high = np.full(n, -1, np.int32), np.full(n, -1, np.int32)
    order = np.argsort(group, kind="stable")
    common = np.zeros(n + 1, np.int32)
    for k in range(width - 1, -1, -1):
        key = group[order] * 256 + columns[k].take(order)
        step = np.argsort(key, kind="stable")
        order, key = order[step], key[step]
        before, after = step[:-1] + 1, step[1:] + 1
        shared = common[step[1:]]
        same = (key[1:] == key[:-1]) & known[k].take(order[1:]) & known[k].take(order[:-1])
        apart = np.flatnonzero(same & (after - before > 1))
        if len(apart):
            shared[apart] = np.minimum.reduceat(common, np.stack((before[apart], after[apart]), axis=1).ravel())[::2]
        common = np.zeros(n + 1, np.int32)
        common[1:n] = np.where(same, shared + 1, 0)
        if k <= width - length:
            rows = order[np.maximum(common[:-1], common[1:]) >= length]
            low[rows] = k
            high[rows] = np.where(high[rows] < 0, k, high[rows])
    return low, high


def _find_anchors(length: int):
    width = length - GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for first, end, data, offsets in text_blocks(batch.column(2)):
                sums, found = prefix_sums(data), []
                for row in range(end - first):
                    a, b = int(offsets[row]), int(offsets[row + 1])
                    if b - a < length:
                        continue
                    starts = np.arange(a, b - GRAM + 1)
                    values = range_hash(sums, starts, starts + GRAM)
                    at = anchors(values, width)
                    left, right = np.maximum(at - width + 1, 0), np.minimum(at + length, b - a)
                    context = mix(range_hash(sums, a + left, a + right) + (at - left).astype(np.uint64) * U64(0x9E3779B97F4A7C15) + (right - left).astype(np.uint64))
                    found.append((np.full(len(at), first + row), at, values[at].view(np.int64), context.view(np.int64)))
                if found:
                    rows, at, values, contexts = (np.concatenate(c) for c in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(contexts), keys.take(pa.array(rows)), ids.take(pa.array(rows)), pa.array(at.astype(np.int64))], names=["anchor", "context", "text_key", "id", "at"])

    return run


def _cut_contexts(length: int):
    width = length - GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("id").to_pylist(), batch.column("wanted")
            for first, end, data, offsets in text_blocks(batch.column("text")):
                rows: list[tuple] = []
                for row in range(first, end):
                    own = data[offsets[row - first] : offsets[row - first + 1]]
                    for w in wanted[row].as_py():
                        if w["id"] == ids[row]:
                            left = max(0, w["at"] - width + 1)
                            rows += [(meeting, w["anchor"], w["context"], w["at"] - left, own[left : w["at"] + length].tobytes()) for meeting in w["meetings"]]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["meeting", "anchor", "context", "before", "bytes"])

    return run


def _compare_contexts(length: int):
    width = length - GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, "meeting"):
            group = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
            contexts, names = table.column("context").to_numpy(), table.column("anchor").to_numpy()
            _, rows = np.unique(np.stack((group, names, contexts)), axis=1, return_index=True)
            columns, known = np.zeros((width - 1 + length, len(rows)), np.uint8), np.zeros((width - 1 + length, len(rows)), bool)
            texts, before = table.column("bytes"), table.column("before").to_numpy()
            for i, row in enumerate(rows.tolist()):
                text = np.frombuffer(texts[row].as_py(), np.uint8)
                at = width - 1 - int(before[row])
                columns[at : at + len(text), i] = text
                known[at : at + len(text), i] = True
            low, high = repeated_starts(columns, known, group[rows], length)
            hit = np.flatnonzero(low >= 0)
            if len(hit):
                own = rows[hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[own]), pa.array(contexts[own]), pa.array((low[hit] - width + 1).astype(np.int64)), pa.array((high[hit] - width + 1 + length).astype(np.int64))], names=["anchor", "context", "low", "high"]
                )

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, texts = batch.column("spans"), batch.column("text")
        out: list[tuple] = []
        for row in range(batch.num_rows):
            own = (texts[row].as_py() or "").encode()
            kept, removed, runs, at = hashlib.sha256(), 0, 0, 0
            end = -1
            for span in sorted((s["low"], s["high"]) for s in spans[row].as_py() or ()):
                low, high = max(span[0], end, 0), min(span[1], len(own))
                if high <= low:
                    continue
                runs += span[0] > end or end < 0
                kept.update(own[at:low])
                removed += high - low
                at = end = high
            kept.update(own[at:])
            out.append((len(own), removed, runs, kept.hexdigest()))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated(documents: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id, n_bytes, n_removed, n_spans, kept_sha256``.

    ``kept_sha256`` is the digest of the bytes that stay, joined. Null texts count as empty;
    rows that repeat a text count as further documents with that text. ``length`` must be
    over ``GRAM``.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    places = stored(texts.mapInArrow(_find_anchors(length), "anchor bigint, context bigint, text_key bigint, id bigint, at bigint"), "anchors")
    kinds = places.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "id", "at")).alias("one"))
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = kinds.join(several, "anchor").select("one.*", "anchor", "context", meeting_groups(F.col("anchor"), F.col("context"), F.col("kinds"), PART).alias("meetings"))
    wanted = wanted.groupBy("text_key").agg(F.collect_list(F.struct("id", "at", "anchor", "context", "meetings")).alias("wanted"))
    cut = texts.join(wanted, "text_key").mapInArrow(_cut_contexts(length), "meeting bigint, anchor bigint, context bigint, before bigint, bytes binary")
    compared = side_by_side(cut, "meeting").mapInArrow(_compare_contexts(length), "anchor bigint, context bigint, low bigint, high bigint")
    whole = kinds.where("n > 1").select("anchor", "context", F.lit(GRAM - length).cast("bigint").alias("low"), F.lit(length).cast("bigint").alias("high"))
    found = compared.unionByName(whole).groupBy("anchor", "context").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    spans = places.join(found, ["anchor", "context"]).select("text_key", F.greatest(F.col("at") + F.col("low"), F.lit(0)).alias("low"), (F.col("at") + F.col("high")).alias("high"))
    spans = spans.groupBy("text_key", "low").agg(F.max("high").alias("high")).groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    return texts.join(spans, "text_key", "left").select("id", "text", "spans").mapInArrow(_remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
