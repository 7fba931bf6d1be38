"""Score documents by how much more a target domain's language model expects them.

Two models that predict each word from the one before it are counted from the corpus, one from
the documents of a target domain and one from all. A document's score is the mean loss of its
words under the target model minus that under the background model: the lower, the closer to the
target. Both models share one vocabulary and one smoothing, and background counts are scaled to
the target's size, so that smoothing weighs alike in both.

With c for a model's counts, N for its words and V for the size of the vocabulary, a word b after
a word a has the loss ``-log((c(a b) + CONTEXT * p(b)) / (c(a) + CONTEXT))``, where
``p(b) = (c(b) + PRIOR) / (N + PRIOR * V)``. One mark stands before and behind each text, so every
word comes once as a and once as b, and a text's loss is a sum over its words and pairs in which
those that a model hasn't seen add nothing.

Words are lower-case runs of letters and digits; punctuation marks, and characters of scripts
that put no space between words, stand alone. Every word and pair has its own count, however
many there are, under a 64-bit key whose upper half is the word (for a pair, its second word).
Documents are halved by a hash, and each half is scored with the counts of the other one, so that
no document meets itself in a model.

The ``COMMON`` most frequent words and pairs are counted first and sent to all tasks. Any other
one makes up less than about 1/``COMMON`` of the corpus. These are moved once, with the documents
that they occur in, to the slot of their word, or to one of their own if the word is common. All
that a slot's words and pairs need is there: it counts them, and a task returns what those of all
its slots add to each document's sums. There are a few tasks for each core, whatever the size of
the corpus, so that a document gets no more of these sums in a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rxsupply.llm.key_filter import bit_table, may_be_in
from rxsupply.llm.key_groups import whole_groups
from rxsupply.llm.words import U64, mix, prefix_sums, range_hash, text_blocks

COMMON = 200_000
#: The count that every word has beforehand.
PRIOR = 0.1
#: How many words after a context weigh as much as the words' own frequencies.
CONTEXT = 300.0
#: Words and pairs that a task counts at once.
BLOCK = 1 << 21
#: Rare words and pairs in a slot, on average.
SLOT = 1 << 22
#: Of these, how many are looked up at once.
PART = 1 << 18
#: Documents whose sums a task holds before it returns them.
HELD = 1 << 22
#: Characters that are words of their own: Latin-1 signs, general punctuation, and scripts without spaces.
ALONE = ((0xA0, 0xBF), (0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2000, 0x206F), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_EDGE = U64(0x9E3779B97F4A7C15)
_UPPER, _LOWER = U64(0xFFFFFFFF00000000), U64(0xFFFFFFFF)
_GAP, _RUN, _SINGLE = 0, 1, 2
_KINDS = np.array([_RUN if b >= 128 or chr(b).isalnum() or b == ord("_") else _SINGLE if 32 < b < 127 else _GAP for b in range(256)], np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words of UTF-8 texts that lie one behind the other."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _KINDS[data[at]]
    wide = np.flatnonzero(data[at] >= 0x80)
    if len(wide):
        first, *rest = (np.where(at[wide] + i < len(data), data[np.minimum(at[wide] + i, len(data) - 1)], 0).astype(np.int64) for i in range(4))
        a, b, c = (byte & 63 for byte in rest)
        code = np.where(first < 0xE0, (first & 31) << 6 | a, np.where(first < 0xF0, (first & 15) << 12 | a << 6 | b, (first & 7) << 18 | a << 12 | b << 6 | c))
        kinds[wide[np.any([(code >= low) & (code <= high) for low, high in ALONE], axis=0)]] = _SINGLE
    new_text = np.zeros(len(at) + 1, bool)
    new_text[np.searchsorted(at, offsets)] = True
    follows = np.zeros(len(at) + 1, bool)
    follows[1:-1] = (kinds[1:] == _RUN) & (kinds[:-1] == _RUN) & ~new_text[1:-1]
    word = kinds != _GAP
    return at[word & ~follows[:-1]], np.append(at, len(data))[1:][word & ~follows[1:]]


def text_keys(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: each word's row, its key and that of the pair which it ends.

    The mark behind a text counts as its last word. Texts without words have none.
    """
    for first, _, data, offsets in text_blocks(pc.utf8_lower(column.cast(pa.large_string())), 1 << 19):
        starts, ends = word_spans(data, offsets)
        if not len(starts):
            continue
        rows = np.searchsorted(offsets, starts, side="right") - 1
        last = np.flatnonzero(np.append(rows[1:] != rows[:-1], True)) + 1
        words = np.insert(range_hash(prefix_sums(data), starts, ends), last, _EDGE)
        before = np.concatenate(([_EDGE], words[:-1]))
        pairs = (words & _UPPER) | (mix(before * _EDGE + words) & _LOWER) | U64(1)
        yield first + np.insert(rows, last, rows[last - 1]), (words & _UPPER).view(np.int64), pairs.view(np.int64)


def document_key(id_col: str, text_col: str) -> Column:
    """A document's key; its lowest bit tells the half."""
    return F.xxhash64(F.col(id_col).cast("bigint"), F.col(text_col))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All words of a block of texts and the pairs that make up 1/``COMMON`` of it, with their counts."""
    held: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])

    def rows(size: int) -> Iterator[pa.RecordBatch]:
        for parts, least in zip(held, (1, size / max(1, COMMON)), strict=True):
            if parts:
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(keys[often]), pa.array(counts[often])], names=["gram", "n"])
            parts.clear()

    size = 0
    for batch in batches:
        for at, words, pairs in text_keys(batch.column(0)):
            held[0].append(words), held[1].append(pairs)
            size += 2 * len(at)
            if size >= BLOCK:
                yield from rows(size)
                size = 0
    yield from rows(size)


def _places(known: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``grams`` stand in the sorted ``known``, and whether they do."""
    if not len(known):
        return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return place, known[place] == grams


def _packed(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """A binary value for each stretch of ``values`` between two borders."""
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer((borders * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in any of the columns, and their end."""
    new = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate(([0], np.flatnonzero(new) + 1, [len(columns[0])])) if len(columns[0]) else np.zeros(1, np.int64)


def _gains(grams: np.ndarray, counts: np.ndarray, ends: np.ndarray, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """What seen words and pairs take off the loss, by half and model (target, all).

    ``counts`` has a row for each half's other and target documents, ``ends`` those of the words in
    which ``grams`` end. A word's gain is less what it adds as the context of the next one. A half
    is scored with the other half's target, and all of that half scaled to the target's size.
    """
    gains = np.zeros((2, 2, len(grams)))
    for half in (0, 1):
        rest, aim = 2 - 2 * half, 3 - 2 * half
        base, scale = totals[aim] + PRIOR * max(1, vocabulary), totals[aim] / max(1, totals[aim] + totals[rest])
        for model, (count, end) in enumerate(((counts[aim], ends[aim]), *[tuple((of[aim] + of[rest]) * scale for of in (counts, ends))])):
            as_word = np.log1p(count / PRIOR) - np.log1p(count / CONTEXT)
            gains[half, model] = np.where(grams & 0xFFFFFFFF == 0, as_word, np.log1p(count * base / (CONTEXT * (end + PRIOR))))
    return gains


def domain_scores(documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id, n_bytes, target_loss, background_loss, score``.

    ``target`` holds the ids of the target's documents in ``id_col``. Losses and scores are
    null for texts without words. With no target document every score is 0. Repeated rows are
    counted as often as they occur and get equal scores. An empty table gives an empty result.
    """
    chosen = target.select(F.col(id_col).cast("bigint").alias("_target")).distinct()
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).withColumn("key", document_key("id", "text"))
    # Only texts that may be of the target are moved to be joined with its ids, which grow with the corpus and aren't sent to all tasks.
    may_be_chosen = may_be_in(bit_table(F.xxhash64("_target"), chosen))(F.xxhash64("id"))
    joined = rows.where(may_be_chosen).join(chosen.hint("merge"), F.col("id") == F.col("_target"), "left")
    marked = joined.unionByName(rows.where(~may_be_chosen).withColumn("_target", F.lit(None).cast("bigint")))
    marked = marked.select("key", (F.col("key").bitwiseAND(1) * 2 + F.col("_target").isNotNull().cast("int")).cast("int").alias("kind"), "text")

    # A pair is never more frequent than its words, so the common pairs' words are common too.
    is_word, seen = F.col("gram").bitwiseAND(0xFFFFFFFF) == 0, Observation()
    frequent = rows.select("text").mapInArrow(_frequent, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).observe(seen, F.count_if(is_word).alias("words"))
    most = frequent.orderBy(F.desc("n"), F.desc(is_word), "gram").limit(max(1, COMMON)).toArrow()
    known, vocabulary = np.sort(most.column("gram").to_numpy()[:COMMON]), seen.get["words"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each common word and pair occurs in documents of each kind; the last place has the number of all words."""
        found, width = np.zeros((4, len(known) + 1), np.int64), len(known) + 1
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for at, words, pairs in text_keys(batch.column("text")):
                found[:, -1] += np.bincount(kinds[at], minlength=4)
                for grams in (words, pairs):
                    place, hit = _places(known, grams)
                    found += np.bincount(kinds[at[hit]] * width + place[hit], minlength=4 * width).reshape(4, width)
        some = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(n[some]) for n in found)], names=["place", "n0", "n1", "n2", "n3"])

    sums = marked.select("kind", "text").mapInArrow(count, "place bigint, n0 bigint, n1 bigint, n2 bigint, n3 bigint").groupBy("place").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(4))).toArrow()
    counts = np.zeros((4, len(known) + 1), np.int64)
    counts[:, sums.column("place").to_numpy()] = [sums.column(f"n{k}").to_numpy() for k in range(4)]
    counts, totals = counts[:, :-1], counts[:, -1]
    tasks = 4 * documents.sparkSession.sparkContext.defaultParallelism
    slots = max(2 * tasks, 1 + int(2 * totals.sum() - counts.sum()) // SLOT)
    known_gains = _gains(known, counts, counts[:, _places(known, known & ~0xFFFFFFFF)[0]], totals, vocabulary)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For blocks of texts: a row with what common words and pairs gain, and one for each slot with the others, by document."""
        names = ["slot", "keys", "kinds", "sizes", "grams", "gains"]
        for batch in batches:
            keys, kinds = batch.column("key").to_numpy(), batch.column("kind").to_numpy().astype(np.int8)
            for at, words, pairs in text_keys(batch.column("text")):
                first, n = at[0], at[-1] - at[0] + 1
                common, gains = _places(known, words)[1], np.zeros((2, n))
                slot_keys = np.stack((words, np.where(common, pairs, words)), 1).ravel()
                at, grams = np.repeat(at, 2), np.stack((words, pairs), 1).ravel()
                place, hit = _places(known, grams)
                for model in (0, 1):
                    gains[model] = np.bincount(at[hit] - first, known_gains[kinds[at[hit]] >> 1, model, place[hit]], n)
                sizes = np.bincount(at - first, minlength=n) // 2
                full = np.flatnonzero(sizes)
                own = (keys[first + full], kinds[first + full], sizes[full].astype(np.int32), np.zeros(0, np.int64), gains[:, full].ravel())
                yield pa.RecordBatch.from_arrays([pa.array([int(keys[first]) % slots], pa.int32()), *(_packed(x, np.array([0, len(x)])) for x in own)], names=names)
                rare = np.flatnonzero(~hit)
                slot = (mix(slot_keys[rare].view(np.uint64)) % U64(slots)).astype(np.min_scalar_type(slots))
                order = np.argsort(slot, kind="stable")
                slot, rare = slot[order], rare[order]
                runs, borders = _starts(slot, at[rare]), _starts(slot)
                document, ends = at[rare[runs[:-1]]], np.searchsorted(runs, borders)
                parts = [_packed(x, ends) for x in (keys[document], kinds[document], np.diff(runs).astype(np.int32))]
                none = _packed(np.zeros(0), np.zeros(len(borders), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(slot[borders[:-1]].astype(np.int32)), *parts, _packed(grams[rare], borders), none], names=names)

    def look_up(slot: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Documents, and per document its size and what a slot's words and pairs gain; what common ones gain is passed on."""
        done = pc.greater(pc.binary_length(slot.column("gains")), 0)
        own, slot = slot.filter(done), slot.filter(pc.invert(done))
        passed = [np.frombuffer(x, np.float64).reshape(2, -1) for x in own.column("gains").to_pylist()]
        keys, kinds, grams = _unpacked(slot.column("keys"), np.int64), _unpacked(slot.column("kinds"), np.int8), _unpacked(slot.column("grams"), np.int64)
        documents = np.repeat(np.arange(len(keys), dtype=np.int32), _unpacked(slot.column("sizes"), np.int32))
        order, sums = np.argsort(grams), np.zeros((2, len(keys)))
        grams, documents = grams[order], documents[order]
        # A word and the pairs that end in it stay together.
        cuts = np.unique(np.append(np.searchsorted(grams, grams[::PART] & ~0xFFFFFFFF), len(grams)))
        for start, end in zip(cuts, cuts[1:], strict=False):
            document, borders = documents[start:end], _starts(grams[start:end])
            different, gram = grams[start + borders[:-1]], np.repeat(np.arange(len(borders) - 1), np.diff(borders))
            found = np.bincount(gram * 4 + kinds[document], minlength=4 * len(different)).reshape(-1, 4).T
            here, is_here = _places(different, different & ~0xFFFFFFFF)
            ends = np.where(is_here, found[:, here], 0)
            there, is_there = _places(known, different & ~0xFFFFFFFF)
            ends[:, is_there] = counts[:, there[is_there]]
            gains = _gains(different, found, ends, totals, vocabulary)
            for model in (0, 1):
                sums[model] += np.bincount(document, gains[kinds[document] >> 1, model, gram], len(keys))
        sizes = _unpacked(own.column("sizes"), np.int32)
        return np.concatenate((_unpacked(own.column("keys"), np.int64), keys)), np.vstack((np.concatenate((sizes, np.zeros(len(keys)))), np.concatenate([*passed, sums], axis=1)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document its size and gains, summed over a task's slots."""
        held, n = [(np.zeros(0, np.int64), np.zeros((3, 0)))], 0

        def merge() -> None:
            keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            held[:] = [(keys, np.stack([np.bincount(at, np.concatenate([sums[i] for _, sums in held]), len(keys)) for i in range(3)]).astype(float))]

        def rows() -> pa.RecordBatch:
            (keys, sums), = held
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], names=["key", "size", "aim", "all"])

        for table, borders in whole_groups(batches, "slot"):
            for start, end in zip(borders, borders[1:], strict=False):
                held.append(look_up(table.slice(start, end - start)))
                n += len(held[-1][0])
                if n > HELD:
                    merge()
                    n = len(held[0][0])
                    if n > HELD // 2:
                        yield rows()
                        held[:], n = [(np.zeros(0, np.int64), np.zeros((3, 0)))], 0
        merge()
        yield rows()

    dealt = marked.mapInArrow(deal, "slot int, keys binary, kinds binary, sizes binary, grams binary, gains binary")
    gained = dealt.repartitionById(tasks, F.col("slot") % tasks).sortWithinPartitions("slot").mapInArrow(add_up, "key bigint, size bigint, aim double, all double")
    sums = gained.groupBy("key").agg(F.sum("size").alias("size"), F.sum("aim").alias("aim_gain"), F.sum("all").alias("all_gain"))
    unseen = [F.lit(log((float(totals[aim]) + PRIOR * max(1, vocabulary)) / PRIOR)) for aim in (3, 1)]
    unseen = F.when(F.col("key").bitwiseAND(1) == 0, unseen[0]).otherwise(unseen[1])
    means = sums.select("key", (unseen - F.col("aim_gain") / F.col("size")).alias("target_loss"), (unseen - F.col("all_gain") / F.col("size")).alias("background_loss"))
    sizes = rows.select("id", "key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return sizes.join(means, "key", "left").select("id", "n_bytes", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))
