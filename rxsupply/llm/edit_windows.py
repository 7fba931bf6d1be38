"""Find benchmark items inside documents although some characters were edited.

A text is read by a random walk: each step emits the character under the pointer, and a
random function of the step and that character says whether the pointer moves on. Two texts
that differ by a few edits fall back into step, so their emitted strings differ in few
positions: edit distance becomes Hamming distance. Sampling some positions of the emitted
string then gives a key that edited copies share with a fair chance, and several repetitions
with fresh randomness raise that chance to the wanted recall.

Every word of a document starts a window as long as the item it is held against. The first
few samples of a window are looked up before the walk goes on, so that only windows that may
still match are walked to their end. An item is also entered from some of its later words,
which makes an edit at its start harmless. What shares a key counts only if the document
holds a stretch within ``MAX_EDITS`` of the item's length by exact edit distance.

White space counts as one space and A-Z as lower case. An item shorter than ``SHORTEST`` bytes
leaves no room for a walk; it is found where it stands unedited, as whole words. Items under
``PHRASE`` bytes, a word or two, occur in any text and match nothing.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.words import LOWER, SPACE, U64, mix, prefix_sums, range_hash, text_blocks

SHORTEST = 32
PHRASE = 12
MAX_EDITS = 0.1
REPETITIONS = 5
#: Walks stop at these steps for a look-up; so many steps are sampled up to each.
GATES = ((16, 4), (44, 4))
TAIL_SAMPLES = 3
GRAM = 4
BIT = np.uint8(7)
LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SIZES = (32, 48, 64, 96, 128, 192, 256, 384, 512)
WORDS_APART = 3
#: Benchmark bytes held by a task at once; a larger benchmark takes more passes.
ITEM_BYTES = 4 << 20


def normalize(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with white space runs as one space, and each row's new offsets."""
    space = SPACE[data]
    low = LOWER[data]
    low[space] = 32
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    starts = offsets[:-1][offsets[:-1] < len(data)]
    keep[starts] = True
    place = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=place[1:])
    return low[keep], place[offsets]


def nearest(item: bytes, text: bytes, limit: int) -> int:
    """Smallest edit distance between ``item`` and any stretch of ``text``; over ``limit`` if above it."""
    if item in text:
        return 0
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best = full, 0, m, m
    for c in text:
        eq = masks.get(c, 0)
        diagonal = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | (~(diagonal | plus) & full), plus & diagonal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (~(diagonal | up) & full), up & diagonal
    return min(best, limit + 1)


def _grams(text: bytes | np.ndarray) -> np.ndarray:
    data = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text
    n = max(0, len(data) - GRAM + 1)
    out = np.zeros(n, np.uint32)
    for i in range(GRAM):
        out = (out << np.uint32(8)) | data[i : i + n]
    return out


def _slot(gate: np.ndarray) -> np.ndarray:
    return ((gate * U64(0xBF58476D1CE4E5B9)) >> U64(44)).astype(np.int64)


class ItemIndex:
    """Sampled keys of benchmark items, looked up for all windows of many documents."""

    def __init__(self, items: list[tuple[int, str]], repetitions: int = REPETITIONS, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        texts = pa.array([text for _, text in items], pa.large_string())
        self.items: list[tuple[int, bytes]] = []
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(dict)
        entries: list[tuple[int, int, int]] = []
        for first, end, data, offsets in text_blocks(texts):
            low, at = normalize(data, offsets)
            for i in range(end - first):
                own = low[at[i] : at[i + 1]].tobytes().strip(b" ")
                if len(own) < SHORTEST:
                    if len(own) >= PHRASE:
                        self.short[len(own)].setdefault(own, []).append(items[first + i][0])
                    continue
                number = len(self.items)
                self.items.append((items[first + i][0], own))
                words = [0, *(p + 1 for p, c in enumerate(own) if c == 32)]
                for start in words[::WORDS_APART]:
                    left = len(own) - start
                    if start == 0 or left >= max(SHORTEST, len(own) // 3):
                        entries.append((number, start, max(s for s in SIZES if s <= left)))
        self.sizes = sorted({size for *_, size in entries})
        steps = max([GATES[-1][0] + TAIL_SAMPLES, *(2 * s for s in self.sizes)])
        self.pad = steps + 1
        # Whether a step moves on is the top bit of an odd multiple of the character plus a shift.
        self.scale = rng.integers(0, 128, (repetitions, steps), dtype=np.uint8) * np.uint8(2) + np.uint8(1)
        self.shift = rng.integers(0, 256, (repetitions, steps), dtype=np.uint8)
        last = GATES[-1][0]
        self.samples = []
        for _ in range(repetitions):
            at = {"gates": [], **{s: np.sort(rng.choice(np.arange(last, max(last + TAIL_SAMPLES, int(2 * s - 2 * np.sqrt(2 * s)))), TAIL_SAMPLES, replace=False)).tolist() for s in self.sizes}}
            for begin, (end, count) in zip((0, *(g[0] for g in GATES)), GATES, strict=False):
                at["gates"] += (begin + rng.choice(end - begin, count, replace=False)).tolist()
            self.samples.append(at)
        self.short_hashes = {}
        for size, texts_of_size in self.short.items():
            ends = np.arange(1, len(texts_of_size) + 1) * size
            self.short_hashes[size] = np.sort(range_hash(prefix_sums(np.frombuffer(b"".join(texts_of_size), np.uint8)), ends - size, ends))
        joined = b"".join(own + bytes(self.pad) for _, own in self.items)
        base = np.cumsum([0, *(len(own) + self.pad for _, own in self.items)])
        data = np.frombuffer(joined, np.uint8)
        starts = np.array([base[n] + s for n, s, _ in entries], np.int64)
        self.doors, self.keys = [], []
        for r in range(repetitions):
            pointer, gate, doors = starts.copy(), np.zeros(len(starts), np.uint64), []
            for level in range(len(GATES)):
                self._walk(data, pointer, gate, r, level)
                doors.append(np.zeros(1 << 20, bool))
                doors[-1][_slot(gate)] = True
            self.doors.append(doors)
            known: dict[int, dict[int, list[tuple[int, int]]]] = {s: defaultdict(list) for s in self.sizes}
            keys = self._finish(data, pointer, gate, r)
            for e, (number, start, size) in enumerate(entries):
                known[size][int(keys[size][e])].append((number, start))
            self.keys.append({s: (np.array(sorted(k), np.uint64), dict(k)) for s, k in known.items()})
        self.grams = [_grams(own) for _, own in self.items]

    def _walk(self, data: np.ndarray, pointer: np.ndarray, gate: np.ndarray, r: int, level: int) -> None:
        """Walk all windows to the level's last step, adding the sampled characters to ``gate``."""
        for step in range(GATES[level - 1][0] if level else 0, GATES[level][0]):
            symbol = data.take(pointer)
            if step in self.samples[r]["gates"]:
                gate *= U64(0x9E3779B97F4A7C15)
                gate += symbol
            pointer += (symbol * self.scale[r, step] + self.shift[r, step]) >> BIT

    def _finish(self, data: np.ndarray, pointer: np.ndarray, gate: np.ndarray, r: int) -> dict[int, np.ndarray]:
        out = {s: gate.copy() for s in self.sizes}
        for step in range(GATES[-1][0], 1 + max((max(self.samples[r][s]) for s in self.sizes), default=-1)):
            symbol = data.take(pointer)
            for size in self.sizes:
                if step in self.samples[r][size]:
                    out[size] = mix(out[size] * U64(257) + symbol)
            pointer += (symbol * self.scale[r, step] + self.shift[r, step]) >> BIT
        return out

    def _holds(self, number: int, text: np.ndarray) -> bool:
        """Whether ``text`` has a stretch near enough to the item; each edit spoils ``GRAM`` short strings at most."""
        own = self.items[number][1]
        limit = int(MAX_EDITS * len(own))
        grams = self.grams[number]
        return np.isin(grams, _grams(text)).sum() >= len(grams) - GRAM * limit and nearest(own, text.tobytes(), limit) <= limit

    def _find_short(self, low: np.ndarray, at: np.ndarray, found: list[set[int]]) -> None:
        """Add the short items that stand in the texts with no letter or digit next to them."""
        if not self.short:
            return
        sums, bound = prefix_sums(low), np.ones(len(low) + 1, bool)
        bound[1:-1] = ~(LETTER[low[1:]] & LETTER[low[:-1]])
        bound[at] = True
        begins = np.flatnonzero(bound[: at[-1]])
        rows = np.searchsorted(at, begins, side="right") - 1
        for size, hashes in self.short_hashes.items():
            inside = begins + size <= at[rows + 1]
            inside[inside] = bound[begins[inside] + size]
            starts = begins[inside]
            own = range_hash(sums, starts, starts + size)
            hits = hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own
            for start, row in zip(starts[hits].tolist(), rows[inside][hits].tolist(), strict=True):
                found[row].update(self.short[size].get(low[start : start + size].tobytes(), ()))

    def find(self, column: pa.Array) -> pa.Array:
        """For each text the sorted ids of the items that it holds."""
        out: list[list[int]] = []
        for first, end, data, offsets in text_blocks(column, 1 << 20):
            low, at = normalize(data, offsets)
            low = np.concatenate((low, np.zeros(self.pad, np.uint8)))
            opens = np.ones(len(low) + 1, bool)
            np.equal(low, 32, out=opens[1:])
            opens[at[:-1]] = True
            begins = np.flatnonzero(opens[: at[-1]])
            rows = np.searchsorted(at, begins, side="right") - 1
            found: list[set[int]] = [set() for _ in range(end - first)]
            self._find_short(low, at, found)
            tried: set[tuple[int, int, int]] = set()
            for r, doors in enumerate(self.doors if self.items else []):
                left, pointer, gate = np.arange(len(begins)), begins.copy(), np.zeros(len(begins), np.uint64)
                for level, door in enumerate(doors):
                    self._walk(low, pointer, gate, r, level)
                    passed = np.flatnonzero(door[_slot(gate)])
                    left, pointer, gate = left[passed], pointer[passed], gate[passed]
                keys = self._finish(low, pointer, gate, r)
                for size, (sorted_keys, entries) in self.keys[r].items():
                    place = np.minimum(np.searchsorted(sorted_keys, keys[size]), len(sorted_keys) - 1)
                    for hit in np.flatnonzero(sorted_keys[place] == keys[size]):
                        window, row = int(begins[left[hit]]), int(rows[left[hit]])
                        for number, start in entries[int(keys[size][hit])]:
                            name, own = self.items[number]
                            if name in found[row] or (row, number, window - start) in tried:
                                continue
                            tried.add((row, number, window - start))
                            limit = int(MAX_EDITS * len(own))
                            low_end, high_end = max(int(at[row]), window - start - limit), min(int(at[row + 1]), window - start + len(own) + limit)
                            if self._holds(number, low[low_end:high_end]):
                                found[row].add(name)
            out += [sorted(x) for x in found]
        return pa.array(out, pa.list_(pa.int64()))


def item_slices(benchmark: DataFrame, id_col: str, text_col: str) -> list[list[tuple[int, str]]]:
    """The benchmark in slices of about ``ITEM_BYTES`` each."""
    items = benchmark.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // ITEM_BYTES
    return [[(row.id, row.text) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()] for i in range(passes)]


def _finder(index: ItemIndex):
    @F.arrow_udf("array<bigint>")
    def find(texts: pa.Array) -> pa.Array:
        return index.find(texts)

    return find


def contained_items(benchmark: DataFrame, text: str | Column, id_col: str = "item_id", text_col: str = "text") -> Column:
    """A column with the ids of all benchmark items that ``text`` holds (null text: none)."""
    parts = [_finder(ItemIndex(items))(text) for items in item_slices(benchmark, id_col, text_col)]
    return F.array_sort(F.array_distinct(F.flatten(F.array(*parts))))
