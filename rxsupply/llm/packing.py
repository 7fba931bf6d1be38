"""Token ids of documents packed into fixed-length training sequences.

Each document is tokenized whole and closed by an end token. A document longer than a
sequence is cut into pieces that follow each other without loss. Pieces are packed by best
fit decreasing: from the longest on, each goes to the open sequence with the least room that
still holds it. A segment tree over room sizes finds that sequence in a number of steps that
depends on the sequence length only. A task packs its documents in groups of about
``GROUP_TOKENS`` tokens, which bounds its memory; no rows move between tasks.

Each output row is one sequence, so the rows' ``input_ids`` stack into an id matrix:

* ``input_ids``: little-endian unsigned 16-bit ids, padded with the end token to full length;
* ``cu_seqlens``: cumulative lengths of the segments, from 0 to the number of real tokens;
* ``position_resets``: where position ids start again from 0 (every segment, and the padding);
* ``doc_ids`` and ``doc_offsets``: each segment's document, and its first token's place in it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.words import SPACE, prefix_sums, range_hash, text_blocks

SEQUENCE_LENGTH = 2048
GROUP_TOKENS = 4 << 20
BATCH_ROWS = 256
CACHED_WORDS = 400_000
#: First bytes of characters that can't be white space of any script.
CERTAIN = ~SPACE
CERTAIN[[*range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = False
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"


class Tokenizer:
    """Byte-level BPE over whole texts that encodes each distinct word once.

    Pieces of the split pattern never cross a single space between two words, so texts are
    cut there and the ids of the parts joined.
    """

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = len(table)
        if self.end > np.iinfo(np.uint16).max:
            raise ValueError("ids must fit 16 bits")
        self.sizes = np.zeros(self.end, np.int64)
        for token, rank in table.items():
            self.sizes[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        """Known words: sorted hashes, and where each one's ids lie in ``ids``."""
        self.keys, self.at, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def _ids(self, words: list[bytes]) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(b"".join(words).decode("utf-8", "replace")), np.uint16)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Add new words. Those after a space are encoded in one text, whose ids give back the
        words' borders by their lengths in bytes; the few others might join and go one by one."""
        alone = np.array([w[0] != 32 or len(w) < 2 or not CERTAIN[w[1]] for w in words])
        joined = [w for w, a in zip(words, alone, strict=True) if not a]
        parts = [self._ids([w]) for w, a in zip(words, alone, strict=True) if a]
        ids = self._ids(joined)
        borders = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w) for w in joined], dtype=np.int64)) + 1
        count = np.concatenate((np.diff(borders, prepend=0), np.array([len(p) for p in parts], np.int64)))
        keys = np.concatenate((self.keys, keys[~alone], keys[alone]))
        at, count = np.concatenate((self.at, len(self.ids) + np.cumsum(count) - count)), np.concatenate((self.count, count))
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.count, self.ids = keys[order], at[order], count[order], np.concatenate((self.ids, ids, *parts))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each row's text, the end token last."""
        rows = len(offsets) - 1
        if not len(data):
            return [np.array([self.end], np.uint16)] * rows
        if len(self.keys) > CACHED_WORDS:
            self._forget()
        word = ~SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & word[:-2] & CERTAIN[data[2:]]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        cut[inner] = True
        before = inner[inner > 0] - 1
        cut[before] = cut[before] & (offsets[np.searchsorted(offsets, before)] == before)
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(range_hash(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(place == len(self.keys)) if not len(self.keys) else np.flatnonzero(self.keys[np.minimum(place, len(self.keys) - 1)] != keys)
        if len(new):
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            self._learn(keys[new], words)
            place = np.searchsorted(self.keys, keys)
        length, base = self.count[place][which], self.at[place][which]
        ends_at = np.cumsum(length)
        tokens = self.ids[np.arange(ends_at[-1]) + np.repeat(base - ends_at + length, length)]
        borders = np.concatenate(([0], ends_at))[np.searchsorted(starts, offsets)]
        return [np.append(tokens[borders[i] : borders[i + 1]], np.uint16(self.end)) for i in range(rows)]


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


class RoomTree:
    """Open sequences by free room; finds the least room of at least a given size."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        node = room + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        node = least + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.count[node] -= 1
            node >>= 1
        return room, self.bins[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence; no piece may be longer than ``capacity``."""
    tree, packed = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[piece]
        found = tree.take(size) if size < capacity else None
        room, number = found or (capacity, len(packed))
        if found is None:
            packed.append([])
        packed[number].append(piece)
        if room > size:
            tree.put(room - size, number)
    return packed


def _sequences(pieces: list[tuple[int | None, int, np.ndarray]], length: int, end: int) -> Iterator[pa.RecordBatch]:
    """The packed pieces in batches of ``BATCH_ROWS``, so that a group's sequences never lie in memory together."""
    packed = best_fit_decreasing([len(p[2]) for p in pieces], length)
    for first in range(0, len(packed), BATCH_ROWS):
        yield _batch(pieces, packed[first : first + BATCH_ROWS], length, end)


def _batch(pieces: list[tuple[int | None, int, np.ndarray]], packed: list[list[int]], length: int, end: int) -> pa.RecordBatch:
    rows: list[list] = [[] for _ in range(6)]
    for chosen in packed:
        ids, sums = np.full(length, end, "<u2"), [0]
        for i in chosen:
            ids[sums[-1] : sums[-1] + len(pieces[i][2])] = pieces[i][2]
            sums.append(sums[-1] + len(pieces[i][2]))
        resets = sums if sums[-1] < length else sums[:-1]
        for column, value in zip(rows, (ids.tobytes(), sums[-1], sums, resets, [pieces[i][0] for i in chosen], [pieces[i][1] for i in chosen]), strict=True):
            column.append(value)
    types = (pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names=[part.split()[0] for part in SCHEMA.split(", ")])


def pack(documents: DataFrame, ranks: bytes, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packed sequences of all documents (see the module's columns).

    ``ranks`` is the content of a tokenizer's rank file. A null or empty text gives a segment
    with the end token alone. Repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, _, data, offsets in text_blocks(batch.column(1)):
                for row, tokens in enumerate(tokenizer.encode(data, offsets), first):
                    pieces += [(ids[row], at, tokens[at : at + length]) for at in range(0, len(tokens), length)]
                    held += len(tokens)
                if held >= GROUP_TOKENS:
                    yield from _sequences(pieces, length, tokenizer.end)
                    pieces, held = [], 0
        if pieces:
            yield from _sequences(pieces, length, tokenizer.end)

    return documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)
