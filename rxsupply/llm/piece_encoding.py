"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from.

A model first normalizes text: it replaces prefixes by its compiled character map, the longest
match winning, mends white space and marks words. Here that step is done apart and notes where
each normalized character came from. The normalized text then goes to the model's own segmenter,
and the characters of each piece lead back to a span of bytes in the text as it was given.

The map is a double-array trie followed by the replacements. Its entries are read once per
process. Texts are cut between words for the segmenter, unless the vocabulary has pieces that
cross words, and each different word is segmented once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.words import prefix_sums, range_hash, text_blocks

MARK = "▁"
#: Different words that a process remembers before it starts anew.
KNOWN_WORDS = 1_500_000


def message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialized protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, data[at : at + size]
            at += size


def character_map(compiled: bytes) -> dict[str, str]:
    """All entries of a compiled character map: what stands in a text, and what replaces it."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
    texts = compiled[4 + size :]
    found, keys = {}, [b""]
    # Where the children of each known prefix begin; all prefixes of one length go together.
    base = np.array([(units[0] >> 10) << ((units[0] & 512) >> 6)])
    while len(keys):
        places = base[:, None] ^ np.arange(1, 256)
        inside = places < len(units)
        labels = np.where(inside, units[np.where(inside, places, 0)] & (1 << 31 | 255), 0)
        parent, child = np.nonzero(labels == np.arange(1, 256))
        node = places[parent, child]
        keys = [keys[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), child.tolist(), strict=True)]
        own = units[node]
        base = node ^ ((own >> 10) << ((own & 512) >> 6))
        for i in np.flatnonzero(own >> 8 & 1).tolist():
            start = int(units[base[i]] & 0x7FFFFFFF)
            found[keys[i].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return found


class Normalizer:
    """Normalizes a text as a model asks for and tells where each character came from."""

    def __init__(self, settings: dict[int, int | bytes], suffix: bool, symbols: list[str]) -> None:
        self.rules = character_map(settings.get(2, b""))
        self.prefix, self.strip, self.escape, self.suffix = bool(settings.get(3, 1)), bool(settings.get(4, 1)), bool(settings.get(5, 1)), suffix
        self.symbols = set(symbols)
        # Where a replacement may begin: at a one-character key, or at two characters that begin a longer one.
        single = {k for k in self.rules if len(k) == 1}
        first, second = ({k[i] for k in self.rules if len(k) > 1} for i in (0, 1))

        def one_of(characters: set[str]) -> str:
            return f"[{''.join(map(re.escape, sorted(characters)))}]"

        parts = [re.escape(s) for s in sorted(symbols, key=len, reverse=True)]
        parts += [one_of(single)] if single else []
        parts += [f"{one_of(first)}(?={one_of(second)})"] if first else []
        self.start = re.compile("|".join(parts)) if parts else None
        self.longest = max(map(len, self.rules), default=0)

    def edits(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Start, end and replacement of what the character map changes."""
        at = 0
        while self.start and (match := self.start.search(text, at)):
            at = match.start()
            if match[0] in self.symbols:
                at = match.end()
                continue
            for end in range(min(len(text), at + self.longest), at, -1):
                if text[at:end] in self.rules:
                    yield at, end, self.rules[text[at:end]]
                    break
            else:
                end = at + 1
            at = end

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalized text and the source byte at which each of its characters begins, the end last."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        source = np.concatenate(([0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), dtype=np.int64)))
        parts, origins, at = [], [], 0
        for start, end, new in self.edits(text):
            parts += [text[at:start], new]
            origins += [source[at:start], np.full(len(new), source[start])]
            at = end
        if parts:
            text = "".join([*parts, text[at:]])
            origin, close = np.concatenate([*origins, source[at:-1]]), source[-1]
        else:
            origin, close = source[:-1], source[-1]
        if self.strip:
            blank = np.frombuffer(text.encode("utf-32-le"), "<u4") == 32
            kept = ~(blank & np.concatenate(([True], blank))[:-1])
            text, origin = "".join(np.array(list(text), object)[kept]), origin[kept]
            # At the end, marks that stand in the text itself go as spaces do.
            size = len(text.rstrip(f" {MARK}" if self.escape else " "))
            close = origin[size] if size < len(origin) else close
            text, origin = text[:size], origin[:size]
        if not text:
            return "", np.array([close])
        space = MARK if self.escape else " "
        text = text.replace(" ", space)
        if self.prefix and self.suffix:
            text, origin = text + space, np.append(origin, close)
        elif self.prefix:
            text, origin = space + text, np.concatenate((origin[:1], origin))
        return text, np.append(origin, close)


class Encoder:
    """A SentencePiece model whose pieces keep their source bytes; it needs byte fallback."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        fields = list(message(model))
        training, settings = (dict(field for number, value in fields if number == wanted for field in message(value)) for wanted in (2, 3))
        pieces = [dict(message(value)) for number, value in fields if number == 1]
        names = [p[1].decode() for p in pieces]
        kinds = np.array([p.get(3, 1) for p in pieces])
        if not (kinds == 6).any():
            raise ValueError("the model has no byte pieces")
        self.normalize = Normalizer(settings, bool(training.get(24, 0)), [n for n, k in zip(names, kinds, strict=True) if k == 4])
        self.whole = SentencePieceProcessor(model_proto=model)
        # A later copy of the normalizer's settings wins: no map, prefix, stripping or marks.
        self.segmenter = SentencePieceProcessor(model_proto=model + b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00")
        self.length = np.array([len(n) if k in (1, 4, 5) else 0 for n, k in zip(names, kinds, strict=True)])
        self.byte = np.array([int(n[3:5], 16) if k == 6 else -1 for n, k in zip(names, kinds, strict=True)])
        self.joins = any(re.search(f"[^{MARK}]{MARK}", n) for n in names) or not self.normalize.escape
        self.forget()

    def forget(self) -> None:
        """Known words: sorted hashes, and where each one's ids lie in ``ids``."""
        self.keys, self.at, self.count, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """How many characters end with each piece; of one written as bytes, the last byte holds it."""
        byte = self.byte[ids]
        goes_on = np.append((byte[1:] >= 0x80) & (byte[1:] < 0xC0), False)
        return np.cumsum(np.where((byte >= 0) & ~goes_on, 1, self.length[ids]))

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Segment new words: in one text where they are sure not to join, else one by one."""
        alone = np.array([self.joins or w[0] != MARK or w[-1] == MARK for w in words])
        joined = [w for w, a in zip(words, alone, strict=True) if not a]
        parts = [np.array(self.segmenter.encode(w), np.int32) for w, a in zip(words, alone, strict=True) if a]
        ids = np.array(self.segmenter.encode("".join(joined)), np.int32)
        borders = np.searchsorted(self.ends(ids), np.cumsum([len(w) for w in joined], dtype=np.int64)) + 1 if joined else np.zeros(0, np.int64)
        count = np.concatenate((np.diff(borders, prepend=0), np.array([len(p) for p in parts], np.int64)))
        keys, at = np.concatenate((keys[~alone], keys[alone])), len(self.ids) + np.cumsum(count) - count
        order = np.argsort(keys)
        place = np.searchsorted(self.keys, keys[order])
        self.keys, self.at, self.count = (np.insert(old, place, new[order]) for old, new in ((self.keys, keys), (self.at, at), (self.count, count)))
        self.ids = np.concatenate((self.ids, ids, *parts))

    def segment(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of normalized texts."""
        raw = [text.encode() for text in texts]
        offsets = np.cumsum([0, *map(len, raw)])
        joined = b"".join(raw)
        data = np.frombuffer(joined, np.uint8)
        if not len(data):
            return [np.zeros(0, np.int32)] * len(texts)
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        cut = np.zeros(len(data) + 3, bool)
        if not self.joins:
            mark = np.zeros(len(data) + 3, bool)
            mark[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
            cut[:-3] = mark[3:] & ~mark[:-3]
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut[: len(data)])
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(range_hash(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[place] != keys)
        if len(new):
            self.learn(keys[new], [joined[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            place = np.searchsorted(self.keys, keys)
        length, base = self.count[place][which], self.at[place][which]
        until = np.cumsum(length)
        ids = self.ids[np.arange(until[-1]) + np.repeat(base - until + length, length)]
        borders = np.concatenate(([0], until))[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each text's ids, the end id last, and the source bytes at which they begin, the text's end last."""
        normal = [self.normalize(text) for text in texts]
        end, out = np.int32(self.whole.eos_id()), []
        for ids, (_, origin) in zip(self.segment([text for text, _ in normal]), normal, strict=True):
            places = np.concatenate(([0], self.ends(ids), [len(origin) - 1]))
            out.append((np.append(ids, end), origin[places]))
        return out


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32)))


def encode(documents: DataFrame, model: bytes, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, offsets`` per document; ``model`` is the content of a model file.

    With ``decoded``, what the ids give when they are decoded is added in the same pass, so that
    encoded documents needn't be sent to Python again (see :func:`decode`).

    ``ids`` ends with the end id. Piece k comes from the bytes ``offsets[k]`` to ``offsets[k + 1]``
    of the text in UTF-8; a marked space that the model puts before a text comes from none. A null
    text counts as an empty one, which gives the end id alone, and bytes that aren't UTF-8 as the
    replacement character. Repeated rows stay.
    """

    names = ["id", "ids", "offsets", *(["decoded"] if decoded else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for first, end, *_ in text_blocks(batch.column("text")):
                found = own.encode(batch.column("text")[first:end].to_pylist())
                columns = [batch.column("id")[first:end], *(_lists([f[i] for f in found]) for i in (0, 1))]
                if decoded:
                    columns.append(pa.array([own.whole.decode(ids.tolist()) for ids, _ in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    text = F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return documents.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text")).mapInArrow(run, f"id bigint, ids array<int>, offsets array<int>{', decoded string' if decoded else ''}")


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its ids, null where they are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model).whole
        for batch in batches:
            texts = [own.decode(ids.as_py()) if ids.is_valid else None for ids in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{columns}, decoded string")
