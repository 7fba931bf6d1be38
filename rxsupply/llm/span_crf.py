"""Find personal data: exact patterns, and spans that a semi-Markov model adds.

Fixed patterns give the base spans (``base_spans``). They miss what is written a little
differently, such as a phone number without its plus sign. A semi-Markov conditional random
field scores whole candidate spans by features that no single character shows: how many
digits a span holds, how they are grouped, which marks join them, what stands beside it. Only
stretches of words with a digit or an at sign ("islands") are read. Dynamic programming over
an island chooses borders and kinds together, an entity being at most ``LONGEST`` pieces long.

The model learns from the corpus: base spans of islands are its labels, phone spans also
without the plus sign. An island's shape leaves out which letters and digits it has, and a
digest is one shape whatever it holds. Of each set of kinds that islands are labelled with, and
of unlabelled ones, the model sees the ``SHAPES`` most frequent shapes, so that what is common
in a large corpus takes no place from the other kinds.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxsupply.llm.words import text_blocks
from rxsupply.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
LONGEST = 14
SHAPES = 400
STEPS, RATE, DECAY = 80, 0.5, 0.0002

Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD, _TOLD = re.compile(r"\S+"), re.compile(r"[0-9@]")
_DIGEST = re.compile(r"(?<![0-9A-Za-z])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[0-9A-Za-z]{16,}")
_PIECE = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
_SIGNS = np.zeros(256, bool)
_SIGNS[[*range(48, 58), 64]] = True


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else (2 * int(d)) % 10 + (d > "4") for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _octets(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind; per kind the leftmost ones that don't overlap."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            out.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    out += [(*m.span(), "ip") for m in _IP.finditer(text) if _octets(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            out.append((*m.span(), "card"))
    out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def islands(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words with a digit or at sign, one character apart; brackets next to them belong to the word."""
    start = end = -1
    for m in _WORD.finditer(text):
        if not _TOLD.search(m[0]):
            continue
        if m.start() == end + 1 and start >= 0:
            end = m.end()
            continue
        if start >= 0:
            yield start, end
        start, end = m.span()
    if start >= 0:
        yield start, end


def _features(text: str, left: str, right: str) -> list[float]:
    digits = _digits(text)
    n, groups = len(digits), len(re.findall("[0-9]+", text))
    letters, marks = any(c.isalpha() for c in text), set(re.sub("[0-9A-Za-z]", "", text))
    return [float(x) for x in (
        1, n == 0, n < 7, 7 <= n <= 8, 9 <= n <= 15, n > 15, letters, text.count("@") == 1, "@" in text and "." in text.rpartition("@")[2], marks == {"."},
        groups == 4 and marks == {"."} and not letters and _octets(text), text[0] == "+", text[0] == "(", text[0].isalnum(), text[-1].isalnum(), bool(marks - set("+-() .@")),
        " " in marks, "(" in marks and ")" in marks, 12 <= n <= 19 and not letters and marks <= set(" -") and luhn(digits), groups >= 3 and not letters and "@" not in marks,
        left.isalnum() or left in "+@.-(_=", right.isalnum() or right in "@-_=",
    )]


class Lattice:
    """All candidate spans of an island with their features."""

    def __init__(self, text: str) -> None:
        self.borders = [m.start() for m in _PIECE.finditer(text)] + [len(text)]
        n = len(self.borders) - 1
        self.spans = [(i, j) for j in range(1, n + 1) for i in range(max(0, j - LONGEST), j) if not text[self.borders[i]].isspace() and not text[self.borders[j] - 1].isspace()]
        around = f" {text} "
        self.x = np.array([_features(text[a:b], around[a], around[b + 1]) for a, b in ((self.borders[i], self.borders[j]) for i, j in self.spans)]).reshape(len(self.spans), -1)
        self.by_end: list[list[int]] = [[] for _ in range(n + 1)]
        for k, (_, j) in enumerate(self.spans):
            self.by_end[j].append(k)

    def best(self, weights: np.ndarray) -> list[tuple[int, int, str]]:
        """Borders and kinds of the entities in the best segmentation; a piece outside scores 0."""
        scores = self.x @ weights.T
        kind, value = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        total, chosen = [0.0], [-1]
        for j in range(1, len(self.borders)):
            top, pick = total[j - 1], -1
            for k in self.by_end[j]:
                if (s := total[self.spans[k][0]] + value[k]) > top:
                    top, pick = s, k
            total.append(top), chosen.append(pick)
        out, j = [], len(self.borders) - 1
        while j > 0:
            k = chosen[j]
            if k < 0:
                j -= 1
                continue
            i = self.spans[k][0]
            out.append((self.borders[i], self.borders[j], KINDS[kind[k]]))
            j = i
        return out[::-1]

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each candidate span and kind under the model."""
        scores = self.x @ weights.T
        whole = np.logaddexp.reduce(scores, axis=1).tolist() if len(scores) else []
        n = len(self.borders) - 1
        ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = back[n] = 0.0
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[self.spans[k][0]] + whole[k] for k in self.by_end[j])])
        for j in range(n, 0, -1):
            back[j - 1] = np.logaddexp(back[j - 1], back[j])
            for k in self.by_end[j]:
                i = self.spans[k][0]
                back[i] = np.logaddexp(back[i], whole[k] + back[j])
        first, last = (np.array([s[e] for s in self.spans], int) for e in (0, 1))
        return np.exp(scores + (ahead[first] + back[last] - ahead[n])[:, None])


def learn(examples: list[tuple[str, list[Span]]]) -> np.ndarray:
    """Weights per kind and feature that make the examples' spans likely."""
    lattices = [Lattice(text) for text, _ in examples]
    weights = np.zeros((len(KINDS), len(_features("0", "", ""))))
    weights[:, 0] = -2.0
    held = np.zeros_like(weights)
    for lattice, (_, spans) in zip(lattices, examples, strict=True):
        place = {(lattice.borders[i], lattice.borders[j]): k for k, (i, j) in enumerate(lattice.spans)}
        for start, end, kind in spans:
            if (k := place.get((start, end))) is not None:
                held[KINDS.index(kind)] += lattice.x[k]
    speed = np.full_like(weights, 1e-6)
    for _ in range(STEPS if examples else 0):
        slope = held - DECAY * len(examples) * weights
        for lattice in lattices:
            slope -= lattice.expected(weights).T @ lattice.x
        speed += slope**2
        weights += RATE * slope / np.sqrt(speed)
    return weights


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The base spans, and these with the model's spans that touch none of them."""
    base = base_spans(text)
    more = []
    for start, end in islands(text):
        if not any(a <= start and end <= b for a, b, _ in base):
            more += [(start + a, start + b, kind) for a, b, kind in Lattice(text[start:end]).best(weights)]
    if not more:
        return base, base
    free, at, reach = [], 0, 0
    for span in sorted(more):
        while at < len(base) and base[at][0] < span[1]:
            reach, at = max(reach, base[at][1]), at + 1
        if reach <= span[0]:
            free.append(span)
    return base, sorted([*base, *free], key=lambda s: (s[0], KINDS.index(s[2])))


def _telling(column: pa.Array) -> Iterator[tuple[int, str | None]]:
    """Row number and text; None where a text has neither digit nor at sign."""
    for first, end, data, offsets in text_blocks(column):
        seen = np.concatenate(([0], np.cumsum(_SIGNS[data])))[offsets]
        for row in range(end - first):
            told = seen[row + 1] > seen[row]
            yield first + row, data[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8", "replace") if told else None


def _shape(island: str) -> str:
    return re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]", "9", _DIGEST.sub("#", island))))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, seen = {}, Counter()
        for _, text in _telling(batch.column(0)):
            if text is None:
                continue
            base = base_spans(text)
            for start, end in islands(text):
                if end - start > 200:
                    continue
                own = text[start:end]
                labels = [(a - start, b - start, kind) for a, b, kind in base if start <= a and b <= end]
                shape = _shape(own) + str([k for *_, k in labels])
                seen[shape] += 1
                rows.setdefault(shape, (own, ";".join(f"{a}:{b}:{k}" for a, b, k in labels), " ".join(sorted({k for *_, k in labels}))))
        if rows:
            columns = [list(rows), *zip(*rows.values(), strict=True), [seen[shape] for shape in rows]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shape", "island", "labels", "kinds", "n"])


def train(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Fit the model to islands of the documents, one of each shape, the ``SHAPES`` most frequent ones of each set of kinds."""
    found = documents.select(F.col(text_col).alias("text")).mapInArrow(_examples, "shape string, island string, labels string, kinds string, n bigint")
    shapes = found.groupBy("kinds", "shape").agg(F.min(F.struct("island", "labels")).alias("one"), F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("kinds").orderBy(F.desc("n"), "shape"))
    rows = shapes.withColumn("place", place).where(F.col("place") <= SHAPES).orderBy("kinds", "place").select("one.*").collect()
    examples = []
    for row in rows:
        spans = [(int(a), int(b), kind) for a, b, kind in (s.split(":") for s in row.labels.split(";") if s)]
        kept: list[Span] = []
        for span in spans:
            if not kept or span[0] >= kept[-1][1]:
                kept.append(span)
        examples.append((row.island, kept))
        if len(kept) == 1 and kept[0][2] == "phone" and row.island[kept[0][0]] == "+":
            start, end, _ = kept[0]
            examples.append((row.island[:start] + row.island[start + 1 :], [(start, end - 1, "phone")]))
    return learn(examples)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``, the count of each kind's base spans, ``base_sha256`` and ``spans``.

    Spans are written ``kind:start:end`` in code points. Null texts count as empty; every row
    of the input, repeated ones too, gives one row.
    """
    checkpoint_root(documents.sparkSession)
    weights = train(documents, text_col)
    counts = [f"n_{kind}" for kind in KINDS]
    nothing = hashlib.sha256(b"").hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            found, digests, written = np.zeros((len(KINDS), n), np.int64), [nothing] * n, [""] * n
            for row, text in _telling(batch.column(1)):
                if text is None:
                    continue
                base, spans = all_spans(text, weights)
                for *_, kind in base:
                    found[KINDS.index(kind), row] += 1
                digests[row], written[row] = hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in found), pa.array(digests), pa.array(written)], names=["id", *counts, "base_sha256", "spans"])

    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id bigint, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string")
