"""Per-document statistics of whole texts, for rules and models over documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.words import text_blocks, word_hashes, word_spans

#: Statistics by name; shares are between 0 and 1, and 0 for an empty text.
STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "upper_share", "digit_share", "stop_share", "mark_share", "odd_mark_share",
    "marks_per_word", "high_share", "distinct_words", "top_word", "repeated_pairs", "lines_per_word", "distinct_lines", "short_lines",
)
_STOPS, _MARKS = b".,;:?'-", bytes(c for c in range(33, 127) if not chr(c).isalnum())


def _table(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(members)] = 1
    return table


_CLASSES = np.stack([
    _table(range(65, 91)), _table(range(48, 58)), _table(_STOPS), _table(_MARKS), _table([c for c in _MARKS if c not in _STOPS]), _table(range(128, 256)),
])


def _repeats(keys: np.ndarray) -> tuple[int, int]:
    """Number of distinct keys, and how often the most frequent one occurs."""
    if not len(keys):
        return 0, 0
    keys = np.sort(keys)
    cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    return len(cuts) - 1, int(np.diff(cuts).max())


def statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``text_key`` of each row with the ``STATISTICS`` of its whole text (null: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2)):
                words, at = word_hashes(data, offsets)
                starts, stops, _ = word_spans(data, offsets)
                lengths = stops - starts
                breaks = np.flatnonzero(data == 10)
                out = np.zeros((end - first, len(STATISTICS)))
                for i in range(end - first):
                    own = data[offsets[i] : offsets[i + 1]]
                    mine = words[at[i] : at[i + 1]]
                    if not len(mine):
                        continue
                    seen = np.bincount(own, minlength=256)
                    upper, digits, stop, marks, odd, high = (_CLASSES @ seen).tolist()
                    n, size = len(mine), int(lengths[at[i] : at[i + 1]].sum())
                    distinct, top = _repeats(mine)
                    pairs = mine[1:] * np.uint64(3) + mine[:-1]
                    ends = breaks[np.searchsorted(breaks, offsets[i]) : np.searchsorted(breaks, offsets[i + 1])]
                    edges = np.unique(np.concatenate(([at[i]], np.searchsorted(starts, ends), [at[i + 1]])))
                    per_line = np.diff(edges)
                    lines = np.add.reduceat(mine * (np.arange(n, dtype=np.uint64) - np.repeat(edges[:-1] - at[i], per_line).astype(np.uint64) + np.uint64(1)), edges[:-1] - at[i])
                    out[i] = (
                        np.log1p(len(own)), np.log1p(n), size / n, upper / size, digits / size, stop / size, marks / size, odd / size, odd / n, high / size,
                        distinct / n, top / n, 1 - _repeats(pairs)[0] / max(1, n - 1) if n > 1 else 0.0, len(lines) / n, _repeats(lines)[0] / len(lines), float((per_line < 4).mean()),
                    )
                ids = [batch.column(c).slice(first, end - first) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(c) for c in out.T.copy())], names=["id", "text_key", *STATISTICS])

    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, text_key bigint, " + ", ".join(f"{c} double" for c in STATISTICS))
