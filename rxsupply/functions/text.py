"""Text column functions: key cleaning, blank handling, case/accent folding, list rendering.

Every function returns a ``Column`` built from Spark's built-in expressions, so they stay
inside whole-stage codegen and can be pushed around freely by Catalyst.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as the Unicode White_Space property defines it, plus the
# ASCII information separators (0x1C-0x1F) that Python's str.strip() also removes.
# (?U) makes Java's \s follow the Unicode definition (NBSP, thin spaces, line separators...).
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# Key spellings that mean "no value" once trimmed (compared in lower case).
NULL_KEY_TOKENS = ("", "nan")


def _accent_table() -> tuple[str, str]:
    """Map each accented Latin letter to its base letter.

    Built by rule rather than listed: every code point of the Latin-1 Supplement, Latin
    Extended-A/B and Latin Extended Additional blocks whose canonical decomposition is one
    base letter plus combining marks maps to that base letter. Letters without such a
    decomposition (for example ``ø`` or ``ß``) stay as they are.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks, NBSP)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_key(c: Column | str) -> Column:
    """Trimmed key, or NULL when the trimmed text is NULL, empty or ``nan`` in any case."""
    k = strip_edges(c)
    return F.when(k.isNull() | F.lower(k).isin(*NULL_KEY_TOKENS), F.lit(None).cast("string")).otherwise(k)


def empty_to_null(c: Column | str) -> Column:
    """Exactly-empty text becomes NULL; any other text (blank included) is kept verbatim."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True when NULL, or empty after trimming spaces (SQL ``TRIM`` semantics)."""
    return F.coalesce(F.trim(_col(c)), F.lit("")) == ""


def fold(c: Column | str) -> Column:
    """Comparison key that ignores case and accents but keeps spaces and punctuation.

    Two texts are "the same" for grouping, distinct and equality filters when their folded
    keys are equal. The key is a plain string, so grouping on it stays a hash aggregate and
    equality predicates remain pushable, unlike a collated column.
    """
    return F.lower(F.translate(_col(c), _ACCENTED, _PLAIN))


def fold_literal(value: str | None) -> str | None:
    """Fold a Python string the same way :func:`fold` folds a column."""
    if value is None:
        return None
    return value.translate(str.maketrans(_ACCENTED, _PLAIN)).lower()


def list_text(c: Column | str) -> Column:
    """Render an array of strings as list text: ``['A', 'B']``, ``[]`` when empty, NULL when NULL."""
    arr = _col(c)
    quoted = F.transform(arr, lambda x: F.coalesce(F.concat(F.lit("'"), x, F.lit("'")), F.lit("None")))
    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    )
