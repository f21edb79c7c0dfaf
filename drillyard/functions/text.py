"""Text cleaning rules.

Every rule returns a Column built from built-in functions, so it stays inside
whole-stage code generation. Vocabularies are small and fixed, so they compile
to ``CASE WHEN`` chains rather than joins.

Conventions used throughout the warehouse:

* ``trimmed(c)`` strips leading and trailing spaces only (tabs and carriage
  returns are kept), and
* ``normalized(c)`` is ``trimmed(c)`` upper-cased; vocabularies match on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnOrName) -> Column:
    """Strip leading and trailing spaces (only the space character)."""
    return F.trim(_col(c))


def normalized(c: ColumnOrName) -> Column:
    """Trimmed and upper-cased: the form vocabularies are matched on."""
    return F.upper(trimmed(c))


def map_synonyms(
    c: ColumnOrName,
    mapping: Mapping[str, Iterable[str]],
    fallback: str = "trim",
) -> Column:
    """Map spellings to one label; the first label whose spellings match wins.

    ``mapping`` is ``{label: spellings}`` where spellings are upper-case forms
    compared against ``normalized(c)``. Unknown values become the trimmed
    original (``fallback='trim'``), the normalized form (``'upper'``) or NULL
    (``'null'``).
    """
    key = normalized(c)
    expr = None
    for label, spellings in mapping.items():
        cond = key.isin(list(spellings))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if fallback == "trim":
        other = trimmed(c)
    elif fallback == "upper":
        other = key
    elif fallback == "null":
        other = F.lit(None).cast("string")
    else:
        raise ValueError(f"unknown fallback {fallback!r}")
    return other if expr is None else expr.otherwise(other)


def map_closed(c: ColumnOrName, mapping: Mapping[str, Iterable[str]], default: str) -> Column:
    """Closed vocabulary: matching spellings get their label, everything else
    (NULL included) gets ``default``."""
    key = normalized(c)
    expr = None
    for label, spellings in mapping.items():
        cond = key.isin(list(spellings))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def yes_no(c: ColumnOrName) -> Column:
    """``YES``/``Y`` (any case, padded) is ``Yes``; anything else is ``No``."""
    return map_closed(c, {"Yes": ["YES", "Y"]}, "No")


def map_prefix(c: ColumnOrName, prefixes: Sequence[tuple[str, str]]) -> Column:
    """First ``(prefix, label)`` whose upper-case prefix starts the normalized
    value wins; otherwise the trimmed value."""
    key = normalized(c)
    expr = None
    for prefix, label in prefixes:
        cond = key.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return trimmed(c) if expr is None else expr.otherwise(trimmed(c))


def ordinal_level(c: ColumnOrName, order: Sequence[str], default: int) -> Column:
    """Position (1-based) of ``c`` in ``order``, else ``default`` (NULL too)."""
    col = _col(c)
    expr = None
    for i, label in enumerate(order, start=1):
        cond = col == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def indicator_flag(
    c: ColumnOrName,
    values: Iterable[str],
    negate: bool = False,
    on_null: int = 0,
) -> Column:
    """0/1 flag: 1 when ``c`` is one of ``values`` (0 when ``negate``);
    ``on_null`` is the flag for a NULL value."""
    hit = _col(c).isin(list(values))
    yes, no = (0, 1) if negate else (1, 0)
    return (
        F.when(_col(c).isNull(), F.lit(on_null))
        .when(hit, F.lit(yes))
        .otherwise(F.lit(no))
    )


def normalize_phone(c: ColumnOrName, digits: int = 10) -> Column:
    """Keep the digits 0-9 only, then the last ``digits`` of them.

    Shorter numbers stay short, a value without digits becomes empty text and
    NULL stays NULL.
    """
    only = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.right(only, F.lit(digits))


def normalize_email(c: ColumnOrName) -> Column:
    """Trimmed and lower-cased; no validation."""
    return F.lower(trimmed(c))
