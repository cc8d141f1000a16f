"""Text expressions: Unicode-aware trimming, code/name splitting, id extraction, booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with (?U) so that \s also covers no-break and other Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE_RUN = r"(?U)\s+"

# Marks that count as "yes" in permission matrices and flag columns (case-blind, trimmed).
TRUTHY = ["true", "1", "sim", "x"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim every kind of white space from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def norm_text(c: Column | str) -> Column:
    """Trim, upper-case and collapse inner white-space runs to one space."""
    return F.regexp_replace(F.upper(clean_text(c)), _ANY_SPACE_RUN, " ")


def upper_clean(c: Column | str) -> Column:
    """Trim and upper-case."""
    return F.upper(clean_text(c))


def fold(c: Column | str) -> Column:
    """Trim and lower-case, for case-blind joins."""
    return F.lower(clean_text(c))


def code_of(c: Column | str, sep: str = " - ") -> Column:
    """The code before the first separator as a long; null without a separator."""
    c = _col(c)
    return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, 1).try_cast("bigint"))


def name_of(c: Column | str, sep: str = " - ") -> Column:
    """The text after the first separator; the whole text when there is none."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substr(c, pos + len(sep))).otherwise(c)


def trailing_id(c: Column | str) -> Column:
    """The number in a trailing '(123)', as a long; null when absent."""
    return F.nullif(F.regexp_extract(_col(c), r"\((\d+)\)\s*$", 1), F.lit("")).try_cast("bigint")


def truthy(c: Column | str, marks: list[str] | None = None) -> Column:
    """True when the trimmed, lower-cased mark is one of the truthy marks; false otherwise."""
    marks = marks or TRUTHY
    return F.coalesce(fold(c).isin(marks), F.lit(False))


def digits_only(c: Column | str) -> Column:
    """Keep only the digits; an empty result is null."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))


def name_key(c: Column | str) -> Column:
    """Person name for matching: a trailing '(123)' code removed, trimmed, upper-cased."""
    return upper_clean(F.regexp_replace(_col(c), r"(?U)\s*\(\d+\)\s*$", ""))
