"""Number expressions for Brazilian-formatted text ('R$ 1.234,56', '1.234,5678')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def br_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Brazilian number to an exact decimal.

    Drops the currency symbol, every kind of white space and every dot, then reads the
    comma as the decimal point. Blank or unparsable text is null; a leading minus stays.
    So 'R$ 1.234,56' is 1234.56 and '1.5' is 15.
    """
    t = F.regexp_replace(_col(c), r"(?U)R\$|\s|\.", "")
    t = F.regexp_replace(t, ",", ".")
    return t.try_cast(f"decimal({precision},{scale})")


def mixed_decimal(c: Column | str, precision: int = 18, scale: int = 2, default: float | None = 0) -> Column:
    """Number written in either style: Brazilian rule when a comma is present, else as is.

    A trailing ' P' marker is dropped first. Blank or bad text gives ``default``.
    """
    t = F.regexp_replace(_col(c), r"(?U)\s*P\s*$", "")
    t = F.regexp_replace(t, r"(?U)\s", "")
    parsed = F.when(
        F.instr(t, ",") > 0, F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    ).otherwise(t).try_cast(f"decimal({precision},{scale})")
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(f"decimal({precision},{scale})"))


def to_long(c: Column | str) -> Column:
    """Whole-number text to a long; anything else is null."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "").try_cast("bigint")


def percent_rate(c: Column | str) -> Column:
    """Percent text such as '1,1000 %' to a fraction (0.011) as a double."""
    t = F.regexp_replace(_col(c), r"(?U)%|\s", "")
    return (br_decimal(t, 18, 8) / F.lit(100)).cast("double")
