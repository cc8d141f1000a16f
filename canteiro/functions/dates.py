"""Date expressions for day-first ERP text ('16/06/2025', '16/06/2025 14:02:33')."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def br_date(c: Column | str) -> Column:
    """Day-first d/M/yyyy text to a date; a trailing time is ignored and junk is null."""
    day_part = F.substring_index(F.regexp_replace(_col(c), r"(?U)^\s+", ""), " ", 1)
    return F.try_to_date(day_part, "d/M/yyyy")


def br_timestamp(c: Column | str) -> Column:
    """Day-first text with an optional H:mm[:ss] time to a timestamp without zone."""
    t = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("d/M/yyyy H:mm:ss")),
        F.try_to_timestamp(t, F.lit("d/M/yyyy H:mm")),
        F.try_to_timestamp(t, F.lit("d/M/yyyy")),
    ).cast("timestamp_ntz")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed days from start to end as an int; null when either is null."""
    return F.datediff(_col(end), _col(start)).cast("int")


def next_monday_if_weekend(d: Column | str) -> Column:
    """Saturday and Sunday move to the following Monday; other dates are kept."""
    d = _col(d)
    return F.when(F.dayofweek(d).isin(1, 7), F.next_day(d, "Mon")).otherwise(d)


def is_weekend(d: Column | str) -> Column:
    """True for Saturday or Sunday; false otherwise and for null."""
    return F.coalesce(F.dayofweek(_col(d)).isin(1, 7), F.lit(False))


# Portuguese three-letter month abbreviations, January to December.
MONTH_ABBREV_PT = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]


def month_label(year: int, month: int) -> str:
    """'jan_25' style label for a year and month."""
    return f"{MONTH_ABBREV_PT[month - 1]}_{year % 100:02d}"


def accounting_period(d: Column | str) -> dict[str, Column]:
    """Columns of the accounting period before the month of ``d``: its first and last day
    and its labels 'MM/yyyy', 'MM.yyyy' and 'jan/25'."""
    first = F.trunc(F.add_months(_col(d), -1), "month")
    abbrev = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREV_PT]), F.month(first))
    return {
        "inicio_periodo": first,
        "fim_periodo": F.last_day(first),
        "periodo_barra": F.date_format(first, "MM/yyyy"),
        "periodo_ponto": F.date_format(first, "MM.yyyy"),
        "periodo_rotulo": F.concat(abbrev, F.lit("/"), F.date_format(first, "yy")),
    }


def period_spine(entities: DataFrame, start, end, grain: str = "month") -> DataFrame:
    """Every entity row once per month (or year) from ``start`` to ``end`` inclusive, with
    the period's first and last day. Periods are generated per row with ``sequence``, so
    no join is needed and each entity's periods stay in its own task."""
    step = F.expr("interval 1 month") if grain == "month" else F.expr("interval 1 year")
    unit = "month" if grain == "month" else "year"
    lo = F.trunc(F.lit(start).cast("date"), unit)
    hi = F.trunc(F.lit(end).cast("date"), unit)
    spine = entities.withColumn("inicio_periodo", F.explode(F.sequence(lo, hi, step)))
    last = F.last_day(F.col("inicio_periodo")) if grain == "month" else F.date_sub(F.add_months(F.col("inicio_periodo"), 12), 1)
    return spine.withColumn("fim_periodo", last)
