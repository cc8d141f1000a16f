"""Order-dependent operators: first or last row per key, and dense ids in a given order.

Extracts carry their source position as ``(source_file, row_no)``. "First wins" and
"numbered in first-seen order" are defined on that position, never on scan order.

Both operators are built for skew. ``first_per_key`` is a grouped ``min_by``/``max_by`` on
a struct, so Spark combines map-side and a hot key costs one row per partition in the
shuffle. ``dense_ids`` numbers rows in bounded buckets: each bucket is numbered by its own
task and shifted by the row count of all earlier buckets, so no single task sees the
whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE_ORDER = ("source_file", "row_no")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = SOURCE_ORDER,
    keep: str = "first",
) -> DataFrame:
    """One row per key: the first (or last) in ``order``. Null keys compare equal.

    Keeps every column of the chosen row. Order columns must identify a row uniquely
    for the result to be deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    row = F.struct(*[F.col(c) for c in others])  # keys travel once, as the grouping columns
    by = F.struct(*[F.col(c) for c in order])
    pick = F.min_by(row, by) if keep == "first" else F.max_by(row, by)
    chosen = df.groupBy(*keys).agg(pick.alias("_row"))
    return chosen.select(*[F.col(c if c in keys else f"_row.{c}").alias(c) for c in df.columns])


def first_per_row_content(
    df: DataFrame, ignore: Sequence[str] = SOURCE_ORDER, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Drop exact repeats: rows equal in every column but ``ignore`` keep the first in order."""
    keys = [c for c in df.columns if c not in ignore]
    return first_per_key(df, keys, order)


def dense_ids(
    df: DataFrame,
    order: Sequence[str],
    id_col: str,
    bucket: Sequence[Column] | None = None,
    start: int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows ``start``.. in ``order`` without a single-task global sort.

    ``bucket`` are expressions whose ascending order agrees with ``order`` (coarser
    prefixes of it). Each bucket is numbered within its own window partition; offsets
    come from per-bucket counts, a table with one row per bucket. Numbering restarts for
    each value of the ``within`` columns. With no bucket each ``within`` group (or the
    whole input) is one window partition, which suits only small inputs such as code
    lists. Order columns sort ascending with nulls first.
    """
    sort = [F.col(c).asc_nulls_first() for c in order]
    if not bucket:
        w = Window.partitionBy(*within).orderBy(*sort) if within else Window.orderBy(*sort)
        return df.withColumn(id_col, (F.row_number().over(w) + (start - 1)).cast("bigint"))
    names = [f"_b{i}" for i in range(len(bucket))]
    keyed = df.withColumns({n: b for n, b in zip(names, bucket)})
    groups = [*within, *names]
    counts = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    bucket_sort = [F.col(n).asc_nulls_first() for n in names]
    running = (
        (Window.partitionBy(*within) if within else Window)
        .orderBy(*bucket_sort)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = counts.withColumn("_off", F.sum("_n").over(running) - F.col("_n")).drop("_n")
    cond = [keyed[g].eqNullSafe(offsets[g]) for g in groups]
    joined = keyed.join(offsets, cond, "inner").drop(*[offsets[g] for g in groups])
    inner = Window.partitionBy(*groups).orderBy(*sort)
    return joined.withColumn(
        id_col, (F.row_number().over(inner) + F.col("_off") + (start - 1)).cast("bigint")
    ).drop("_off", *names)


def source_buckets(rows_per_bucket: int = 100_000) -> list[Column]:
    """Bucket expressions for source order: the file, then fixed row-number ranges."""
    return [F.col("source_file"), F.floor(F.col("row_no") / rows_per_bucket)]
