"""Read the landed Parquet tables of one load folder.

Each table lives at ``<base_dir>/<name>.parquet``. Reads are lazy, so column pruning and
filter pushdown reach the Parquet scan from whatever the job selects later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table as a lazy DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_grid(spark: SparkSession, base_dir: str, prefix: str | None = None) -> DataFrame:
    """The report grid table, optionally limited to files whose name starts with ``prefix``.

    The prefix filter is a ``startswith`` on ``source_file`` and is pushed to the scan.
    """
    grid = read_table(spark, base_dir, "report_lines")
    if prefix is not None:
        grid = grid.where(grid.source_file.startswith(prefix))
    return grid
