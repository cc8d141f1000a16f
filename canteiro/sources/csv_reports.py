"""Delimited extract folders: many CSV files aligned by header name.

Extract pages do not always print their columns in the same order. Every file is read as
raw positional cells, each file's header line is found (the first record of the file),
and each row's cells are picked by the position of each column name in its own file's
header. Only the list of distinct column names (a few dozen) is collected, and each
file's name positions are looked up once per file. What is known of each file, a few hundred
bytes, is broadcast, so the rows themselves are never shuffled. A cheap text read of the first lines
sizes the CSV schema, since parsing cost grows with its width. No file at all is an error.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def scan_csv_reports(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ";",
    encoding: str = "UTF-8",
    recursive: bool = True,
) -> DataFrame:
    """Rows of every CSV file under ``paths`` with columns aligned by header name.

    Adds ``source_file`` (the file name) and ``row_no`` (0-based record index in the
    file; the header is record 0). Values stay text; empty fields are null.
    """
    def read(width: int) -> DataFrame:
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
        raw = (
            spark.read.schema(schema)
            .option("sep", sep)
            .option("header", False)
            .option("encoding", encoding)
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("recursiveFileLookup", recursive)
            .csv(src)
        )
        return raw.select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("source_file"),
            F.monotonically_increasing_id().alias("_seq"),
            *[F.col(f"_c{i}") for i in range(width)],
        )

    def cells(rows: DataFrame) -> Column:
        return F.array(*[F.col(c) for c in rows.columns if c.startswith("_c")])

    def per_file(rows: DataFrame) -> DataFrame:
        # A multi-line CSV file is never split: one task reads it whole and in order, so its
        # records carry consecutive ids from its first record, the header. The first id per
        # file is a map-side combined aggregate of longs; only header records are joined.
        firsts = rows.groupBy(F.col("_path").alias("_p")).agg(F.min("_seq").alias("_first"))
        head = rows.join(F.broadcast(firsts), (F.col("_path") == F.col("_p")) & (F.col("_seq") == F.col("_first")))
        return head.select(
            "_path",
            "_first",
            F.transform(cells(rows), lambda x: F.regexp_replace(F.regexp_replace(x, BOM, ""), r"(?U)^\s+|\s+$", "")).alias(
                "_header"
            ),
        )

    src = paths if isinstance(paths, str) else list(paths)
    lines = (
        spark.read.option("recursiveFileLookup", recursive)
        .option("encoding", encoding)
        .text(src)
        .where(F.col("_metadata.file_block_start") == 0)
        .select(F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_seq"), "value")
    )
    if not lines.inputFiles():
        raise FileNotFoundError(f"no CSV files under {paths!r}")
    # Parsing cost grows with the schema width, so the header pass starts from the separators of
    # each file's first line, found with a cheap text read (the lowest id in the split that starts
    # the file). A quoted line break can hide more cells; the pass then repeats with more.
    first_ids = lines.groupBy(F.col("_path").alias("_p")).agg(F.min("_seq").alias("_first"))
    first_lines = lines.join(F.broadcast(first_ids), (F.col("_path") == F.col("_p")) & (F.col("_seq") == F.col("_first")))
    widest = first_lines.agg(F.max(F.size(F.split("value", re.escape(sep))))).first()[0] or 1
    cells_read, found = int(widest) + 16, []
    while not found or max(r.pos for r in found) >= cells_read - 16:
        cells_read += 16 if not found else cells_read
        # Only the distinct column names and their furthest position reach the driver.
        found = (
            per_file(read(cells_read))
            .select(F.posexplode("_header").alias("pos", "n"))
            .where(F.col("n").isNotNull() & (F.col("n") != ""))
            .groupBy("n")
            .agg(F.max("pos").alias("pos"))
            .collect()
        )
        if not found:
            break
    names = sorted(r.n for r in found)
    width = max([r.pos + 1 for r in found], default=1)
    # The data pass parses only as many cells as the widest header names.
    rows = read(width)
    # Each file's position of every name is looked up once per file, not once per row.
    files = per_file(rows).select(
        "_path", "_first", F.array(*[F.array_position("_header", n).cast("int") for n in names]).alias("_idx")
    )
    data = rows.join(F.broadcast(files), "_path").where(F.col("_seq") > F.col("_first")).withColumn("_cells", cells(rows))
    data = data.withColumn("row_no", (F.col("_seq") - F.col("_first")).cast("bigint"))
    picked = []
    for k, n in enumerate(names):
        pos = F.get(F.col("_idx"), k)
        picked.append(F.when(pos > 0, F.get(F.col("_cells"), pos - 1)).alias(n))
    return data.select("source_file", "row_no", *picked)
