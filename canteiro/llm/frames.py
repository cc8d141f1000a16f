"""Helpers that several operators share: reading, row ids and recovery points."""

from __future__ import annotations

import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Row ids leave so many bits to the place of a row in its file.
ROW_BITS = 40


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _as_stored(df: DataFrame) -> bool:
    """Whether each row of ``df`` is one row of a file, so that its place there tells it apart."""
    plan = df._jdf.queryExecution().analyzed().toString().splitlines()
    return all(re.match(r"[ :+-]*(Project|Filter|SubqueryAlias|Relation)\b", line) for line in plan)


def with_row(df: DataFrame, name: str = "row") -> DataFrame:
    """Number the rows for one reading. Spark may split files differently when it reads a table again, so save
    the result before it is used twice, or take ``numbered``."""
    return df.withColumn(name, F.monotonically_increasing_id())


def numbered(df: DataFrame) -> DataFrame:
    """The rows as ``row``, an id, and ``doc``, a struct of all their columns.

    Keys of the data may repeat or be null; this id does not. It is the place of the row in its file,
    so it stays the same however Spark splits the files when a table is read again. Rows
    that are not simply read from files are numbered in a saved copy.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc")
    try:
        place = df.metadataColumn("_metadata") if _as_stored(df) else None
        rows = place is not None and df.select(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"), whole)
    except AnalysisException:  # not a format that numbers its rows
        rows = False
    if not rows:
        return saved(with_row(df.select(whole)).select("row", "doc"))
    # One row per file: 16 MB for a million files.
    files = saved(rows.select("file").distinct()).withColumn("number", F.row_number().over(Window.orderBy("file")).cast("bigint"))
    return rows.join(F.broadcast(files), "file").select((F.shiftleft("number", ROW_BITS) + F.col("at")).alias("row"), "doc")


def unpacked(rows: DataFrame, columns: list[str], *new: str) -> DataFrame:
    """The ``columns`` of ``doc`` and the ``new`` ones. A new column takes the place of one of its name."""
    return rows.select(*[F.col("doc")[c].alias(c) for c in columns if c not in new], *new)


def saved(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and go on from that copy, so that a
    lost executor costs no more than the steps after it.

    The folder is the one the session names in ``spark.checkpoint.dir``. Only a local session
    may leave it unset; it then gets a temporary folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()
