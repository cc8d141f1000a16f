"""Sinks: table sets, load-day snapshots, partitioned statements and Brazilian CSV."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.operators.dimensions import unseen_members


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Overwrite each table under ``out_dir/<name>``, in the given order.

    Returns each table read back from where it was written. Audits and later tables built
    on those frames start from the stored files, so they neither recompute the plan (and
    its shuffles) nor depend on a long lineage that a lost executor would have to replay.
    """
    spark = None
    written = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").format(fmt).save(path)
        spark = spark or df.sparkSession
        written[name] = spark.read.format(fmt).load(path)
    return written


def publish(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write a new version of several tables under ``out_dir`` and make all of them current at once.

    Each version has its own folder. Readers go by the list of finished versions, which gains a row
    as the last step, so a run that fails midway leaves the tables as they were. A table may be built
    from its own current version. Versions are kept; one writer at a time.
    """
    out_dir = out_dir.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    number = (_current_version(spark, out_dir) or (0, ""))[0] + 1
    folder = f"versao-{number}-{uuid.uuid4().hex[:8]}"
    written = write_tables(tables, f"{out_dir}/{folder}")
    finished = spark.range(1).select(F.lit(number).alias("versao"), F.lit(folder).alias("pasta"))
    finished.write.mode("append").parquet(f"{out_dir}/versoes")
    return written


def _current_version(spark: SparkSession, out_dir: str) -> tuple[int, str] | None:
    try:
        last = spark.read.schema("versao int, pasta string").parquet(f"{out_dir}/versoes").orderBy(F.desc("versao")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last and tuple(last)


def published(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """The current version of a table that ``publish`` has written, or None if there is none yet."""
    out_dir = out_dir.rstrip("/")
    current = _current_version(spark, out_dir)
    return current and spark.read.parquet(f"{out_dir}/{current[1]}/{name}")


def write_dimension(members: DataFrame, path: str, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add the members that the dimension stored at ``path`` lacks, and return it read back.

    Stored members keep their ids and attributes, so facts written earlier stay valid. New
    files are appended and none is rewritten, so a failed run leaves the table as it was. The
    first run stores all members.
    """
    reader = members.sparkSession.read.schema(members.schema)
    try:
        members = unseen_members(reader.parquet(path), members, keys, id_col)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    members.write.mode("append").parquet(path)
    return reader.parquet(path)


def replace_day(history: DataFrame | None, batch: DataFrame, as_of, day_col: str = "data_carga") -> DataFrame:
    """History after loading one day: every other day unchanged, that day replaced by the batch.

    Rerunning with the same batch gives the same history; an empty batch leaves the day empty.
    """
    batch = batch.withColumn(day_col, F.lit(as_of).cast("date"))
    if history is None:
        return batch
    return history.where(F.col(day_col).isNull() | (F.col(day_col) != F.lit(as_of).cast("date"))).unionByName(
        batch.select(*history.columns)
    )


def write_day_partition(batch: DataFrame, table_dir: str, as_of, day_col: str = "data_carga") -> str:
    """Overwrite the ``day_col=as_of`` partition folder of a snapshot table.

    The partition path is written explicitly, so an empty batch still replaces the day
    (a dynamic partition overwrite would leave the old files in place).
    """
    day = str(as_of)
    path = f"{table_dir.rstrip('/')}/{day_col}={day}"
    cols = [c for c in batch.columns if c != day_col]
    batch.select(*cols).write.mode("overwrite").parquet(path)
    return path


def to_br_text(df: DataFrame) -> DataFrame:
    """Render decimal and floating columns with a decimal comma and no thousands separator."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DecimalType, T.DoubleType, T.FloatType)):
            out.append(F.translate(F.col(f.name).cast("string"), ".", ",").alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def export_br_csv(df: DataFrame, path: str, decimal_comma: bool = True) -> str:
    """Overwrite a ';'-separated CSV folder with a header; decimals use a comma by default."""
    frame = to_br_text(df) if decimal_comma else df
    frame.write.mode("overwrite").option("header", True).option("sep", ";").csv(path)
    return path


def format_br_amount(c) -> "F.Column":
    """1234567.5 to '1.234.567,50', for printed statements."""
    return F.translate(F.format_number(c, 2), ",.", ".,")
