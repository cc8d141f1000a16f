"""Open balance per creditor, kept up to date while payables extracts arrive.

An instalment counts with its latest state only, and files come in any order. Each batch of new rows is reduced to one state per
instalment and compared with the states known before. What has changed is logged, and so is the difference that it makes to each
creditor's balance, which is then a plain sum.

Both logs have a folder per batch. A batch that runs again after a stop looks at earlier batches only and replaces its own
folders, so no row is lost or counts twice.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.numbers import br_decimal, to_long
from canteiro.plans.payable_history import extract_day
from canteiro.plans.payables import INSTALMENT_KEY

_KEY = ", ".join(f"{c} string" for c in INSTALMENT_KEY)
STATE_LOG = f"{_KEY}, estado struct<idade:int,arquivo:string,linha:bigint,saldo:decimal(18,2)>, lote bigint"
BALANCE_LOG = "cod_credor bigint, saldo decimal(28,2), n_abertas bigint, n_parcelas bigint, lote bigint"


def latest_states(rows: DataFrame) -> DataFrame:
    """One state per instalment: that of the latest extract day, and of its first row in source order."""
    # The later the day, the smaller its age. Files without a day are the oldest.
    age = F.coalesce(-F.unix_date(extract_day()), F.lit(2**31 - 1)).alias("idade")
    balance = F.coalesce(br_decimal("saldo_em_aberto"), F.lit(0)).cast("decimal(18,2)").alias("saldo")
    state = F.struct(age, F.col("source_file").alias("arquivo"), F.col("row_no").alias("linha"), balance)
    return rows.groupBy(*INSTALMENT_KEY).agg(F.min(state).alias("estado"))


def apply_batch(rows: DataFrame, number: int, out_dir: str) -> None:
    """Log what the rows of one batch change."""
    spark = rows.sparkSession
    new = latest_states(rows).alias("n")
    earlier = spark.read.schema(STATE_LOG).parquet(f"{out_dir}/estados").where(F.col("lote") < number) if number else spark.createDataFrame([], STATE_LOG)
    keys = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in INSTALMENT_KEY]
    # Only instalments of this batch are looked up, so the log is read but not shuffled while batches are small.
    known = earlier.alias("o").join(new.select(*INSTALMENT_KEY).alias("n"), keys, "left_semi").groupBy(*INSTALMENT_KEY).agg(F.min("estado").alias("antes"))
    changed = new.join(known.alias("o"), keys, "left").where(F.col("antes").isNull() | (F.col("estado") < F.col("antes"))).select("n.*", "antes")
    changed.write.mode("overwrite").parquet(f"{out_dir}/mudancas/lote={number}")
    changed = spark.read.schema(changed.schema).parquet(f"{out_dir}/mudancas/lote={number}")

    def is_open(state: str) -> F.Column:
        return F.coalesce(F.col(f"{state}.saldo") > 0, F.lit(False)).cast("bigint")

    balances = changed.groupBy(to_long("cod_credor").alias("cod_credor")).agg(
        F.sum(F.col("estado.saldo") - F.coalesce("antes.saldo", F.lit(0))).cast("decimal(28,2)").alias("saldo"),
        F.sum(is_open("estado") - is_open("antes")).alias("n_abertas"),
        F.count_if(F.col("antes").isNull()).alias("n_parcelas"),
    )
    balances.write.mode("overwrite").parquet(f"{out_dir}/saldos/lote={number}")
    changed.drop("antes").write.mode("overwrite").parquet(f"{out_dir}/estados/lote={number}")


def current_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    """Balance, open instalments and all instalments of every creditor, as of the last batch."""
    log = spark.read.schema(BALANCE_LOG).parquet(f"{out_dir}/saldos")
    return log.groupBy("cod_credor").agg(
        F.sum("saldo").cast("decimal(18,2)").alias("saldo"), F.sum("n_abertas").alias("n_abertas"), F.sum("n_parcelas").alias("n_parcelas")
    )


def follow_payables(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int = 1000, **trigger):
    """Start the stream over the extracts landed in ``folder`` (or matched by it, if it is a pattern) and return its query.

    ``trigger`` is that of Spark's stream writer, such as ``processingTime="1 minute"``; without one it ends when all
    files that are there have been read. Started again with the same ``out_dir`` it goes on where it stopped.
    """
    schema = spark.read.parquet(folder).select("source_file", "row_no", *INSTALMENT_KEY, "saldo_em_aberto").schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    writer = rows.writeStream.foreachBatch(lambda batch, number: apply_batch(batch, number, out_dir)).option("checkpointLocation", f"{out_dir}/progresso")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def creditor_balance_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The balances once all landed extracts have been streamed.

    Without ``out_dir`` the stream starts anew, in a folder within the session's checkpoint folder.
    """
    if out_dir is None:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if shared is None and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        out_dir = f"{(shared or tempfile.mkdtemp(prefix='stream-')).rstrip('/')}/saldos-{uuid.uuid4()}"
    # Braces make it a pattern, which may match a folder of files or a single one.
    follow_payables(spark, f"{base_dir}/{{payable_lines.parquet}}", out_dir).awaitTermination()
    return current_balances(spark, out_dir)
