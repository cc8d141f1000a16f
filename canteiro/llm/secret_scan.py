"""Find credentials in texts and tell live-looking ones from copied examples.

Fixed patterns find assigned passwords and keys, access key ids and long hex strings. Other
long strings that mix letters and digits are candidates. How many distinct owners and
repositories hold a value decides about it: an example from a manual turns up under many
owners, a real credential under one. Copies of a text are one use of its values, so they count as
one owner, whoever holds them. Candidates of a single owner become findings; values that
the fixed patterns found are kept in any case and marked live or copied.

Counting shuffles only candidates, never texts; texts meet their findings in one join at the end, and
only where they are asked for. A value is first reduced to one row per owner and
repository, map side first, so one that fills a third of the rows costs a row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm import spans
from canteiro.llm.frames import documents, numbered, saved, unpacked

KINDS = ("assign", "access", "hex", "owned")
BASE_KINDS = 3

NAMES = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAMES + "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = "AKIA[A-Z0-9]++"
HEX = "[0-9a-f]{24,}+"
#: A run of 20 or more characters that credentials are made of.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}+"


def base_spans(text: Column) -> Column:
    return F.concat(
        spans.find(text, ASSIGN, 0, lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 6, NAMES),
        spans.find(text, ACCESS, 1, lambda v: F.length(v) >= 20, "AKIA"),
        spans.find(text, HEX, 2, lambda v: F.length(v) >= 24),
    )


def _mixed(value: Column) -> Column:
    """At least four digits and four letters of each case: random strings, not words or numbers."""
    return value.rlike("(?:[0-9][^0-9]*+){4}") & value.rlike("(?:[A-Z][^A-Z]*+){4}") & value.rlike("(?:[a-z][^a-z]*+){4}")


def scan_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "source", max_owners: int = 1
) -> DataFrame:
    """One row per document with its columns and ``found``, an array of spans, null if there are none.

    Each span of ``found`` also has ``owners``, the number of distinct owners that hold its
    value, and ``live``: whether they are no more than ``max_owners``. All copies of a text count as
    one owner's; if one owner has a copy of every text with the value, it is the only one. A null text counts as
    empty; documents without an owner count as those of one more owner. Rows may repeat. An empty table gives an
    empty one. A column of the documents named ``found`` gives way.
    """
    return unpacked(_judged(docs, text, owner, repository, max_owners), docs.columns, "found")


def _judged(docs: DataFrame, text: str, owner: str, repository: str, max_owners: int) -> DataFrame:
    """``row``, ``doc`` and ``found`` of every document."""
    rows = numbered(docs)
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    scanned = saved(
        rows.select(
            "row",
            F.coalesce(F.col("doc")[owner].cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col("doc")[repository].cast("string"), F.lit("")).alias("repository"),
            F.xxhash64(F.col("doc")[text]).alias("copy"),
            base_spans(body).alias("base"),
            spans.find(body, CANDIDATE, 3, _mixed).alias("more"),
        ).where((F.size("base") > 0) | (F.size("more") > 0))
    )
    # A candidate inside a span of a fixed pattern is the same secret.
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    held = scanned.select("row", "owner", "repository", "copy", F.explode(F.concat("base", apart)).alias("span")).withColumn(
        "hash", F.sha2(F.col("span.value"), 256)
    )
    places = (
        held.groupBy("hash", "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash")
        .agg(F.count("one").alias("repositories"))
    )
    # Each distinct text belongs to the first of its owners.
    homes = (
        held.groupBy("hash", "copy")
        .agg(F.min("owner").alias("home"))
        .groupBy("hash", "home")
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("homes"), F.sum("texts").alias("texts"))
    )
    widest = (
        held.groupBy("hash", "owner", "copy")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner")
        .agg(F.count("one").alias("most"))
        .groupBy("hash")
        .agg(F.max("most").alias("most"))
    )
    owners = F.when(F.col("most") == F.col("texts"), F.lit(1)).otherwise(F.col("homes")).cast("bigint")
    spread = places.join(homes, "hash").join(widest, "hash").select("hash", owners.alias("owners"), "repositories")
    live = F.col("owners") <= max_owners
    judged = (
        held.join(spread, "hash")
        .where((F.col("span.kind") < BASE_KINDS) | live)
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("span.kind", "span.start", "span.end", "span.value", "owners", "repositories", live.alias("live"))
                )
            ).alias("found")
        )
    )
    return rows.join(judged, "row", "left")


def redact_secrets(docs: DataFrame, mask: str = "<secret>", text: str = "text") -> DataFrame:
    """The documents with every found secret replaced by ``mask``; other texts stay as they are.

    ``n_chars``, where present, follows the new text. Nothing is dropped.
    """
    judged = _judged(docs, text, "source", "source", 1)
    hit = F.size(F.coalesce("found", F.array())) > 0
    clean = judged.withColumn("clean", F.when(hit, spans.masked(F.col("doc")[text], F.col("found"), mask)).otherwise(F.col("doc")[text]))
    new = {text: F.col("clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(hit, F.length("clean").cast("bigint")).otherwise(F.col("doc.n_chars"))
    return clean.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def secrets_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed-pattern spans, all spans,
    and how many of them are live."""
    found = F.coalesce("found", F.array())
    base = F.filter("found", lambda s: s["kind"] < BASE_KINDS)
    return (
        scan_secrets(documents(spark, sf_dir).select("doc_id", "text", "source"))
        .withColumn("found", found)
        .select(
            "doc_id",
            spans.count(F.col("found"), 0).alias("n_assign"),
            spans.count(F.col("found"), 1).alias("n_access"),
            spans.count(F.col("found"), 2).alias("n_hex"),
            F.sha2(spans.listed(base, KINDS, by_start=True), 256).alias("base_sha256"),
            spans.listed(F.col("found"), KINDS, by_start=True).alias("spans"),
            F.size(F.filter("found", lambda s: s["live"])).cast("bigint").alias("n_live"),
        )
    )
