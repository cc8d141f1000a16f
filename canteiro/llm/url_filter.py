"""Allow or block urls by host and path rules, as a sort-merge range join.

A rule ``example.org/es/`` fits its host and all subdomains if the url's path starts with the
rule's; the longest fitting rule decides. With host labels reversed (``org/example/``) and the
path behind, the urls that a rule fits are one interval of the sorted keys. A url is looked up
once for its host and each parent domain that is no deeper than the deepest rule.

Keys and rules are sorted together. Intervals of prefixes nest, so the rules active at a key
are a stack: the last rule that began, with those that hold it. Each rule carries its stack; a
key takes the last rule at or before it and keeps the longest of the stack that is its prefix.
The sort spreads equal keys over tasks, so a host with a third of all pages is no hot spot, and
each range begins with the last rule of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.llm.frames import numbered, saved, unpacked
from canteiro.sources.tables import read_table

#: Ends the host part of a key. It sorts before every other character and no host holds it.
END = "\x01"

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next slash, question mark or hash, A-Z lower-cased.
    Empty for a null url and one without ``://``."""
    rest = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(rest, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), "/")


def _stacked(rules: DataFrame) -> DataFrame:
    """Per rule key: its verdict, and the stack of rules whose key is a prefix of it."""
    keyed = rules.select(
        F.concat(_reversed(F.split("host", "\\.")), F.lit(END), "path").alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict"
        ).alias("rule"),
    )
    # Of equal rules with different verdicts, block wins.
    keyed = keyed.groupBy("key").agg(F.max("rule").alias("rule"))
    prefixes = keyed.select(
        F.col("key").alias("of"), F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.left("key", n))).alias("key")
    )
    return (
        prefixes.join(keyed, "key")
        .groupBy(F.col("of").alias("key"))
        .agg(F.collect_list(F.struct("key", "rule")).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. Pages may repeat; a null url, or one
    without ``://``, has an empty host and path and gets ``default``, as do all pages if there
    are no rules. Columns of the pages with one of the four names give way.
    """
    # The deepest rule bounds how many parents of a host are looked up.
    deepest = rules.agg(F.max(F.size(F.split("host", "\\.")))).first()[0] or 0
    rows = numbered(pages).withColumns({"host": url_host(F.col("doc")[url]), "path": url_path(F.col("doc")[url])})
    labels = F.reverse(F.split("host", "\\."))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1))))
    keys = rows.where(F.col("host") != "").select(
        "row",
        F.explode(F.transform(depths, lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "/"), F.lit(END), "path"))).alias("key"),
        F.lit(None).cast("array<struct<key:string,rule:struct<size:int,rule:string,verdict:string>>>").alias("stack"),
    )
    events = _stacked(rules).select(F.lit(None).cast("bigint").alias("row"), "key", "stack").unionByName(keys)
    # Rules sort before pages of the same key (null rows first); rows spread a hot key.
    ranges = saved(events.repartitionByRange("key", "row").withColumn("range", F.spark_partition_id()))
    begun = Window.partitionBy("range").orderBy("key", F.asc_nulls_first("row"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (  # one row per range
        ranges.groupBy("range")
        .agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
        .select("range", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    )
    active = F.coalesce(F.last("stack", ignorenulls=True).over(begun), "before")
    fits = F.filter("active", lambda r: F.startswith(F.col("key"), r["key"]))
    best = (
        ranges.join(before, "range")
        .withColumn("active", active)
        .where(F.col("row").isNotNull())
        .select("row", F.array_max(F.transform(fits, lambda r: r["rule"])).alias("best"))
        .where(F.col("best").isNotNull())
        .groupBy("row")
        .agg(F.max("best").alias("best"))
    )
    judged = rows.join(best, "row", "left").withColumns(
        {"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))}
    )
    return unpacked(judged, pages.columns, "host", "path", "rule", "verdict")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    rows = [F.struct(*map(F.lit, rule)) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows))).toDF("verdict", "host", "path")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
