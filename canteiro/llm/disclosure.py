"""Find personal data in texts, and the words around it that give it away.

Fixed patterns find mail addresses, IP addresses, card and phone numbers: the protected values.
A masked value can still be guessed from a word that goes with it, such as a nickname that only
ever stands in texts with one address. Corpus counts tell how strongly a word reveals a value. With
``p`` the share of a word's documents that hold the value and ``q`` the share of all documents
that do, the word discloses

    log(p / q) / log(1 / q)

of the value's information: 0 for a word unrelated to it, 1 for one found only with it. Words
that disclose more than a threshold are findings as well, wherever they stand: a text that lacks
the value is where they give most away.

Word counts cover the whole corpus. Words are paired with values in the texts that hold one, and only with values
that enough texts hold. Counts over these texts and a share of the others rule out most words, since a word
discloses less the more texts it stands in. Only the words left are counted over all texts, so texts without a value are mostly not
shuffled. Each task reduces its words to one row per distinct word, or word and value, before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm import spans
from canteiro.llm.frames import documents, numbered, saved, unpacked

KINDS = ("email", "ip", "card", "phone", "term")
BASE_KINDS = 4

# Look-behinds keep a run of a million characters from being tried from each of them.
EMAIL = "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
IP = "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}"
CARD = "[0-9](?:[\\x20-]?[0-9])++"
PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"
WORD = "\\p{L}{4,}+"

#: Rows up to which a table is sent to all tasks instead of dealing out the texts that it is joined to.
SMALL = 100_000
#: One in so many texts without a value helps to rule out words that are too common to reveal one.
SHARE = 16


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _byte_parts(value: Column) -> Column:
    """Every dotted part is at most 255, leading zeros allowed."""
    return F.forall(
        F.split(value, "\\."),
        lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255),
    )


def _luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum, every second digit from the right doubled, ends in 0."""
    digits = F.reverse(_digits(value))
    n = F.length(digits)

    def term(i: Column) -> Column:
        d = F.substring(digits, i + 1, F.lit(1)).cast("int")
        twice = d * 2
        return F.when(i % 2 == 0, d).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    total = F.aggregate(F.sequence(F.lit(0), F.least(n, F.lit(19)) - 1), F.lit(0), lambda s, i: s + term(i))
    return F.when(n.between(13, 19), total % 10 == 0).otherwise(F.lit(False))


def base_spans(text: Column) -> Column:
    return F.concat(
        spans.find(text, EMAIL, 0, lambda v: F.lit(True), "@"),
        spans.find(text, IP, 1, _byte_parts, "[0-9]\\.[0-9]"),
        spans.find(text, CARD, 2, _luhn, "[0-9][\\x20-]?[0-9]"),
        spans.find(text, PHONE, 3, lambda v: F.length(_digits(v)).between(9, 15), "\\+[0-9]"),
    )


def _prose(text: Column) -> Column:
    """The text with mail addresses blanked out, so all else keeps its place.

    Words within a value are part of it; the other kinds of values hold no letters.
    """
    between = F.split(text, EMAIL, -1)
    blanks = F.transform(F.regexp_extract_all(text, F.lit(EMAIL), F.lit(0)), lambda v: F.repeat(F.lit(" "), F.length(v)))
    parts = F.transform(F.arrays_zip(between.alias("gap"), blanks.alias("blank")), lambda p: F.array(p["gap"], p["blank"]))
    return F.when(F.contains(text, F.lit("@")), F.array_join(F.flatten(parts), "")).otherwise(text)


def _words(text: Column) -> Column:
    """The distinct words of a text, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(_prose(text), F.lit(WORD), F.lit(0)), lambda w: F.lower(w)))


def _sent_if_small(df: DataFrame) -> DataFrame:
    df = saved(df)
    return F.broadcast(df) if df.count() <= SMALL else df


def _disclosing(pairs: DataFrame, documents: DataFrame, total: int, threshold: float) -> DataFrame:
    """The pairs of a word and a value whose word discloses enough, if it stands in so many documents."""
    p = F.col("together") / F.col("documents")
    q = F.col("held") / F.lit(total)
    score = F.when(q < 1, 1 - F.log(p) / F.log(q)).otherwise(F.lit(0.0))
    return pairs.join(documents, "term").where(score >= threshold).select(*pairs.columns)


def _possible_pairs(some: DataFrame, total: int, threshold: float, min_documents: int) -> DataFrame:
    """Pairs of a word and a value that may disclose enough: ``term``, ``together`` and ``held``, counted over distinct texts.

    ``some`` has all texts with a value and a share of the others. A word stands in at least as many texts as it does in these, and
    discloses less the more there are, so no pair that discloses enough is missing.
    """
    firsts = some.groupBy("copy").agg(F.min("row").alias("row")).select("row")
    distinct = saved(some.join(firsts, "row").select("row", F.array_distinct(F.transform("base", lambda s: F.sha2(s["value"], 256))).alias("entities")))
    entities = distinct.select("row", F.explode("entities").alias("entity"))
    held = _sent_if_small(entities.groupBy("entity").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= min_documents))
    spread = entities.join(held, "entity", "left_semi").groupBy("row").agg(F.collect_list("entity").alias("entities"))
    # A null entity stands for the text itself, so one pass counts a word's texts and those with each value.
    none = F.array(F.lit(None).cast("string"))
    counts = saved(
        some.select("row", "body")
        .join(distinct.select("row").join(spread, "row", "left"), "row")
        .select(F.explode(_words(F.col("body"))).alias("term"), F.concat(none, F.coalesce("entities", F.array().cast("array<string>"))).alias("entities"))
        .select("term", F.explode("entities").alias("entity"))
        .groupBy("term", "entity")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_documents)
    )
    pairs = counts.where("entity is not null").join(held, "entity").select("term", "together", "held")
    return _disclosing(pairs, counts.where("entity is null").select("term", F.col("together").alias("documents")), total, threshold)


def _revealing_terms(texts: DataFrame, scanned: DataFrame, threshold: float, min_documents: int) -> DataFrame:
    """``row`` and ``term`` for every text and each of its words that disclose a value."""
    total = scanned.select("copy").distinct().count()
    pairs = saved(_possible_pairs(scanned.where("body is not null"), total, threshold, min_documents))
    places = saved(
        texts.select("row", F.xxhash64("body").alias("copy"), F.explode(_words(F.col("body"))).alias("term"))
        .join(_sent_if_small(pairs.select("term").distinct()), "term", "left_semi")
    )
    documents = places.groupBy("term").agg(F.count_distinct("copy").alias("documents"))
    revealing = _disclosing(pairs, documents, total, threshold).select("term").distinct()
    return places.select("row", "term").join(_sent_if_small(revealing), "term", "left_semi")


def scan_personal_data(
    docs: DataFrame, text: str = "text", threshold: float = 0.9, min_documents: int = 5
) -> DataFrame:
    """One row per document with its columns, and ``found``: an array of spans, null if none.

    A word counts as revealing if it shares ``min_documents`` distinct texts or more with the same
    value and discloses at least ``threshold`` of it. It is found wherever it stands, also in texts
    without the value. Copies of a text count once. A null text counts as empty. Rows may repeat. An empty table
    gives an empty one. A column of the documents named ``found`` gives way.
    """
    return unpacked(_judged(docs, text, threshold, min_documents), docs.columns, "found")


def _judged(docs: DataFrame, text: str, threshold: float, min_documents: int) -> DataFrame:
    """``row``, ``doc`` and ``found`` of every document."""
    rows = numbered(docs)
    texts = rows.select("row", F.coalesce(F.col("doc")[text], F.lit("")).alias("body"))
    scanned = texts.select("row", "body", F.xxhash64("body").alias("copy"), base_spans(F.col("body")).alias("base"))
    # Texts that help to tell which words may reveal a value are kept, so that the others need not be dealt out.
    helps = (F.size("base") > 0) | (F.pmod("copy", F.lit(SHARE)) == 0)
    scanned = saved(scanned.withColumn("body", F.when(helps, F.col("body"))))
    revealing = _revealing_terms(texts, scanned, threshold, min_documents)
    held = _sent_if_small(revealing.groupBy("row").agg(F.collect_list("term").alias("terms")))
    places = spans.find(F.col("prose"), WORD, BASE_KINDS, lambda w: F.array_contains("terms", F.lower(w)))
    terms = texts.join(held, "row").select("row", "terms", _prose(F.col("body")).alias("prose")).select(
        "row", F.transform(places, lambda s: s.withField("value", F.lower(s["value"]))).alias("more")
    )
    judged = (
        scanned.select("row", "base")
        .join(terms, "row", "left")
        .select("row", F.concat("base", F.coalesce("more", spans.no_spans())).alias("found"))
        .where(F.size("found") > 0)
    )
    return rows.join(judged, "row", "left")


def generalise(docs: DataFrame, text: str = "text", threshold: float = 0.9, min_documents: int = 5) -> DataFrame:
    """The documents with every finding replaced by a general label."""
    judged = _judged(docs, text, threshold, min_documents)
    clean = spans.masked(F.col("doc")[text], F.coalesce("found", spans.no_spans()), "<private>")
    return judged.select(*[(clean if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])


def personal_data_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed-pattern spans and
    all spans."""
    return (
        scan_personal_data(documents(spark, sf_dir).select("doc_id", "text"))
        .withColumn("found", F.coalesce("found", spans.no_spans()))
        .select(
            "doc_id",
            *[spans.count(F.col("found"), k).alias(f"n_{KINDS[k]}") for k in range(BASE_KINDS)],
            F.sha2(spans.listed(F.filter("found", lambda s: s["kind"] < BASE_KINDS), KINDS, by_start=False), 256).alias("base_sha256"),
            spans.listed(F.col("found"), KINDS, by_start=False).alias("spans"),
        )
    )
