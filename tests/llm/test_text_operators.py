"""Small rows, odd ones among them, against plain expectations. All texts, addresses, numbers and
credentials are made up for the tests."""

import itertools
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canteiro.llm import components, disclosure, fingerprints, jaccard_join, mixing, packing, quality, secret_scan, top_scores, toxicity, url_filter, words
from canteiro.llm.words import hash_shingles, hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefghij", k=7)) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """A null row, empty and blank texts, copies, near copies, repeated rows and one long text."""
    base = prose(80, 1)
    texts = [base, base, base + " tail", prose(60, 2), "", " \n\t", None, "one two", "ONE two", prose(6000, 3)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], (None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).withColumn("text_", F.lit("clash")).withColumn("size_", F.lit(1)).write.parquet(path)
    return spark.read.parquet(path)


def test_word_and_shingle_counts():
    texts = pa.array(["a B\tc d e f", "", None, "x", "é é b"])
    words, first, _ = hash_words(texts)
    assert np.diff(first).tolist() == [6, 0, 0, 1, 2]
    assert np.diff(hash_shingles(words, first, 5)[1]).tolist() == [2, 0, 0, 1, 1]


def test_near_copies_share_a_component(docs):
    rows = jaccard_join.similar_groups(docs).collect()
    groups = {r.doc_id: r.component for r in rows if r.doc_id is not None}
    assert groups[0] == groups[1] == groups[2] and groups[7] == groups[8]
    assert len({groups[i] for i in (0, 3, 4, 5, 6, 7, 9)}) == 7
    kept = jaccard_join.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 5, 6, 7, 9]
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100 + i, 150) for i in range(100)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(21)}) == 1 and len({found[100 + i] for i in range(100)}) == 1 and found[0] != found[100]


def test_secrets_are_found_and_masked(spark, tmp_path):
    lone, spread = "Zx9Kq2Lm4Pv7Rt1Bn5Wc", "Qa1Ws2Ed3Rf4Tg5Yh6Uj"
    rows = [(1, f"é password = hunter22 and {lone}", "en", "a", 0), (2, f"see {spread}", "en", "a", 0), (3, f"use {spread}", "en", "b", 0), (4, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    found = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.found or []] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {1: [(0, 2, 21, True), (3, 26, 46, True)], 2: [], 3: [], 4: []}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean == {1: "é <secret> and <secret>", 2: rows[1][1], 3: rows[2][1], 4: None}


def test_a_copied_document_does_not_make_its_key_an_example(spark, tmp_path):
    lone, both, spread = "Zx9Kq2Lm4Pv7Rt1Bn5Wc", "Hj3Gf6Ds8Ap1Mn5Bv2Cx", "Qa1Ws2Ed3Rf4Tg5Yh6Uj"  # made up
    uses = [(f"my {lone}", "ab"), (f"my {both}", "ab"), (f"our {both}", "b"), (f"see {spread}", "ab"), (f"use {spread}", "b"), (f"try {spread}", "c")]
    rows = [(i, text, "en", source, 0) for i, (text, source) in enumerate((t, s) for t, sources in uses for s in sources)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "d"))
    found = {r.doc_id: [(s.value, s.owners) for s in r.found or []] for r in secret_scan.scan_secrets(spark.read.parquet(str(tmp_path / "d"))).collect()}
    assert found == {0: [(lone, 1)], 1: [(lone, 1)], 2: [(both, 1)], 3: [(both, 1)], 4: [(both, 1)], 5: [], 6: [], 7: [], 8: []}


def test_words_that_reveal_a_value(spark, tmp_path):
    rows = [(i, f"{WORDS[i]} zorro ann@example.org {WORDS[i + 50]}", "en", "a", 0) for i in range(8)]
    rows += [(100 + i, prose(30, i), "en", "a", 0) for i in range(30)] + [(200, "call +1 (555) 555-0100 now", "en", "a", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "d"))
    found = {r.doc_id: {s.value for s in r.found or []} for r in disclosure.scan_personal_data(spark.read.parquet(str(tmp_path / "d"))).collect()}
    assert found[0] == {"ann@example.org", "zorro"} and found[200] == {"+1 (555) 555-0100"} and found[100] == set()


def test_copies_of_a_text_do_not_hide_a_revealing_word(spark, tmp_path):
    texts = [f"{WORDS[i]} zorro ann@example.org {WORDS[i + 50]}" for i in range(6)]
    texts += [texts[0]] * 100 + [prose(30, i) for i in range(300)]
    spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA).write.parquet(str(tmp_path / "d"))
    found = {r.doc_id: {s.value for s in r.found or []} for r in disclosure.scan_personal_data(spark.read.parquet(str(tmp_path / "d"))).collect()}
    assert all(found[i] == {"ann@example.org", "zorro"} for i in range(106)) and found[106] == set()


def test_revealing_words_are_found_far_from_the_value_and_without_it(spark, tmp_path):
    far = prose(30, 99)
    texts = [f"Zorro {WORDS[i]} {far} {i} кириann@example.org" for i in range(8)]
    texts += ["b@example.org, asked zorro and ZORRO again"] + [prose(30, i) for i in range(300)]
    spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    found = {r.doc_id: {(s.value, s.start, s.end) for s in r.found or []} for r in disclosure.scan_personal_data(docs).collect()}
    assert all(("zorro", 0, 5) in found[i] for i in range(8))
    assert found[8] == {("b@example.org", 0, 13), ("zorro", 21, 26), ("zorro", 31, 36)}
    clean = {r.doc_id: r.text for r in disclosure.generalise(docs).collect()}
    assert clean[8] == "<private>, asked <private> and <private> again"


def test_revealing_words_match_plain_counts_from_few_whole_texts(spark, monkeypatch):
    rng, whole_texts, possible = random.Random(8), [], disclosure._possible_pairs

    def counted(some, *rest):
        whole_texts.append(some.count())
        return possible(some, *rest)

    monkeypatch.setattr(disclosure, "_possible_pairs", counted)
    names = ["zorro", "batman", "robin"]
    texts = [f"{prose(8, i)} {names[i % 3]} {i} user{i % 3}@example.org" for i in range(24)]  # made-up addresses
    texts += [f"{prose(8, i)} {rng.choice(['often', 'robin', 'none'])} {'batman' if i % 90 == 0 else ''}" for i in range(100, 500)]
    texts += [None, None, "", texts[0], texts[30], texts[30]]
    documents = {t: set(re.findall(r"[^\W\d_]{4,}", re.sub(r"\S+@\S+", " ", t).lower())) for t in {t or "" for t in texts}}
    want = set()
    for value in (f"user{i}@example.org" for i in range(3)):
        held = [t for t in documents if value in t]
        for word in set().union(*(documents[t] for t in held)):
            together = sum(word in documents[t] for t in held)
            p = together / sum(word in words for words in documents.values())
            if together >= 5 and 1 - math.log(p) / math.log(len(held) / len(documents)) >= 0.8:
                want.add(word)
    docs = spark.createDataFrame([(i % 400, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(3)
    rows = disclosure.scan_personal_data(docs, threshold=0.8).collect()
    assert {"zorro", "batman"} <= want and "robin" not in want
    for r in rows:
        found = {s.value for s in r.found or [] if s.kind == disclosure.BASE_KINDS}
        assert found == documents[r.text or ""] & want, r.text
    assert len(rows) == len(texts) and whole_texts[0] < 100


def test_urls_take_the_longest_rule(spark):
    urls = ["http://a.Example.org/es/1?x", "https://example.org/fr", "http://community/", "nothing", None, "http://x.com/de/", "http://org"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string").coalesce(1)
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.rule_table(spark)).collect()}
    none = (None, "allow")
    assert got == {0: ("example.org/es/", "block"), 1: ("org/", "allow"), 2: none, 3: none, 4: none, 5: ("com/de/", "block"), 6: none}


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in rng.integers(-3, 4, 5)] for _ in range(60)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(60, None), (80, [float("nan")] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = [tuple(r) for r in top_scores.top_scores(df, F.col("vec_id") % 20 == 0, k=4, scale=1, block=16).orderBy("query_id", "rank").collect()]
    want = []
    for q in (0, 20, 40):
        order = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:4]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(order)]
    assert got == want


def test_flow_uses_unused_text_before_repeats():
    # Source 0 could take all of the shared group, which leaves source 1 to repeat its own.
    given = mixing.cheapest_flow({(0,): 10, (1,): 2, (0, 1): 8}, [10, 10], 3)
    assert given == {(0,): 10, (1,): 2, (0, 1): 8}
    assert mixing.targets([10, 90], [3, 1], 3) == [30.0, 70.0] and mixing.targets([0, 0], [1, 1], 3) == [0.0, 0.0]


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs, mixing.word_count(F.col("text")), F.array("source")).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: str(r.source)), key=lambda r: str(r.source)):
        group = list(group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    given = [tuple(r) for r in mixed.collect()]
    assert set(given) <= {tuple(r) for r in docs.collect()}  # no text is cut
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        words = sum(len((g[1] or "").split()) for g in given if g[3] == source)
        assert abs(words - sum(r.taken for r in own)) <= max(r["size"] for r in own) / 2


def test_packing_leaves_no_gap_and_no_overflow():
    sizes = np.random.default_rng(2).integers(1, 101, 500)
    bins, offsets = packing.pack_sizes(sizes, 100)
    for b in set(bins.tolist()):
        at = sorted((offsets[i], sizes[i]) for i in np.flatnonzero(bins == b))
        assert [o for o, _ in at] == [0, *np.cumsum([s for _, s in at])[:-1]] and sum(s for _, s in at) <= 100
    assert len(set(bins.tolist())) <= -(-sizes.sum() // 100) * 1.05 + 1


def test_packed_pieces_hold_their_tokens(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({w: i + 2 for i, w in enumerate(dict.fromkeys(WORDS))} | {"?": 0}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "words.json"))
    rows = [(1, prose(25, 1)), (1, prose(7, 2)), (2, prose(3, 3)), (3, None)]  # copies may share an id after masking
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "words.json"), 10).collect()
    assert all(len(r.ids) == 4 * r.length for r in packed)
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(r.sequence_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert max(map(len, sequences.values())) <= 10
    want = [i for _, t in rows for i in [*tokenizer.encode(t or "").ids, packing.END_OF_DOCUMENT]]
    assert sorted(i for ids in sequences.values() for i in ids) == sorted(want)


def test_fingerprints_add_up():
    texts = pa.array(["a b c", "a b c", prose(400, 1), prose(200, 1) + " " + prose(200, 9), prose(400, 5), "", None])
    prints = fingerprints.fingerprint(texts)
    assert (prints[0] == prints[1]).all() and not prints[5].any() and not prints[6].any()
    near = fingerprints.likeness(prints[[2, 2, 0]], prints[[3, 4, 1]])
    assert near[1] < 0.3 < near[0] < 0.8 and near[2] == 1


def test_fingerprints_follow_paragraphs(monkeypatch):
    a, b, c = (prose(50, i) for i in range(3))
    texts = [a, b, c, f"{a}\n{b}\n{c}", f"{c}\n\n  {a} \r\n{b}\n", f" \n{a}\n{c}", " \n", a.replace(" ", "  ", 1), "x"]
    prints = fingerprints.fingerprint(pa.array(texts))
    assert (prints[3] == prints[0] + prints[1] + prints[2]).all() and (prints[4] == prints[3]).all()
    assert (prints[3] - prints[1] == prints[5]).all() and not prints[6].any() and (prints[7] != prints[0]).any()
    monkeypatch.setattr(words, "SLAB", 64)
    assert (fingerprints.fingerprint(pa.array(texts)) == prints).all()


def test_toxicity_sees_through_look_alikes():
    rows = [(f"{prose(40, i)} {'grumbag' if i % 2 else ''}", i % 2) for i in range(80)]
    lexicon = toxicity.learn(rows)
    score = lambda t: lexicon.score(np.array([toxicity.density(t, lexicon)]))[0]
    assert score(prose(40, 1000) + " grumb4g") > 0.3 and score(prose(40, 1000) + " grumbаg") > 0.3  # the second has a Cyrillic letter
    assert score(prose(40, 1001)) < 0.3 and score("") < 0.3
    assert toxicity.learn([]).weights == ()


def test_quality_separates_held_out_rows(spark, docs):
    def views(kind, n):
        texts = [prose(60, kind * 1000 + i) if kind else " ".join([WORDS[i]] * 60).upper() for i in range(n)]
        table = pa.table({"text": texts, "lang": ["en"] * n, "source": ["a"] * n})
        return quality.measures(table, "text", ("lang", "source"))

    def both(n):
        return tuple(np.concatenate(v) for v in zip(views(1, n), views(0, n)))

    judge = quality.co_train(both(60), np.repeat([1.0, 0.0], 60), both(50))
    scores = judge.score(both(20))
    assert (scores[:20] > 0.5).all() and (scores[20:] < 0.5).all()
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(docs, none).count() == docs.count()


def test_results_stay_with_their_documents_when_files_are_split_anew(spark, tmp_path):
    rows = [(i, f"{prose(20, i)} password = {'hunter22' * (1 + i % 3)}{i} ann{i}@example.org", "en", "a", i) for i in range(80)]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.option("parquet.block.size", 2048).parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    clean = [secret_scan.redact_secrets(docs), disclosure.generalise(docs), jaccard_join.similar_groups(docs)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
        masked, private, grouped = (frame.collect() for frame in clean)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(masked) == 80 and all("<secret>" in r.text and "hunter" not in r.text for r in masked)
    assert len(private) == 80 and not any("@" in r.text for r in private)
    assert len({r.component for r in grouped}) == 80


def test_columns_with_clashing_names(spark, tmp_path):
    names = ["row", "doc", "found", "size", "host", "path", "rule", "verdict", "component", "n", "file", "at", "body", "n_shingles"]
    docs = spark.createDataFrame([(i, f"{prose(20, i)} password = hunter2{i}", "en", "a", 9) for i in range(4)], SCHEMA)
    docs.select("*", F.lit("http://a.org/x").alias("url"), *[F.lit("kept").alias(n) for n in names]).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    clean = secret_scan.redact_secrets(docs)
    assert clean.columns == docs.columns and all(r.text.endswith("<secret>") and all(r[n] == "kept" for n in names) for r in clean.collect())
    for found, new in (
        (secret_scan.scan_secrets(docs), {"found"}),
        (disclosure.scan_personal_data(docs), {"found"}),
        (url_filter.judge_urls(docs, url_filter.rule_table(spark)), {"host", "path", "rule", "verdict"}),
        (jaccard_join.similar_groups(docs), {"n_shingles", "component"}),
        (jaccard_join.one_per_group(docs), set()),
    ):
        rows = found.collect()
        assert len(rows) == 4 and all(r[n] == "kept" for r in rows for n in names if n not in new)
    for frame in (secret_scan.redact_secrets, secret_scan.scan_secrets, disclosure.generalise, jaccard_join.one_per_group):
        assert frame(docs.limit(0)).count() == 0


def test_many_spans_in_one_text(spark, tmp_path):
    addresses = [f"10.{i // 65025 % 255}.{i // 255 % 255}.{i % 255}" for i in range(50_000)]
    spark.createDataFrame([(1, " ".join(addresses), "en", "a", 0)], SCHEMA).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    found = disclosure.scan_personal_data(docs).first().found
    assert [s.value for s in found] == addresses and found[-1].end == len(" ".join(addresses))
    assert disclosure.generalise(docs).first().text == " ".join(["<private>"] * 50_000)


def test_fingerprints_tell_often_repeated_lines_apart():
    texts = [line * n for n in (32_768, 65_536) for line in ("apple\n", "zebra\n")] + [""]
    prints = fingerprints.fingerprint(pa.array(texts))
    assert len({row.tobytes() for row in prints}) == len(texts)
    assert fingerprints.likeness(prints[[0, 2]], prints[[1, 4]]).max() < 0.3


def test_unlabelled_documents_teach_the_same_from_many_tasks(spark, docs):
    tags = ("lang", "source")
    measured = quality._measured(docs.select("*", F.lit(1).cast("bigint").alias("place"), F.lit(0.0).alias("label")), "text", tags)
    rows = measured.toPandas()
    views = quality._views(rows["content"], rows["context"], tags)
    rng = np.random.default_rng(3)
    models = [quality.Logistic(view, rng.integers(0, 2, len(view)).astype(float), ridge=1e-4) for view in views]
    teachers = [quality.Teacher(model, 0.4, 0.6) for model in models]
    want = quality.lessons(views, teachers, models)
    found = quality._gathered(measured.repartition(5), tags, teachers, models)
    assert len(found) == len(want) == 4
    assert sum(n for *_, n in want) > 0
    for a, b in zip(found, want):
        assert np.allclose(a[0], b[0]) and np.allclose(a[1], b[1]) and a[2] == b[2]


def test_measures_of_texts_match_plain_counting():
    texts = ["Ab, ab. Ab!\n9 \u00e9", "", None, "x", "x x  X\n", ".", "\n"]
    table = pa.table({"text": texts, "lang": ["en"] * len(texts)})
    content, context = quality.measures(table, "text", ("lang",))
    assert content.shape == (len(texts), quality.CONTENT) and np.isfinite(content).all() and np.isfinite(context).all()
    for text, row, about in zip(texts, content, context):
        data = (text or "").encode()
        words = (text or "").lower().split()
        size, count = max(len(data), 1), max(len(words), 1)
        repeats = sum(a == b for a, b in zip(words, words[1:]))
        want = [sum(65 <= c <= 90 for c in data), data.count(b"!"), data.count(b".") + data.count(b",")]
        assert np.allclose(row[:4], [want[0] / size, want[1] / size, want[2] / count, len(set(words)) / count])
        assert np.isclose(row[5], repeats / count) and np.isclose(about[1], np.log1p(data.count(b"\n")))
        pairs = np.zeros((quality.KINDS,) * 2)
        for a, b in zip(data, data[1:] + b" "):
            pairs[quality._KINDS[a], quality._KINDS[b]] += 1
        assert np.allclose(row[14 : 14 + quality.KINDS**2], np.log1p(100 * pairs.ravel() / size))
        assert np.isclose((row[-quality.WORD_SLOTS :] ** 2).sum(), len(words) / count)


def test_a_view_that_cannot_tell_documents_apart_teaches_nothing():
    rng = np.random.default_rng(5)
    y = (np.arange(600) % 8 > 0).astype(float)
    clear, blind = (y + rng.normal(0, 0.1, 600))[:, None], rng.normal(0, 1, (600, 1))
    sure, unsure = (quality.Teacher.tested(quality.Logistic(view, y), view, y) for view in (clear, blind))
    poor, good = sure.labels(clear)
    share = lambda chosen, label: (y[chosen] == label).sum() / (y == label).sum()
    for chosen, right in ((poor, 0), (good, 1)):  # the share of right labels counts both kinds alike
        assert share(chosen, right) > 0.7 and share(chosen, right) >= quality.SURE * (share(chosen, right) + share(chosen, 1 - right))
    assert not any(labels.any() for labels in unsure.labels(blind))
    judge = quality.co_train((clear[:300], blind[:300]), y[:300], (clear[300:], blind[300:]))
    assert ((judge.score((clear, blind)) > 0.5) == (y == 1)).mean() > 0.99


def test_known_parts_take_little_memory():
    tokens = packing.PartTokens(packing.tokenizer_file())
    # Numbered words made up for this test, so that every text brings new parts.
    texts = [pa.array([" ".join("".join(chr(97 + int(d)) for d in str(n)) for n in range(lo, lo + 1000))]) for lo in range(10_000, 60_000, 1000)]
    tokens.encode(texts[0])
    tracemalloc.start()
    try:
        for text in texts[1:]:
            tokens.encode(text)
        assert tracemalloc.get_traced_memory()[0] < 80 * 49_000
    finally:
        tracemalloc.stop()
    again, _ = tokens.encode(texts[0])
    assert again.tolist() == tokens.tokenizer.encode(texts[0][0].as_py(), add_special_tokens=False).ids
