"""Ordering, dimension and grid operators: hand-built rows with repeats and nulls."""

from pyspark.sql import functions as F
from canteiro.operators.grids import carry, cell_text, running_count
from canteiro.operators.ordering import dense_ids, first_per_key, source_buckets


def test_first_per_key_nulls_equal_and_source_order(spark):
    df = spark.createDataFrame(
        [("b", 2, None, "late"), ("a", 9, None, "first"), ("b", 1, None, "early"), ("a", 1, "k", "other")],
        "source_file string, row_no long, key string, v string",
    )
    got = {(r.key, r.v) for r in first_per_key(df, ["key"]).collect()}
    assert got == {(None, "first"), ("k", "other")}
    last = {(r.key, r.v) for r in first_per_key(df, ["key"], keep="last").collect()}
    assert last == {(None, "late"), ("k", "other")}


def test_dense_ids_match_global_numbering_under_repartition(spark):
    rows = [(f"f{i % 7}", i * 13 % 1000) for i in range(500)]
    df = spark.createDataFrame(rows, "source_file string, row_no long").distinct()
    expected = sorted(df.collect())
    for parts in (1, 5):
        got = dense_ids(df.repartition(parts), ["source_file", "row_no"], "id", bucket=source_buckets(100))
        got = sorted(got.collect(), key=lambda r: r.id)
        assert [r.id for r in got] == list(range(1, len(expected) + 1))
        assert [(r.source_file, r.row_no) for r in got] == [tuple(r) for r in expected]


def test_dense_ids_restart_within_groups(spark):
    df = spark.createDataFrame([("x", 3), ("x", 1), ("y", 2), ("y", 5), ("y", 4)], "g string, o long")
    got = {(r.g, r.o): r.n for r in dense_ids(df, ["o"], "n", bucket=[F.floor(F.col("o") / 2)], within=["g"]).collect()}
    assert got == {("x", 1): 1, ("x", 3): 2, ("y", 2): 1, ("y", 4): 2, ("y", 5): 3}


def test_carry_resets_and_stays_in_file(spark):
    grid = spark.createDataFrame(
        [
            ("f1", "s", 0, ["Credor", "", "", "1 - A"]),
            ("f1", "s", 1, ["Documento vinculado", "", "", "CTS/1"]),
            ("f1", "s", 2, ["Credor", "", "", "2 - B"]),
            ("f1", "s", 3, ["01/01/2025"]),
            ("f2", "s", 0, ["01/02/2025"]),
        ],
        "source_file string, sheet string, row_no long, cells array<string>",
    )
    m = cell_text(0)
    doc = carry(m.isin("Credor", "Documento vinculado"), F.when(m == "Documento vinculado", cell_text(3)))
    out = {
        (r.source_file, r.row_no): (r.doc, r.cred, r.block)
        for r in grid.select(
            "source_file", "row_no", doc.alias("doc"), carry(m == "Credor", cell_text(3)).alias("cred"),
            running_count(m == "Credor").alias("block"),
        ).collect()
    }
    assert out[("f1", 1)] == ("CTS/1", "1 - A", 1)
    assert out[("f1", 3)] == (None, "2 - B", 2)
    assert out[("f2", 0)] == (None, None, 0)
