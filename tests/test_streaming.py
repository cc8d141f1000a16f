"""Streamed balances against the payables history, with late files and batches that run again."""

from decimal import Decimal as D

from canteiro.streaming import creditor_balances
from tests.test_payable_jobs import PAYABLES, due, found
from tests.tables import land


def test_balances_follow_the_latest_state(spark, tmp_path):
    batches = [
        [due("20250102", 1, "a", "1", open_="50,00"), due("20250102", 2, "b", "2", creditor="x", open_="5,00")],
        [due("20250101", 1, "a", "1", open_="70,00"), due("20250101", 2, "c", "3", creditor=None, open_=None)],  # a late extract
        [due("20250103", 2, "a", "1", open_="9,00"), due("20250103", 1, "a", "1", open_="0,00"), due("none", 1, "a", "1"), due("20250103", 3, "d", "4", creditor="8")],
    ]
    landed, out = f"{tmp_path}/in/payable_lines.parquet", str(tmp_path / "out")
    want = [
        [(7, D("50.00"), 1, 1), (None, D("5.00"), 1, 1)],
        [(7, D("50.00"), 1, 1), (None, D("5.00"), 1, 2)],
        [(7, D("0.00"), 0, 1), (8, D("100.00"), 1, 1), (None, D("5.00"), 1, 2)],
    ]
    for number, rows in enumerate(batches):
        part = land(spark, tmp_path / str(number), payable_lines=(PAYABLES, rows))
        frame = spark.read.parquet(f"{part}/payable_lines.parquet")
        frame.write.mode("append").parquet(landed)
        assert found(creditor_balances.creditor_balance_stream(spark, f"{tmp_path}/in", out)) == want[number]
    creditor_balances.apply_batch(frame, 2, out)  # a batch that runs again
    assert found(creditor_balances.current_balances(spark, out)) == want[2]
    assert found(creditor_balances.creditor_balance_stream(spark, f"{tmp_path}/in")) == want[2]  # all at once
