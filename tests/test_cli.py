"""The command line writes a named view as Parquet."""

from claimslake.__main__ import main


def test_query_writes_the_view(spark, data_dir, scratch):
    out = f"{scratch}/amount"
    assert main(["query", "amount_by_month", "--tables", f"{data_dir}/sf0.001", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["month_start", "claim_count", "total_amount"]
    assert written.count() > 0
    assert main(["query", "no_such_view", "--tables", f"{data_dir}/sf0.001", "--out", out]) == 2
