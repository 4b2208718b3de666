"""Command-line entry point and cluster sizing."""

from __future__ import annotations

from statlake.__main__ import main
from statlake.session import scale_settings


def test_scale_settings_size_partitions_from_input():
    s = scale_settings(100 * 2**40, total_cores=4000)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_settings(10 * 2**20, total_cores=8)["spark.sql.shuffle.partitions"]) == 16


def test_cli_query_writes_result(spark, data_root, scratch):
    out = f"{scratch}/debt"
    assert main(["query", "gold_debt", "--landed", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
