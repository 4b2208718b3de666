"""Plan shape: the line-level benefit path stays in the JVM, scans read only
the needed columns, and the state dimension is broadcast."""

from __future__ import annotations

import helpers as H
from statlake.plans import benefits as B
from statlake.plans import hdi as HD


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_benefit_gold_has_no_python_and_prunes_columns(spark, data_root):
    p = plan(B.gold_benefits_query(spark, f"{data_root}/sf0.001"))
    for py in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF"):
        assert py not in p
    assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in p or \
        "struct<file_id:bigint,line_no:int,line:string>" in p


def test_state_dimension_is_broadcast(spark, data_root):
    p = plan(HD.hdi_long_query(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_a_large_file_is_spread_where_files_are_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(B, "MOST_FILES_BROADCAST", 1)
    monkeypatch.setattr(B, "LINES_PER_CHUNK", 100)
    lines = spark.range(3000).selectExpr("CAST(id % 3 > 1 AS LONG) AS file_id", "CAST(id AS INT) AS line_no", "'x' AS line")
    columns = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "file_id long, kind string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = B.lines_with_columns(lines.union(lines), columns, copies=True)
        assert found.where("file_id = 0").selectExpr("spark_partition_id() AS p").distinct().count() > 4
        text = plan(found)
        assert "BroadcastHashJoin" not in text
        # Raw lines are shuffled once, for the copies and the join alike.
        assert sum("Exchange" in row and "REPARTITION_BY_COL" in row for row in text.splitlines()) == 1
        rows = found.groupBy("file_id", "kind", "copies").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, rows)) == [(0, "a", 2, 2000), (1, "b", 2, 1000)]


def test_gold_is_the_same_without_a_broadcast(spark, data_root, monkeypatch):
    base = f"{data_root}/odd"
    want = [H.spark_rows(q(spark, base)) for q in (B.gold_benefits_query, B.payment_file_audit_query)]
    monkeypatch.setattr(B, "MOST_FILES_BROADCAST", 1)
    monkeypatch.setattr(B, "LINES_PER_CHUNK", 7)
    assert want == [H.spark_rows(q(spark, base)) for q in (B.gold_benefits_query, B.payment_file_audit_query)]


def test_many_lines_are_spread_over_more_tasks_than_the_session_has_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(B, "LINES_PER_TASK", 100)
    lines = spark.range(3000).selectExpr("0L AS file_id", "CAST(id AS INT) AS line_no", "'x' AS line")
    columns = spark.createDataFrame([(0, "a")], "file_id long, kind string")
    found = B.lines_with_columns(lines.union(lines), columns, copies=True).selectExpr("copies", "spark_partition_id() AS p")
    assert found.distinct().count() > 30
    assert found.where("copies = 2").count() == 3000


def test_spells_of_many_lines_are_spread_and_the_same(spark, data_root, monkeypatch):
    base = f"{data_root}/odd"
    want = H.spark_rows(B.beneficiary_spells_query(spark, base))
    monkeypatch.setattr(B, "LINES_PER_TASK", 100)
    found = B.beneficiary_spells_query(spark, base)
    assert "REPARTITION_BY_NUM" in plan(found).split("Window")[1].split("HashAggregate(keys=[file_id")[0]
    assert H.spark_rows(found) == want
