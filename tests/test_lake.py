"""Publishing, incremental loads, resumed loads and the monthly refresh."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import helpers as H
from statlake import lake as K
from statlake.plans import benefits as B
from statlake.plans import refresh as R


def test_failed_validation_keeps_previous_version(spark, scratch):
    path = f"{scratch}/t"
    K.publish_replace(spark.range(3), path, "20260101T000000000000-a")
    with pytest.raises(K.ValidationError):
        K.publish_replace(spark.range(0), path, "20260102T000000000000-b", min_rows=1)
    assert K.read_current(spark, path).count() == 3


def test_upkeep_keeps_the_current_version_and_what_others_wrote(spark, scratch):
    path, other = f"{scratch}/t", "20250101T000000000000-other"
    spark.range(9).write.parquet(f"{path}/{K.VERSIONS}/{other}")  # a write of another session, still going on
    for rows in (100, 200):
        K.publish_replace(spark.range(rows), path)
    with pytest.raises(K.ValidationError):
        K.publish_replace(spark.range(5), path, min_rows=6)
    size, current = K.data_bytes(spark, path), K.current_version(spark, path)
    assert K.remove_unused(spark, path) == 2 and K.remove_unused(spark, path) == 0
    assert K.data_bytes(spark, path) < size
    assert K.current_version(spark, path) == current and K.read_current(spark, path).count() == 200
    assert set(K.list_dirs(spark, f"{path}/{K.VERSIONS}")) == {other, current.rsplit("/", 1)[-1]}
    assert not K.remove(spark, scratch)


def test_by_file_replaces_only_its_partitions(spark, scratch):
    path = f"{scratch}/g"
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "file_id long, v string")
    K.publish_by_file(first, path)
    again = spark.createDataFrame([(1, "z")], "file_id long, v string")
    K.publish_by_file(again, path)
    K.publish_by_file(again, path)
    rows = sorted((r.file_id, r.v) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "z"), (2, "c")]


def test_refresh_writes_every_dataset_and_views_count_them(spark, data_root):
    base = f"{data_root}/sf0.001"
    lake = R.lake_in_checkpoint_dir(spark, "test-refresh")
    report = {r.dataset: r for r in R.refresh_all(spark, base, lake).collect()}
    assert set(report) == set(R.JOBS)
    assert all(r.status == "ok" for r in report.values())
    assert report["gold_benefits"].rows_written == B.gold_benefits_query(spark, base).count()
    views = R.register_sql_views(spark, lake)
    assert len(views) == 12
    for dataset, view in R.SQL_NAMES:
        assert spark.sql(f"SELECT count(*) AS n FROM {view}").first().n == report[dataset].rows_written
    tables = R.register_catalog_tables(spark, lake)
    assert len(tables) == 12
    for (dataset, _), table in zip(R.SQL_NAMES, tables):
        assert spark.sql(f"SELECT count(*) AS n FROM {table}").first().n == report[dataset].rows_written


def test_refresh_isolates_a_failing_dataset(spark, data_root):
    base = f"{data_root}/sf0.001"
    lake = R.lake_in_checkpoint_dir(spark, "test-isolation")
    jobs = dict(R.JOBS)

    def broken(ctx):
        raise ValueError("made up for the test")

    try:
        R.JOBS.clear()
        R.JOBS.update({"gold_debt": jobs["gold_debt"], "gold_inflation": broken})
        report = {r.dataset: r.status for r in R.refresh_all(spark, base, lake).collect()}
    finally:
        R.JOBS.clear()
        R.JOBS.update(jobs)
    assert report == {"gold_debt": "ok", "gold_inflation": "failed"}


def zipped(name: str, text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr(name, text.encode("iso-8859-1"))
    return out.getvalue()


def test_many_small_partitions_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(200).select(F.col("id").alias("file_id"), F.lit("x").alias("v"))
    K.publish_by_file(rows, f"{scratch}/t")
    tasks = {f.name.split("-")[1] for f in Path(f"{scratch}/t").rglob("part-*.parquet")}
    assert len(tasks) > 1


def test_a_small_file_and_its_placeholder_are_written_as_one(spark, scratch):
    ids = spark.range(20).select(F.col("id").alias("file_id"))
    K.publish_by_file(ids.withColumn("line_no", F.lit(1)), f"{scratch}/t", "line_no", files=ids)
    assert len(list(Path(f"{scratch}/t").rglob("part-*.parquet"))) == 20
    assert spark.read.parquet(f"{scratch}/t").count() == 40


def test_quarantined_lines_of_many_files_take_few_data_files_and_are_replaced(spark, scratch):
    header = "MÊS REFERÊNCIA;MÊS COMPETÊNCIA;UF;CÓDIGO MUNICÍPIO SIAFI;NOME MUNICÍPIO;CPF;NIS;NOME;VALOR PARCELA"
    files = spark.range(1, 41).select(
        F.col("id").alias("file_id"), F.format_string("bolsa_familia/2019/201901_%d.zip", "id").alias("path"),
        F.lit("a.csv").alias("member"), F.lit(header).alias("header"), F.lit(9).cast("long").alias("archive_bytes"),
        F.lit(dt.datetime(2019, 5, 1)).alias("modified_at"))
    # Made-up payments: a month that does not exist, and its correction.
    lines = files.select("file_id", F.lit(1).alias("line_no"), F.lit("201913;201901;SP;0001;X;***;123;A;10,00").alias("line"))
    lake = K.Lake(f"{scratch}/lake")
    path = lake.table("quarantine", "gold_benefits")
    assert R.load_benefit_files(R.Context(spark, "", lake, "1"), files, lines) == (40, 40)
    assert K.read_current(spark, path).count() == 40
    assert len(list(Path(path).rglob("part-*.parquet"))) < 40
    right = lines.withColumn("line", F.replace("line", F.lit("201913"), F.lit("201901")))
    R.load_benefit_files(R.Context(spark, "", lake, "2"), files.where("file_id <= 10"), right)
    held = K.read_current(spark, path)
    assert sorted(r.file_id for r in held.collect()) == list(range(11, 41))
    assert {r.reason for r in held.collect()} == {"bad_month"}
