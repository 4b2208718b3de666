"""API payload rules on made-up responses, and results that do not depend on
how the input is partitioned."""

from __future__ import annotations

import datetime as dt
import json
import random

import duckdb

import helpers as H
from statlake.functions.json_text import _nested_json, is_json
from statlake.plans import benefits as B
from statlake.plans import landed as L
from statlake.plans import sidra as SD
from statlake.sources.tables import read_table

SCHEMA = ("payload_id long, source string, series_code string, request string, fetched_at timestamp, "
          "http_status int, content_type string, body string")


def _payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_sidra_labels_fallbacks_and_last_key_wins(spark):
    # Made-up statistics-office payloads: the first renames its keys and has
    # two period keys; the second has no usable labels, so fallbacks apply.
    labels = {"K1": "Unidade da Federação (Código)", "K2": "Unidade da Federação",
              "P1": "Trimestre (Código)", "P2": "Trimestre móvel (Código)", "X": "Valor"}
    rec = {"K1": "35", "K2": "São Paulo", "P1": "201901", "P2": " 202002 ", "X": "7,5"}
    body1 = json.dumps([labels, rec, {"K1": "Fonte", "P2": "", "X": "1"}])
    body2 = json.dumps([{"d1c": "a"}, {"d1c": "11", "D1N": "Rondônia", "d2c": "201903", "V": "-"}])
    t = dt.datetime(2026, 1, 1)
    p = _payloads(spark, [(1, "sidra", "4099", "r", t, 200, "application/json", body1),
                          (2, "sidra", "9999", "r2", t, 200, "application/json", body2)])
    res = {(r.payload_id, r.target): (r.json_key, r.from_fallback)
           for r in SD.sidra_label_resolution(p).collect()}
    assert res[(1, "cod_uf")] == ("K1", False)
    assert res[(1, "trimestre_cod")] == ("P2", False)
    assert res[(1, "taxa_desemprego")] == ("X", False)
    assert res[(2, "cod_uf")] == ("d1c", True)
    assert res[(2, "uf_nome")] == ("d1n", True)
    gold = SD.gold_unemployment(p).collect()
    assert [(r.ano, r.trimestre, r.cod_uf, r.uf_nome, r.taxa_desemprego) for r in gold] == \
        [(2020, 2, 35, "São Paulo", 7.5)]


def test_payload_validation_matches_python_rules(spark, data_root):
    base = f"{data_root}/odd"
    rows = duckdb.connect().execute(
        f"SELECT payload_id, http_status, content_type, body FROM '{base}/api_payloads.parquet'").fetchall()

    def reason(status, ctype, body):
        if status != 200:
            return "http_status"
        if body is None or body.strip() == "":
            return "empty"
        if body.strip().startswith("<") or "html" in (ctype or "").lower():
            return "html"
        try:
            json.loads(body)
        except ValueError:
            return "bad_json"
        return None

    want = {pid: reason(s, c, b) for pid, s, c, b in rows}
    got = {r.id: r.reason for r in L.payload_validation_query(spark, base).collect()
           if r.source_table == "api_payloads"}
    assert got == want


def test_gold_does_not_depend_on_partitioning(spark, data_root):
    base = f"{data_root}/odd"
    files, lines = read_table(spark, base, "payment_files"), read_table(spark, base, "payment_lines")
    a = H.spark_rows(B.gold_benefits(B.silver_benefits(files, lines)))
    b = H.spark_rows(B.gold_benefits(B.silver_benefits(files.repartition(3), lines.repartition(7, "line"))))
    c = H.spark_rows(B.gold_benefits(B.silver_benefits(files, lines.orderBy("line_no").coalesce(1))))
    assert a == b == c


def test_deeply_nested_bodies_get_a_verdict_like_all_others(spark):
    # Made-up responses; the first four nest far deeper than a recursive parser can follow.
    deep = 200_000
    bodies = ["[" * deep, "[" * deep + "]" * deep, '{"a":[' * deep + "]}" * deep, "[" * deep + "]" * (deep - 1) + "}",
              "[1]", "[1]]", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string").withColumn("ok", L.json_parses("body"))
    assert [r.ok for r in rows.orderBy("id").collect()] == [False, True, True, False, True, False, False]


def test_token_by_token_check_agrees_with_the_parser():
    draw = random.Random(3)
    parts = ["[", "]", "{", "}", ",", ":", '"k":', '"a\\n"', '"\\x"', "-0.5e3", "01", "NaN", "true", " ", "[]", "{}", "x"]
    for _ in range(50_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 7)))
        assert _nested_json(text) == is_json(text), text
