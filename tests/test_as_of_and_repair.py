"""Earlier states of gold, repair of appended tables and benefits against GDP."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from statlake import lake as K
from statlake.plans import panels, repair
from statlake.plans.landed import gold_budget_query, gold_gdp_query


def test_repair_matches_equal_rows_one_to_one(spark, scratch):
    schema = "ano int, mes int, uf string, total double"
    new = [(2020, 1, "AC", 1.1), (2020, 1, "AC", 1.1), (2020, 2, None, None), (None, None, "SP", 3.0), (2021, 5, "SP", 0.3)]
    old = [new[0]] * 3 + [(2021, 5, "SP", 0.1 + 0.2), (2019, 9, "RJ", 7.0), (2021, 5, "SP", 0.31)]
    path = f"{scratch}/receita"
    K.publish_replace(spark.createDataFrame(old, schema), path)
    found = repair.replace_appended(path, spark.createDataFrame(new, schema), F.col("ano"), F.col("mes")).collect()
    before = Counter((a, m, u, None if t is None else round(t, 2)) for a, m, u, t in old)
    after = Counter(new)
    want = {key: tuple(sum(n for row, n in rows.items() if row[:2] == key)
                       for rows in (before, after, before - after, after - before))
            for key in {row[:2] for row in before | after}}
    assert {(r.ano, r.mes): tuple(r)[2:] for r in found} == want
    assert sorted(map(str, K.read_current(spark, path).collect())) == sorted(
        map(str, spark.createDataFrame(new, schema).collect()))


def test_municipalities_meet_by_name(spark):
    # Made-up municipalities.
    paid = [("SP", "1", "SÃO JOÃO D'OESTE", 50.0, date(2020, 1, 1)), ("SP", "1", "SÃO JOÃO D'OESTE", 25.0, date(2020, 7, 1)),
            ("SP", "1", None, 5.0, date(2021, 1, 1)), ("SP", "2", "Twin", 1.0, date(2020, 1, 1)),
            ("SP", "3", "twin ", 1.0, date(2020, 1, 1)), ("RJ", "4", "Sao Joao d Oeste", 1.0, date(2020, 1, 1)),
            ("SP", "5", "--", 1.0, date(2020, 1, 1)), (None, "6", "x", 1.0, date(2020, 1, 1)), ("SP", "7", "zero", 1.0, date(2020, 1, 1))]
    gdp = [("SP", "100", "sao joao  d-oeste", 2020, 3.0), ("SP", "100", "sao joao  d-oeste", 2020, None),
           ("SP", "200", "Twin", 2020, 9.0), ("SP", "500", "?", 2020, 9.0), ("SP", "700", "Zero", 2020, 0.0)]
    found = panels.benefits_gdp_municipality(
        spark.createDataFrame(paid, "uf string, cod_municipio_siafi string, nome_municipio string, valor_pago double, referencia_data date"),
        spark.createDataFrame(gdp, "uf string, cod_municipio_ibge string, nome_municipio string, ano int, pib double")).collect()
    assert {(r.uf, r.cod_municipio_siafi, r.ano): tuple(r)[3:] for r in found} == {
        ("SP", "1", 2020): ("100", 75.0, 3000.0, 2.5), ("SP", "1", 2021): ("100", 5.0, None, None),
        ("SP", "2", 2020): (None, 1.0, None, None), ("SP", "3", 2020): (None, 1.0, None, None),
        ("RJ", "4", 2020): (None, 1.0, None, None), ("SP", "5", 2020): (None, 1.0, None, None),
        ("SP", "7", 2020): ("700", 1.0, 0.0, None)}
