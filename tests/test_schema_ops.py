"""Schema operators on raw, drifting header names."""

from __future__ import annotations

from pyspark.sql import functions as F

from statlake.functions.numbers import parse_decimal_comma
from statlake.operators import schema as S


def test_rename_convert_and_project(spark):
    # Made-up header names and values for the test.
    df = spark.createDataFrame([("2021", "1,5", "x", "2,5")],
                               ["EXERCÍCIO", "valor (R$ 1.000)", "atividade valor", "impostos"])
    r = S.rename_columns(df, {"EXERCÍCIO": "exercicio", "absent": "nope"})
    assert r.columns == ["exercicio", "valor (R$ 1.000)", "atividade valor", "impostos"]
    c = S.convert_matching_columns(r, ("valor", "impostos"), ("atividade",), parse_decimal_comma).first()
    assert c["valor (R$ 1.000)"] == 1.5 and c["atividade valor"] == "x" and c["impostos"] == 2.5
    p = S.project_typed(r, [("exercicio", "ano", "int"), (F.lit("Estados"), "nivel", None)]).first()
    assert p.ano == 2021 and p.nivel == "Estados"


def test_convert_matching_keys(spark):
    df = spark.createDataFrame([({"pib": "1,5", "atividade_pib": "a", "ano": "2020"},)], "m map<string,string>")
    got = df.select(S.convert_matching_keys(F.col("m"), ("pib",), ("atividade",), parse_decimal_comma)
                    .alias("x")).first().x
    assert got == {"pib": 1.5}
