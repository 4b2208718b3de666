"""The header catalogue on a header whose spellings were worked out by hand."""

from __future__ import annotations

from statlake.plans import benefits as B

# Made-up header line.
HEADER = 'MÊS REFERÊNCIA;"Valor; Parcela (R$)";UF;uf;'


def test_spellings_of_a_known_header(spark):
    files = spark.createDataFrame([(7, HEADER), (8, None)], "file_id long, header string")
    got = sorted(tuple(r) for r in B.header_catalog(files).collect())
    assert got == [
        (7, 0, "MÊS REFERÊNCIA", "MES REFERENCIA", "mes_referencia", "mes_referencia", "mes_referencia"),
        (7, 1, "Valor; Parcela (R$)", "VALOR; PARCELA (R$)", "valor;_parcela_(r$)", "valor_parcela", "valor_parcela"),
        (7, 2, "UF", "UF", "uf", "uf", "uf"),
        (7, 3, "uf", "UF", "uf", "uf", "uf_2"),
        (7, 4, "", "", "", "coluna_desconhecida", "coluna_desconhecida"),
    ]


def test_a_filter_does_not_repeat_the_spelling_for_every_rule(spark):
    files = spark.createDataFrame([(7, "a.csv", HEADER)], "file_id long, member string, header string")
    accepted = B.benefit_files(files).where("status = 'ok'").select("file_id")
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("translate(") <= 3
