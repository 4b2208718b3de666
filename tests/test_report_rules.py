"""Report rules on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from statlake import lake as K
from statlake.plans import benefits as B
from statlake.plans import panels, sidra
from statlake.plans.refresh import GOLD_BENEFITS_SCHEMA, Context, load_benefit_files
from statlake.sources import html

FETCH = "payload_id long, source string, series_code string, http_status int, content_type string, body string, fetched_at timestamp"


def test_later_fetch_without_records_does_not_hide_a_good_one(spark):
    good = '[{"V": "Valor"}, {"V": "7,1"}]'
    rows = [(1, "sidra", sidra.UNEMPLOYMENT_SERIES, 200, "application/json", good, dt.datetime(2024, 1, 1)),
            (2, "sidra", sidra.UNEMPLOYMENT_SERIES, 200, "application/json", '["quota exceeded"]', dt.datetime(2024, 2, 1))]
    docs = sidra._latest_docs(spark.createDataFrame(rows, FETCH), sidra.UNEMPLOYMENT_SERIES)
    assert [r.payload_id for r in docs.collect()] == [1]


def test_trend_of_equal_rates_has_no_r2(spark):
    rows = [(11, 2020, q % 4 + 1, "X", 7.1) for q in range(4)] + [(11, 2021, q + 1, "X", 7.1) for q in range(4)]
    rates = spark.createDataFrame(rows, "cod_uf int, ano int, trimestre int, uf_nome string, taxa_desemprego double")
    assert [r.r2 for r in sidra.unemployment_state_trend(rates).collect()] == [None]


def test_months_after_a_gap_in_inflation_keep_their_real_value(spark):
    months = [dt.date(2020, 1, 1), dt.date(2020, 3, 1), dt.date(2020, 4, 1), dt.date(2020, 5, 1)]
    inflation = spark.createDataFrame([(m, 10.0) for m in months], "data_ref date, valor_ipca double")
    paid = spark.createDataFrame([("SP", m, 100.0) for m in months], "uf string, referencia_data date, valor_pago double")
    got = {r.referencia_data.month: r.valor_real for r in panels.benefits_real_terms(paid, inflation).collect()}
    assert got[1] is None and round(got[3], 9) == 121.0 and round(got[4], 9) == 110.0 and got[5] == 100.0


def test_months_before_the_first_programme_count_as_the_first(spark):
    paid = spark.createDataFrame([(dt.date(2012, 5, 1), "1", 2.0)], "referencia_data date, nis string, valor double")
    assert [r.programa for r in B.distinct_beneficiaries_month(paid).collect()] == ["bolsa_antigo"]


def test_links_are_read_attribute_by_attribute(spark):
    page = """<a title="a > b" href="1">x</a><a-card href="no"></a-card><a title="href='no'" data-x href = '2'>
              <a data-href="no">y</a><A HREF="3&amp;4">"""
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert [r.href for r in html.links(pages).orderBy("pos").collect()] == ["1", "2", "3&amp;4"]


def test_reloaded_file_without_rows_loses_its_old_ones(spark, scratch):
    header = "MÊS REFERÊNCIA;MÊS COMPETÊNCIA;UF;CÓDIGO MUNICÍPIO SIAFI;NOME MUNICÍPIO;CPF;NIS;NOME;VALOR PARCELA"
    files = spark.createDataFrame(
        [(i, f"bolsa_familia/2019/20190{i}_x.zip", "a.csv", header, 9, dt.datetime(2019, 5, 1)) for i in (1, 2)],
        "file_id long, path string, member string, header string, archive_bytes long, modified_at timestamp")
    # Made-up payments.
    lines = spark.createDataFrame([(i, 1, "201901;201901;SP;0001;X;***;123;A;10,00") for i in (1, 2)],
                                  "file_id long, line_no int, line string")
    ctx = Context(spark, "", K.Lake(scratch), "run-1")
    load_benefit_files(ctx, files, lines)

    def held():
        gold = K.read_by_file(spark, ctx.path("gold", "gold_benefits"), GOLD_BENEFITS_SCHEMA)
        return sorted(r.file_id for r in gold.collect())

    assert held() == [1, 2]
    again = Context(spark, "", K.Lake(scratch), "run-2")
    load_benefit_files(again, files.where("file_id = 1"), lines.where("file_id = 2"))
    assert held() == [2]
