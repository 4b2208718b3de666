"""Reports over gold rows on small made-up inputs, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from statlake.plans import benefits as B
from statlake.plans import hdi, landed, panels, refresh, series, star


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_revenue_execution_adds_archives_and_needs_a_forecast(spark):
    gold = spark.createDataFrame(
        [(1, 2022, "Correntes", 30.0, 100.0, 2), (2, 2022, "Correntes", 20.0, None, 1),
         (1, 2022, "Capital", 5.0, 0.0, 1), (1, None, None, None, None, 1)],
        "file_id long, ano int, categoria_economica string, total_arrecadado double, total_previsto double, qtd_lancamentos long")
    assert _rows(landed.revenue_execution(gold)) == sorted(
        [(2022, "Correntes", 50.0, 100.0, 3, 50.0), (2022, "Capital", 5.0, 0.0, 1, None),
         (None, None, None, None, 1, None)], key=repr)


def test_revenue_origin_mix_shares_a_category(spark):
    gold = spark.createDataFrame(
        [(2022, "Correntes", "Impostos", 30.0, 2), (2022, "Correntes", "Taxas", 10.0, 1), (2022, "Correntes", None, 9.0, 1)],
        "ano int, categoria_economica string, origem_receita string, total_arrecadado double, qtd_lancamentos long")
    assert _rows(landed.revenue_origin_mix(gold)) == [
        (2022, "Correntes", "Impostos", 30.0, 2, 0.75), (2022, "Correntes", "Taxas", 10.0, 1, 0.25)]


def test_budget_execution_per_function(spark):
    gold = spark.createDataFrame(
        [(2020, "Saúde", 200.0, 50.0), (2020, "Saúde", None, 50.0), (2020, None, None, 1.0)],
        "exercicio int, nome_funcao string, orcamento_atualizado double, orcamento_realizado double")
    assert _rows(landed.budget_execution_by_function(gold)) == sorted(
        [(2020, "Saúde", 200.0, 100.0, 2, 50.0), (2020, None, None, 1.0, 1, None)], key=repr)


def test_gdp_state_year_sums_values_but_not_per_capita(spark):
    gold = spark.createDataFrame(
        [("RO", 2019, 1.0, 2.0, 3.0, 4.0, 5.0, 15.0, 7.0), ("RO", 2019, 1.0, None, 3.0, 4.0, 5.0, None, 9.0)],
        "uf string, ano int, vab_agro double, vab_industria double, vab_servicos double, vab_publico double, "
        "impostos double, pib double, pib_per_capita double")
    assert _rows(landed.gdp_state_year(gold)) == [("RO", 2019, 2, 1, 2.0, 2.0, 6.0, 8.0, 10.0, 15.0, 9.0)]


def test_pension_growth_needs_the_year_before(spark):
    gold = spark.createDataFrame(
        [(dt.date(y, 12, 31), "SP", n) for y, n in ((2018, 60), (2018, 40), (2019, 150), (2021, 10))],
        "data_referencia date, uf string, total_aposentados int")
    assert _rows(landed.pension_growth(gold)) == [("SP", 2018, 100, None), ("SP", 2019, 150, 50.0), ("SP", 2021, 10, None)]


def test_hdi_change_compares_with_the_previous_year_present(spark):
    gold = spark.createDataFrame([(12, 2000, 0.5, 0.25, None, 0.5), (12, 2010, 0.75, 0.5, 0.5, 0.25), (35, 2010, 0.5, 0.5, 0.5, 0.5)],
                                 "cod_ibge int, ano int, valor_idhm double, idh_educacao double, idh_longevidade double, idh_renda double")
    assert _rows(hdi.hdi_component_change(gold)) == [(12, 2010, 2000, 0.25, 0.25, None, -0.25)]


def test_fiscal_ratios_per_year(spark):
    gdp = spark.createDataFrame([(2020, 1.5), (2020, 0.5), (2020, None), (2021, 1.0), (2022, None)], "ano int, pib double")
    debt = spark.createDataFrame([(2020, 1000.0), (2022, 5.0)], "ano int, valor_divida double")
    revenue = spark.createDataFrame([(2020, 300.0), (2020, 200.0), (None, 9.0)], "ano int, total_arrecadado double")
    paid = spark.createDataFrame([(dt.date(2021, 5, 1), 10.0), (None, 9.0)], "referencia_data date, valor_pago double")
    people = spark.createDataFrame([(2020, 4), (2021, 0)], "ano int, populacao long")
    assert _rows(panels.fiscal_ratios_year(gdp, debt, revenue, paid, people)) == [
        (2020, 2000.0, 1, 50.0, 25.0, None, 500.0), (2021, 1000.0, 0, None, None, 1.0, None)]


def test_correlations_across_and_within_states(spark):
    # The second measure falls within each state but is higher in the larger one.
    rows = [(1, 2001, 1.0, 12.0, 0.1), (1, 2002, 2.0, 11.0, 0.1), (2, 2001, 101.0, 52.0, None), (2, 2002, 102.0, 51.0, 0.1)]
    panel = spark.createDataFrame([(*r, None, None) for r in rows],
                                  "cod_uf int, ano int, beneficios_valor double, desemprego_media double, idhm double, "
                                  "aposentados long, pib_total double")
    got = {(r.medida_a, r.medida_b): r for r in panels.indicator_correlations(panel).collect()}
    assert len(got) == 10
    first = got["beneficios_valor", "desemprego_media"]
    assert first.n == 4 and first.r > 0.99 and first.r_no_estado == pytest.approx(-1)
    constant, absent = got["beneficios_valor", "idhm"], got["idhm", "pib_total"]
    assert (constant.n, constant.r, constant.r_no_estado) == (3, None, None)
    assert (absent.n, absent.r, absent.r_no_estado) == (0, None, None)


def test_succession_follows_the_file_not_the_reference_month(spark):
    files = spark.createDataFrame([(1, "a/202001_x.zip"), (2, "b/202201_x.zip"), (3, "c/none.zip")], "file_id long, path string")
    silver = spark.createDataFrame([(1, "7", 1.0), (2, "7", 2.0), (2, "8", None), (3, "9", 5.0), (2, None, 5.0)],
                                   "file_id long, nis string, valor double")
    assert _rows(B.programme_succession(files, silver)) == [(False, True, False, 1, None), (True, True, False, 1, 3.0)]


def test_every_fact_row_gets_its_keys_once(spark):
    states = spark.createDataFrame([(35, "SP", "São Paulo", "Sudeste"), (36, "SP", "Outra", "Sudeste")],
                                   "code int, abbreviation string, name string, region string")
    paid = spark.createDataFrame([("SP", dt.date(2020, 1, 1)), ("sp", None), (None, None)], "uf string, referencia_data date")
    keys = _rows(star.fact(paid, "gold_benefits", states).select("sk_uf", "sk_ano"))
    assert keys == [(0, 0), (0, 0), (35, 2020)]
    labour = spark.createDataFrame([("202001",)], "trimestre string")
    assert _rows(star.fact(labour, "gold_labour_force", states).select("sk_uf", "sk_ano")) == [(None, 0)]
    assert _rows(star.state_dimension(states).select("cod_uf")) == [(0,), (35,), (36,)]


def test_column_fill_counts_nulls(spark):
    table = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    assert _rows(refresh.column_fill(table, "t")) == [("t", 1, "a", "int", 2, 0), ("t", 2, "b", "string", 2, 1)]


def test_budget_totals_are_compared_with_the_lines_kept(spark):
    # Made-up budget file; one amount cannot be read, so the stated total is higher.
    header = ["ORÇAMENTO REALIZADO (R$)", "EXERCÍCIO", "NOME FUNÇÃO", "ORÇAMENTO ATUALIZADO (R$)"]
    lines = [header, ["1,10", "2020", "Saúde", "1.000,00"], ["2,20", "2020", "total", "n/d"], ["9", "", " Total ", "9"],
             ["3,30", "", "TOTAL", "1.500,50"], ["5", "x", "Outra", "5"]]
    rows = [(1, "a.csv", i, fields) for i, fields in enumerate(lines)] + [(1, "b.csv", i, f) for i, f in enumerate(lines[:2])]
    rows += [(2, "c.csv", 0, header), (2, "c.csv", 1, ["", "", "Total", "7,00"])]
    found = landed.budget_control_totals(spark.createDataFrame(rows, "file_id long, member string, line_no int, fields array<string>"))
    assert _rows(found) == [(1, "a.csv", 1500.5, 1000.0, 500.5, 3.3, 3.3, 0.0, 1), (2, "c.csv", 7.0, None, None, None, None, None, 0)]


def test_only_a_single_missing_measure_is_filled(spark):
    rows = [(1, "a", None, 2.2, 3.0, 4.0, 0.5, 10.0), (2, "a", 0.1, 0.2, 0.3, 0.4, 0.5, None), (3, "a", 1.0, 2.0, 3.0, 4.0, None, 9.0),
            (4, "a", None, 2.0, 3.0, 4.0, 5.0, None), (5, "a", 1.0, 1.0, 1.0, 1.0, 1.0, 99.0)]
    gold = spark.createDataFrame(rows, "ano int, uf string, vab_agro double, vab_industria double, vab_servicos double, "
                                       "vab_publico double, impostos double, pib double")
    found = _rows(landed.gdp_gaps_filled(gold.selectExpr("*", "'1' AS cod_municipio_ibge")).drop("cod_municipio_ibge", "uf"))
    assert found == [(1, 0.3, 2.2, 3.0, 4.0, 0.5, 10.0, "vab_agro"), (2, 0.1, 0.2, 0.3, 0.4, 0.5, 1.5, "pib"),
                     (3, 1.0, 2.0, 3.0, 4.0, -1.0, 9.0, "impostos"), (4, None, 2.0, 3.0, 4.0, 5.0, None, None),
                     (5, 1.0, 1.0, 1.0, 1.0, 1.0, 99.0, None)]


def test_real_rate_is_a_ratio_and_needs_the_same_month(spark):
    monthly = spark.createDataFrame([(2020, 1, 21.0), (2020, 2, 5.0), (2020, 3, 5.0), (2020, 4, 5.0)], "ano int, mes int, media double")
    prices = spark.createDataFrame([(dt.date(2020, 1, 1), 10.0), (dt.date(2020, 2, 1), None), (dt.date(2020, 4, 1), -100.0)],
                                   "data_ref date, acumulado_12m double")
    found = {r.mes: r.juro_real for r in series.real_policy_rate(monthly, prices).collect()}
    assert found == {1: pytest.approx(10.0), 2: None, 3: None, 4: None}
