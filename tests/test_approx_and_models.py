"""Approximate reports against exact answers, and the models against
direct numpy computations of the same definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.plans import benefits as B
from statlake.plans import models as M
from statlake.plans import series as S
from statlake.plans import sidra as SD
from statlake.sources.tables import read_table


def test_approx_distinct_within_tolerance(spark, data_root):
    base = f"{data_root}/sf0.01"
    silver = B.silver_benefits_query(spark, base)
    approx = {(r.programa, r.referencia_data): r.beneficiarios_aprox
              for r in B.approx_distinct_beneficiaries(silver).collect()}
    exact = {(r.programa, r.referencia_data): r.beneficiarios
             for r in B.distinct_beneficiaries_month(silver).filter("beneficiarios > 0").collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_municipality_sketches_merge_across_loads(spark, data_root):
    silver = B.silver_benefits_query(spark, f"{data_root}/sf0.01")
    whole = {(r.uf, r.cod_municipio_siafi, r.ano): r.beneficiarios_aprox
             for r in B.approx_beneficiaries_per_municipality(silver).collect()}
    monthly = B.monthly_municipality_sketches(silver)
    early = monthly.filter(F.month("referencia_data") <= 6)
    late = monthly.filter(F.month("referencia_data") > 6)
    merged = (early.unionByName(late)
              .groupBy("uf", "cod_municipio_siafi", F.year("referencia_data").alias("ano"))
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n")))
    assert {(r.uf, r.cod_municipio_siafi, r.ano): r.n for r in merged.collect()} == whole
    exact = (silver.filter(F.col("nis").isNotNull() & F.col("cod_municipio_siafi").isNotNull()
                           & F.col("referencia_data").isNotNull())
             .groupBy("uf", "cod_municipio_siafi", F.year("referencia_data").alias("ano"))
             .agg(F.count_distinct("nis").alias("n")).collect())
    for r in exact:
        got = whole[(r.uf, r.cod_municipio_siafi, r.ano)]
        assert got == r.n if r.n <= 100 else abs(got - r.n) <= 0.05 * r.n


def test_quantiles_are_values_with_close_ranks(spark, data_root):
    silver = B.silver_benefits_query(spark, f"{data_root}/sf0.001")
    q = B.approx_payment_quantiles(silver).collect()
    vals = (silver.filter(F.col("referencia_data").isNotNull() & F.col("valor").isNotNull())
            .withColumn("programa", B.programme_for_month(F.col("referencia_data")))
            .groupBy("programa", "referencia_data").agg(F.sort_array(F.collect_list("valor")).alias("v"))
            .collect())
    groups = {(r.programa, r.referencia_data): r.v for r in vals}
    for r in q:
        v = groups[(r.programa, r.referencia_data)]
        assert r.linhas == len(v)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))


def test_ar_forecast_matches_numpy(spark, data_root):
    infl = S.gold_inflation(read_table(spark, f"{data_root}/sf0.01", "api_payloads"))
    rows = {r.data_ref: r.valor_ipca for r in infl.collect() if r.data_ref.year >= 2000}
    keys = sorted(rows)
    idx = {d: d.year * 12 + d.month for d in keys}
    pairs = [(rows[a], rows[b]) for a in keys for b in keys if idx[b] == idx[a] + 1]
    x, y = np.array(pairs).T
    phi, c = np.polyfit(x, y, 1)
    f, want = rows[keys[-1]], []
    for _ in range(12):
        f = c + phi * f
        want.append(f)
    got = [r.previsao for r in S.inflation_ar_forecast(infl).orderBy("horizonte").collect()]
    assert np.allclose(got, want, rtol=1e-9)


def test_trend_matches_numpy(spark, data_root):
    unemp = SD.gold_unemployment(read_table(spark, f"{data_root}/sf0.01", "api_payloads"))
    data = {}
    for r in unemp.collect():
        data.setdefault(r.cod_uf, []).append((r.ano * 4 + r.trimestre - 1, r.taxa_desemprego))
    for r in SD.unemployment_state_trend(unemp).collect():
        t, y = np.array(data[r.cod_uf]).T
        b, a = np.polyfit(t, y, 1)
        assert math.isclose(r.inclinacao_ano, 4 * b, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(r.intercepto_ultimo, a + b * t.max(), rel_tol=1e-7)


def test_kmeans_matches_numpy_lloyd(spark, data_root):
    from statlake.plans import landed as L
    shares = L.gdp_sector_shares_query(spark, f"{data_root}/sf0.01")
    out = M.sector_clusters(shares).collect()
    feats = np.array([[getattr(r, c) for c in M.SHARES] for r in out])
    cents = np.eye(4)
    for _ in range(30):
        lab = ((feats[:, None, :] - cents[None]) ** 2).sum(-1).argmin(1)
        new = np.array([feats[lab == k].mean(0) if (lab == k).any() else cents[k] for k in range(4)])
        if np.abs(new - cents).max() < 1e-9:
            cents = new
            break
        cents = new
    lab = ((feats[:, None, :] - cents[None]) ** 2).sum(-1).argmin(1)
    assert [r.cluster for r in out] == list(lab)


def test_seasonal_factors_are_normalised(spark, data_root):
    out = M.unemployment_seasonal_adjustment_query(spark, f"{data_root}/sf0.01")
    per = out.groupBy("cod_uf").agg(F.avg(F.col("fator_sazonal")).alias("m"),
                                    F.count_distinct("trimestre").alias("q")).collect()
    for r in per:
        if r.q == 4:
            assert abs(r.m - 1) < 0.05
    row = out.first()
    assert math.isclose(row.taxa_dessazonalizada * row.fator_sazonal, row.taxa_desemprego)


def test_unsettled_adjustment_says_so(spark):
    # Made-up rates with a strong season.
    rows = [(11, 2015 + i // 4, i % 4 + 1, 5.0 + 3 * (i % 4)) for i in range(24)]
    rates = spark.createDataFrame(rows, "cod_uf int, ano int, trimestre int, taxa_desemprego double")
    assert M.seasonal_adjustment(rates, max_iter=1).first().estabilizou is False
    assert M.seasonal_adjustment(rates).first().estabilizou is True


def test_slow_factors_are_followed_until_they_settle(spark):
    # Made-up rates whose factors need 27 passes.
    rows = [(11, 2015 + i // 4, i % 4 + 1, rate) for i, rate in enumerate([1.0, 90.0, 1.0, 3.0, 8.0, 1.0, 5.0])]
    rates = spark.createDataFrame(rows, "cod_uf int, ano int, trimestre int, taxa_desemprego double")
    found = M.seasonal_adjustment(rates).first()
    assert found.estabilizou and found.iteracoes == 27


def test_factors_that_stop_getting_closer_are_an_error(spark):
    rows = [(11, 2015 + i // 4, i % 4 + 1, 5.0 + 3 * (i % 4)) for i in range(24)]
    rates = spark.createDataFrame(rows, "cod_uf int, ano int, trimestre int, taxa_desemprego double")
    with pytest.raises(ValueError, match="do not settle"):
        M.seasonal_adjustment(rates, tol=0.0)


def test_forecast_starts_after_the_last_payment_and_uses_all_history(spark):
    # Steady prices and a made-up total growing by 10 a month, paid three months past the last inflation figure.
    months = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(63)]
    paid = spark.createDataFrame([("SP", m, 100.0 + 10 * i) for i, m in enumerate(months)],
                                 "uf string, referencia_data date, valor_pago double")
    inflation = spark.createDataFrame([(m, 0.0) for m in months[:60]], "data_ref date, valor_ipca double")
    rows = M.spending_forecast(paid, inflation).orderBy("referencia_data").collect()
    assert [r.referencia_data for r in rows][::11] == [dt.date(2020, 4, 1), dt.date(2021, 3, 1)]
    assert rows[0].meses_usados == 63 and rows[0].base == dt.date(2019, 12, 1)
    assert math.isclose(rows[0].valor_real_previsto, 730.0, rel_tol=1e-9)
    assert math.isclose(rows[-1].valor_nominal_previsto, 840.0, rel_tol=1e-9)
