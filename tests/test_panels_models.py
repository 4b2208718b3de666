"""Panels, freshness and the remaining models rebuilt in pandas/numpy from
the gold tables and compared with the Spark results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

import helpers as H
from statlake.plans import benefits as B
from statlake.plans import hdi as HD
from statlake.plans import landed as L
from statlake.plans import models as M
from statlake.plans import panels as P
from statlake.plans import series as S
from statlake.plans import sidra as SD
from statlake.sources.tables import read_table


def pdf(df):
    return df.toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_state_year_panel(spark, data_root):
    base = f"{data_root}/sf0.01"
    states = pdf(read_table(spark, base, "state_codes"))
    abbr = dict(zip(states.abbreviation, states.code))
    ben = pdf(B.gold_benefits_query(spark, base)).dropna(subset=["referencia_data"])
    ben["ano"] = pd.to_datetime(ben.referencia_data).dt.year
    une = pdf(SD.gold_unemployment_query(spark, base))
    idh = pdf(HD.gold_hdi_query(spark, base))
    pen = pdf(L.gold_pensions_query(spark, base)).dropna(subset=["data_referencia"])
    pen["ano"] = pd.to_datetime(pen.data_referencia).dt.year
    gdp = pdf(L.gold_gdp_query(spark, base))
    want = {}

    def put(code, year, field, value):
        if code is None or pd.isna(code) or pd.isna(year):
            return
        want.setdefault((int(code), int(year)), {})[field] = value

    for (uf, y), g in ben.groupby(["uf", "ano"]):
        put(abbr.get(uf), y, "beneficios_valor", g.valor_pago.sum() if g.valor_pago.notna().any() else None)
    for (c, y), g in une.groupby(["cod_uf", "ano"]):
        put(c, y, "desemprego_media", g.taxa_desemprego.mean())
    for r in idh.itertuples():
        put(r.cod_ibge, r.ano, "idhm", None if pd.isna(r.valor_idhm) else r.valor_idhm)
    for (uf, y), g in pen.groupby(["uf", "ano"]):
        put(abbr.get(uf), y, "aposentados", int(g.total_aposentados.sum()))
    for (uf, y), g in gdp.groupby(["uf", "ano"]):
        put(abbr.get(uf), y, "pib_total", g.pib.sum() if g.pib.notna().any() else None)
    got = {(r.cod_uf, r.ano): r for r in P.indicator_panel_state_year_query(spark, base).collect()}
    assert set(got) == set(want)
    for k, fields in want.items():
        for f in ("beneficios_valor", "desemprego_media", "idhm", "aposentados", "pib_total"):
            assert _close(getattr(got[k], f), fields.get(f)), (k, f)


def test_year_panel_and_freshness(spark, data_root):
    base = f"{data_root}/sf0.01"
    infl = pdf(S.gold_inflation_query(spark, base))
    infl["ano"] = pd.to_datetime(infl.data_ref).dt.year
    rows = {r.ano: r for r in P.indicator_panel_year_query(spark, base).collect()}
    for y, g in infl.groupby("ano"):
        want = ((1 + g.valor_ipca / 100).prod() - 1) * 100 if g.data_ref.nunique() == 12 else None
        assert _close(rows[y].ipca_ano, want)
    pop = pdf(SD.gold_population_query(spark, base))
    for r in pop.itertuples():
        assert rows[r.ano].populacao == r.populacao
    fresh = {r.dataset: r for r in P.dataset_freshness_query(spark, base).collect()}
    assert set(fresh) == set(P.DATASETS)
    assert fresh["gold_inflation"].ultimo_periodo == max(infl.data_ref).replace(day=1)
    assert fresh["gold_labour_force"].ultimo_periodo is None
    une = pdf(SD.gold_unemployment_query(spark, base))
    last = une.sort_values(["ano", "trimestre"]).iloc[-1]
    assert fresh["gold_unemployment"].ultimo_periodo.month == 3 * int(last.trimestre) - 2


def test_seasonal_adjustment_matches_numpy(spark, data_root):
    base = f"{data_root}/sf0.01"
    une = pdf(SD.gold_unemployment_query(spark, base))
    out = pdf(M.unemployment_seasonal_adjustment_query(spark, base))
    iters = int(out.iteracoes.iloc[0])
    for code, g in une.groupby("cod_uf"):
        g = g.groupby(["ano", "trimestre"], as_index=False).taxa_desemprego.mean()
        t = (g.ano * 4 + g.trimestre - 1).to_numpy()
        y, q = g.taxa_desemprego.to_numpy(), g.trimestre.to_numpy()
        f = {k: 1.0 for k in set(q)}
        for _ in range(iters):
            adj = {tt: yy / f[qq] for tt, yy, qq in zip(t, y, q)}
            ratios = {}
            for tt, yy, qq in zip(t, y, q):
                win = [tt - 2, tt - 1, tt, tt + 1, tt + 2]
                if all(w in adj for w in win):
                    tr = (0.5 * adj[win[0]] + adj[win[1]] + adj[win[2]] + adj[win[3]] + 0.5 * adj[win[4]]) / 4
                    if tr != 0:
                        ratios.setdefault(qq, []).append(yy / tr)
            raw = {k: np.mean(v) for k, v in ratios.items()}
            if raw:
                m = np.mean(list(raw.values()))
                f = {k: raw.get(k, f[k] * m) / m if k in raw else f[k] for k in f}
        mine = out[out.cod_uf == code].groupby("trimestre").fator_sazonal.first().to_dict()
        for k, v in f.items():
            assert math.isclose(mine[k], v, rel_tol=1e-9), (code, k)


def test_spending_forecast_matches_numpy(spark, data_root):
    base = f"{data_root}/sf0.01"
    sm = pdf(B.benefits_state_month_query(spark, base)).dropna(subset=["referencia_data", "uf", "valor_pago"])
    infl = pdf(S.gold_inflation_query(spark, base)).dropna(subset=["data_ref"]).sort_values("data_ref")
    idx = {d: d.year * 12 + d.month - 1 for d in infl.data_ref}
    last = max(idx.values())
    val = dict(zip(infl.data_ref, infl.valor_ipca))
    by_idx = {idx[d]: val[d] for d in val}
    to_base = {}
    for d, i in idx.items():
        ks = range(i + 1, last + 1)
        if all(k in by_idx for k in ks):
            to_base[d] = float(np.prod([1 + by_idx[k] / 100 for k in ks])) if ks else 1.0
    got = pdf(M.benefit_spending_forecast_query(spark, base))
    for uf, g in sm.groupby("uf"):
        g = g[g.referencia_data.isin(to_base)]
        if g.empty:
            continue
        t = np.array([d.year * 12 + d.month - 1 for d in g.referencia_data])
        real = g.valor_pago.to_numpy() * np.array([to_base[d] for d in g.referencia_data])
        tt, yy = t, real
        b = ((tt - tt.mean()) * (yy - yy.mean())).mean() / ((tt - tt.mean()) ** 2).mean() if len(tt) > 1 and tt.var() > 0 else 0.0
        a = yy.mean() - b * tt.mean()
        mine = got[got.uf == uf].sort_values("referencia_data")
        assert len(mine) == 12
        for h, r in enumerate(mine.itertuples(), start=1):
            assert math.isclose(r.valor_real_previsto, max(0.0, a + b * (t.max() + h)), rel_tol=1e-7, abs_tol=1e-6)
