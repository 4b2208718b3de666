"""Reference SQL (DuckDB dialect) for the queries in :mod:`statlake.plans.sidra`."""

from __future__ import annotations

_JSON_ARRAY = "json_valid(body) AND json_type(body) = 'ARRAY'"
_USABLE = f"http_status = 200 AND lower(content_type) LIKE '%json%' AND {_JSON_ARRAY}"
_MAPS = "from_json(body, '[\"MAP(VARCHAR, VARCHAR)\"]')"

_TARGET = """CASE WHEN lower(e.value) LIKE '%unidade da federação%' AND lower(e.value) LIKE '%código%' THEN 'cod_uf'
     WHEN lower(e.value) LIKE '%unidade da federação%' THEN 'uf_nome'
     WHEN lower(e.value) LIKE '%trimestre%' AND lower(e.value) LIKE '%código%' THEN 'trimestre_cod'
     WHEN lower(e.value) = 'valor' THEN 'taxa_desemprego' END"""


def _key(target: str, fallback: str) -> str:
    hit = f"list_filter(range(1, len(ents) + 1), lambda i: tg[i] = '{target}')"
    fb = f"CASE WHEN list_contains(map_keys(arr[1]), '{fallback}') THEN '{fallback}' ELSE '{fallback.lower()}' END"
    return f"coalesce(ents[{hit}[-1]].key, {fb})", f"len({hit}) = 0"


_RES = f"""docs AS (
  SELECT payload_id, {_MAPS} AS arr FROM api_payloads
  WHERE source = 'sidra' AND http_status = 200 AND {_JSON_ARRAY} AND json_type(body, '$[0]') = 'OBJECT'
),
lab AS (SELECT payload_id, arr, map_entries(arr[1]) AS ents FROM docs),
tgt AS (SELECT *, list_transform(ents, lambda e: {_TARGET}) AS tg FROM lab),
keys AS (
  SELECT payload_id, arr,
         {_key('cod_uf', 'D1C')[0]} AS k_cod, {_key('cod_uf', 'D1C')[1]} AS f_cod,
         {_key('uf_nome', 'D1N')[0]} AS k_nome, {_key('uf_nome', 'D1N')[1]} AS f_nome,
         {_key('trimestre_cod', 'D2C')[0]} AS k_per, {_key('trimestre_cod', 'D2C')[1]} AS f_per,
         {_key('taxa_desemprego', 'V')[0]} AS k_val, {_key('taxa_desemprego', 'V')[1]} AS f_val
  FROM tgt
)"""

SIDRA_LABEL_RESOLUTION_SQL = f"""WITH {_RES}
SELECT payload_id, 'cod_uf' AS target, k_cod AS json_key, f_cod AS from_fallback FROM keys
UNION ALL SELECT payload_id, 'uf_nome', k_nome, f_nome FROM keys
UNION ALL SELECT payload_id, 'trimestre_cod', k_per, f_per FROM keys
UNION ALL SELECT payload_id, 'taxa_desemprego', k_val, f_val FROM keys"""

SIDRA_RECORDS_SQL = f"""WITH docs AS (
  SELECT payload_id, {_MAPS} AS arr FROM api_payloads
  WHERE source = 'sidra' AND http_status = 200 AND {_JSON_ARRAY} AND json_type(body, '$[0]') = 'OBJECT'
)
SELECT payload_id, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS record, arr[1] AS labels
FROM docs, range(2, len(arr) + 1) r(i)"""

_LATEST = """QUALIFY row_number() OVER (PARTITION BY series_code ORDER BY fetched_at DESC, payload_id DESC) = 1"""

_UNEMP = f"""latest AS (
  SELECT * FROM api_payloads WHERE source = 'sidra' AND series_code = '4099' AND {_USABLE} {_LATEST}
),
{_RES.replace("FROM api_payloads", "FROM latest")},
recs AS (
  SELECT trim(arr[i][k_per]) AS periodo, arr[i][k_cod] AS cod, arr[i][k_nome] AS nome,
         replace(trim(arr[i][k_val]), ',', '.') AS taxa
  FROM keys, range(2, len(arr) + 1) r(i)
),
g AS (
  SELECT CAST(substr(periodo, 1, 4) AS INTEGER) AS ano, CAST(substr(periodo, 5, 2) AS INTEGER) AS trimestre,
         TRY_CAST(cod AS INTEGER) AS cod_uf, nome AS uf_nome,
         CASE WHEN regexp_full_match(taxa, '[0-9]+(\\.[0-9]+)?') THEN CAST(taxa AS DOUBLE) END AS taxa_desemprego
  FROM recs WHERE regexp_full_match(periodo, '[0-9]{{6}}')
),
gold AS (SELECT * FROM g WHERE taxa_desemprego IS NOT NULL)"""

GOLD_UNEMPLOYMENT_SQL = f"""WITH {_UNEMP}
SELECT ano, trimestre, cod_uf, uf_nome, taxa_desemprego FROM gold"""

UNEMPLOYMENT_STATE_RANKING_SQL = f"""WITH {_UNEMP}
SELECT a.ano, a.trimestre, a.cod_uf, a.taxa_desemprego,
       CAST(rank() OVER (PARTITION BY a.ano, a.trimestre ORDER BY a.taxa_desemprego DESC) AS INTEGER) AS posicao,
       a.taxa_desemprego - p.taxa_desemprego AS variacao
FROM gold a LEFT JOIN gold p
  ON p.cod_uf = a.cod_uf
 AND p.ano * 4 + p.trimestre = a.ano * 4 + a.trimestre - 1"""

UNEMPLOYMENT_STATE_TREND_SQL = f"""WITH {_UNEMP},
d AS (SELECT cod_uf, ano * 4 + trimestre - 1 AS t, taxa_desemprego AS y FROM gold),
f AS (
  SELECT cod_uf, count(*) AS n, regr_slope(y, t) AS b, regr_intercept(y, t) AS a, max(t) AS tl,
         var_pop(y) AS vy
  FROM d GROUP BY cod_uf HAVING count(*) >= 3
),
r AS (SELECT d.cod_uf, sum(power(d.y - f.a - f.b * d.t, 2)) AS ssr, sum(power(d.y - m.my, 2)) AS sst
      FROM d JOIN f USING (cod_uf) JOIN (SELECT cod_uf, avg(y) AS my FROM d GROUP BY 1) m USING (cod_uf)
      GROUP BY d.cod_uf)
SELECT cod_uf, CAST(n AS INTEGER) AS n, b * 4 AS inclinacao_ano, a + b * tl AS intercepto_ultimo,
       CASE WHEN sst <> 0 THEN 1 - ssr / sst END AS r2
FROM f JOIN r USING (cod_uf)"""

_LABOUR = f"""latest AS (
  SELECT * FROM api_payloads WHERE source = 'sidra' AND series_code = '6318' AND {_USABLE} {_LATEST}
),
docs AS (SELECT {_MAPS} AS arr FROM latest),
lf AS (
  SELECT arr[i]['D3C'] AS trimestre, arr[i]['D4N'] AS condicao,
         TRY_CAST(arr[i]['V'] AS BIGINT) * 1000 AS pessoas
  FROM docs, range(2, len(arr) + 1) r(i)
  WHERE arr[i]['V'] IS NOT NULL AND arr[i]['V'] <> '...'
)"""

GOLD_LABOUR_FORCE_SQL = f"""WITH {_LABOUR}
SELECT trimestre, condicao, pessoas FROM lf"""

LABOUR_FORCE_RATES_SQL = f"""WITH {_LABOUR},
p AS (
  SELECT trimestre,
         sum(pessoas) FILTER (WHERE condicao = 'Ocupadas') AS ocupadas,
         sum(pessoas) FILTER (WHERE condicao = 'Desocupadas') AS desocupadas,
         sum(pessoas) FILTER (WHERE condicao = 'Fora da força de trabalho') AS fora
  FROM lf WHERE condicao IN ('Ocupadas', 'Desocupadas', 'Fora da força de trabalho')
  GROUP BY trimestre
)
SELECT trimestre, CAST(ocupadas AS BIGINT) AS ocupadas, CAST(desocupadas AS BIGINT) AS desocupadas,
       CAST(fora AS BIGINT) AS fora,
       CASE WHEN ocupadas + desocupadas <> 0 THEN desocupadas / (ocupadas + desocupadas) * 100 END
         AS taxa_desocupacao,
       CASE WHEN ocupadas + desocupadas + fora <> 0
            THEN (ocupadas + desocupadas) / (ocupadas + desocupadas + fora) * 100 END AS taxa_participacao
FROM p"""

GOLD_POPULATION_SQL = f"""WITH latest AS (
  SELECT * FROM api_payloads WHERE source = 'wb' AND series_code = 'SP.POP.TOTL' AND {_USABLE} {_LATEST}
),
recs AS (
  SELECT unnest(from_json(json_extract(body, '$[1]'), '[{{"date":"VARCHAR","value":"VARCHAR"}}]')) AS r
  FROM latest
)
SELECT TRY_CAST(r.date AS INTEGER) AS ano,
       coalesce(TRY_CAST(r.value AS BIGINT), CAST(TRY_CAST(r.value AS DOUBLE) AS BIGINT)) AS populacao
FROM recs WHERE r.value IS NOT NULL"""
