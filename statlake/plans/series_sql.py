"""Reference SQL (DuckDB dialect) for the series queries in
:mod:`statlake.plans.series`, over the landed tables as views."""

from __future__ import annotations

_USABLE = """http_status = 200 AND lower(content_type) LIKE '%json%'
  AND json_valid(body) AND json_type(body) = 'ARRAY'"""

_DATE = """CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
  THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END"""

_ELEMENTS = """SELECT {cols}, i - 1 AS pos, arr[i].data AS data, arr[i].valor AS valor
  FROM (SELECT *, from_json(body, '[{{"data":"VARCHAR","valor":"VARCHAR"}}]') AS arr FROM {src}) s,
       range(1, len(arr) + 1) r(i)"""


def _latest(series: str) -> str:
    return f"""latest AS (
  SELECT * FROM api_payloads
  WHERE source = 'sgs' AND series_code = '{series}' AND {_USABLE}
  QUALIFY row_number() OVER (PARTITION BY request ORDER BY fetched_at DESC, payload_id DESC) = 1
),
el AS ({_ELEMENTS.format(cols='request, payload_id, fetched_at', src='latest')}),
typed AS (SELECT *, {_DATE.format(x='data')} AS data_ref, TRY_CAST(valor AS DOUBLE) AS v FROM el)"""


GOLD_INFLATION_SQL = f"""WITH {_latest('433')}
SELECT data_ref, year(data_ref) AS ano, month(data_ref) AS mes, v AS valor_ipca
FROM typed WHERE v IS NOT NULL"""

GOLD_POLICY_RATE_SQL = f"""WITH {_latest('432')}
SELECT data_ref, year(data_ref) AS ano, month(data_ref) AS mes, v AS valor_selic
FROM typed WHERE v IS NOT NULL"""

GOLD_DEBT_SQL = f"""WITH {_latest('13761')}
SELECT year(data_ref) AS ano, v * 1000000.0 AS valor_divida
FROM typed WHERE month(data_ref) = 12"""

_OBS = f"""u AS (SELECT * FROM api_payloads WHERE source = 'sgs' AND {_USABLE}),
el AS ({_ELEMENTS.format(cols='series_code, request, payload_id, fetched_at', src='u')}),
typed AS (SELECT *, {_DATE.format(x='data')} AS data_ref, TRY_CAST(valor AS DOUBLE) AS v FROM el),
obs AS (
  SELECT series_code, data_ref, v AS valor, payload_id FROM typed WHERE data_ref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_code, data_ref
                             ORDER BY fetched_at DESC, payload_id DESC, pos) = 1
)"""

SERIES_OBSERVATIONS_SQL = f"""WITH {_OBS}
SELECT series_code, data_ref, valor, payload_id FROM obs"""

SERIES_SUMMARY_SQL = f"""WITH {_OBS}
SELECT series_code, min(data_ref) AS primeira, max(data_ref) AS ultima, count(*) AS observacoes,
       count(*) FILTER (WHERE valor IS NULL) AS nulos, min(valor) AS minimo, max(valor) AS maximo,
       avg(valor) AS media, arg_max(valor, data_ref) AS ultimo_valor
FROM obs GROUP BY series_code"""

SERIES_GAPS_SQL = f"""WITH {_OBS},
per AS (
  SELECT series_code, min(data_ref) AS lo, max(data_ref) AS hi, bool_and(day(data_ref) = 1) AS monthly
  FROM obs GROUP BY series_code
),
cal AS (
  SELECT series_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS mes
  FROM per WHERE monthly
)
SELECT c.series_code, c.mes, CASE WHEN o.data_ref IS NULL THEN 'missing' ELSE 'empty' END AS status
FROM cal c LEFT JOIN obs o ON o.series_code = c.series_code AND o.data_ref = c.mes
WHERE o.data_ref IS NULL OR o.valor IS NULL"""

SERIES_REVISIONS_SQL = f"""WITH u AS (SELECT * FROM api_payloads WHERE source = 'sgs' AND {_USABLE}),
seq AS (
  SELECT request, series_code, payload_id,
         row_number() OVER (PARTITION BY request ORDER BY fetched_at, payload_id) AS k
  FROM u
),
el AS ({_ELEMENTS.format(cols='payload_id', src='u')}),
firsts AS (
  SELECT payload_id, {_DATE.format(x='data')} AS data_ref, arg_min(valor, pos) AS valor
  FROM el WHERE {_DATE.format(x='data')} IS NOT NULL GROUP BY 1, 2
),
e AS (SELECT f.*, s.request, s.k FROM firsts f JOIN seq s USING (payload_id)),
cmp AS (
  SELECT coalesce(c.request, p.request) AS request, coalesce(c.k, p.k + 1) AS k,
         coalesce(c.data_ref, p.data_ref) AS data_ref,
         p.valor AS valor_antes, c.valor AS valor_depois,
         c.payload_id IS NOT NULL AS in_cur, p.payload_id IS NOT NULL AS in_prev
  FROM e c FULL JOIN e p ON c.request = p.request AND c.k = p.k + 1 AND c.data_ref = p.data_ref
)
SELECT s.series_code, cmp.request, s.payload_id, cmp.data_ref,
       CASE WHEN NOT in_cur THEN 'removed' WHEN NOT in_prev THEN 'added' ELSE 'changed' END AS status,
       valor_antes, valor_depois
FROM cmp JOIN seq s ON s.request = cmp.request AND s.k = cmp.k
WHERE cmp.k > 1 AND (NOT in_cur OR NOT in_prev OR valor_antes IS DISTINCT FROM valor_depois)"""

IPCA_12_MONTH_SQL = f"""WITH {_latest('433')},
g AS (SELECT data_ref, v AS x, year(data_ref) * 12 + month(data_ref) - 1 AS idx
      FROM typed WHERE v IS NOT NULL AND data_ref IS NOT NULL)
SELECT a.data_ref,
  CASE WHEN (SELECT count(*) FROM g b WHERE b.idx BETWEEN a.idx - 11 AND a.idx) = 12
       THEN ((SELECT product(1 + b.x / 100) FROM g b WHERE b.idx BETWEEN a.idx - 11 AND a.idx) - 1) * 100
  END AS acumulado_12m,
  CASE WHEN (SELECT count(*) FROM g b WHERE year(b.data_ref) = year(a.data_ref) AND b.idx <= a.idx)
            = month(a.data_ref)
       THEN ((SELECT product(1 + b.x / 100) FROM g b
              WHERE year(b.data_ref) = year(a.data_ref) AND b.idx <= a.idx) - 1) * 100
  END AS acumulado_ano
FROM g a"""

SELIC_MONTHLY_SQL = f"""WITH {_latest('432')},
d AS (
  SELECT data_ref, v FROM typed WHERE v IS NOT NULL AND data_ref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY data_ref ORDER BY fetched_at DESC, payload_id DESC, pos) = 1
)
SELECT year(data_ref) AS ano, month(data_ref) AS mes, avg(v) AS media,
       arg_max(v, data_ref) AS ultimo, CAST(count(DISTINCT data_ref) AS INTEGER) AS dias
FROM d GROUP BY 1, 2"""

DEBT_GROWTH_SQL = f"""WITH {_latest('13761')},
g AS (SELECT year(data_ref) AS ano, v * 1000000.0 AS valor_divida FROM typed WHERE month(data_ref) = 12)
SELECT a.ano, a.valor_divida, a.valor_divida - p.valor_divida AS variacao,
       CASE WHEN p.valor_divida <> 0 THEN (a.valor_divida - p.valor_divida) / p.valor_divida * 100 END
         AS variacao_pct
FROM g a LEFT JOIN g p ON p.ano = a.ano - 1"""

INFLATION_AR_FORECAST_SQL = f"""WITH RECURSIVE {_latest('433')},
g AS (SELECT data_ref, v, year(data_ref) * 12 + month(data_ref) - 1 AS idx
      FROM typed WHERE v IS NOT NULL AND data_ref >= DATE '2000-01-01'),
fit AS (
  SELECT regr_intercept(y.v, x.v) AS c, regr_slope(y.v, x.v) AS phi
  FROM g x JOIN g y ON y.idx = x.idx + 1
),
last AS (SELECT arg_max(v, data_ref) AS lv, max(data_ref) AS ld FROM g),
f(horizonte, previsao) AS (
  SELECT 1, (SELECT c FROM fit) + (SELECT phi FROM fit) * (SELECT lv FROM last)
  UNION ALL
  SELECT horizonte + 1, (SELECT c FROM fit) + (SELECT phi FROM fit) * previsao FROM f WHERE horizonte < 12
)
SELECT horizonte, CAST((SELECT ld FROM last) + to_months(horizonte) AS DATE) AS data_ref, previsao,
       (SELECT c FROM fit) AS c, (SELECT phi FROM fit) AS phi
FROM f"""

REAL_POLICY_RATE_SQL = f"""WITH s AS ({SELIC_MONTHLY_SQL}), i AS ({IPCA_12_MONTH_SQL})
SELECT s.ano, s.mes, s.media AS selic_media, i.acumulado_12m AS ipca_12m,
       CASE WHEN i.acumulado_12m <> -100
            THEN ((1 + s.media / 100) / (1 + i.acumulado_12m / 100) - 1) * 100 END AS juro_real
FROM s LEFT JOIN i ON year(i.data_ref) = s.ano AND month(i.data_ref) = s.mes"""
