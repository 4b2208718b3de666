"""Reference SQL (DuckDB dialect) for the benefit queries.

Each constant states, over the landed tables registered as views under their
own names, what the matching query in :mod:`statlake.plans.benefits`
returns.  The tests run both and compare them; the SQL is written
independently of the Spark code (recursive CTE for the left-to-right
header assignment, regular-expression field extraction).
"""

from __future__ import annotations

# Split a ';' line with '"' quoting into unquoted fields (DuckDB list).
_SPLIT = """list_transform(
    regexp_extract_all({x} || ';', '("(?:[^"]|"")*"|[^;"]*);', 1),
    lambda v: CASE WHEN len(v) >= 2 AND v[1] = '"' AND v[-1] = '"'
              THEN replace(v[2:-2], '""', '"') ELSE v END)"""

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

_YM = """CASE WHEN regexp_full_match({x}, '[0-9]{{6}}') AND substr({x}, 5, 2) BETWEEN '01' AND '12'
     THEN make_date(CAST(substr({x}, 1, 4) AS INTEGER), CAST(substr({x}, 5, 2) AS INTEGER), 1) END"""

_MONTH = _YM.replace("{x}", "substr({x}, 1, 6)")

_PROGRAMME = """CASE WHEN {x} BETWEEN DATE '2013-01-01' AND DATE '2021-10-01' THEN 'bolsa_antigo'
     WHEN {x} BETWEEN DATE '2021-11-01' AND DATE '2022-12-01' THEN 'auxilio'
     WHEN {x} >= DATE '2023-01-01' THEN 'novo_bolsa' END"""

_PATH_MONTH = _YM.format(
    x="regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]{6})', 1)")

_MONEY = "CAST(sum(TRY_CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"

# Per-file header assignment and silver rows.
FILES_CTE = f"""
hdr AS (
  SELECT file_id, member, header, {_SPLIT.format(x='header')} AS names
  FROM payment_files WHERE header IS NOT NULL
),
cols AS (
  SELECT file_id, idx,
         upper(trim(strip_accents(names[idx + 1]), {_WS})) AS u
  FROM (SELECT file_id, names, unnest(range(0, len(names))) AS idx FROM hdr)
),
cands AS (
  SELECT file_id, idx, list_filter([
    CASE WHEN u LIKE '%SIAFI%' THEN 'cod_municipio_siafi' END,
    CASE WHEN u LIKE '%UF%' AND u NOT LIKE '%NOME%' THEN 'uf' END,
    CASE WHEN u LIKE '%VALOR%' AND (u LIKE '%PARCELA%' OR u LIKE '%BENEFICIO%' OR u LIKE '%PAGO%') THEN 'valor' END,
    CASE WHEN u LIKE '%NIS%' THEN 'nis' END,
    CASE WHEN u LIKE '%REFER%' OR u LIKE '%COMPET%' THEN 'mes_ref' END,
    CASE WHEN u LIKE '%MUNIC%' AND u LIKE '%NOME%' THEN 'nome_municipio' END,
    CASE WHEN u LIKE '%COD%' AND u LIKE '%MUNIC%' AND u NOT LIKE '%NOME%' THEN 'cod_municipio_siafi' END
  ], lambda t: t IS NOT NULL) AS c
  FROM cols
),
assign AS (
  WITH RECURSIVE walk(file_id, idx, taken, pick) AS (
    SELECT file_id, -1, CAST([] AS VARCHAR[]), CAST(NULL AS VARCHAR) FROM hdr
    UNION ALL
    SELECT w.file_id, w.idx + 1,
           CASE WHEN p.pick IS NULL THEN w.taken ELSE list_append(w.taken, p.pick) END,
           p.pick
    FROM walk w
    JOIN (SELECT file_id, idx, c FROM cands) k ON k.file_id = w.file_id AND k.idx = w.idx + 1
    CROSS JOIN LATERAL (SELECT list_filter(k.c, lambda t: NOT list_contains(w.taken, t))[1] AS pick) p
  )
  SELECT file_id, pick AS target, idx FROM walk WHERE pick IS NOT NULL
),
res AS (
  SELECT h.file_id, len(h.names) AS n_fields,
         max(a.idx) FILTER (WHERE a.target = 'uf') AS i_uf,
         max(a.idx) FILTER (WHERE a.target = 'cod_municipio_siafi') AS i_cod,
         max(a.idx) FILTER (WHERE a.target = 'nome_municipio') AS i_nome,
         max(a.idx) FILTER (WHERE a.target = 'nis') AS i_nis,
         max(a.idx) FILTER (WHERE a.target = 'valor') AS i_valor,
         max(a.idx) FILTER (WHERE a.target = 'mes_ref') AS i_mes,
         bool_or(h.member IS NOT NULL) AS has_csv
  FROM hdr h LEFT JOIN assign a USING (file_id)
  GROUP BY h.file_id, len(h.names)
),
status AS (
  SELECT pf.file_id,
         CASE WHEN pf.member IS NULL OR pf.header IS NULL THEN 'no_csv'
              WHEN r.i_uf IS NULL OR r.i_nis IS NULL OR r.i_valor IS NULL OR r.i_mes IS NULL
                THEN 'missing_columns'
              ELSE 'ok' END AS status
  FROM payment_files pf LEFT JOIN res r USING (file_id)
),
accepted AS (
  SELECT r.* FROM res r JOIN status s USING (file_id) WHERE s.status = 'ok'
),
dl AS (SELECT DISTINCT file_id, line_no, line FROM payment_lines),
parsed AS (
  SELECT dl.file_id, dl.line_no, dl.line, a.n_fields, a.i_mes, a.i_valor,
         {_SPLIT.format(x='dl.line')} AS fs,
         a.i_uf, a.i_cod, a.i_nome, a.i_nis
  FROM dl JOIN accepted a USING (file_id)
),
silver AS (
  SELECT file_id, line_no, line, n_fields, len(fs) AS n_line_fields,
         nullif(fs[i_uf + 1], '') AS uf,
         nullif(fs[i_cod + 1], '') AS cod_municipio_siafi,
         nullif(fs[i_nome + 1], '') AS nome_municipio,
         nullif(fs[i_nis + 1], '') AS nis,
         nullif(fs[i_valor + 1], '') AS valor_texto,
         TRY_CAST(replace(nullif(fs[i_valor + 1], ''), ',', '.') AS DOUBLE) AS valor,
         nullif(fs[i_mes + 1], '') AS mes_ref,
         {_MONTH.format(x="nullif(fs[i_mes + 1], '')")} AS referencia_data
  FROM parsed
)
"""

SILVER_BENEFITS_SQL = f"""WITH {FILES_CTE}
SELECT file_id, line_no, uf, cod_municipio_siafi, nome_municipio, nis, valor, mes_ref, referencia_data
FROM silver"""

GOLD_BENEFITS_SQL = f"""WITH {FILES_CTE}
SELECT file_id, uf, cod_municipio_siafi, nome_municipio,
       {_MONEY.format(x='valor')} AS valor_pago,
       count(nis) AS quantidade_beneficiarios, referencia_data
FROM silver GROUP BY file_id, uf, cod_municipio_siafi, nome_municipio, referencia_data"""

BENEFITS_STATE_MONTH_SQL = f"""WITH {FILES_CTE}
SELECT uf, referencia_data, {_MONEY.format(x='valor')} AS valor_pago,
       count(*) AS linhas, count(nis) AS linhas_com_nis, count(DISTINCT nis) AS beneficiarios
FROM silver GROUP BY uf, referencia_data"""

DISTINCT_BENEFICIARIES_MONTH_SQL = f"""WITH {FILES_CTE}
SELECT coalesce({_PROGRAMME.format(x='referencia_data')}, 'bolsa_antigo') AS programa, referencia_data,
       count(DISTINCT nis) AS beneficiarios, count(nis) AS linhas_com_nis,
       {_MONEY.format(x='valor')} AS valor_pago
FROM silver WHERE referencia_data IS NOT NULL
GROUP BY 1, 2"""

BENEFICIARY_CHURN_SQL = f"""WITH {FILES_CTE},
paid AS (SELECT nis, referencia_data FROM silver WHERE nis IS NOT NULL AND referencia_data IS NOT NULL),
ids AS (SELECT nis, min(referencia_data) AS f, max(referencia_data) AS l FROM paid GROUP BY nis),
cal AS (
  SELECT CAST(unnest(generate_series(min(referencia_data), max(referencia_data), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM paid
)
SELECT m AS referencia_data,
       (SELECT count(*) FROM ids WHERE f = m) AS entradas,
       (SELECT count(*) FROM ids WHERE l = m) AS saidas,
       (SELECT count(DISTINCT nis) FROM paid WHERE referencia_data = m) AS ativos
FROM cal"""

BENEFICIARY_SPELLS_SQL = f"""WITH {FILES_CTE},
pm AS (
  SELECT nis, referencia_data AS m, sum(TRY_CAST(valor AS DECIMAL(38,6))) AS v, count(*) AS n
  FROM silver WHERE nis IS NOT NULL AND referencia_data IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT *, (year(m) * 12 + month(m)) - row_number() OVER (PARTITION BY nis ORDER BY m) AS grp FROM pm
)
SELECT nis, min(m) AS inicio, max(m) AS fim, CAST(count(*) AS INTEGER) AS meses,
       CAST(sum(v) AS DOUBLE) AS valor_total, sum(n) AS linhas
FROM g GROUP BY nis, grp"""

TOP_MUNICIPALITIES_MONTH_SQL = f"""WITH {FILES_CTE},
per AS (
  SELECT referencia_data, uf, cod_municipio_siafi, {_MONEY.format(x='valor')} AS valor_pago,
         min(nome_municipio) AS nome_municipio
  FROM silver WHERE referencia_data IS NOT NULL AND cod_municipio_siafi IS NOT NULL
  GROUP BY 1, 2, 3
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY referencia_data
              ORDER BY valor_pago DESC NULLS LAST, uf ASC NULLS FIRST, cod_municipio_siafi) AS INTEGER) AS rank
  FROM per
)
SELECT referencia_data, rank, uf, cod_municipio_siafi, nome_municipio, valor_pago FROM r WHERE rank <= 10"""

REPEATED_PAYMENTS_SQL = f"""WITH {FILES_CTE}
SELECT nis, referencia_data, count(*) AS linhas, count(DISTINCT file_id) AS arquivos,
       {_MONEY.format(x='valor')} AS valor_total, count(DISTINCT valor) AS valores_distintos
FROM silver WHERE nis IS NOT NULL AND referencia_data IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""

PAYMENT_ANOMALY_FLAGS_SQL = f"""WITH {FILES_CTE},
t AS (
  SELECT uf, cod_municipio_siafi, referencia_data, {_MONEY.format(x='valor')} AS total
  FROM silver WHERE uf IS NOT NULL AND cod_municipio_siafi IS NOT NULL AND referencia_data IS NOT NULL
  GROUP BY 1, 2, 3
),
s AS (
  SELECT *, count(*) OVER w AS n, avg(total) OVER w AS media, stddev_samp(total) OVER w AS desvio
  FROM t WHERE total IS NOT NULL
  WINDOW w AS (PARTITION BY uf, cod_municipio_siafi)
)
SELECT uf, cod_municipio_siafi, referencia_data, total, media, desvio, (total - media) / desvio AS z
FROM s WHERE n >= 12 AND desvio > 0 AND abs((total - media) / desvio) > 3"""

ROUTE_BY_PERIOD_SQL = f"""SELECT file_id, {_PATH_MONTH} AS mes,
       {_PROGRAMME.format(x=_PATH_MONTH)} AS programa,
       split_part(path, '/', 1) AS folder
FROM payment_files"""

RESOLVE_BENEFIT_COLUMNS_SQL = f"""WITH {FILES_CTE}
SELECT a.file_id, a.target, CAST(a.idx AS INTEGER) AS col_idx, h.names[a.idx + 1] AS header
FROM assign a JOIN hdr h USING (file_id)"""

BENEFIT_LAYOUTS_SQL = f"""WITH per AS (
  SELECT file_id, count(*) AS n FROM (SELECT DISTINCT file_id, line_no FROM payment_lines) GROUP BY 1
)
SELECT header, count(*) AS files, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS lines,
       min({_PATH_MONTH}) AS first_month, max({_PATH_MONTH}) AS last_month
FROM payment_files LEFT JOIN per USING (file_id)
GROUP BY header"""

PAYMENT_FILE_AUDIT_SQL = f"""WITH {FILES_CTE},
cp AS (SELECT file_id, line_no, count(*) AS c FROM payment_lines GROUP BY 1, 2),
pl AS (SELECT file_id, count(*) AS lines, sum(c - 1) AS repeated FROM cp GROUP BY 1),
q AS (
  SELECT file_id, count(*) FILTER (WHERE nis IS NULL) AS no_id,
         count(*) FILTER (WHERE valor IS NULL) AS bad_amount,
         count(*) FILTER (WHERE referencia_data IS NULL) AS bad_month
  FROM silver GROUP BY 1
)
SELECT s.file_id, s.status, CAST(coalesce(pl.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(pl.repeated, 0) AS BIGINT) AS repeated,
       CASE WHEN s.status = 'ok' THEN coalesce(q.no_id, 0) END AS no_id,
       CASE WHEN s.status = 'ok' THEN coalesce(q.bad_amount, 0) END AS bad_amount,
       CASE WHEN s.status = 'ok' THEN coalesce(q.bad_month, 0) END AS bad_month
FROM status s LEFT JOIN pl USING (file_id) LEFT JOIN q USING (file_id)"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {FILES_CTE}
SELECT file_id, line_no,
       CASE WHEN n_line_fields <> n_fields THEN 'field_count'
            WHEN referencia_data IS NULL THEN 'bad_month'
            WHEN valor_texto IS NOT NULL AND valor IS NULL THEN 'bad_amount' END AS reason,
       line
FROM silver
WHERE n_line_fields <> n_fields OR referencia_data IS NULL
   OR (valor_texto IS NOT NULL AND valor IS NULL)"""

AMOUNT_TEXT_DIALECTS_SQL = f"""WITH {FILES_CTE}
SELECT valor_texto AS text,
       TRY_CAST(replace(valor_texto, ',', '.') AS DOUBLE) AS decimal_comma,
       TRY_CAST(replace(replace(valor_texto, '.', ''), ',', '.') AS DOUBLE) AS grouped,
       CASE WHEN regexp_full_match(replace(trim(valor_texto), ',', '.'), '[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(replace(trim(valor_texto), ',', '.') AS DOUBLE) END AS unsigned,
       count(*) AS lines
FROM silver WHERE valor_texto IS NOT NULL GROUP BY valor_texto"""

RETROACTIVE_PAYMENTS_SQL = f"""WITH {FILES_CTE},
ci AS (
  SELECT file_id,
         list_position(list_transform(h.names, lambda x: upper(trim(strip_accents(x), {_WS})) LIKE '%COMPET%'), true) - 1 AS i_comp,
         list_position(list_transform(h.names, lambda x: upper(trim(strip_accents(x), {_WS})) LIKE '%REFER%'), true) - 1 AS i_ref
  FROM hdr h
),
l AS (
  SELECT {_MONTH.format(x="nullif(p.fs[ci.i_comp + 1], '')")} AS comp,
         {_MONTH.format(x="nullif(p.fs[ci.i_ref + 1], '')")} AS ref,
         TRY_CAST(replace(nullif(p.fs[p.i_valor + 1], ''), ',', '.') AS DOUBLE) AS valor
  FROM parsed p JOIN ci USING (file_id)
  WHERE ci.i_comp IS NOT NULL AND ci.i_ref IS NOT NULL
)
SELECT comp AS competencia, count(*) AS linhas,
       count(*) FILTER (WHERE ref < comp) AS retroativas,
       CAST(sum(TRY_CAST(valor AS DECIMAL(38,6))) FILTER (WHERE ref < comp) AS DOUBLE) AS valor_retroativo,
       CAST(max((year(comp) * 12 + month(comp)) - (year(ref) * 12 + month(ref))) FILTER (WHERE ref < comp) AS INTEGER)
         AS atraso_max_meses
FROM l WHERE comp IS NOT NULL GROUP BY comp"""

MISSING_BENEFIT_MONTHS_SQL = f"""WITH {FILES_CTE},
fm AS (SELECT {_PATH_MONTH} AS mes, s.status FROM payment_files JOIN status s USING (file_id)),
named AS (SELECT * FROM fm WHERE mes IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH)) AS DATE) AS mes FROM named)
SELECT c.mes, {_PROGRAMME.format(x='c.mes')} AS programa,
       (SELECT count(*) FROM named n WHERE n.mes = c.mes) AS arquivos
FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.mes = c.mes AND n.status = 'ok')"""

LATE_LANDINGS_SQL = f"""WITH f AS (
  SELECT file_id, {_PATH_MONTH} AS mes, landed_at FROM payment_files
),
d AS (
  SELECT *, CAST(mes + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS due FROM f
),
per AS (SELECT file_id, count(*) AS n FROM (SELECT DISTINCT file_id, line_no FROM payment_lines) GROUP BY 1)
SELECT file_id, mes, landed_at,
       CAST(floor((epoch(landed_at) - epoch(due)) / 86400) AS INTEGER) AS atraso_dias,
       CAST(coalesce(per.n, 0) AS BIGINT) AS linhas
FROM d LEFT JOIN per USING (file_id)
WHERE landed_at > due + INTERVAL 60 DAY"""

BENEFIT_CONCENTRATION_SQL = f"""WITH {FILES_CTE},
per AS (
  SELECT uf, referencia_data, cod_municipio_siafi, sum(TRY_CAST(valor AS DECIMAL(38,6))) AS total
  FROM silver WHERE uf IS NOT NULL AND cod_municipio_siafi IS NOT NULL AND referencia_data IS NOT NULL
  GROUP BY 1, 2, 3 HAVING sum(TRY_CAST(valor AS DECIMAL(38,6))) IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY uf, referencia_data ORDER BY total DESC, cod_municipio_siafi) AS rn,
         count(*) OVER (PARTITION BY uf, referencia_data) AS n
  FROM per
),
a AS (
  SELECT uf, referencia_data, count(*) AS municipios, CAST(sum(total) AS DOUBLE) AS valor_total,
         CAST(sum(total) FILTER (WHERE rn <= ceil(n * 0.1)) AS DOUBLE) AS top,
         arg_min(cod_municipio_siafi, rn) AS maior_municipio, CAST(arg_min(total, rn) AS DOUBLE) AS mx
  FROM r GROUP BY 1, 2
)
SELECT uf, referencia_data, municipios, valor_total,
       CASE WHEN valor_total > 0 THEN top / valor_total END AS share_top10, maior_municipio,
       CASE WHEN valor_total > 0 THEN mx / valor_total END AS share_maior
FROM a"""
