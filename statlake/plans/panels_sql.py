"""Reference SQL (DuckDB dialect) for queries in :mod:`statlake.plans.panels`."""

from __future__ import annotations

from statlake.plans.benefits_sql import FILES_CTE, _MONEY
from statlake.plans.series_sql import _latest

SELECT_NEW_FILES_SQL = """WITH c AS (
  SELECT path, archive_bytes AS size, modified_at, 'payment_files' AS source_table, file_id FROM payment_files
  UNION ALL
  SELECT path, size_bytes, modified_at, 'landed_files', file_id FROM landed_files
)
SELECT path, source_table, file_id,
       CASE WHEN EXISTS (SELECT 1 FROM ingest_log l WHERE l.path = c.path) THEN 'changed' ELSE 'new' END AS reason
FROM c
WHERE NOT EXISTS (SELECT 1 FROM ingest_log l
                  WHERE l.path = c.path AND l.archive_bytes = c.size AND l.modified_at = c.modified_at)"""

BENEFITS_REAL_TERMS_SQL = f"""WITH {FILES_CTE},
sm AS (SELECT uf, referencia_data, {_MONEY.format(x='valor')} AS v FROM silver
       WHERE referencia_data IS NOT NULL GROUP BY 1, 2),
{_latest('433')},
g AS (SELECT data_ref, v AS x, year(data_ref) * 12 + month(data_ref) - 1 AS idx
      FROM typed WHERE v IS NOT NULL AND data_ref IS NOT NULL),
ix AS (
  SELECT m.data_ref, coalesce(product(1 + l.x / 100), 1) AS factor
  FROM g m LEFT JOIN g l ON l.idx > m.idx
  GROUP BY m.data_ref, m.idx
  HAVING count(l.idx) = (SELECT max(idx) FROM g) - m.idx
)
SELECT sm.uf, sm.referencia_data, sm.v AS valor_nominal, sm.v * ix.factor AS valor_real,
       (SELECT max(data_ref) FROM g) AS base
FROM sm LEFT JOIN ix ON ix.data_ref = sm.referencia_data"""
