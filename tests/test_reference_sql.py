"""Every query that has reference SQL returns the same rows as that SQL run
by DuckDB over the same landed tables (the copy with nulls, repeated rows
and repeated keys)."""

from __future__ import annotations

import importlib

import pytest

import helpers as H

MODULES = ("benefits", "series", "sidra", "panels")


def _pairs():
    out = []
    for m in MODULES:
        sql_mod = importlib.import_module(f"statlake.plans.{m}_sql")
        for attr in sorted(dir(sql_mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out.append((m, attr[:-4].lower()))
    return out


@pytest.fixture(scope="module")
def odd(data_root):
    d = f"{data_root}/odd"
    return d, H.duck_connect(d)


@pytest.mark.parametrize("module,name", _pairs())
def test_query_matches_reference_sql(spark, odd, module, name):
    base, con = odd
    plan = importlib.import_module(f"statlake.plans.{module}")
    sql = getattr(importlib.import_module(f"statlake.plans.{module}_sql"), f"{name.upper()}_SQL")
    query = getattr(plan, f"{name}_query")
    H.assert_same(query(spark, base), con, sql)
