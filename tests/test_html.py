"""Development-index tables, links and release listings from HTML pages."""

from __future__ import annotations

import datetime as dt

from statlake.plans import hdi as HD
from statlake.sources import html as H

# A made-up state list page for the test: two header rows, a spanned label
# column, a footnote mark, an empty cell, a non-breaking space and a
# national row that matches no state.
PAGE = """<html><body>
<table><tr><th>Unidade Federativa</th><th>2010</th></tr><tr><td>Acre</td><td>1</td></tr></table>
<table class="wikitable"><thead>
<tr><th rowspan="2">Unidade Federativa</th><th colspan="3">2000</th><th colspan="3">2010<sup>[1]</sup></th></tr>
<tr><th>Pos.</th><th>IDH</th><th>E</th><th>Pos.</th><th>IDH</th><th>E</th></tr></thead>
<tbody>
<tr><td>Acre&nbsp;</td><td>3</td><td>0,517</td><td>0,4</td><td>1</td><td>0,663</td><td>—</td></tr>
<tr><td>Brasil</td><td></td><td>0,612</td><td>0,5</td><td></td><td>0,727</td><td>0,6</td></tr>
<tr><td>São Paulo</td><td>1</td><td>0,702</td><td>0,6</td><td>2</td><td>0,783</td><td>0,7</td></tr>
</tbody></table>
<a href="x.zip">x</a><A HREF='2010_y_xlsx.zip'>y</A><a name="n">no</a><abbr href="z">z</abbr>
</body></html>"""


def _pages(spark, html=PAGE, url="wiki/list", when=dt.datetime(2026, 1, 1)):
    return spark.createDataFrame([(1, url, when, html)], "page_id long, url string, fetched_at timestamp, html string")


def _states(spark):
    return spark.createDataFrame([(12, "AC", "Acre", "Norte"), (35, "SP", "São Paulo", "Sudeste")],
                                 "code int, abbreviation string, name string, region string")


def test_gold_hdi_from_spanned_headers(spark):
    pages, states = _pages(spark), _states(spark)
    gold = {(r.cod_ibge, r.ano): r for r in HD.gold_hdi(HD.hdi_long(pages, states)).collect()}
    assert set(gold) == {(12, 2000), (12, 2010), (35, 2000), (35, 2010)}
    assert gold[(12, 2000)].valor_idhm == 0.517 and gold[(12, 2000)].idh_educacao == 0.4
    assert gold[(12, 2010)].valor_idhm == 0.663 and gold[(12, 2010)].idh_educacao is None
    assert gold[(35, 2010)].idh_longevidade is None
    assert all(r.nivel_territorial == "Estados" for r in gold.values())
    unmatched = HD.unmatched_state_labels(pages, states).collect()
    assert [(r.label, r.rows) for r in unmatched] == [("Brasil", 1)]


def test_cells_repeat_spans_and_attach_header_levels(spark):
    cells = HD.html_table_cells(_pages(spark)).filter("table_idx = 1")
    label = {(r.row_idx, r.col_idx): r for r in cells.collect()}
    assert label[(1, 0)].text == "Unidade Federativa"
    assert label[(0, 3)].text == "2000" and label[(0, 4)].text == "2010[1]"
    assert label[(2, 5)].header == ["2010[1]", "IDH"]
    assert label[(2, 0)].text == "Acre"


def test_links_in_document_order(spark):
    got = [(r.pos, r.href) for r in H.links(_pages(spark)).orderBy("pos").collect()]
    assert got == [(0, "x.zip"), (1, "2010_y_xlsx.zip")]


def test_latest_release(spark, data_root):
    rows = HD.latest_gdp_release_query(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.release.startswith("20") and r.file_name.endswith(".zip")
    assert "2010_" in r.file_name and "xlsx" in r.file_name
    assert r.file_url.endswith(r.file_name)


def test_nested_tables_and_unclosed_cells(spark):
    # Made-up page for the test: a table nested in a cell, rows and cells
    # left unclosed, and a span wider than the row.
    page = """<table><tr><td>a<table><tr><td>inner</td></tr></table></td><td colspan=3>b
    <tr><td>c<td>d</table>"""
    cells = {(r.table_idx, r.row_idx, r.col_idx): r.text
             for r in HD.html_table_cells(_pages(spark, page)).collect()}
    assert cells[(1, 0, 0)] == "inner"
    assert cells[(0, 0, 1)].strip() == "b" and cells[(0, 0, 3)].strip() == "b"
    assert cells[(0, 1, 0)] == "c" and cells[(0, 1, 1)] == "d"


def test_a_huge_span_covers_only_the_real_table(spark):
    # Made-up page for the test: spans of any size, as a broken or hostile page may claim.
    page = """<table><tr><th colspan="999999999">all</th></tr><tr><td rowspan="999999999">a</td><td>b</td><td>c</td></tr>
    <tr><td>d</td><td colspan="99999999999999999999">e</td></tr></table><table><tr><td>next</td></tr></table>"""
    cells = {(r.table_idx, r.row_idx, r.col_idx): r.text for r in HD.html_table_cells(_pages(spark, page)).collect()}
    assert cells == {(0, 0, 0): "all", (0, 0, 1): "all", (0, 0, 2): "all", (0, 1, 0): "a", (0, 1, 1): "b", (0, 1, 2): "c",
                     (0, 2, 0): "a", (0, 2, 1): "d", (0, 2, 2): "e", (1, 0, 0): "next"}
