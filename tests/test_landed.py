"""Archive datasets against pure-Python versions of their rules, plus the
archive listing, validation and reports."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

import brute_landed as BL
import helpers as H
from statlake.plans import landed as L
from statlake.plans.series import DatasetFailed
from statlake.sources import archives as A
from statlake.sources.workbook import csv_or_workbook_rows

CASES = [("gold_revenue", L.gold_revenue_query, BL.revenue),
         ("gold_budget", L.gold_budget_query, BL.budget),
         ("gold_pensions", L.gold_pensions_query, BL.pensions)]


@pytest.mark.parametrize("name,query,brute", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_archive_dataset_matches_python_rules(spark, data_root, name, query, brute, scale):
    base = f"{data_root}/{scale}"
    got = H.spark_rows(query(spark, base))
    want = sorted((tuple(H._norm(v) for v in r) for r in brute(base)), key=repr)
    assert got == want


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _landed(spark, rows):
    return spark.createDataFrame(
        rows, "file_id long, dataset string, path string, modified_at timestamp, size_bytes long, content binary")


def test_revenue_rules_on_made_up_archive(spark):
    # Made-up revenue entries for the test.
    csv_text = ("CATEGORIA ECONÔMICA;ORIGEM RECEITA;VALOR PREVISTO ATUALIZADO;VALOR REALIZADO;DATA LANÇAMENTO\r\n"
                "Correntes;Impostos;1.000,00;1.234,50;05/01/2022\r\n"
                "Correntes;Impostos;0,00;-34,50;31/01/2022\r\n"
                "Capital;Crédito;500,00;10,00;\r\n"
                "Capital;Crédito;1,00;2,00;31/02/2022\r\n").encode("iso-8859-1")
    content = _zip([("LEIAME.txt", b"x"), ("r.CSV", csv_text), ("second.csv", b"ignored")])
    landed = _landed(spark, [(1, "receita", "receita/2022/r.zip", None, len(content), bytearray(content)),
                             (2, "receita", "receita/2021/bad.zip", None, 3, bytearray(b"<ht"))])
    rows = {(r.ano, r.mes, r.categoria_economica): r for r in
            L.gold_revenue(L.silver_revenue(L.revenue_rows(landed))).collect()}
    assert rows[(2022, 1, "Correntes")].total_arrecadado == 1200.0
    assert rows[(2022, 1, "Correntes")].total_previsto == 1000.0
    assert rows[(2022, 1, "Correntes")].qtd_lancamentos == 2
    assert rows[(None, None, "Capital")].total_arrecadado == 12.0
    assert rows[(None, None, "Capital")].qtd_lancamentos == 2
    assert len(rows) == 2


def test_budget_fails_without_readable_archive(spark):
    landed = _landed(spark, [(1, "orcamentos", "orcamentos/2020/x.zip", None, 0, bytearray(b""))])
    with pytest.raises(DatasetFailed):
        L.check_budget_archives(landed)


GDP_HEADER = ["Ano", "Código da Grande Região", "Nome da Grande Região", "Sigla da Unidade da Federação",
              "Código do Município", "Nome do Município",
              "Valor adicionado bruto da Agropecuária, \na preços correntes\n(R$ 1.000)",
              "Valor adicionado bruto da Indústria", "Valor adicionado bruto dos Serviços",
              "Valor adicionado bruto da Administração", "Impostos, líquidos de subsídios",
              "Produto Interno Bruto per capita", "Produto Interno Bruto, a preços correntes"]


def test_gdp_columns_and_values_on_made_up_archive(spark):
    # Made-up municipality and figures.
    header = ";".join(f'"{name}"' for name in GDP_HEADER)
    body = f"\n{header}\n2019;1;Norte;RO;1100015;Vila;1,5;2;3;4;5;...;15,5\nFonte: x\n"
    good, bad = _zip([("pib.csv", body.encode())]), _zip([("pib.csv", body.encode("iso-8859-1"))])
    landed = _landed(spark, [(1, "pib", "pib/a.zip", None, len(good), bytearray(good)),
                             (2, "pib", "pib/undecodable.zip", None, len(bad), bytearray(bad))])
    assert [tuple(r) for r in L.gold_gdp(landed).collect()] == [
        (2019, "1", "Norte", "RO", "1100015", "Vila", 1.5, 2.0, 3.0, 4.0, 5.0, 15.5, None)]
    columns = {r["target"]: r["col_idx"] for r in L.gdp_column_resolution(L.gdp_rows(landed)).collect()}
    assert columns["pib"] == 12 and columns["pib_per_capita"] == 11 and columns["vab_agro"] == 6


def test_damaged_and_odd_files_do_not_stop_the_others(spark):
    # Made-up revenue entry with one very long field, and deliberately damaged copies.
    text = ("\r\nCATEGORIA ECONÔMICA;VALOR REALIZADO;DATA LANÇAMENTO\r\n"
            f"{'x' * 200_000};1,00;05/01/2022\r\n").encode("iso-8859-1")
    with io.BytesIO() as buf:
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("r.csv", text)
        good = buf.getvalue()
    files = [good, *(good[:at] + bytes([good[at] ^ 0xFF]) + good[at + 1:] for at in range(36, 60))]
    rows = [(i, "receita", f"receita/{i}.zip", None, len(data), bytearray(data)) for i, data in enumerate(files)]
    rows.append((99, "receita", "receita/page.htm", None, 6, bytearray(b"<html>")))
    got = L.gold_revenue(L.silver_revenue(L.revenue_rows(_landed(spark, rows)))).collect()
    assert (0, 1.0) in {(r.file_id, r.total_arrecadado) for r in got}
    assert 99 not in {r.file_id for r in got}


def test_markup_after_many_spaces_is_html(spark):
    page = b" " * 5000 + b"<html></html>"
    landed = _landed(spark, [(1, "receita", "receita/x.zip", None, len(page), bytearray(page))])
    none = spark.createDataFrame([], "payload_id long, http_status int, content_type string, body string")
    assert [r.reason for r in L.payload_validation(landed, none).collect()] == ["html"]


def test_archive_members_and_validation(spark, data_root):
    base = f"{data_root}/odd"
    members = L.archive_members_query(spark, base)
    assert members.filter("is_csv").count() > 0
    v = {(r.source_table, r.reason) for r in L.payload_validation_query(spark, base).collect()}
    reasons = {reason for _, reason in v}
    assert {"bad_zip", "empty", "html", "http_status"} <= reasons
    assert ("landed_files", None) in v and ("api_payloads", None) in v


def test_sector_shares_add_up(spark, data_root):
    shares = L.gdp_sector_shares_query(spark, f"{data_root}/sf0.001").collect()
    assert shares
    for r in shares:
        total = r.share_agro + r.share_industria + r.share_servicos + r.share_publico
        assert abs(total - 1) < 1e-12
        best = max(("agro", r.share_agro), ("industria", r.share_industria),
                   ("servicos", r.share_servicos), ("publico", r.share_publico), key=lambda p: p[1])
        assert r.setor_principal == best[0]


def test_archives_of_one_split_are_read_by_several_tasks(spark):
    # Made-up revenue entries for the test.
    content = _zip([("a.csv", b"VALOR REALIZADO\r\n1,00\r\n")])
    landed = _landed(spark, [(i, "receita", f"{i}.zip", None, len(content), content) for i in range(12)]).coalesce(1)
    for read in (L.revenue_rows(landed), A.archive_listing(landed), csv_or_workbook_rows(landed)):
        tasks = read.select("file_id", F.spark_partition_id().alias("task")).distinct().collect()
        assert len(tasks) == 12 and len({r.task for r in tasks}) > 1


def test_archive_rows_are_passed_on_in_bounded_batches():
    rows = ((1, "a.csv", i, ["x"]) for i in range(A.BATCH_ROWS + 1))
    batches = A.in_batches(rows, A.ROWS_ARROW)
    assert next(batches).num_rows == A.BATCH_ROWS
    assert next(batches).to_pylist() == [{"file_id": 1, "member": "a.csv", "line_no": A.BATCH_ROWS, "fields": ["x"]}]
    assert next(batches, None) is None
