"""Datasets read from landed files: revenue, budget, municipal GDP and
pensions, the archive listing, input validation and their reports.

Archives are opened in Python tasks (:mod:`statlake.sources.archives`);
header matching, typing and aggregation are Spark expressions.  Headers are
one row per archive member and are joined to that member's data rows, so
the join's small side is measured at run time by adaptive execution.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from statlake.functions.dates import parse_day_first_date, year_end_date
from statlake.functions.json_text import is_json
from statlake.functions.numbers import money_sum, parse_decimal_comma, parse_grouped_number
from statlake.functions.text import header_snake, trim_ws
from statlake.operators.headers import GDP_FRAGMENTS, gdp_resolution, slug_names
from statlake.plans.series import DatasetFailed
from statlake.sources import archives as A
from statlake.sources.tables import API_PAYLOADS, LANDED_FILES, read_table
from statlake.sources.workbook import csv_or_workbook_rows, workbook_rows

REVENUE = "receita"
BUDGET = "orcamentos"
GDP = "pib"
PENSIONS = "inss"
LATIN1 = "iso-8859-1"

# Revenue columns, by their accent-free, lower-case, underscored names.
REVENUE_COLUMNS = ("categoria_economica", "origem_receita", "valor_previsto_atualizado",
                   "valor_realizado", "data_lancamento")

# Budget columns by exact header name, and the gold name each feeds.
BUDGET_COLUMNS = (
    ("EXERCÍCIO", "exercicio"),
    ("NOME FUNÇÃO", "nome_funcao"),
    ("NOME SUBFUNÇÃO", "nome_subfuncao"),
    ("ORÇAMENTO ATUALIZADO (R$)", "orcamento_atualizado"),
    ("ORÇAMENTO REALIZADO (R$)", "orcamento_realizado"),
)

# Pension file columns, in order: year, state, retirees.
PENSION_COLUMNS = ("ano", "estado_uf", "total_emitido")
PENSION_MISSING = ("", "NA")

GDP_TEXT = ("cod_regiao", "regiao", "uf", "cod_municipio_ibge", "nome_municipio")
GDP_MEASURES = ("vab_agro", "vab_industria", "vab_servicos", "vab_publico", "impostos", "pib",
                "pib_per_capita")


def _dataset(landed: DataFrame, name: str) -> DataFrame:
    return landed.filter(F.col("dataset") == name)


def _joined(rows: DataFrame, header_cols: DataFrame) -> DataFrame:
    _, data = A.header_and_rows(rows)
    return data.join(header_cols, ["file_id", "member"])


# ---------------------------------------------------------------------------
# Revenue

def revenue_rows(landed: DataFrame) -> DataFrame:
    """Bronze revenue rows: the first CSV member of each archive, as read."""
    return A.csv_rows(_dataset(landed, REVENUE), "first", LATIN1)


def silver_revenue(rows: DataFrame) -> DataFrame:
    """Typed revenue entries with lineage; columns found by normalised name."""
    header, _ = A.header_and_rows(rows)
    names = F.transform("header", header_snake)
    cols = header.select("file_id", "member",
                         *[A.index_of(names, c).alias(f"i_{c}") for c in REVENUE_COLUMNS])
    j = _joined(rows, cols)

    def get(c: str) -> Column:
        return A.field_by_index(F.col("fields"), F.col(f"i_{c}"))

    d = parse_day_first_date(get("data_lancamento"))
    return j.select("file_id", "line_no",
                    get("categoria_economica").alias("categoria_economica"),
                    get("origem_receita").alias("origem_receita"),
                    parse_grouped_number(get("valor_previsto_atualizado")).alias("valor_previsto_atualizado"),
                    parse_grouped_number(get("valor_realizado")).alias("valor_realizado"),
                    d.alias("data_lancamento"))


def gold_revenue(silver: DataFrame) -> DataFrame:
    """Revenue per archive, year, month, category and origin."""
    return (silver.groupBy("file_id", F.year("data_lancamento").alias("ano"),
                           F.month("data_lancamento").alias("mes"),
                           "categoria_economica", "origem_receita")
                  .agg(money_sum(F.col("valor_realizado")).alias("total_arrecadado"),
                       money_sum(F.col("valor_previsto_atualizado")).alias("total_previsto"),
                       F.count(F.lit(1)).alias("qtd_lancamentos")))


def revenue_execution(gold: DataFrame) -> DataFrame:
    """Collected against forecast revenue per year and category, all archives."""
    agg = gold.groupBy("ano", "categoria_economica").agg(
        money_sum(F.col("total_arrecadado")).alias("arrecadado"),
        money_sum(F.col("total_previsto")).alias("previsto"),
        F.sum("qtd_lancamentos").cast("long").alias("lancamentos"))
    return agg.withColumn("execucao_pct", F.when(F.col("previsto") != 0,
                                                 F.col("arrecadado") / F.col("previsto") * 100))


def revenue_origin_mix(gold: DataFrame) -> DataFrame:
    """Collected revenue per year, category and origin, with the origin's
    share of its category's yearly total (archives with an origin column)."""
    per = (gold.filter(F.col("origem_receita").isNotNull() & F.col("ano").isNotNull())
               .groupBy("ano", "categoria_economica", "origem_receita")
               .agg(money_sum(F.col("total_arrecadado")).alias("arrecadado"),
                    F.sum("qtd_lancamentos").cast("long").alias("lancamentos")))
    w = Window.partitionBy("ano", "categoria_economica")
    total = F.sum(F.col("arrecadado").cast("decimal(38,6)")).over(w).cast("double")
    return per.withColumn("_t", total).select(
        "ano", "categoria_economica", "origem_receita", "arrecadado", "lancamentos",
        F.when(F.col("_t") != 0, F.col("arrecadado") / F.col("_t")).alias("share_categoria"))


# ---------------------------------------------------------------------------
# Budget

def budget_rows(landed: DataFrame) -> DataFrame:
    """Bronze budget rows: every CSV member of every readable archive."""
    return A.csv_rows(_dataset(landed, BUDGET), "all", LATIN1)


def check_budget_archives(landed: DataFrame) -> None:
    """Fail when no budget archive can be read."""
    listing = A.archive_listing(_dataset(landed, BUDGET))
    if listing.filter("readable").isEmpty():
        raise DatasetFailed("budget: no readable archive")


def _budget_lines(rows: DataFrame) -> DataFrame:
    """All data lines, typed; a line without an integer fiscal year has none."""
    header, _ = A.header_and_rows(rows)
    cols = header.select("file_id", "member",
                         *[A.index_of(F.col("header"), src).alias(f"i_{dst}")
                           for src, dst in BUDGET_COLUMNS])
    j = _joined(rows, cols)

    def get(c: str) -> Column:
        return A.field_by_index(F.col("fields"), F.col(f"i_{c}"))

    return j.select("file_id", "member", "line_no",
                    get("exercicio").try_cast("int").alias("exercicio"),
                    get("nome_funcao").alias("nome_funcao"),
                    get("nome_subfuncao").alias("nome_subfuncao"),
                    parse_grouped_number(get("orcamento_atualizado")).alias("orcamento_atualizado"),
                    parse_grouped_number(get("orcamento_realizado")).alias("orcamento_realizado"))


def gold_budget(rows: DataFrame) -> DataFrame:
    """Typed budget lines, one per data line with an integer fiscal year."""
    return _budget_lines(rows).filter(F.col("exercicio").isNotNull())


def budget_control_totals(rows: DataFrame) -> DataFrame:
    """Totals that budget files state in their last line against those of
    their gold rows, so that amounts lost on the way show.

    A total line has no fiscal year and the function ``Total``; files without
    one are left out.  One pass with partial sums, whatever a file's size.
    """
    year = F.col("exercicio").isNotNull()
    amounts = {"atualizado": "orcamento_atualizado", "realizado": "orcamento_realizado"}
    is_total = ~year & (F.lower(trim_ws(F.col("nome_funcao"))) == "total")
    found = _budget_lines(rows).groupBy("file_id", "member").agg(
        F.max(F.when(is_total, F.struct("line_no", *amounts.values()))).alias("total"),
        *[money_sum(F.when(year, F.col(c))).alias(f"{name}_somado") for name, c in amounts.items()],
        F.count_if(year & (F.col("orcamento_atualizado").isNull() | F.col("orcamento_realizado").isNull()))
         .alias("sem_valor"))
    columns = []
    for name, c in amounts.items():
        stated, summed = F.col(f"total.{c}"), F.col(f"{name}_somado")
        columns += [stated.alias(f"{name}_informado"), summed, F.round(stated - summed, 2).alias(f"{name}_dif")]
    return found.filter(F.col("total").isNotNull()).select("file_id", "member", *columns, "sem_valor")


def budget_execution_by_function(gold: DataFrame) -> DataFrame:
    """Updated and executed budget per fiscal year and function."""
    agg = gold.groupBy("exercicio", "nome_funcao").agg(
        money_sum(F.col("orcamento_atualizado")).alias("atualizado"),
        money_sum(F.col("orcamento_realizado")).alias("realizado"),
        F.count(F.lit(1)).alias("linhas"))
    return agg.withColumn("execucao_pct", F.when(F.col("atualizado") != 0,
                                                 F.col("realizado") / F.col("atualizado") * 100))


# ---------------------------------------------------------------------------
# Municipal GDP

def gdp_rows(landed: DataFrame) -> DataFrame:
    """Bronze GDP rows with original headers (row 0) from each archive's CSV or,
    without one, its workbook."""
    return csv_or_workbook_rows(_dataset(landed, GDP).filter(A.is_zip_name(F.col("path"))))


def gdp_header_columns(rows: DataFrame) -> DataFrame:
    """Per GDP member: deduplicated slugs and the column of every target."""
    header, _ = A.header_and_rows(rows)
    slugged = header.withColumn("slugs", slug_names(F.col("header")))
    return slugged.select("file_id", "member", "slugs",
                          *[c.alias(f"i_{t}") for t, c in gdp_resolution(F.col("slugs")).items()])


def gdp_column_resolution(rows: DataFrame) -> DataFrame:
    """Which column of each GDP file feeds each gold target."""
    cols = gdp_header_columns(rows)
    stacked = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"i_{t}").alias("col_idx"))
                        for t, _ in GDP_FRAGMENTS])
    out = cols.select("file_id", "slugs", F.inline(stacked)).filter(F.col("col_idx").isNotNull())
    return out.select("file_id", "target", F.col("col_idx").cast("int").alias("col_idx"),
                      F.element_at("slugs", F.col("col_idx") + 1).alias("slug"))


def gdp_from_rows(rows: DataFrame) -> DataFrame:
    """Gold GDP from reader rows (CSV or workbook): rows whose year cell is
    all digits, codes kept as text, measures with ',' as decimal point."""
    cols = gdp_header_columns(rows).drop("slugs")
    j = _joined(rows, cols)

    def get(t: str) -> Column:
        return A.field_by_index(F.col("fields"), F.col(f"i_{t}"))

    year = get("ano")
    out = j.filter(year.rlike("^[0-9]+$")).select(
        year.try_cast("int").alias("ano"),
        *[get(t).alias(t) for t in GDP_TEXT],
        *[parse_decimal_comma(get(t)).alias(t) for t in GDP_MEASURES])
    return out


def gold_gdp(landed: DataFrame) -> DataFrame:
    return gdp_from_rows(gdp_rows(landed))


def gdp_from_workbook(archives: DataFrame) -> DataFrame:
    """Gold GDP from zipped spreadsheet releases (first sheet, first row as
    header), under the same rules as the CSV release."""
    return gdp_from_rows(workbook_rows(archives))


def gdp_state_year(gold: DataFrame) -> DataFrame:
    """Municipal values summed to state and year; per-capita GDP is not summed."""
    sums = [money_sum(F.col(c)).alias(c)
            for c in ("vab_agro", "vab_industria", "vab_servicos", "vab_publico", "impostos", "pib")]
    return gold.groupBy("uf", "ano").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.count_if(F.col("pib").isNull()).alias("pib_ausente"),
        *sums,
        F.max("pib_per_capita").alias("pib_per_capita_max"))


def gdp_gaps_filled(gold: DataFrame) -> DataFrame:
    """Municipal GDP in which a single missing measure follows from the others:
    GDP is the value added of all sectors plus net taxes.

    ``preenchido`` names the measure filled in.  Published values stay as they
    are, and so do rows that lack several.
    """
    parts = GDP_MEASURES[:GDP_MEASURES.index("pib")]
    exact = {c: F.coalesce(F.col(c).cast("decimal(38,6)"), F.lit(0)) for c in (*parts, "pib")}
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in exact]), lambda c: c.isNotNull())
    added = sum((exact[c] for c in parts[1:]), exact[parts[0]])
    gap = {c: exact["pib"] - added for c in parts} | {"pib": added}
    one = gold.withColumn("preenchido", F.when(F.size(missing) == 1, missing[0]))
    return one.select("ano", "cod_municipio_ibge", "uf", *[
        F.when(F.col("preenchido") == c, gap[c].cast("double")).otherwise(F.col(c)).alias(c) for c in exact], "preenchido")


SECTORS = (("agro", "vab_agro"), ("industria", "vab_industria"),
           ("servicos", "vab_servicos"), ("publico", "vab_publico"))


def gdp_sector_shares(gold: DataFrame) -> DataFrame:
    """Each sector's share of a municipality's value added, per year."""
    parts = [F.col(c) for _, c in SECTORS]
    total = parts[0] + parts[1] + parts[2] + parts[3]
    ok = gold.filter(parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
                     & parts[3].isNotNull()).withColumn("_t", total).filter(F.col("_t") > 0)
    shares = ok.select("ano", "cod_municipio_ibge", "uf",
                       *[(F.col(c) / F.col("_t")).alias(f"share_{s}") for s, c in SECTORS])
    top = F.greatest(*[F.col(f"share_{s}") for s, _ in SECTORS])
    main = None
    for s, _ in SECTORS:
        cond = F.col(f"share_{s}") == top
        main = F.when(cond, F.lit(s)) if main is None else main.when(cond, F.lit(s))
    return shares.withColumn("setor_principal", main)


# ---------------------------------------------------------------------------
# Pensions

def pension_rows(landed: DataFrame) -> DataFrame:
    return A.csv_rows(_dataset(landed, PENSIONS), "first", "utf-8", plain_files=True)


def gold_pensions(rows: DataFrame) -> DataFrame:
    """Retirees per state at year end; lines with an empty or NA field dropped."""
    header, _ = A.header_and_rows(rows)
    cols = header.select("file_id", "member", F.size("header").alias("n_header"),
                         *[A.index_of(F.col("header"), c).alias(f"i_{c}") for c in PENSION_COLUMNS])
    j = _joined(rows, cols)
    complete = (~F.exists("fields", lambda x: trim_ws(x).isin(*PENSION_MISSING))
                & (F.size("fields") >= F.col("n_header")))

    def get(c: str) -> Column:
        return A.field_by_index(F.col("fields"), F.col(f"i_{c}"))

    return j.filter(complete).select(
        year_end_date(get("ano").try_cast("int")).alias("data_referencia"),
        get("estado_uf").alias("uf"),
        get("total_emitido").try_cast("int").alias("total_aposentados"))


def pension_growth(gold: DataFrame) -> DataFrame:
    """Year-over-year growth of retirees per state."""
    per = gold.groupBy("uf", F.year("data_referencia").alias("ano")).agg(
        F.sum("total_aposentados").cast("long").alias("total"))
    prev = per.select("uf", (F.col("ano") + 1).alias("ano"), F.col("total").alias("_prev"))
    j = per.join(prev, ["uf", "ano"], "left")
    return j.select("uf", "ano", "total",
                    F.when(F.col("_prev") != 0,
                           (F.col("total") - F.col("_prev")) / F.col("_prev") * 100)
                     .alias("crescimento_pct"))


# ---------------------------------------------------------------------------
# Archives and validation

def archive_members(landed: DataFrame) -> DataFrame:
    """Every member of every readable landed archive, in archive order."""
    listing = A.archive_listing(landed)
    return (listing.filter(F.col("readable") & F.col("member").isNotNull())
                   .select("file_id", "pos", "member", "bytes", "is_csv"))


@F.pandas_udf(BooleanType())
def json_parses(body: pd.Series) -> pd.Series:
    """Whether each text is one complete JSON document (trailing text fails)."""
    return body.map(is_json).astype(bool)


def payload_validation(landed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Accept or reject each landed file and API response, first failing
    check as the reason."""
    body = F.col("body")
    stripped = trim_ws(body)
    api_reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
                   .when(body.isNull() | (stripped == ""), F.lit("empty"))
                   .when(stripped.startswith("<") | F.lower(F.col("content_type")).contains("html"),
                         F.lit("html"))
                   .when(~json_parses(body), F.lit("bad_json")))
    api_rows = payloads.select(F.lit("api_payloads").alias("source_table"),
                               F.col("payload_id").alias("id"), api_reason.alias("reason"))

    listing = A.archive_listing(landed).groupBy("file_id").agg(
        F.bool_and("readable").alias("readable"),
        F.count_if(F.col("is_csv")).alias("n_csv"))
    markup = F.col("content").cast("string").rlike(r"^\s*<")
    files = landed.select("file_id", "path", F.length("content").alias("n"), markup.alias("markup"))
    j = files.join(listing, "file_id", "left")
    zip_name = A.is_zip_name(F.col("path"))
    file_reason = (F.when(F.col("n") == 0, F.lit("empty"))
                    .when(F.col("markup"), F.lit("html"))
                    .when(zip_name & ~F.coalesce(F.col("readable"), F.lit(False)), F.lit("bad_zip"))
                    .when(zip_name & (F.coalesce(F.col("n_csv"), F.lit(0)) == 0), F.lit("no_csv")))
    file_rows = j.select(F.lit("landed_files").alias("source_table"),
                         F.col("file_id").alias("id"), file_reason.alias("reason"))
    out = api_rows.unionByName(file_rows)
    return out.select("source_table", "id", F.col("reason").isNull().alias("accepted"), "reason")


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables

def _landed(spark, base_dir):
    return read_table(spark, base_dir, LANDED_FILES)


def gold_revenue_query(spark, base_dir):
    return gold_revenue(silver_revenue(revenue_rows(_landed(spark, base_dir))))


def revenue_origin_mix_query(spark, base_dir):
    return revenue_origin_mix(gold_revenue_query(spark, base_dir))


def revenue_execution_query(spark, base_dir):
    return revenue_execution(gold_revenue_query(spark, base_dir))


def gold_budget_query(spark, base_dir):
    landed = _landed(spark, base_dir)
    check_budget_archives(landed)
    return gold_budget(budget_rows(landed))


def budget_control_totals_query(spark, base_dir):
    return budget_control_totals(budget_rows(_landed(spark, base_dir)))


def budget_execution_by_function_query(spark, base_dir):
    return budget_execution_by_function(gold_budget_query(spark, base_dir))


def gold_gdp_query(spark, base_dir):
    return gold_gdp(_landed(spark, base_dir))


def gdp_column_resolution_query(spark, base_dir):
    return gdp_column_resolution(gdp_rows(_landed(spark, base_dir)))


def gdp_gaps_filled_query(spark, base_dir):
    return gdp_gaps_filled(gold_gdp_query(spark, base_dir))


def gdp_state_year_query(spark, base_dir):
    return gdp_state_year(gold_gdp_query(spark, base_dir))


def gdp_sector_shares_query(spark, base_dir):
    return gdp_sector_shares(gold_gdp_query(spark, base_dir))


def gold_pensions_query(spark, base_dir):
    return gold_pensions(pension_rows(_landed(spark, base_dir)))


def pension_growth_query(spark, base_dir):
    return pension_growth(gold_pensions_query(spark, base_dir))


def archive_members_query(spark, base_dir):
    return archive_members(_landed(spark, base_dir))


def payload_validation_query(spark, base_dir):
    return payload_validation(_landed(spark, base_dir), read_table(spark, base_dir, API_PAYLOADS))
