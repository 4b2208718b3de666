"""Cross-dataset views: indicator panels, benefits in real terms, dataset
freshness and the selection of files still to ingest.

Facts do not share keys (a state is an abbreviation in benefits, GDP and
pensions but a code in unemployment and the development index), so every
fact is reduced to the panel grain first and conformed through the state
table; only then are the reduced facts joined.  Flows are summed, rates
averaged, inflation compounded and stocks taken as they are; per-capita
values and indices are never summed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.dates import month_index
from statlake.functions.numbers import money_sum
from statlake.functions.text import strip_accents
from statlake.plans import benefits as B
from statlake.plans import hdi as HD
from statlake.plans import landed as L
from statlake.plans import series as S
from statlake.plans import sidra as SD
from statlake.sources.tables import (API_PAYLOADS, HTML_PAGES, INGEST_LOG, LANDED_FILES,
                                     PAYMENT_FILES, PAYMENT_LINES, STATE_CODES, read_table)


def _outer(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, keys, "full")
    return out


def indicator_panel_state_year(states: DataFrame, benefits_gold: DataFrame, unemployment: DataFrame,
                               hdi: DataFrame, pensions: DataFrame, gdp: DataFrame) -> DataFrame:
    """One row per state and year crossing five facts, each reduced first."""
    # The 27 federative units: a fixed, tiny dimension, broadcast explicitly.
    by_abbr = F.broadcast(states.select(F.col("abbreviation").alias("uf"), F.col("code").alias("cod_uf")))
    ben = (benefits_gold.filter(F.col("referencia_data").isNotNull())
           .groupBy("uf", F.year("referencia_data").alias("ano"))
           .agg(money_sum(F.col("valor_pago")).alias("beneficios_valor"))
           .join(by_abbr, "uf").drop("uf"))
    une = (unemployment.groupBy("cod_uf", "ano")
           .agg(F.avg("taxa_desemprego").alias("desemprego_media")))
    idh = hdi.select(F.col("cod_ibge").alias("cod_uf"), "ano", F.col("valor_idhm").alias("idhm"))
    pen = (pensions.filter(F.col("data_referencia").isNotNull())
           .groupBy("uf", F.year("data_referencia").alias("ano"))
           .agg(F.sum("total_aposentados").cast("long").alias("aposentados"))
           .join(by_abbr, "uf").drop("uf"))
    pib = (gdp.filter(F.col("ano").isNotNull())
           .groupBy("uf", "ano").agg(money_sum(F.col("pib")).alias("pib_total"))
           .join(by_abbr, "uf").drop("uf"))
    facts = [f.filter(F.col("ano").isNotNull() & F.col("cod_uf").isNotNull())
             for f in (ben, une, idh, pen, pib)]
    panel = _outer(facts, ["cod_uf", "ano"])
    codes = F.broadcast(states.select(F.col("code").alias("cod_uf"), F.col("abbreviation").alias("uf")))
    return panel.join(codes, "cod_uf").select(
        F.col("cod_uf").cast("int").alias("cod_uf"), "uf", F.col("ano").cast("int").alias("ano"),
        "beneficios_valor", "desemprego_media", "idhm", "aposentados", "pib_total")


def indicator_panel_year(inflation: DataFrame, daily_rate: DataFrame, debt: DataFrame,
                         population: DataFrame, benefits_gold: DataFrame,
                         revenue_gold: DataFrame) -> DataFrame:
    """National panel per year."""
    ipca = (inflation.filter(F.col("data_ref").isNotNull())
            .groupBy(F.year("data_ref").alias("ano"))
            .agg(F.count_distinct(F.month("data_ref")).alias("_m"),
                 ((F.product(1 + F.col("valor_ipca") / 100) - 1) * 100).alias("_c"))
            .select("ano", F.when(F.col("_m") == 12, F.col("_c")).alias("ipca_ano")))
    selic = daily_rate.groupBy(F.year("data_ref").alias("ano")).agg(
        F.avg("valor_selic").alias("selic_media"))
    div = debt.select("ano", F.col("valor_divida").alias("divida"))
    pop = population.select("ano", "populacao")
    ben = (benefits_gold.groupBy(F.year("referencia_data").alias("ano"))
           .agg(money_sum(F.col("valor_pago")).alias("beneficios")))
    rev = revenue_gold.groupBy("ano").agg(money_sum(F.col("total_arrecadado")).alias("arrecadado"))
    facts = [f.filter(F.col("ano").isNotNull()) for f in (ipca, selic, div, pop, ben, rev)]
    panel = _outer(facts, ["ano"])
    return panel.select(F.col("ano").cast("int").alias("ano"), "ipca_ano", "selic_media", "divida",
                        "populacao", "beneficios", "arrecadado")


def fiscal_ratios_year(gdp: DataFrame, debt: DataFrame, revenue_gold: DataFrame,
                       benefits_gold: DataFrame, population: DataFrame) -> DataFrame:
    """Debt, revenue and benefits as percentages of each year's GDP, and GDP
    per inhabitant.

    GDP is published in thousands, the amounts in units.  Years without a
    positive GDP are left out; a figure without a source value is null.
    """
    pib = (gdp.groupBy("ano")
              .agg((money_sum(F.col("pib")) * 1000).alias("pib"),
                   F.count_if(F.col("pib").isNull()).alias("municipios_sem_pib"))
              .filter(F.col("pib") > 0))
    div = debt.groupBy("ano").agg(money_sum(F.col("valor_divida")).alias("_divida"))
    rev = revenue_gold.groupBy("ano").agg(money_sum(F.col("total_arrecadado")).alias("_receita"))
    ben = (benefits_gold.groupBy(F.year("referencia_data").alias("ano"))
                        .agg(money_sum(F.col("valor_pago")).alias("_beneficios")))
    pop = population.groupBy("ano").agg(F.max("populacao").alias("_populacao"))
    out = pib
    for source in (div, rev, ben, pop):
        out = out.join(source, "ano", "left")
    shares = [(F.col(f"_{name}") / F.col("pib") * 100).alias(f"{name}_pct")
              for name in ("divida", "receita", "beneficios")]
    return out.select("ano", "pib", "municipios_sem_pib", *shares,
                      F.when(F.col("_populacao") != 0, F.col("pib") / F.col("_populacao"))
                       .alias("pib_por_habitante"))


STATE_MEASURES = ("beneficios_valor", "desemprego_media", "idhm", "aposentados", "pib_total")


def indicator_correlations(panel: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of state indicators, over all
    state-years holding both (``r``) and after taking off each state's own
    mean over them (``r_no_estado``), which leaves out how large states are.

    A measure without variation has no correlation: null.  The panel has one
    row per state and year, so a state's rows are few.
    """
    pairs = list(combinations(STATE_MEASURES, 2))
    keys = ["medida_a", "medida_b"]
    both = panel.select("cod_uf", F.inline(F.array(*[
        F.struct(F.lit(a).alias("medida_a"), F.lit(b).alias("medida_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs]))).filter(F.col("x").isNotNull() & F.col("y").isNotNull())

    def off_mean(c: str, *group: str) -> Column:
        # Equal values must give exactly 0, which their rounded mean may not.
        w = Window.partitionBy(*group)
        return F.when(F.min(c).over(w) < F.max(c).over(w), F.col(c) - F.avg(c).over(w)).otherwise(0.0)

    def correlation(x: str, y: str) -> Column:
        scale = F.sqrt(F.sum(F.col(x) ** 2)) * F.sqrt(F.sum(F.col(y) ** 2))
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.sum(F.col(x) * F.col(y)), scale)))

    # greatest and least skip nulls, so an undefined correlation is made null again.
    def defined(x: str, y: str) -> Column:
        return (F.max(F.abs(x)) > 0) & (F.max(F.abs(y)) > 0)

    stats = (both.select(*keys, off_mean("x", *keys).alias("x"), off_mean("y", *keys).alias("y"),
                         off_mean("x", *keys, "cod_uf").alias("dx"), off_mean("y", *keys, "cod_uf").alias("dy"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.when(defined("x", "y"), correlation("x", "y")).alias("r"),
                                 F.when(defined("dx", "dy"), correlation("dx", "dy")).alias("r_no_estado")))
    every = panel.sparkSession.createDataFrame(pairs, "medida_a string, medida_b string")
    return every.join(stats, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r", "r_no_estado")


def price_relatives(inflation: DataFrame) -> DataFrame:
    """For each published month m: the factor that moves prices of m to the
    base (latest) month, valid when every month after m up to the base is
    published.  Unlike a chain from the first month, an old gap in the series
    does not invalidate recent months.

    The inflation series is one national monthly series of fixed size, so
    the suffix product is a single ordered window.
    """
    m = (inflation.filter(F.col("data_ref").isNotNull())
                  .select("data_ref", "valor_ipca", month_index(F.col("data_ref")).alias("idx")))
    after = Window.orderBy(F.col("idx").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rel = (m.withColumn("to_base", F.coalesce(F.product(1 + F.col("valor_ipca") / 100).over(after),
                                              F.lit(1.0)))
            .withColumn("n_after", F.count(F.lit(1)).over(after))
            .withColumn("base_idx", F.max("idx").over(everything))
            .withColumn("base", F.max("data_ref").over(everything)))
    return rel.filter(F.col("n_after") == F.col("base_idx") - F.col("idx")).select(
        "data_ref", "idx", "to_base", "base")


def benefits_real_terms(state_month: DataFrame, inflation: DataFrame) -> DataFrame:
    """Monthly benefit totals per state at prices of the latest inflation month.

    ``valor_real`` is null for months without inflation, and where a month
    between them and the latest lacks it; older gaps do not matter.
    """
    nominal = state_month.filter(F.col("referencia_data").isNotNull()).select(
        "uf", "referencia_data", F.col("valor_pago").alias("valor_nominal"))
    prices = price_relatives(inflation).select(F.col("data_ref").alias("referencia_data"), "to_base")
    # The base month is one value; attach it through a one-row broadcast side.
    base = inflation.agg(F.max("data_ref").alias("base")).withColumn("_k", F.lit(0))
    return (nominal.join(prices, "referencia_data", "left").withColumn("_k", F.lit(0))
                   .join(F.broadcast(base), "_k", "left")
                   .select("uf", "referencia_data", "valor_nominal",
                           (F.col("valor_nominal") * F.col("to_base")).alias("valor_real"), "base"))


# ---------------------------------------------------------------------------
# Freshness and file selection

DATASETS = ("gold_benefits", "gold_revenue", "gold_budget", "gold_gdp", "gold_inflation",
            "gold_policy_rate", "gold_debt", "gold_unemployment", "gold_labour_force",
            "gold_population", "gold_hdi", "gold_pensions")


def dataset_freshness(spark, base_dir: str) -> DataFrame:
    """Latest arrival of each dataset's inputs and the latest period its gold
    result covers."""
    pf = read_table(spark, base_dir, PAYMENT_FILES)
    lf = read_table(spark, base_dir, LANDED_FILES)
    ap = read_table(spark, base_dir, API_PAYLOADS)
    hp = read_table(spark, base_dir, HTML_PAGES)

    def api(source, code):
        return ap.filter((F.col("source") == source) & (F.col("series_code") == code)).agg(
            F.max("fetched_at").alias("t"))

    def landed(ds):
        return lf.filter(F.col("dataset") == ds).agg(F.max("modified_at").alias("t"))

    arrivals = {
        "gold_benefits": pf.agg(F.max(F.greatest("landed_at", "modified_at")).alias("t")),
        "gold_revenue": landed(L.REVENUE), "gold_budget": landed(L.BUDGET),
        "gold_gdp": landed(L.GDP), "gold_pensions": landed(L.PENSIONS),
        "gold_inflation": api("sgs", S.INFLATION_SERIES),
        "gold_policy_rate": api("sgs", S.POLICY_RATE_SERIES),
        "gold_debt": api("sgs", S.DEBT_SERIES),
        "gold_unemployment": api("sidra", SD.UNEMPLOYMENT_SERIES),
        "gold_labour_force": api("sidra", SD.LABOUR_FORCE_SERIES),
        "gold_population": api("wb", SD.POPULATION_SERIES),
        "gold_hdi": hp.agg(F.max("fetched_at").alias("t")),
    }

    def year_start(c):
        return F.make_date(F.max(c), F.lit(1), F.lit(1))

    def month_start(c):
        return F.trunc(F.max(c), "month")

    golds = {
        "gold_benefits": (B.gold_benefits(B.silver_benefits(pf, read_table(spark, base_dir, PAYMENT_LINES))),
                          month_start("referencia_data")),
        "gold_revenue": (L.gold_revenue(L.silver_revenue(L.revenue_rows(lf))),
                         F.max_by(F.make_date("ano", "mes", F.lit(1)),
                                  F.struct("ano", "mes"))),
        "gold_budget": (L.gold_budget(L.budget_rows(lf)), year_start("exercicio")),
        "gold_gdp": (L.gold_gdp(lf), year_start("ano")),
        "gold_pensions": (L.gold_pensions(L.pension_rows(lf)),
                          F.make_date(F.max(F.year("data_referencia")), F.lit(1), F.lit(1))),
        "gold_inflation": (S.gold_inflation(ap), month_start("data_ref")),
        "gold_policy_rate": (S.gold_policy_rate(ap, validate=False), month_start("data_ref")),
        "gold_debt": (S.gold_debt(ap), year_start("ano")),
        "gold_unemployment": (SD.gold_unemployment(ap, validate=False),
                              F.max(F.when(F.col("trimestre").between(1, 4),
                                           F.make_date("ano", F.col("trimestre") * 3 - 2, F.lit(1))))),
        "gold_labour_force": (SD.gold_labour_force(ap), F.lit(None).cast("date")),
        "gold_population": (SD.gold_population(ap), year_start("ano")),
        "gold_hdi": (HD.gold_hdi(HD.hdi_long(hp, read_table(spark, base_dir, STATE_CODES))),
                     year_start("ano")),
    }
    rows = []
    for name in DATASETS:
        gold, period = golds[name]
        p = gold.agg(period.alias("ultimo_periodo")).withColumn("dataset", F.lit(name))
        a = arrivals[name].select(F.col("t").alias("ultima_chegada"), F.lit(name).alias("dataset"))
        rows.append(a.join(p, "dataset"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("dataset", "ultima_chegada", "ultimo_periodo")


def select_new_files(payment_files: DataFrame, landed_files: DataFrame,
                     log: DataFrame) -> DataFrame:
    """Landed files whose current version (path, size, modification time) has
    no ingestion log entry; ``reason`` tells a new path from a changed one."""
    cands = (payment_files.select("path", F.col("archive_bytes").alias("size"), "modified_at",
                                  F.lit("payment_files").alias("source_table"), "file_id")
             .unionByName(landed_files.select("path", F.col("size_bytes").alias("size"),
                                              "modified_at", F.lit("landed_files").alias("source_table"),
                                              "file_id")))
    held = log.select("path", F.col("archive_bytes").alias("size"), "modified_at").filter(
        F.col("size").isNotNull() & F.col("modified_at").isNotNull())
    todo = cands.join(held, ["path", "size", "modified_at"], "left_anti")
    seen = log.select("path").distinct().withColumn("_seen", F.lit(True))
    out = todo.join(seen, "path", "left")
    return out.select("path", "source_table", "file_id",
                      F.when(F.col("_seen").isNull(), F.lit("new")).otherwise(F.lit("changed"))
                       .alias("reason"))


# ---------------------------------------------------------------------------
# Benefits and GDP of a municipality

def _municipality_names(table: DataFrame, code: str) -> DataFrame:
    """(uf, name, code) of municipalities that alone have their name in a state."""
    named = table.where(F.col("uf").isNotNull() & F.col(code).isNotNull()).groupBy("uf", code).agg(
        F.min("nome_municipio").alias("name"))
    plain = F.trim(F.regexp_replace(F.upper(strip_accents(F.col("name"))), "[^A-Z0-9]+", " "))
    return (named.withColumn("name", plain).where("name != ''").groupBy("uf", "name")
            .agg(F.min(code).alias(code), F.count(F.lit(1)).alias("codes")).where("codes = 1").drop("codes"))


def benefits_gdp_municipality(benefits_gold: DataFrame, gdp: DataFrame) -> DataFrame:
    """Benefit money as a share of each municipality's GDP, per year.

    Payments use the treasury's municipality codes and GDP the statistics
    office's, so they meet by state and name, whatever its accents, case and
    punctuation.  Names that several codes of a state share match nothing.
    Municipalities without a match stay, without GDP.
    """
    codes = _municipality_names(benefits_gold, "cod_municipio_siafi").join(
        _municipality_names(gdp, "cod_municipio_ibge"), ["uf", "name"]).drop("name")
    paid = (benefits_gold.withColumn("ano", F.year("referencia_data"))
            .where("uf IS NOT NULL AND cod_municipio_siafi IS NOT NULL AND ano IS NOT NULL")
            .groupBy("uf", "cod_municipio_siafi", "ano").agg(money_sum(F.col("valor_pago")).alias("beneficios")))
    produced = gdp.groupBy("uf", "cod_municipio_ibge", "ano").agg((F.sum("pib") * 1000).alias("pib"))
    return (paid.join(codes, ["uf", "cod_municipio_siafi"], "left")
            .join(produced, ["uf", "cod_municipio_ibge", "ano"], "left")
            .select("uf", "cod_municipio_siafi", "ano", "cod_municipio_ibge", "beneficios", "pib",
                    (F.col("beneficios") / F.nullif("pib", F.lit(0.0)) * 100).alias("beneficios_pct")))


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables

def indicator_panel_state_year_query(spark, base_dir):
    lf = read_table(spark, base_dir, LANDED_FILES)
    ap = read_table(spark, base_dir, API_PAYLOADS)
    return indicator_panel_state_year(
        read_table(spark, base_dir, STATE_CODES),
        B.gold_benefits_query(spark, base_dir),
        SD.gold_unemployment(ap, validate=False),
        HD.gold_hdi(HD.hdi_long(read_table(spark, base_dir, HTML_PAGES),
                                read_table(spark, base_dir, STATE_CODES))),
        L.gold_pensions(L.pension_rows(lf)),
        L.gold_gdp(lf))


def indicator_panel_year_query(spark, base_dir):
    ap = read_table(spark, base_dir, API_PAYLOADS)
    lf = read_table(spark, base_dir, LANDED_FILES)
    return indicator_panel_year(
        S.gold_inflation(ap), S.policy_rate_daily(ap), S.gold_debt(ap), SD.gold_population(ap),
        B.gold_benefits_query(spark, base_dir),
        L.gold_revenue(L.silver_revenue(L.revenue_rows(lf))))


def fiscal_ratios_year_query(spark, base_dir):
    ap = read_table(spark, base_dir, API_PAYLOADS)
    lf = read_table(spark, base_dir, LANDED_FILES)
    return fiscal_ratios_year(L.gold_gdp(lf), S.gold_debt(ap),
                              L.gold_revenue(L.silver_revenue(L.revenue_rows(lf))),
                              B.gold_benefits_query(spark, base_dir), SD.gold_population(ap))


def indicator_correlations_query(spark, base_dir):
    return indicator_correlations(indicator_panel_state_year_query(spark, base_dir))


def benefits_real_terms_query(spark, base_dir):
    return benefits_real_terms(B.benefits_state_month_query(spark, base_dir),
                               S.gold_inflation(read_table(spark, base_dir, API_PAYLOADS)))


def dataset_freshness_query(spark, base_dir):
    return dataset_freshness(spark, base_dir)


def select_new_files_query(spark, base_dir):
    return select_new_files(read_table(spark, base_dir, PAYMENT_FILES),
                            read_table(spark, base_dir, LANDED_FILES),
                            read_table(spark, base_dir, INGEST_LOG))
