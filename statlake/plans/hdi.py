"""Human development index from fetched state-list pages, page links and
the municipal GDP release listing.

Pages are parsed into tables on executors, once; selecting the qualifying
table, unpivoting its cells to (state, year, metric) and pivoting back are
Spark expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.numbers import parse_grouped_unsigned
from statlake.plans.series import DatasetFailed
from statlake.sources import html as H
from statlake.sources.tables import HTML_PAGES, STATE_CODES, read_table

LABEL_HEADER = "Unidade Federativa"
REQUIRED_HEADER = "2010"
LEVEL = "Estados"
# Metric in the last header level and the gold column it feeds.
METRICS = (("IDH", "valor_idhm"), ("E", "idh_educacao"), ("L", "idh_longevidade"),
           ("R", "idh_renda"))


def html_table_cells(pages: DataFrame) -> DataFrame:
    """Every cell of every table on every page as a grid with header levels."""
    return H.tables(pages).select("page_id", "table_idx", F.inline("cells"), "n_header_rows").select(
        "page_id", "table_idx", "row_idx", "col_idx", "is_header", "text", "header", "n_header_rows")


def select_hdi_table(pages: DataFrame) -> DataFrame:
    """The qualifying table: on the latest fetched page having one, the first
    table with two or more header rows whose header texts include the state
    column title and 2010.  One row with its cells, or none."""
    def in_header(text: str) -> Column:
        return F.exists("cells", lambda c: (c["row_idx"] < F.col("n_header_rows")) & c["text"].contains(text))

    fits = H.tables(pages).filter((F.col("n_header_rows") >= 2) & in_header(LABEL_HEADER)
                                  & in_header(REQUIRED_HEADER))
    dated = fits.join(pages.select("page_id", "fetched_at"), "page_id")
    best = dated.agg(F.max_by(F.struct("page_id", "n_header_rows", "cells"),
                              F.struct("fetched_at", "page_id", -F.col("table_idx"))).alias("t"))
    return best.filter(F.col("t").isNotNull()).select("t.*")


def _labelled(pages: DataFrame) -> DataFrame:
    """Data rows of the selected table: label, label column and other cells."""
    is_label = F.filter("cells", lambda c: F.exists(c["header"], lambda h: h.contains(LABEL_HEADER)))
    t = select_hdi_table(pages).withColumn("label_col", F.array_min(F.transform(is_label, lambda c: c["col_idx"])))
    data = t.select("page_id", "n_header_rows", "label_col", F.inline("cells")).filter(
        F.col("row_idx") >= F.col("n_header_rows"))
    label = F.max(F.when(F.col("col_idx") == F.col("label_col"), F.col("text")))
    values = F.collect_list(F.when(F.col("col_idx") != F.col("label_col"), F.struct("col_idx", "header", "text")))
    return data.groupBy("page_id", "row_idx").agg(label.alias("label"), values.alias("values")).filter(
        F.col("label").isNotNull())


def unmatched_state_labels(pages: DataFrame, states: DataFrame) -> DataFrame:
    """Row labels of the selected table that match no state name."""
    d = _labelled(pages)
    names = F.broadcast(states.select(F.col("name").alias("label")))
    return (d.join(names, "label", "left_anti")
             .groupBy("page_id", "label").agg(F.count(F.lit(1)).alias("rows"))
             .select("page_id", "label", "rows"))


def hdi_long(pages: DataFrame, states: DataFrame) -> DataFrame:
    """One row per data cell of a matched state in a year-and-metric column."""
    d = _labelled(pages).select("row_idx", "label", F.inline("values"))
    metric = F.element_at("header", -1)
    d = d.withColumn("ano", H.year_in(F.col("header"))).withColumn("metric", metric)
    d = d.filter(F.col("ano").isNotNull()
                 & F.upper(F.trim(F.col("metric"))).isin(*[m for m, _ in METRICS]))
    # The 27 federative units: a fixed, tiny dimension, broadcast explicitly.
    codes = F.broadcast(states.select(F.col("name").alias("label"), F.col("code").alias("cod_ibge")))
    j = d.join(codes, "label")
    return j.select("cod_ibge", "ano", "metric", "col_idx", "row_idx",
                    parse_grouped_unsigned(F.col("text")).alias("value"))


def gold_hdi(long: DataFrame) -> DataFrame:
    """Index and components per state and year; per metric the first
    non-null value by column, then row."""
    key = F.upper(F.trim(F.col("metric")))
    order = F.struct("col_idx", "row_idx")
    aggs = [F.min_by(F.col("value"), F.when((key == m) & F.col("value").isNotNull(), order))
            .alias(target) for m, target in METRICS]
    out = long.groupBy("cod_ibge", "ano").agg(*aggs)
    return out.select(F.col("cod_ibge").cast("int").alias("cod_ibge"),
                      F.lit(LEVEL).alias("nivel_territorial"), "ano",
                      *[target for _, target in METRICS])


def hdi_component_change(gold: DataFrame) -> DataFrame:
    """Change of the index and components from each state's previous year."""
    w = Window.partitionBy("cod_ibge").orderBy("ano")
    cols = (("valor_idhm", "d_idhm"), ("idh_educacao", "d_educacao"),
            ("idh_longevidade", "d_longevidade"), ("idh_renda", "d_renda"))
    out = gold.select("cod_ibge", "ano", F.lag("ano").over(w).alias("ano_anterior"),
                      *[(F.col(c) - F.lag(c).over(w)).alias(d) for c, d in cols])
    return out.filter(F.col("ano_anterior").isNotNull())


# ---------------------------------------------------------------------------
# Links and release listings

ROOT_LISTING = "ftp/Pib_Municipios/"
RELEASE_FOLDER = r"^20[1-9][0-9]"


def _latest_pages(pages: DataFrame) -> DataFrame:
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_gdp_release(pages: DataFrame, root_url: str = ROOT_LISTING) -> DataFrame:
    """Newest release folder of the GDP listing and its workbook archive."""
    latest = _latest_pages(pages.select("page_id", "url", "fetched_at", "html"))
    root = latest.filter(F.col("url") == root_url)
    folders = H.links(root).filter(F.col("href").rlike(RELEASE_FOLDER) & F.col("href").endswith("/"))
    release = folders.agg(F.max("href").alias("folder")).filter(F.col("folder").isNotNull())
    release = release.withColumn("list_url", F.concat(F.lit(root_url), "folder", F.lit("base/")))
    listing = latest.join(release, latest["url"] == release["list_url"])
    files = H.links(listing.select("page_id", "html")).filter(
        F.lower(F.col("href")).endswith(".zip") & F.col("href").contains("2010_")
        & F.col("href").contains("xlsx"))
    first = files.groupBy("page_id").agg(F.min_by("href", "pos").alias("file_name"))
    out = listing.select("page_id", "folder", "list_url").join(first, "page_id")
    return out.select(F.regexp_replace("folder", "/$", "").alias("release"), "file_name",
                      F.concat("list_url", "file_name").alias("file_url"))


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables

def _pages(spark, base_dir):
    return read_table(spark, base_dir, HTML_PAGES)


def _states(spark, base_dir):
    return read_table(spark, base_dir, STATE_CODES)


def check_hdi_table(pages: DataFrame) -> None:
    if select_hdi_table(pages).isEmpty():
        raise DatasetFailed("human development: no qualifying table")


def hdi_long_query(spark, base_dir):
    return hdi_long(_pages(spark, base_dir), _states(spark, base_dir))


def gold_hdi_query(spark, base_dir):
    pages = _pages(spark, base_dir)
    check_hdi_table(pages)
    return gold_hdi(hdi_long(pages, _states(spark, base_dir)))


def unmatched_state_labels_query(spark, base_dir):
    return unmatched_state_labels(_pages(spark, base_dir), _states(spark, base_dir))


def hdi_component_change_query(spark, base_dir):
    return hdi_component_change(gold_hdi_query(spark, base_dir))


def html_table_cells_query(spark, base_dir):
    return html_table_cells(_pages(spark, base_dir))


def extract_links_query(spark, base_dir):
    return H.links(_pages(spark, base_dir))


def latest_gdp_release_query(spark, base_dir):
    return latest_gdp_release(_pages(spark, base_dir))
