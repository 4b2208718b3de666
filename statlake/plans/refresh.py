"""Dataset jobs that write bronze, silver and gold layers, and the monthly
refresh that runs all twelve in one session.

Each job reads the landed tables, writes its layers through
:mod:`statlake.lake` (the next layer reads the Parquet just written, so no
layer is computed twice) and returns the number of gold rows written.  A
job that fails by its own rules raises; the refresh records the failure and
goes on, and the failed dataset's previous gold version stays current.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from statlake import lake as K
from statlake.functions.numbers import parse_decimal_comma
from statlake.operators.headers import GDP_MEASURE_EXCLUDE, GDP_MEASURE_WORDS
from statlake.operators.schema import convert_matching_keys
from statlake.plans import benefits as B
from statlake.plans import hdi as HD
from statlake.plans import landed as L
from statlake.plans import series as S
from statlake.plans import sidra as SD
from statlake.plans.series import DatasetFailed
from statlake.sources import api
from statlake.sources import archives as A
from statlake.sources.files import payment_tables_from_history
from statlake.sources.tables import (API_PAYLOADS, HTML_PAGES, LANDED_FILES, PAYMENT_FILES,
                                     PAYMENT_LINES, STATE_CODES, read_table)

GOLD_BENEFITS_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("uf", StringType()),
    StructField("cod_municipio_siafi", StringType()), StructField("nome_municipio", StringType()),
    StructField("valor_pago", DoubleType()), StructField("quantidade_beneficiarios", LongType()),
    StructField("referencia_data", DateType())])

SILVER_BENEFITS_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("line_no", IntegerType()),
    StructField("uf", StringType()), StructField("cod_municipio_siafi", StringType()),
    StructField("nome_municipio", StringType()), StructField("nis", StringType()),
    StructField("valor", DoubleType()), StructField("mes_ref", StringType()),
    StructField("referencia_data", DateType())])

# What silver holds beside its published columns: why a line is bad, and its text.
JUDGED_BENEFITS_SCHEMA = StructType([*SILVER_BENEFITS_SCHEMA.fields, StructField("reason", StringType()),
                                     StructField("line", StringType())])

GOLD_REVENUE_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("ano", IntegerType()),
    StructField("mes", IntegerType()), StructField("categoria_economica", StringType()),
    StructField("origem_receita", StringType()), StructField("total_arrecadado", DoubleType()),
    StructField("total_previsto", DoubleType()), StructField("qtd_lancamentos", LongType())])

# Names under which the gold tables are exposed to SQL.
SQL_NAMES = (
    ("gold_benefits", "fato_bolsa_familia"), ("gold_revenue", "receita"),
    ("gold_budget", "orcamentos"), ("gold_gdp", "pib"), ("gold_inflation", "ipca"),
    ("gold_policy_rate", "selic"), ("gold_debt", "divida"), ("gold_unemployment", "desemprego"),
    ("gold_labour_force", "forca_trabalho"), ("gold_population", "populacao"),
    ("gold_hdi", "idh"), ("gold_pensions", "fato_inss"),
)
BY_FILE = {"gold_benefits": GOLD_BENEFITS_SCHEMA, "gold_revenue": GOLD_REVENUE_SCHEMA}

# Columns saying where a gold row came from; the published tables leave them out.
LINEAGE = ("file_id", "member", "line_no")


@dataclass
class Context:
    spark: SparkSession
    base_dir: str
    lake: K.Lake
    run_id: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def path(self, layer: str, dataset: str) -> str:
        return self.lake.table(layer, dataset)

    def report(self, dataset: str, df: DataFrame) -> None:
        K.publish_replace(df, self.path("_reports", dataset), self.run_id)


# ---------------------------------------------------------------------------
# Benefits (and the file-partitioned load used by incremental runs)

def load_benefit_files(ctx: Context, files: DataFrame, lines: DataFrame) -> tuple[int, int]:
    """Load the given payment files: their silver partitions, quarantined lines
    and gold partitions are replaced, in this order; a per-file report of lines
    read and gold rows written is kept.

    Only the lines of these files are read further, and a file that gives no
    rows now loses those of its earlier version.  The version loaded is
    committed with each file's gold rows.  Returns the lines read and the gold
    rows written.
    """
    lines = lines.join(files.select("file_id"), "file_id", "left_semi")
    status = B.benefit_files(files).select("file_id", "path", "status")
    silver_path, gold_path = ctx.path("silver", "gold_benefits"), ctx.path("gold", "gold_benefits")
    accepted = status.filter(F.col("status") == "ok").select("file_id")
    K.publish_by_file(B.judged_lines(files, lines), silver_path, "line_no", files=files.select("file_id"))
    loaded = K.read_by_file(ctx.spark, silver_path, JUDGED_BENEFITS_SCHEMA).join(accepted, "file_id", "left_semi")
    quarantine(ctx, files, B.quarantined(loaded))
    # The groups are few; staged, they give both the gold rows and the report in one pass over silver.
    staged = f"{ctx.path('_state', 'benefit_groups')}/{ctx.run_id}"
    try:
        groups = K.stage(B.gold_groups(loaded), staged)
        K.publish_by_file(groups.select(*B.GOLD_COLUMNS), gold_path, files=K.file_versions(files))
        per_file = groups.groupBy("file_id").agg(F.sum("lines").alias("lines_read"), F.count(F.lit(1)).alias("gold_rows"))
        report = (status.join(per_file, "file_id", "left")
                        .select("file_id", "path", "status",
                                F.coalesce("lines_read", F.lit(0)).alias("lines_read"),
                                F.coalesce("gold_rows", F.lit(0)).alias("gold_rows")))
        ctx.report("gold_benefits", report)
    finally:
        K.remove(ctx.spark, staged)
    kept = K.read_current(ctx.spark, ctx.path("_reports", "gold_benefits"))
    totals = kept.agg(F.sum("lines_read").alias("r"), F.sum("gold_rows").alias("w")).first()
    return int(totals.r or 0), int(totals.w or 0)


def quarantine(ctx: Context, files: DataFrame, bad: DataFrame) -> None:
    """Replace the quarantined lines of the given files.

    They are few in each of many files, so the table is written as a whole:
    a folder per file would take far longer than its lines.
    """
    path = ctx.path("quarantine", "gold_benefits")
    if K.current_version(ctx.spark, path) is not None:
        others = K.read_current(ctx.spark, path).join(files.select("file_id"), "file_id", "left_anti")
        bad = others.unionByName(bad)
    K.publish_replace(bad, path, ctx.run_id)


def load_history_archive(ctx: Context, archive: str) -> tuple[int, int]:
    """Load all months of benefit payments from one archive of any size.

    Its tables are written once, as the bronze layer, and read back.
    """
    tables = zip(("benefit_files", "benefit_lines"), payment_tables_from_history(ctx.spark, archive))
    for name, table in tables:
        K.publish_replace(table, ctx.path("bronze", name), ctx.run_id)
    return load_benefit_files(ctx, *[K.read_current(ctx.spark, ctx.path("bronze", name))
                                     for name in ("benefit_files", "benefit_lines")])


def job_benefits(ctx: Context) -> tuple[int, int]:
    return load_benefit_files(ctx, ctx.table(PAYMENT_FILES), ctx.table(PAYMENT_LINES))


# ---------------------------------------------------------------------------
# Archive datasets

def job_revenue(ctx: Context) -> tuple[int, int]:
    landed = ctx.table(LANDED_FILES)
    # Every archive is replaced, so one that can no longer be read loses its rows.
    archives = landed.filter(F.col("dataset") == L.REVENUE)
    ids = archives.select("file_id")
    read = K.publish_by_file(L.revenue_rows(landed), ctx.path("bronze", "gold_revenue"), "line_no", files=ids)
    bronze = ctx.spark.read.parquet(ctx.path("bronze", "gold_revenue")).where("member IS NOT NULL")
    silver = L.silver_revenue(bronze.select("file_id", "member", "line_no", "fields"))
    K.publish_by_file(silver, ctx.path("silver", "gold_revenue"), "line_no", files=ids)
    silver_back = ctx.spark.read.parquet(ctx.path("silver", "gold_revenue")).where("line_no IS NOT NULL")
    K.publish_by_file(L.gold_revenue(silver_back), ctx.path("gold", "gold_revenue"),
                      files=K.file_versions(archives, "size_bytes"))
    listing = A.archive_listing(landed.filter(F.col("dataset") == L.REVENUE))
    ctx.report("gold_revenue", listing.filter(~F.col("readable")).select("file_id").distinct())
    return read, K.read_by_file(ctx.spark, ctx.path("gold", "gold_revenue"), GOLD_REVENUE_SCHEMA).count()


def job_budget(ctx: Context) -> tuple[int, int]:
    landed = ctx.table(LANDED_FILES)
    L.check_budget_archives(landed)
    read = K.publish_replace(L.budget_rows(landed), ctx.path("bronze", "gold_budget"), ctx.run_id)
    bronze = K.read_current(ctx.spark, ctx.path("bronze", "gold_budget"))
    gold = L.gold_budget(bronze)
    K.publish_replace(gold, ctx.path("silver", "gold_budget"), ctx.run_id)
    return read, K.publish_replace(K.read_current(ctx.spark, ctx.path("silver", "gold_budget")),
                                   ctx.path("gold", "gold_budget"), ctx.run_id, min_rows=1)


def job_gdp(ctx: Context) -> tuple[int, int]:
    landed = ctx.table(LANDED_FILES)
    read = K.publish_replace(L.gdp_rows(landed), ctx.path("bronze", "gold_gdp"), ctx.run_id)
    bronze = K.read_current(ctx.spark, ctx.path("bronze", "gold_gdp"))
    cols = L.gdp_header_columns(bronze).select("file_id", "member", "slugs")
    _, data = A.header_and_rows(bronze)
    n = F.least(F.size("slugs"), F.size("fields"))
    text = F.map_from_arrays(F.slice("slugs", 1, n), F.slice("fields", 1, n))
    silver = data.join(cols, ["file_id", "member"]).select(
        "file_id", "line_no", text.alias("texto"),
        convert_matching_keys(text, GDP_MEASURE_WORDS, (GDP_MEASURE_EXCLUDE,),
                              parse_decimal_comma).alias("medidas"))
    K.publish_replace(silver, ctx.path("silver", "gold_gdp"), ctx.run_id)
    return read, K.publish_replace(L.gdp_from_rows(bronze), ctx.path("gold", "gold_gdp"), ctx.run_id)


def job_pensions(ctx: Context) -> tuple[int, int]:
    rows = L.pension_rows(ctx.table(LANDED_FILES))
    read = K.publish_replace(rows, ctx.path("bronze", "gold_pensions"), ctx.run_id)
    gold = L.gold_pensions(K.read_current(ctx.spark, ctx.path("bronze", "gold_pensions")))
    return read, K.publish_replace(gold, ctx.path("gold", "gold_pensions"), ctx.run_id)


# ---------------------------------------------------------------------------
# API series

def _series_job(dataset: str, series_code: str, gold_fn: Callable[[DataFrame], DataFrame]):
    def job(ctx: Context) -> tuple[int, int]:
        payloads = ctx.table(API_PAYLOADS)
        bronze = S.latest_series_elements(payloads, series_code).select(
            "request", "payload_id", "pos", "data", "valor")
        read = K.publish_replace(bronze, ctx.path("bronze", dataset), ctx.run_id)
        silver = K.read_current(ctx.spark, ctx.path("bronze", dataset)).select(
            "request", "payload_id", "pos",
            F.try_to_date("data", "dd/MM/yyyy").alias("data_ref"),
            F.col("valor").try_cast("double").alias("valor"))
        K.publish_replace(silver, ctx.path("silver", dataset), ctx.run_id)
        return read, K.publish_replace(gold_fn(payloads), ctx.path("gold", dataset), ctx.run_id)
    return job


job_inflation = _series_job("gold_inflation", S.INFLATION_SERIES, S.gold_inflation)
job_policy_rate = _series_job("gold_policy_rate", S.POLICY_RATE_SERIES,
                              lambda p: S.gold_policy_rate(p, validate=True))
job_debt = _series_job("gold_debt", S.DEBT_SERIES, S.gold_debt)


def job_unemployment(ctx: Context) -> tuple[int, int]:
    payloads = ctx.table(API_PAYLOADS)
    read = K.publish_replace(SD.unemployment_records(payloads), ctx.path("silver", "gold_unemployment"),
                             ctx.run_id)
    return read, K.publish_replace(SD.gold_unemployment(payloads), ctx.path("gold", "gold_unemployment"),
                                   ctx.run_id, min_rows=1)


def job_labour_force(ctx: Context) -> tuple[int, int]:
    payloads = ctx.table(API_PAYLOADS)
    fetch = api.latest_per(api.usable(payloads, "sidra", SD.LABOUR_FORCE_SERIES), "series_code")
    bronze = api.sidra_records(api.sidra_documents(fetch)).select("payload_id", "pos", "record")
    read = K.publish_replace(bronze, ctx.path("bronze", "gold_labour_force"), ctx.run_id)
    gold = SD.gold_labour_force(payloads)
    K.publish_replace(gold, ctx.path("silver", "gold_labour_force"), ctx.run_id)
    return read, K.publish_replace(gold, ctx.path("gold", "gold_labour_force"), ctx.run_id,
                                   sort_by=["trimestre"])


def job_population(ctx: Context) -> tuple[int, int]:
    payloads = ctx.table(API_PAYLOADS)
    fetch = api.latest_per(api.usable(payloads, "wb", SD.POPULATION_SERIES), "series_code")
    read = K.publish_replace(api.wb_records(fetch).select("payload_id", "date", "value"),
                             ctx.path("bronze", "gold_population"), ctx.run_id)
    return read, K.publish_replace(SD.gold_population(payloads), ctx.path("gold", "gold_population"),
                                   ctx.run_id, sort_by=["ano"])


def job_hdi(ctx: Context) -> tuple[int, int]:
    pages, states = ctx.table(HTML_PAGES), ctx.table(STATE_CODES)
    HD.check_hdi_table(pages)
    read = K.publish_replace(HD.html_table_cells(pages), ctx.path("bronze", "gold_hdi"), ctx.run_id)
    K.publish_replace(HD.hdi_long(pages, states), ctx.path("silver", "gold_hdi"), ctx.run_id)
    long = K.read_current(ctx.spark, ctx.path("silver", "gold_hdi"))
    ctx.report("gold_hdi", HD.unmatched_state_labels(pages, states))
    return read, K.publish_replace(HD.gold_hdi(long), ctx.path("gold", "gold_hdi"), ctx.run_id)


JOBS: dict[str, Callable[[Context], tuple[int, int]]] = {
    "gold_benefits": job_benefits, "gold_revenue": job_revenue, "gold_budget": job_budget,
    "gold_gdp": job_gdp, "gold_inflation": job_inflation, "gold_policy_rate": job_policy_rate,
    "gold_debt": job_debt, "gold_unemployment": job_unemployment,
    "gold_labour_force": job_labour_force, "gold_population": job_population,
    "gold_hdi": job_hdi, "gold_pensions": job_pensions,
}

REPORT_SCHEMA = "dataset string, rows_written long, status string"
DETAIL_SCHEMA = "dataset string, rows_read long, rows_written long, status string, error string"


def refresh_all(spark: SparkSession, base_dir: str, lake: K.Lake) -> DataFrame:
    """Rebuild every gold dataset in this session; one report row each.

    A dataset that fails, by its own rules or any other error, is reported
    as ``failed`` and its previous gold version stays current; the others
    still run.  The full
    report (rows read and written, error text) is kept under
    ``_reports/refresh``.
    """
    run_id = K.new_run_id()
    ctx = Context(spark, base_dir, lake, run_id)
    rows = []
    for name, job in JOBS.items():
        try:
            read, written = job(ctx)
            rows.append((name, int(read), int(written), "ok", None))
        except (DatasetFailed, K.ValidationError) as e:
            rows.append((name, None, None, "failed", str(e)))
        except Exception as e:  # any other error also fails only this dataset
            rows.append((name, None, None, "failed", f"{type(e).__name__}: {e}"))
    detail = spark.createDataFrame(rows, DETAIL_SCHEMA)
    K.publish_replace(detail, lake.table("_reports", "refresh"), run_id)
    return K.read_current(spark, lake.table("_reports", "refresh")).select(
        "dataset", "rows_written", "status")


def read_gold(spark: SparkSession, lake: K.Lake, dataset: str) -> DataFrame:
    """Current gold table of a dataset; :class:`FileNotFoundError` if none was written."""
    path = lake.table("gold", dataset)
    if dataset in BY_FILE:
        if not K.exists(spark, path):
            raise FileNotFoundError(path)
        return K.read_by_file(spark, path, BY_FILE[dataset])
    return K.read_current(spark, path)


def register_sql_views(spark: SparkSession, lake: K.Lake) -> list[str]:
    """Expose every available gold table under its stable SQL name, in its
    published columns (without :data:`LINEAGE`).

    Views read the table folders directly, so file partitions added by later
    loads are visible without any catalog repair.
    """
    names = []
    for dataset, view in SQL_NAMES:
        try:
            read_gold(spark, lake, dataset).drop(*LINEAGE).createOrReplaceTempView(view)
            names.append(view)
        except FileNotFoundError:
            continue
    return names


def register_catalog_tables(spark: SparkSession, lake: K.Lake, database: str = "default") -> list[str]:
    """Register every available gold table in the catalog.

    The files are registered as external table ``<name>_files`` (partitions
    recovered) and read through view ``<name>``, which has the published
    columns and leaves out placeholders.  Call again after each load: new
    partitions become visible, and replaced tables point at their newest version.
    """
    names = []
    for dataset, name in SQL_NAMES:
        path = lake.table("gold", dataset)
        location = path if dataset in BY_FILE else K.current_version(spark, path)
        if location is None or not K.exists(spark, location):
            continue
        full = f"{database}.{name}"
        files = f"{full}_files"
        spark.sql(f"DROP TABLE IF EXISTS {files}")
        if dataset in BY_FILE:
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BY_FILE[dataset].fields)
            spark.sql(f"CREATE TABLE {files} ({cols}) USING parquet PARTITIONED BY (file_id) "
                      f"LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {files} RECOVER PARTITIONS")
            rows = f"WHERE {K.holds_data(BY_FILE[dataset])}"
        else:
            spark.catalog.createTable(files, path=location, source="parquet")
            rows = ""
        published = ", ".join(c for c in spark.table(files).columns if c not in LINEAGE)
        spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT {published} FROM {files} {rows}")
        names.append(full)
    return names


def free_storage(spark: SparkSession, lake: K.Lake) -> DataFrame:
    """Remove what no current table of any layer needs, of what this session wrote.

    One row per gold table, under its SQL name: its rows, and the size of all
    its data files before and after.
    """
    names, before = dict(SQL_NAMES), {}
    for layer in K.list_dirs(spark, lake.root):
        for dataset in K.list_dirs(spark, f"{lake.root}/{layer}"):
            path = lake.table(layer, dataset)
            if layer == "gold":
                before[dataset] = K.data_bytes(spark, path)
            K.remove_unused(spark, path)
    rows = []
    for dataset, size in before.items():
        try:
            count = read_gold(spark, lake, dataset).count()
        except FileNotFoundError:  # never written completely
            continue
        rows.append((names[dataset], count, size, K.data_bytes(spark, lake.table("gold", dataset))))
    return spark.createDataFrame(rows, "table_name string, linhas long, bytes_antes long, bytes_depois long")


def column_fill(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: place, name, type, rows and nulls, in
    one pass over the table."""
    counts = table.agg(F.count(F.lit(1)).alias("linhas"),
                       *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(table.columns)])
    columns = [F.struct(F.lit(i + 1).alias("pos"), F.lit(f.name).alias("coluna"),
                        F.lit(f.dataType.simpleString()).alias("tipo"), F.col(f"_{i}").alias("nulos"))
               for i, f in enumerate(table.schema.fields)]
    return counts.select(F.lit(name).alias("table_name"), "linhas", F.inline(F.array(*columns))).select(
        "table_name", "pos", "coluna", "tipo", "linhas", "nulos")


def lake_in_checkpoint_dir(spark: SparkSession, label: str) -> K.Lake:
    """A fresh lake folder under the session's shared checkpoint folder."""
    from statlake.session import checkpoint_dir
    return K.Lake(f"{checkpoint_dir(spark).rstrip('/')}/{label}-{K.new_run_id()}")


def refresh_all_indicators_query(spark, base_dir):
    return refresh_all(spark, base_dir, lake_in_checkpoint_dir(spark, "refresh"))


def gold_sql_views_query(spark, base_dir):
    lake = lake_in_checkpoint_dir(spark, "views")
    refresh_all(spark, base_dir, lake)
    views = register_sql_views(spark, lake)
    counts = [(v, spark.sql(f"SELECT count(*) AS n FROM {v}").first()["n"]) for v in views]
    return spark.createDataFrame(counts, "table_name string, row_count long")


# The measure that stands for each gold table in a check of totals.
MAIN_MEASURE = {
    "gold_benefits": "valor_pago", "gold_revenue": "total_arrecadado", "gold_budget": "orcamento_realizado",
    "gold_gdp": "pib", "gold_inflation": "valor_ipca", "gold_policy_rate": "valor_selic",
    "gold_debt": "valor_divida", "gold_unemployment": "taxa_desemprego", "gold_labour_force": "pessoas",
    "gold_population": "populacao", "gold_hdi": "valor_idhm", "gold_pensions": "total_aposentados",
}


def gold_totals(spark: SparkSession, lake: K.Lake) -> DataFrame:
    """Rows and main total of every gold table; both null where none was written."""
    rows = []
    for dataset, measure in MAIN_MEASURE.items():
        try:
            table = read_gold(spark, lake, dataset)
            counted = table.agg(F.count(F.lit(1)).alias("linhas"), F.sum(F.col(measure).cast("double")).alias("total"))
        except FileNotFoundError:
            counted = spark.range(1).select(F.lit(None).cast("long").alias("linhas"),
                                            F.lit(None).cast("double").alias("total"))
        rows.append(counted.select(F.lit(dataset).alias("dataset"), "linhas", "total"))
    return reduce(DataFrame.unionByName, rows)


def published_tables_query(spark, base_dir):
    """Refresh all gold tables, offer them to SQL and report how full their columns are."""
    lake = lake_in_checkpoint_dir(spark, "published")
    refresh_all(spark, base_dir, lake)
    return reduce(DataFrame.unionByName,
                  [column_fill(spark.table(view), view) for view in register_sql_views(spark, lake)])
