"""Benefit payments: line parsing, silver and gold tables and the reports
built on them.

Input is one row per landed payment file (``payment_files``, with its raw
header line) and one row per data line (``payment_lines``).  Each file's
header is resolved on executors (see :mod:`statlake.operators.headers`);
lines are joined to their file's column indexes and split with native
expressions.  The file side is broadcast while there are few files.  Beyond
that, lines meet their file by chunks of it, so that a file holding a large
share of all lines is spread over many tasks.

Repeated copies of a line (same file_id and line_no) are removed in the same
shuffle; every aggregate after it is partial (map-side) before its own
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.dates import (month_code_to_date, month_in_path, month_index,
                                      months_between_dates)
from statlake.functions.numbers import (money_sum, parse_decimal_comma,
                                        parse_grouped_number, parse_unsigned_number)
from statlake.functions.text import (field_at, header_slug, header_snake, header_upper,
                                     split_fields, split_header)
from statlake.operators.headers import (BENEFIT_TARGETS, resolve_benefit_files, slug_names)
from statlake.sources.tables import PAYMENT_FILES, PAYMENT_LINES, read_table

# Programme that paid benefits in each period (first month, last month).
PROGRAMME_PERIODS: tuple[tuple[str, str, str | None], ...] = (
    ("bolsa_antigo", "2013-01-01", "2021-10-01"),
    ("auxilio", "2021-11-01", "2022-12-01"),
    ("novo_bolsa", "2023-01-01", None),
)

SILVER_COLUMNS = ("file_id", "line_no", "uf", "cod_municipio_siafi", "nome_municipio",
                  "nis", "valor", "mes_ref", "referencia_data")
GOLD_COLUMNS = ("file_id", "uf", "cod_municipio_siafi", "nome_municipio", "valor_pago",
                "quantidade_beneficiarios", "referencia_data")
GOLD_KEY = ("file_id", "uf", "cod_municipio_siafi", "nome_municipio", "referencia_data")


def programme_for_month(month: Column) -> Column:
    """Programme paying a month (a first-of-month date); null before the first period."""
    expr = None
    for name, start, end in PROGRAMME_PERIODS:
        cond = month >= F.lit(start).cast("date")
        if end is not None:
            cond = cond & (month <= F.lit(end).cast("date"))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def paying_programme(month: Column) -> Column:
    """As :func:`programme_for_month`, with the first programme for earlier months too."""
    return F.coalesce(programme_for_month(month), F.when(month.isNotNull(), F.lit(PROGRAMME_PERIODS[0][0])))


# ---------------------------------------------------------------------------
# Files

def benefit_files(files: DataFrame) -> DataFrame:
    """Per file: resolved column indexes, field count and layout status."""
    return resolve_benefit_files(files)


def route_by_period(files: DataFrame) -> DataFrame:
    """Programme of each file's month, taken from the file name in its path."""
    mes = month_in_path(F.col("path"))
    return files.select(
        "file_id",
        mes.alias("mes"),
        programme_for_month(mes).alias("programa"),
        F.split(F.col("path"), "/").getItem(0).alias("folder"),
    )


def header_catalog(files: DataFrame) -> DataFrame:
    """Every header name of every file in the three normalised spellings and
    the deduplicated slug."""
    named = (files.filter(F.col("header").isNotNull())
             .select("file_id", split_header(F.col("header")).alias("names")))
    named = named.withColumn("uniq", slug_names(F.col("names")))
    exploded = named.select("file_id", "uniq", F.posexplode("names").alias("col_idx", "raw"))
    return exploded.select(
        "file_id",
        F.col("col_idx").cast("int").alias("col_idx"),
        "raw",
        header_upper(F.col("raw")).alias("upper"),
        header_snake(F.col("raw")).alias("snake"),
        header_slug(F.col("raw")).alias("slug"),
        F.element_at("uniq", F.col("col_idx") + 1).alias("slug_unique"),
    )


def resolve_benefit_columns(files: DataFrame) -> DataFrame:
    """Which header column of each file feeds each gold target."""
    res = benefit_files(files).filter(F.col("header").isNotNull())
    return (res.select("file_id", "header_names", F.explode("assignments").alias("a"))
               .select("file_id",
                       F.col("a.target").alias("target"),
                       F.col("a.idx").alias("col_idx"),
                       F.element_at("header_names", F.col("a.idx") + 1).alias("header")))


# ---------------------------------------------------------------------------
# Lines

def _file_columns(files: DataFrame, accepted_only: bool = True) -> DataFrame:
    res = benefit_files(files)
    if accepted_only:
        res = res.filter(F.col("status") == "ok")
    return res.select("file_id", "status", "n_fields",
                      *[F.col(f"idx_{t}") for t in BENEFIT_TARGETS])


# A file's resolved columns take some 300 bytes: up to 15 MB are broadcast.
MOST_FILES_BROADCAST = 50_000
LINES_PER_CHUNK = 1_000_000
LINES_PER_TASK = 500_000


def spread(rows: DataFrame, lines: DataFrame, *keys: str) -> DataFrame:
    """Rows shuffled by ``keys`` into as many tasks as the number of ``lines`` needs.

    A task's memory so depends neither on the size of the input nor on how few
    splits or shuffle partitions there are.  Inputs for which the session's
    shuffle partitions are enough are left as they are.
    """
    tasks = lines.count() // LINES_PER_TASK + 1
    if tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(tasks, *keys)


def lines_with_columns(lines: DataFrame, columns: DataFrame, copies: bool = False) -> DataFrame:
    """Distinct lines with what ``columns`` (one row per ``file_id``) says of their file.

    Repeated rows under one ``(file_id, line_no)`` are exact copies, so
    grouping on all columns removes them; ``copies`` counts them.  Few files
    are broadcast.  Otherwise lines are shuffled once, by file and chunk of
    :data:`LINES_PER_CHUNK` lines, for both the grouping and the join, and each
    file's row is repeated for its chunks.  Both spread many lines over many
    tasks (see :func:`spread`).
    """
    lines, keys = lines.select("file_id", "line_no", "line"), ["file_id"]
    if columns.select("file_id").limit(MOST_FILES_BROADCAST + 1).count() <= MOST_FILES_BROADCAST:
        columns = F.broadcast(columns)
        lines = spread(lines, lines, "file_id", "line_no")
    else:
        keys.append("_chunk")
        lines = lines.withColumn("_chunk", F.floor(F.col("line_no") / LINES_PER_CHUNK))
        columns = columns.join(lines.select(*keys).distinct(), "file_id")
        lines = spread(lines.repartition(*keys), lines, *keys)
    if copies:
        lines = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    else:
        lines = lines.distinct()
    return lines.join(columns, keys).drop("_chunk")


def parsed_lines(files: DataFrame, lines: DataFrame, accepted_only: bool = True,
                 keep_line: bool = False, copies: bool = False) -> DataFrame:
    """Lines split into the benefit fields of their file's layout, one row per
    distinct ``(file_id, line_no)``.

    Adds ``valor_texto`` (the raw amount field) and ``n_line_fields`` for
    quality reports, and on request the line and its number of copies.
    """
    # The split is its own projection so it runs once per line, not per field.
    joined = (lines_with_columns(lines, _file_columns(files, accepted_only), copies)
              .withColumn("_f", split_fields(F.col("line"))))
    f = F.col("_f")
    select = [
        "file_id", "line_no", "status", "n_fields",
        F.size(f).alias("n_line_fields"),
        field_at(f, F.col("idx_uf")).alias("uf"),
        field_at(f, F.col("idx_cod_municipio_siafi")).alias("cod_municipio_siafi"),
        field_at(f, F.col("idx_nome_municipio")).alias("nome_municipio"),
        field_at(f, F.col("idx_nis")).alias("nis"),
        field_at(f, F.col("idx_valor")).alias("valor_texto"),
        field_at(f, F.col("idx_mes_ref")).alias("mes_ref"),
    ]
    select += ["line"] * keep_line + ["copies"] * copies
    return (joined.select(*select)
            .withColumn("valor", parse_decimal_comma(F.col("valor_texto")))
            .withColumn("referencia_data", month_code_to_date(F.col("mes_ref"))))


def silver_benefits(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Line-level payments of accepted files with resolved, typed columns."""
    return parsed_lines(files, lines).select(*SILVER_COLUMNS)


def gold_benefits(silver: DataFrame) -> DataFrame:
    """Payments per file, state, municipality and month.

    ``quantidade_beneficiarios`` counts lines that carry an id, not distinct
    ids, as the published table does.
    """
    return gold_groups(silver).select(*GOLD_COLUMNS)


def gold_groups(silver: DataFrame) -> DataFrame:
    """Gold rows with the number of ``lines`` behind each."""
    return silver.groupBy(*GOLD_KEY).agg(money_sum(F.col("valor")).alias("valor_pago"),
                                         F.count("nis").alias("quantidade_beneficiarios"),
                                         F.count(F.lit(1)).alias("lines"))


def partial_totals(silver: DataFrame) -> DataFrame:
    """Gold totals of some of a file's lines, to be merged with those of others."""
    return silver.groupBy(*GOLD_KEY).agg(F.sum(F.col("valor").try_cast("decimal(38,6)")).alias("soma"),
                                         F.count("nis").alias("linhas_com_nis"))


def merged_totals(partials: DataFrame) -> DataFrame:
    """Gold rows from partial totals; equal to :func:`gold_benefits` over all their lines."""
    return (partials.groupBy(*GOLD_KEY)
                    .agg(F.sum("soma").cast("double").alias("valor_pago"),
                         F.sum("linhas_com_nis").cast("long").alias("quantidade_beneficiarios"))
                    .select(*GOLD_COLUMNS))


# ---------------------------------------------------------------------------
# Reports over silver

def benefits_state_month(silver: DataFrame) -> DataFrame:
    """Totals per state and month across all files."""
    return silver.groupBy("uf", "referencia_data").agg(
        money_sum(F.col("valor")).alias("valor_pago"),
        F.count(F.lit(1)).alias("linhas"),
        F.count("nis").alias("linhas_com_nis"),
        F.count_distinct("nis").alias("beneficiarios"),
    )


def distinct_beneficiaries_month(silver: DataFrame) -> DataFrame:
    """Exact distinct ids per programme and month beside the line count."""
    s = (silver.filter(F.col("referencia_data").isNotNull())
               .withColumn("programa", paying_programme(F.col("referencia_data"))))
    return s.groupBy("programa", "referencia_data").agg(
        F.count_distinct("nis").alias("beneficiarios"),
        F.count("nis").alias("linhas_com_nis"),
        money_sum(F.col("valor")).alias("valor_pago"),
    )


def _paid(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("nis").isNotNull() & F.col("referencia_data").isNotNull())


def beneficiary_churn(silver: DataFrame) -> DataFrame:
    """Ids entering (first paid month) and leaving (last paid month) the
    rolls, and ids paid, for every month of the covered calendar."""
    # An id's months are at most those of the calendar, as are all rows after them.
    per_id = _paid(silver).groupBy("nis").agg(F.collect_set("referencia_data").alias("months"))
    counts = (per_id.select(F.explode("months").alias("mes"), F.array_min("months").alias("first"),
                            F.array_max("months").alias("last"))
                    .groupBy("mes").agg(F.count_if(F.col("mes") == F.col("first")).alias("entradas"),
                                        F.count_if(F.col("mes") == F.col("last")).alias("saidas"),
                                        F.count(F.lit(1)).alias("ativos")))
    months = counts.agg(F.min("mes").alias("lo"), F.max("mes").alias("hi"),
                        F.map_from_entries(F.collect_list(F.struct("mes", F.struct(
                            "entradas", "saidas", "ativos")))).alias("by_month"))
    out = months.select("by_month", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                        .alias("referencia_data"))
    found = F.try_element_at("by_month", F.col("referencia_data"))
    return out.select("referencia_data", *[F.coalesce(found[c], F.lit(0)).alias(c)
                                           for c in ("entradas", "saidas", "ativos")])


def beneficiary_spells(silver: DataFrame) -> DataFrame:
    """Maximal runs of consecutive paid months per id (gaps and islands).

    Rows are first reduced to one per id and month; the window then works
    per id, whose size is bounded by the number of calendar months.
    """
    per_month = _paid(silver).groupBy("nis", "referencia_data").agg(
        F.sum(F.col("valor").try_cast("decimal(38,6)")).alias("valor"),
        F.count(F.lit(1)).alias("linhas"))
    w = Window.partitionBy("nis").orderBy("referencia_data")
    grouped = per_month.withColumn(
        "grp", month_index(F.col("referencia_data")) - F.row_number().over(w))
    return grouped.groupBy("nis", "grp").agg(
        F.min("referencia_data").alias("inicio"),
        F.max("referencia_data").alias("fim"),
        F.count(F.lit(1)).cast("int").alias("meses"),
        F.sum("valor").cast("double").alias("valor_total"),
        F.sum("linhas").cast("long").alias("linhas"),
    ).drop("grp")


def top_municipalities_month(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` municipalities with the most benefit money in each month."""
    per = (silver.filter(F.col("referencia_data").isNotNull()
                         & F.col("cod_municipio_siafi").isNotNull())
                 .groupBy("referencia_data", "uf", "cod_municipio_siafi")
                 .agg(money_sum(F.col("valor")).alias("valor_pago"),
                      F.min("nome_municipio").alias("nome_municipio")))
    w = Window.partitionBy("referencia_data").orderBy(
        F.col("valor_pago").desc_nulls_last(), F.col("uf").asc_nulls_first(),
        F.col("cod_municipio_siafi").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("referencia_data", "rank", "uf", "cod_municipio_siafi",
                         "nome_municipio", "valor_pago")


def benefit_concentration(silver: DataFrame, top_fraction: float = 0.1) -> DataFrame:
    """How concentrated each state's monthly benefit money is across its
    municipalities: the share received by the top tenth of municipalities
    (rounded up) and by the single largest one.

    Totals are reduced to one row per municipality and month before the
    window, so each window partition holds one state's municipalities.
    """
    per = (silver.filter(F.col("uf").isNotNull() & F.col("cod_municipio_siafi").isNotNull()
                         & F.col("referencia_data").isNotNull())
                 .groupBy("uf", "referencia_data", "cod_municipio_siafi")
                 .agg(money_sum(F.col("valor")).alias("total"))
                 .filter(F.col("total").isNotNull()))
    w = Window.partitionBy("uf", "referencia_data")
    ranked = (per.withColumn("rn", F.row_number().over(w.orderBy(F.col("total").desc(),
                                                                   F.col("cod_municipio_siafi"))))
                 .withColumn("n", F.count(F.lit(1)).over(w)))
    top = F.col("rn") <= F.ceil(F.col("n") * F.lit(top_fraction))
    agg = ranked.groupBy("uf", "referencia_data").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.sum(F.col("total").cast("decimal(38,6)")).cast("double").alias("valor_total"),
        F.sum(F.when(top, F.col("total").cast("decimal(38,6)"))).cast("double").alias("_top"),
        F.min_by("cod_municipio_siafi", "rn").alias("maior_municipio"),
        F.max_by("total", F.col("rn") * -1).alias("_max"))
    positive = F.col("valor_total") > 0
    return agg.select("uf", "referencia_data", "municipios", "valor_total",
                      F.when(positive, F.col("_top") / F.col("valor_total")).alias("share_top10"),
                      "maior_municipio",
                      F.when(positive, F.col("_max") / F.col("valor_total")).alias("share_maior"))


def programme_succession(files: DataFrame, silver: DataFrame) -> DataFrame:
    """Beneficiaries by the set of programmes that ever paid them.

    A payment belongs to the programme of its file's month, so late payments
    stay with the programme that made them; files of no programme are left
    out.  Payments are first reduced to one row per id.
    """
    names = [name for name, _, _ in PROGRAMME_PERIODS]
    paying = route_by_period(files).filter(F.col("programa").isNotNull()).select("file_id", "programa")
    per_id = (silver.filter(F.col("nis").isNotNull()).select("file_id", "nis", "valor")
              .join(paying, "file_id").groupBy("nis").agg(
                  *[F.bool_or(F.col("programa") == name).alias(name) for name in names],
                  F.sum(F.col("valor").try_cast("decimal(38,6)")).alias("valor")))
    return per_id.groupBy(*names).agg(F.count(F.lit(1)).alias("beneficiarios"),
                                      F.sum("valor").cast("double").alias("valor_pago"))


def repeated_payments(silver: DataFrame) -> DataFrame:
    """Ids paid more than once for the same reference month; such sets are small."""
    return (_paid(silver).groupBy("nis", "referencia_data").agg(
                F.count(F.lit(1)).alias("linhas"),
                F.size(F.collect_set("file_id")).cast("long").alias("arquivos"),
                money_sum(F.col("valor")).alias("valor_total"),
                F.size(F.collect_set("valor")).cast("long").alias("valores_distintos"))
            .filter(F.col("linhas") >= 2))


def payment_anomaly_flags(silver: DataFrame, min_months: int = 12,
                          threshold: float = 3.0) -> DataFrame:
    """Municipality-months whose total departs from the municipality's own
    history by more than ``threshold`` sample standard deviations."""
    totals = (silver.filter(F.col("uf").isNotNull() & F.col("cod_municipio_siafi").isNotNull()
                            & F.col("referencia_data").isNotNull())
                    .groupBy("uf", "cod_municipio_siafi", "referencia_data")
                    .agg(money_sum(F.col("valor")).alias("total"))
                    .filter(F.col("total").isNotNull()))
    w = Window.partitionBy("uf", "cod_municipio_siafi")
    stats = (totals.withColumn("n", F.count(F.lit(1)).over(w))
                   .withColumn("media", F.avg("total").over(w))
                   .withColumn("desvio", F.stddev_samp("total").over(w)))
    z = (F.col("total") - F.col("media")) / F.col("desvio")
    return (stats.filter((F.col("n") >= min_months) & (F.col("desvio") > 0))
                 .withColumn("z", z)
                 .filter(F.abs(F.col("z")) > threshold)
                 .select("uf", "cod_municipio_siafi", "referencia_data", "total",
                         "media", "desvio", "z"))


def approx_distinct_beneficiaries(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch-based distinct ids per programme and month (HLL sketches,
    exact for small groups, about 1% error for large ones)."""
    s = _paid(silver).withColumn("programa", paying_programme(F.col("referencia_data")))
    return s.groupBy("programa", "referencia_data").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("nis", lg_k)).alias("beneficiarios_aprox"))


def monthly_municipality_sketches(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Mergeable distinct-id summary per municipality and month."""
    s = silver.filter(F.col("nis").isNotNull() & F.col("cod_municipio_siafi").isNotNull()
                      & F.col("referencia_data").isNotNull())
    return s.groupBy("uf", "cod_municipio_siafi", "referencia_data").agg(
        F.hll_sketch_agg("nis", lg_k).alias("sketch"))


def approx_beneficiaries_per_municipality(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct ids per municipality and year, merged from monthly sketches so
    months loaded separately combine to the same estimate."""
    monthly = monthly_municipality_sketches(silver, lg_k)
    return (monthly.groupBy("uf", "cod_municipio_siafi",
                            F.year("referencia_data").alias("ano"))
                   .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("beneficiarios_aprox")))


def approx_payment_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of amounts per programme
    and month; rank error at most ``1/accuracy`` of the group size."""
    s = (silver.filter(F.col("referencia_data").isNotNull() & F.col("valor").isNotNull())
               .withColumn("programa", programme_for_month(F.col("referencia_data"))))
    q = F.percentile_approx("valor", [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy("programa", "referencia_data")
             .agg(q.alias("q"), F.count(F.lit(1)).alias("linhas"))
             .select("programa", "referencia_data",
                     F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                     F.col("q")[2].alias("p99"), "linhas"))


# ---------------------------------------------------------------------------
# Reports over files and raw lines

def _distinct_lines_per_file(lines: DataFrame) -> DataFrame:
    return (lines.select("file_id", "line_no").distinct()
                 .groupBy("file_id").agg(F.count(F.lit(1)).alias("linhas")))


def benefit_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct header layouts with the files and lines each covers."""
    per_file = files.select("file_id", "header", month_in_path(F.col("path")).alias("mes"))
    counts = _distinct_lines_per_file(lines)
    joined = per_file.join(counts, "file_id", "left")
    return joined.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("linhas"), F.lit(0)).cast("long").alias("lines"),
        F.min("mes").alias("first_month"),
        F.max("mes").alias("last_month"),
    )


def payment_file_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: layout status, lines, repeats and lines lacking an id,
    amount or month (the last three for accepted files only)."""
    per_file = parsed_lines(files, lines, accepted_only=False, copies=True).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(F.col("nis").isNull()).alias("no_id"),
        F.count_if(F.col("valor").isNull()).alias("bad_amount"),
        F.count_if(F.col("referencia_data").isNull()).alias("bad_month"))
    ok = F.col("status") == "ok"
    out = benefit_files(files).select("file_id", "status").join(per_file, "file_id", "left")
    return out.select(
        "file_id", "status",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
        *[F.when(ok, F.coalesce(c, F.lit(0))).cast("long").alias(c)
          for c in ("no_id", "bad_amount", "bad_month")])


def judged_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Silver lines with the ``reason`` why one cannot be read as a payment,
    the first failing check of field count, month and amount, and then its
    text, ``line``.  Both are null for good lines."""
    reason = (F.when(F.col("n_line_fields") != F.col("n_fields"), F.lit("field_count"))
               .when(F.col("referencia_data").isNull(), F.lit("bad_month"))
               .when(F.col("valor_texto").isNotNull() & F.col("valor").isNull(),
                     F.lit("bad_amount")))
    return (parsed_lines(files, lines, keep_line=True).withColumn("reason", reason)
            .select(*SILVER_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")))


def quarantined(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line")


def quarantine_bad_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of accepted files that cannot be read as a payment."""
    return quarantined(judged_lines(files, lines))


def amount_text_dialects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct amount text with its value under the three dialects."""
    p = parsed_lines(files, lines).filter(F.col("valor_texto").isNotNull())
    per_text = p.groupBy(F.col("valor_texto").alias("text")).agg(
        F.count(F.lit(1)).alias("lines"))
    return per_text.select(
        "text",
        parse_decimal_comma(F.col("text")).alias("decimal_comma"),
        parse_grouped_number(F.col("text")).alias("grouped"),
        parse_unsigned_number(F.col("text")).alias("unsigned"),
        "lines")


def retroactive_payments(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines paid in a competence month for an earlier reference month."""
    res = benefit_files(files).filter(F.col("status") == "ok")

    def idx_of(word: str) -> Column:
        positions = F.sequence(F.lit(0), F.size("header_upper") - 1)
        hits = F.filter(positions, lambda i: F.element_at("header_upper", i + 1).contains(word))
        return F.try_element_at(hits, F.lit(1))

    cols = (res.select("file_id", "idx_valor",
                       idx_of("COMPET").alias("idx_comp"), idx_of("REFER").alias("idx_ref"))
               .filter(F.col("idx_comp").isNotNull() & F.col("idx_ref").isNotNull()))
    f = F.col("_f")
    per_line = (lines_with_columns(lines, cols)
                .withColumn("_f", split_fields(F.col("line")))
                .select(field_at(f, F.col("idx_comp")).alias("comp"),
                        field_at(f, F.col("idx_ref")).alias("ref"),
                        field_at(f, F.col("idx_valor")).alias("valor_texto")))
    comp = month_code_to_date(F.col("comp"))
    ref = month_code_to_date(F.col("ref"))
    typed = (per_line.select(comp.alias("competencia"), ref.alias("referencia"),
                             parse_decimal_comma(F.col("valor_texto")).alias("valor"))
                     .filter(F.col("competencia").isNotNull()))
    retro = F.col("referencia").isNotNull() & (F.col("referencia") < F.col("competencia"))
    gap = months_between_dates(F.col("competencia"), F.col("referencia"))
    return typed.groupBy("competencia").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(retro).alias("retroativas"),
        money_sum(F.when(retro, F.col("valor"))).alias("valor_retroativo"),
        F.max(F.when(retro, gap)).cast("int").alias("atraso_max_meses"))


def missing_benefit_months(files: DataFrame) -> DataFrame:
    """Months of the file calendar with no accepted payment file."""
    res = benefit_files(files).select(month_in_path(F.col("path")).alias("mes"), "status")
    named = res.filter(F.col("mes").isNotNull())
    per_month = named.groupBy("mes").agg(
        F.count(F.lit(1)).alias("arquivos"),
        F.count_if(F.col("status") == "ok").alias("aceitos"))
    calendar = (named.agg(F.min("mes").alias("lo"), F.max("mes").alias("hi"))
                .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("mes")))
    out = calendar.join(per_month, "mes", "left")
    return (out.filter(F.coalesce("aceitos", F.lit(0)) == 0)
               .select("mes", programme_for_month(F.col("mes")).alias("programa"),
                       F.coalesce("arquivos", F.lit(0)).cast("long").alias("arquivos")))


def late_landings(files: DataFrame, lines: DataFrame, max_days: int = 60) -> DataFrame:
    """Files that landed more than ``max_days`` after the first day of the
    month following the month they cover."""
    mes = month_in_path(F.col("path"))
    # Seconds since the epoch of midnight UTC on the first day of the next
    # month, computed from day numbers so the session time zone plays no part.
    due = F.unix_date(F.add_months(mes, 1)).cast("long") * 86400
    secs = F.unix_seconds(F.col("landed_at")) - F.col("due")
    late = (files.select("file_id", mes.alias("mes"), "landed_at", due.alias("due"))
                 .withColumn("_secs", secs)
                 .filter(F.col("_secs") > max_days * 86400)
                 .withColumn("atraso_dias", F.floor(F.col("_secs") / 86400).cast("int")))
    counts = _distinct_lines_per_file(lines.join(late.select("file_id"), "file_id", "left_semi"))
    return (late.join(counts, "file_id", "left")
                .select("file_id", "mes", "landed_at", "atraso_dias",
                        F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas")))


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables

def _inputs(spark, base_dir):
    return read_table(spark, base_dir, PAYMENT_FILES), read_table(spark, base_dir, PAYMENT_LINES)


def silver_benefits_query(spark, base_dir):
    return silver_benefits(*_inputs(spark, base_dir))


def gold_benefits_query(spark, base_dir):
    return gold_benefits(silver_benefits(*_inputs(spark, base_dir)))


def beneficiary_spells_query(spark, base_dir):
    """Maximal runs of consecutive paid months per id."""
    files, lines = _inputs(spark, base_dir)
    return beneficiary_spells(spread(silver_benefits(files, lines), lines, "nis"))


def programme_succession_query(spark, base_dir):
    return programme_succession(read_table(spark, base_dir, PAYMENT_FILES),
                                silver_benefits_query(spark, base_dir))


def _over_silver(fn):
    def query(spark, base_dir):
        return fn(silver_benefits(*_inputs(spark, base_dir)))
    query.__name__ = f"{fn.__name__}_query"
    query.__doc__ = fn.__doc__
    return query


def _over_inputs(fn):
    def query(spark, base_dir):
        return fn(*_inputs(spark, base_dir))
    query.__name__ = f"{fn.__name__}_query"
    query.__doc__ = fn.__doc__
    return query


def _over_files(fn):
    def query(spark, base_dir):
        return fn(read_table(spark, base_dir, PAYMENT_FILES))
    query.__name__ = f"{fn.__name__}_query"
    query.__doc__ = fn.__doc__
    return query


benefits_state_month_query = _over_silver(benefits_state_month)
distinct_beneficiaries_month_query = _over_silver(distinct_beneficiaries_month)
beneficiary_churn_query = _over_silver(beneficiary_churn)
top_municipalities_month_query = _over_silver(top_municipalities_month)
repeated_payments_query = _over_silver(repeated_payments)
benefit_concentration_query = _over_silver(benefit_concentration)
payment_anomaly_flags_query = _over_silver(payment_anomaly_flags)
approx_distinct_beneficiaries_query = _over_silver(approx_distinct_beneficiaries)
approx_beneficiaries_per_municipality_query = _over_silver(approx_beneficiaries_per_municipality)
approx_payment_quantiles_query = _over_silver(approx_payment_quantiles)
benefit_layouts_query = _over_inputs(benefit_layouts)
payment_file_audit_query = _over_inputs(payment_file_audit)
quarantine_bad_lines_query = _over_inputs(quarantine_bad_lines)
amount_text_dialects_query = _over_inputs(amount_text_dialects)
retroactive_payments_query = _over_inputs(retroactive_payments)
late_landings_query = _over_inputs(late_landings)
route_by_period_query = _over_files(route_by_period)
header_catalog_query = _over_files(header_catalog)
resolve_benefit_columns_query = _over_files(resolve_benefit_columns)
missing_benefit_months_query = _over_files(missing_benefit_months)
