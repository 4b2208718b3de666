"""Statistics-office (SIDRA) payloads and World Bank population.

SIDRA bodies are arrays of string maps whose element 0 holds the labels of
the keys used by the data records.  Keys are found from the labels on
executors with higher-order functions over the ordered map entries, with
fixed fallback keys, so a payload that renames its keys still resolves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.numbers import parse_unsigned_number
from statlake.plans.series import DatasetFailed
from statlake.sources import api
from statlake.sources.tables import API_PAYLOADS, read_table

UNEMPLOYMENT_SERIES = "4099"
LABOUR_FORCE_SERIES = "6318"
POPULATION_SERIES = "SP.POP.TOTL"

# Label rules for the unemployment payload, tested in order on the
# lower-cased label of each key; fallback key when no label matches.
LABEL_RULES: tuple[tuple[str, tuple[str, ...], str | None, str], ...] = (
    ("cod_uf", ("unidade da federação", "código"), None, "D1C"),
    ("uf_nome", ("unidade da federação",), None, "D1N"),
    ("trimestre_cod", ("trimestre", "código"), None, "D2C"),
    ("taxa_desemprego", (), "valor", "V"),
)

# Labour statuses of the labour-force payload, matched exactly.
EMPLOYED = "Ocupadas"
UNEMPLOYED = "Desocupadas"
OUTSIDE = "Fora da força de trabalho"
MISSING_VALUE = "..."


def _label_target(label: Column) -> Column:
    lbl = F.lower(label)
    expr = None
    for target, contains, equals, _ in LABEL_RULES:
        cond = F.lit(True)
        for w in contains:
            cond = cond & lbl.contains(w)
        if equals is not None:
            cond = cond & (lbl == equals)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr


def _is_target(target: str):
    return lambda e: e["target"] == target


def resolve_label_keys(labels: Column) -> Column:
    """Struct with, per target, the chosen key and whether it is a fallback.

    Each key takes the first rule its label meets; per target the last
    matching key in element order wins; with no match the fallback key is
    used, lower-cased when its upper-case form is absent.
    """
    tagged = F.transform(F.map_entries(labels),
                         lambda e: F.struct(e["key"].alias("key"),
                                            _label_target(e["value"]).alias("target")))
    fields = []
    for target, _, _, fallback in LABEL_RULES:
        hits = F.filter(tagged, _is_target(target))
        found = F.try_element_at(hits, F.lit(-1))["key"]
        fb = F.when(F.array_contains(F.map_keys(labels), F.lit(fallback)), F.lit(fallback)).otherwise(
            F.lit(fallback.lower()))
        fields.append(F.struct(F.coalesce(found, fb).alias("key"),
                               found.isNull().alias("from_fallback")).alias(target))
    return F.struct(*fields)


def sidra_records(payloads: DataFrame) -> DataFrame:
    """Every data record of every SIDRA payload with status 200 whose body
    is a JSON array of objects, with the label record beside it."""
    docs = api.sidra_documents(api.usable(payloads, "sidra", require_json_type=False))
    return api.sidra_records(docs).select("payload_id", F.col("pos").cast("int").alias("pos"),
                                          "record", "labels")


def sidra_label_resolution(payloads: DataFrame) -> DataFrame:
    """JSON key feeding each unemployment target, per usable SIDRA payload."""
    docs = api.sidra_documents(api.usable(payloads, "sidra", require_json_type=False))
    res = docs.select("payload_id", resolve_label_keys(F.col("_arr")[0]).alias("r"))
    stacked = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"r.{t}.key").alias("json_key"),
                                 F.col(f"r.{t}.from_fallback").alias("from_fallback"))
                        for t, _, _, _ in LABEL_RULES])
    return res.select("payload_id", F.inline(stacked))


def _latest_docs(payloads: DataFrame, series: str) -> DataFrame:
    """The latest fetch of a series whose body is an array of records."""
    return api.latest_per(api.sidra_documents(api.usable(payloads, "sidra", series)), "series_code")


def unemployment_records(payloads: DataFrame) -> DataFrame:
    """Silver records of the unemployment payload before the rate filter:
    resolved fields, kept when the trimmed period has six digits."""
    docs = _latest_docs(payloads, UNEMPLOYMENT_SERIES)
    docs = docs.withColumn("_keys", resolve_label_keys(F.col("_arr")[0]))
    recs = docs.select("_keys", F.posexplode("_arr").alias("pos", "record")).filter(F.col("pos") > 0)

    def get(target: str) -> Column:
        return F.try_element_at(F.col("record"), F.col(f"_keys.{target}.key"))

    period = F.trim(get("trimestre_cod"))
    return (recs.select(period.alias("periodo"), get("cod_uf").alias("cod_uf_texto"),
                        get("uf_nome").alias("uf_nome"), get("taxa_desemprego").alias("taxa_texto"))
                .filter(F.col("periodo").rlike("^[0-9]{6}$")))


def gold_unemployment(payloads: DataFrame, validate: bool = True) -> DataFrame:
    """Quarterly unemployment rate per state."""
    recs = unemployment_records(payloads)
    out = (recs.withColumn("taxa_desemprego", parse_unsigned_number(F.col("taxa_texto")))
               .filter(F.col("taxa_desemprego").isNotNull())
               .select(F.substring("periodo", 1, 4).cast("int").alias("ano"),
                       F.substring("periodo", 5, 2).cast("int").alias("trimestre"),
                       F.col("cod_uf_texto").try_cast("int").alias("cod_uf"),
                       "uf_nome", "taxa_desemprego"))
    if validate and out.isEmpty():
        raise DatasetFailed("unemployment: every record was rejected")
    return out


def gold_labour_force(payloads: DataFrame) -> DataFrame:
    """People (in persons) by labour status and rolling-quarter code, sorted
    by the code as text; the code is never decoded into a calendar quarter."""
    docs = _latest_docs(payloads, LABOUR_FORCE_SERIES)
    recs = docs.select(F.posexplode("_arr").alias("pos", "record")).filter(F.col("pos") > 0)
    v = F.try_element_at(F.col("record"), F.lit("V"))
    out = (recs.filter(v.isNotNull() & (v != MISSING_VALUE))
               .select(F.try_element_at(F.col("record"), F.lit("D3C")).alias("trimestre"),
                       F.try_element_at(F.col("record"), F.lit("D4N")).alias("condicao"),
                       F.try_multiply(v.try_cast("bigint"), F.lit(1000).cast("bigint")).alias("pessoas")))
    return out.orderBy("trimestre")


def gold_population(payloads: DataFrame) -> DataFrame:
    """National population per year, sorted by year."""
    fetches = api.latest_per(api.usable(payloads, "wb", POPULATION_SERIES), "series_code")
    recs = api.wb_records(fetches).filter(F.col("value").isNotNull())
    pop = F.coalesce(F.col("value").try_cast("bigint"),
                     F.col("value").try_cast("double").try_cast("bigint"))
    return recs.select(F.col("date").try_cast("int").alias("ano"), pop.alias("populacao")).orderBy("ano")


# ---------------------------------------------------------------------------
# Reports

def labour_force_rates(labour: DataFrame) -> DataFrame:
    """Unemployment and participation rates per rolling-quarter code."""
    def total(status: str) -> Column:
        return F.sum(F.when(F.col("condicao") == status, F.col("pessoas")))

    per = (labour.filter(F.col("condicao").isin(EMPLOYED, UNEMPLOYED, OUTSIDE))
                 .groupBy("trimestre")
                 .agg(total(EMPLOYED).alias("ocupadas"), total(UNEMPLOYED).alias("desocupadas"),
                      total(OUTSIDE).alias("fora")))
    forca = F.col("ocupadas") + F.col("desocupadas")
    return per.select(
        "trimestre", "ocupadas", "desocupadas", "fora",
        F.when(forca != 0, F.col("desocupadas") / forca * 100).alias("taxa_desocupacao"),
        F.when(forca + F.col("fora") != 0, forca / (forca + F.col("fora")) * 100).alias("taxa_participacao"))


def unemployment_state_ranking(unemp: DataFrame) -> DataFrame:
    """States ranked by rate within each quarter, with the change from the
    same state's previous calendar quarter."""
    w = Window.partitionBy("ano", "trimestre").orderBy(F.col("taxa_desemprego").desc())
    prev = unemp.select(
        F.when(F.col("trimestre") == 4, F.col("ano") + 1).otherwise(F.col("ano")).alias("ano"),
        F.when(F.col("trimestre") == 4, F.lit(1)).otherwise(F.col("trimestre") + 1).alias("trimestre"),
        "cod_uf", F.col("taxa_desemprego").alias("_prev"))
    ranked = unemp.withColumn("posicao", F.rank().over(w).cast("int"))
    j = ranked.join(prev, ["ano", "trimestre", "cod_uf"], "left")
    return j.select("ano", "trimestre", "cod_uf", "taxa_desemprego", "posicao",
                    (F.col("taxa_desemprego") - F.col("_prev")).alias("variacao"))


def unemployment_state_trend(unemp: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Least-squares line of each state's rate against the quarter index.

    Two passes: sums give the slope and intercept, then residuals are summed
    against the fitted line for R squared.
    """
    d = unemp.select("cod_uf", (F.col("ano") * 4 + F.col("trimestre") - 1).alias("t"),
                     F.col("taxa_desemprego").alias("y"))
    s = d.groupBy("cod_uf").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.max("t").alias("t_last"), (F.min("y") < F.max("y")).alias("varies"))
    j = d.join(s, "cod_uf")
    m = j.groupBy("cod_uf", "n", "mt", "my", "t_last", "varies").agg(
        F.sum((F.col("t") - F.col("mt")) * (F.col("y") - F.col("my"))).alias("sty"),
        F.sum((F.col("t") - F.col("mt")) ** 2).alias("stt"),
        F.sum((F.col("y") - F.col("my")) ** 2).alias("syy"))
    fit = (m.filter(F.col("n") >= min_quarters)
            .withColumn("b", F.col("sty") / F.col("stt"))
            .withColumn("a", F.col("my") - F.col("b") * F.col("mt")))
    res = j.join(fit.select("cod_uf", "a", "b"), "cod_uf").groupBy("cod_uf").agg(
        F.sum((F.col("y") - F.col("a") - F.col("b") * F.col("t")) ** 2).alias("ssr"))
    out = fit.join(res, "cod_uf")
    return out.select(
        "cod_uf", F.col("n").cast("int").alias("n"),
        (F.col("b") * 4).alias("inclinacao_ano"),
        (F.col("a") + F.col("b") * F.col("t_last")).alias("intercepto_ultimo"),
        F.when(F.col("varies"), 1 - F.col("ssr") / F.col("syy")).alias("r2"))


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables

def _payloads(spark, base_dir):
    return read_table(spark, base_dir, API_PAYLOADS)


def sidra_records_query(spark, base_dir):
    return sidra_records(_payloads(spark, base_dir))


def sidra_label_resolution_query(spark, base_dir):
    return sidra_label_resolution(_payloads(spark, base_dir))


def gold_unemployment_query(spark, base_dir):
    return gold_unemployment(_payloads(spark, base_dir))


def gold_labour_force_query(spark, base_dir):
    return gold_labour_force(_payloads(spark, base_dir))


def gold_population_query(spark, base_dir):
    return gold_population(_payloads(spark, base_dir))


def labour_force_rates_query(spark, base_dir):
    return labour_force_rates(gold_labour_force(_payloads(spark, base_dir)))


def unemployment_state_ranking_query(spark, base_dir):
    return unemployment_state_ranking(gold_unemployment(_payloads(spark, base_dir)))


def unemployment_state_trend_query(spark, base_dir):
    return unemployment_state_trend(gold_unemployment(_payloads(spark, base_dir)))
