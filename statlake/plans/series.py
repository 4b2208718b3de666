"""Central-bank style time series: inflation, policy rate, debt and every
other stored series, plus the reports built on them.

Bodies are ``[{"data": "dd/MM/yyyy", "valor": "..."}]`` arrays.  A fetch is
usable with status 200, a JSON content type and a complete JSON array body.
Gold tables take, for each request, its latest usable fetch; the
observation table takes, for each series and date, the newest usable fetch
holding that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.dates import month_index, parse_day_first_date
from statlake.sources import api
from statlake.sources.tables import API_PAYLOADS, read_table

INFLATION_SERIES = "433"
POLICY_RATE_SERIES = "432"
DEBT_SERIES = "13761"
DEBT_UNIT = 1_000_000  # the debt series is published in millions


class DatasetFailed(RuntimeError):
    """A dataset's own rules reject its input; its previous gold stays."""


def latest_series_elements(payloads: DataFrame, series_code: str) -> DataFrame:
    """Elements of the latest usable fetch of every request of a series."""
    fetches = api.latest_per(api.usable(payloads, "sgs", series_code), "request")
    return api.sgs_elements(fetches)


def _dated(e: DataFrame) -> DataFrame:
    d = parse_day_first_date(F.col("data"))
    return e.withColumn("data_ref", d).withColumn("v", F.col("valor").try_cast("double"))


def gold_inflation(payloads: DataFrame) -> DataFrame:
    """Monthly inflation as published: one row per element with a value."""
    e = _dated(latest_series_elements(payloads, INFLATION_SERIES)).filter(F.col("v").isNotNull())
    return e.select("data_ref", F.year("data_ref").alias("ano"),
                    F.month("data_ref").alias("mes"), F.col("v").alias("valor_ipca"))


def policy_rate_elements(payloads: DataFrame) -> DataFrame:
    """Parsed policy-rate elements of all blocks, with fetch lineage."""
    e = _dated(latest_series_elements(payloads, POLICY_RATE_SERIES)).filter(F.col("v").isNotNull())
    return e.select("request", "payload_id", "fetched_at", "pos", "data_ref", "v")


def check_policy_rate_blocks(payloads: DataFrame) -> None:
    """Fail when a request of the policy-rate series has no usable fetch.

    Only request names (one per five-year block) reach the driver.
    """
    series = payloads.filter((F.col("source") == "sgs") & (F.col("series_code") == POLICY_RATE_SERIES))
    ok = api.usable(payloads, "sgs", POLICY_RATE_SERIES).select("request").distinct()
    missing = series.select("request").distinct().join(ok, "request", "left_anti")
    bad = [r["request"] for r in missing.orderBy("request").collect()]
    if bad:
        raise DatasetFailed(f"policy rate blocks without a usable fetch: {bad}")


def gold_policy_rate(payloads: DataFrame, validate: bool = True) -> DataFrame:
    """Daily policy rate from all blocks, repeats at block edges kept.

    With ``validate`` it fails on a block without a usable fetch or an empty
    result, as the dataset requires.
    """
    if validate:
        check_policy_rate_blocks(payloads)
    e = policy_rate_elements(payloads)
    out = e.select("data_ref", F.year("data_ref").alias("ano"), F.month("data_ref").alias("mes"),
                   F.col("v").alias("valor_selic"))
    if validate and out.isEmpty():
        raise DatasetFailed("policy rate: no observations")
    return out


def gold_debt(payloads: DataFrame) -> DataFrame:
    """Year-end gross debt: the December element of each year, in currency units."""
    e = _dated(latest_series_elements(payloads, DEBT_SERIES)).filter(F.month("data_ref") == 12)
    return e.select(F.year("data_ref").alias("ano"),
                    F.try_multiply(F.col("v"), F.lit(float(DEBT_UNIT))).alias("valor_divida"))


# ---------------------------------------------------------------------------
# All series

def series_observations(payloads: DataFrame) -> DataFrame:
    """One value per series and date, from the newest usable fetch holding
    that date (ties: larger payload id; within a fetch the first element)."""
    e = _dated(api.sgs_elements(api.usable(payloads, "sgs"))).filter(F.col("data_ref").isNotNull())
    w = Window.partitionBy("series_code", "data_ref").orderBy(
        F.col("fetched_at").desc(), F.col("payload_id").desc(), F.col("pos").asc())
    best = e.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.select("series_code", "data_ref", F.col("v").alias("valor"), "payload_id")


def series_summary(obs: DataFrame) -> DataFrame:
    """Coverage and basic statistics per series."""
    return obs.groupBy("series_code").agg(
        F.min("data_ref").alias("primeira"), F.max("data_ref").alias("ultima"),
        F.count(F.lit(1)).alias("observacoes"),
        F.count_if(F.col("valor").isNull()).alias("nulos"),
        F.min("valor").alias("minimo"), F.max("valor").alias("maximo"),
        F.avg("valor").alias("media"),
        F.max_by("valor", "data_ref").alias("ultimo_valor"))


def series_gaps(obs: DataFrame) -> DataFrame:
    """Missing or empty months inside each monthly series."""
    per = obs.groupBy("series_code").agg(
        F.min("data_ref").alias("lo"), F.max("data_ref").alias("hi"),
        F.bool_and(F.dayofmonth("data_ref") == 1).alias("monthly"))
    cal = (per.filter("monthly")
              .select("series_code", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                      .alias("mes")))
    o = obs.select("series_code", F.col("data_ref").alias("mes"), "valor", F.lit(True).alias("_seen"))
    j = cal.join(o, ["series_code", "mes"], "left")
    status = (F.when(F.col("_seen").isNull(), F.lit("missing"))
               .when(F.col("valor").isNull(), F.lit("empty")))
    return j.select("series_code", "mes", status.alias("status")).filter(F.col("status").isNotNull())


def series_revisions(payloads: DataFrame) -> DataFrame:
    """Dates whose value text changed, appeared or disappeared between
    successive usable fetches of the same request."""
    fetches = api.usable(payloads, "sgs")
    w = Window.partitionBy("request").orderBy("fetched_at", "payload_id")
    seq = fetches.select("request", "series_code", "payload_id", "fetched_at",
                         F.row_number().over(w).alias("k"))
    e = api.sgs_elements(fetches).withColumn("data_ref", parse_day_first_date(F.col("data")))
    first = (e.filter(F.col("data_ref").isNotNull())
              .groupBy("payload_id", "data_ref").agg(F.min_by("valor", "pos").alias("valor")))
    el = first.join(seq.select("payload_id", "request", "k"), "payload_id")
    cur = el.select("request", "k", "data_ref", F.col("valor").alias("valor_depois"),
                    F.lit(True).alias("_in_cur"))
    prev = el.select("request", (F.col("k") + 1).alias("k"), "data_ref",
                     F.col("valor").alias("valor_antes"), F.lit(True).alias("_in_prev"))
    both = cur.join(prev, ["request", "k", "data_ref"], "full")
    both = both.join(seq.select("request", "k", "payload_id", "series_code"), ["request", "k"])
    status = (F.when(F.col("_in_cur").isNull(), F.lit("removed"))
               .when(F.col("_in_prev").isNull(), F.lit("added"))
               .when(~F.col("valor_antes").eqNullSafe(F.col("valor_depois")), F.lit("changed")))
    return (both.filter(F.col("k") > 1).withColumn("status", status)
                .filter(F.col("status").isNotNull())
                .select("series_code", "request", "payload_id", "data_ref", "status",
                        "valor_antes", "valor_depois"))


# ---------------------------------------------------------------------------
# Reports over the gold series

def _compound(values) -> F.Column:
    return (F.product(1 + values / 100) - 1) * 100


def ipca_12_month(inflation: DataFrame) -> DataFrame:
    """Inflation compounded over the twelve months ending each month and over
    the year to date; null when a needed month is missing.

    Each month is fanned out to the (at most twelve) windows it belongs to
    and the windows are aggregated, so the work is an ordinary distributed
    aggregation rather than a single ordered partition.
    """
    m = (inflation.filter(F.col("data_ref").isNotNull())
                  .select("data_ref", "valor_ipca", month_index(F.col("data_ref")).alias("idx")))
    fan = m.select("data_ref", "valor_ipca", "idx",
                   F.explode(F.sequence(F.lit(0), F.lit(11))).alias("k"))
    fan = fan.withColumn("end_idx", F.col("idx") + F.col("k"))
    fan = fan.withColumn("end_in_year", F.floor(F.col("end_idx") / 12) == F.floor(F.col("idx") / 12))
    agg = fan.groupBy("end_idx").agg(
        F.count(F.lit(1)).alias("n12"),
        _compound(F.col("valor_ipca")).alias("a12"),
        F.count_if(F.col("end_in_year")).alias("ny"),
        ((F.product(F.when(F.col("end_in_year"), 1 + F.col("valor_ipca") / 100)) - 1) * 100).alias("ay"))
    out = m.join(agg, m["idx"] == agg["end_idx"])
    months_in_year = F.col("idx") % 12 + 1
    return out.select(
        "data_ref",
        F.when(F.col("n12") == 12, F.col("a12")).alias("acumulado_12m"),
        F.when(F.col("ny") == months_in_year, F.col("ay")).alias("acumulado_ano"))


def policy_rate_daily(payloads: DataFrame) -> DataFrame:
    """Each date once: the value from the later fetched block."""
    e = policy_rate_elements(payloads)
    w = Window.partitionBy("data_ref").orderBy(F.col("fetched_at").desc(),
                                               F.col("payload_id").desc(), F.col("pos").asc())
    return (e.filter(F.col("data_ref").isNotNull())
             .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
             .select("data_ref", F.col("v").alias("valor_selic")))


def selic_monthly(daily: DataFrame) -> DataFrame:
    """Daily rate resampled to months: mean, last value and days observed."""
    return daily.groupBy(F.year("data_ref").alias("ano"), F.month("data_ref").alias("mes")).agg(
        F.avg("valor_selic").alias("media"),
        F.max_by("valor_selic", "data_ref").alias("ultimo"),
        F.count_distinct("data_ref").cast("int").alias("dias"))


def real_policy_rate(monthly: DataFrame, accumulated: DataFrame) -> DataFrame:
    """Mean policy rate of each month after the inflation of the twelve months
    ending in it; null where that inflation is not known."""
    prices = accumulated.select(F.year("data_ref").alias("ano"), F.month("data_ref").alias("mes"),
                                F.col("acumulado_12m").alias("ipca_12m"))
    real = F.try_divide(1 + F.col("selic_media") / 100, 1 + F.col("ipca_12m") / 100)
    return (monthly.select("ano", "mes", F.col("media").alias("selic_media")).join(prices, ["ano", "mes"], "left")
                   .withColumn("juro_real", (real - 1) * 100))


def debt_growth(debt: DataFrame) -> DataFrame:
    """Year-over-year change of year-end debt."""
    prev = debt.select((F.col("ano") + 1).alias("ano"), F.col("valor_divida").alias("_prev"))
    j = debt.join(prev, "ano", "left")
    diff = F.col("valor_divida") - F.col("_prev")
    return j.select("ano", "valor_divida", diff.alias("variacao"),
                    F.when(F.col("_prev") != 0, diff / F.col("_prev") * 100).alias("variacao_pct"))


def inflation_ar_forecast(inflation: DataFrame, start: str = "2000-01-01",
                          horizon: int = 12) -> DataFrame:
    """Twelve-month-ahead forecast from a least-squares AR(1) fit
    ``y = c + phi * x`` over consecutive months from ``start`` on; equal
    values have no slope, and their mean is the forecast."""
    m = (inflation.filter(F.col("data_ref") >= F.lit(start).cast("date"))
                  .select("data_ref", F.col("valor_ipca").alias("v"),
                          month_index(F.col("data_ref")).alias("idx")))
    nxt = m.select((F.col("idx") - 1).alias("idx"), F.col("v").alias("y"))
    pairs = m.join(nxt, "idx").select(F.col("v").alias("x"), "y",
                                      F.lit(None).cast("double").alias("last_v"),
                                      F.lit(None).cast("date").alias("last_d"))
    tail = m.select(F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"),
                    F.col("v").alias("last_v"), F.col("data_ref").alias("last_d"))
    s = pairs.unionByName(tail).agg(
        F.count("x").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max_by("last_v", "last_d").alias("last_v"), F.max("last_d").alias("last_d"))
    phi = F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"),
                       F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    fit = s.withColumn("phi", F.coalesce(phi, F.lit(0.0))).withColumn(
        "c", F.try_divide(F.col("sy") - F.col("phi") * F.col("sx"), F.col("n")))
    h = fit.select("c", "phi", "last_v", "last_d",
                   F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizonte"))
    path = F.aggregate(F.sequence(F.lit(1), F.col("horizonte")), F.col("last_v"),
                       lambda acc, _: F.col("c") + F.col("phi") * acc)
    return h.select("horizonte", F.add_months("last_d", F.col("horizonte")).alias("data_ref"),
                    path.alias("previsao"), "c", "phi")


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables

def _payloads(spark, base_dir):
    return read_table(spark, base_dir, API_PAYLOADS)


def gold_inflation_query(spark, base_dir):
    return gold_inflation(_payloads(spark, base_dir))


def gold_policy_rate_query(spark, base_dir):
    return gold_policy_rate(_payloads(spark, base_dir))


def gold_debt_query(spark, base_dir):
    return gold_debt(_payloads(spark, base_dir))


def series_observations_query(spark, base_dir):
    return series_observations(_payloads(spark, base_dir))


def series_summary_query(spark, base_dir):
    return series_summary(series_observations(_payloads(spark, base_dir)))


def series_gaps_query(spark, base_dir):
    return series_gaps(series_observations(_payloads(spark, base_dir)))


def series_revisions_query(spark, base_dir):
    return series_revisions(_payloads(spark, base_dir))


def ipca_12_month_query(spark, base_dir):
    return ipca_12_month(gold_inflation(_payloads(spark, base_dir)))


def selic_monthly_query(spark, base_dir):
    return selic_monthly(policy_rate_daily(_payloads(spark, base_dir)))


def real_policy_rate_query(spark, base_dir):
    return real_policy_rate(selic_monthly_query(spark, base_dir), ipca_12_month_query(spark, base_dir))


def debt_growth_query(spark, base_dir):
    return debt_growth(gold_debt(_payloads(spark, base_dir)))


def inflation_ar_forecast_query(spark, base_dir):
    return inflation_ar_forecast(gold_inflation(_payloads(spark, base_dir)))
