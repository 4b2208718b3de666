"""Statistical models over the gold tables: seasonal adjustment of
unemployment, economic profiles of municipalities and a benefit spending
forecast.

Iterative models run one Spark job per iteration; only a handful of numbers
per iteration (centroids, the largest change) reach the driver.  Tables
carried from one iteration to the next are cut from their lineage with
reliable checkpoints in the session's checkpoint folder, so long loops
neither grow their plans nor depend on executors that may be lost.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.dates import month_index
from statlake.plans import benefits as B
from statlake.plans import landed as L
from statlake.plans import series as S
from statlake.plans import sidra as SD
from statlake.plans.panels import price_relatives
from statlake.session import checkpoint_dir
from statlake.sources.tables import API_PAYLOADS, LANDED_FILES, read_table


# ---------------------------------------------------------------------------
# Seasonal adjustment

PATIENCE = 10


def seasonal_adjustment(unemp: DataFrame, max_iter: int | None = None, tol: float = 1e-6) -> DataFrame:
    """Multiplicative seasonal adjustment per state by repeated filtering.

    Start from neutral factors; each pass divides the rate by the current
    quarterly factors, estimates the trend with a centred 2x4 moving
    average, takes the mean ratio of rate to trend per quarter as the new
    factors (normalised to average 1 per state), and stops when no factor
    moves by more than ``tol``.  If the largest move has not become smaller
    for ``PATIENCE`` passes, the factors will not settle, which is an error.
    Only a caller who sets ``max_iter`` gets factors that still move;
    ``estabilizou`` is then false.
    """
    checkpoint_dir(unemp.sparkSession)
    base = (unemp.groupBy("cod_uf", "ano", "trimestre")
                 .agg(F.avg("taxa_desemprego").alias("taxa_desemprego"))
                 .withColumn("t", F.col("ano") * 4 + F.col("trimestre") - 1)
                 .checkpoint())
    factors = (base.select("cod_uf", "trimestre").distinct()
                   .withColumn("fator", F.lit(1.0)).checkpoint())
    w = Window.partitionBy("cod_uf").orderBy("t").rangeBetween(-2, 2)
    least, least_at = float("inf"), 0
    for iterations in count(1):
        adj = base.join(factors, ["cod_uf", "trimestre"]).withColumn(
            "adj", F.col("taxa_desemprego") / F.col("fator"))
        # 2x4 weights: 1/2 for the two outer quarters, 1 for the inner three, over 4.
        trend = (adj.withColumn("_pts", F.collect_list(F.struct(F.col("t").alias("tt"), "adj")).over(w))
                    .withColumn("_n", F.size("_pts"))
                    .withColumn("trend", F.when(F.col("_n") == 5, F.aggregate(
                        "_pts", F.lit(0.0),
                        lambda acc, p: acc + F.when(F.abs(p["tt"] - F.col("t")) == 2, 0.5)
                        .otherwise(1.0) * p["adj"]) / 4)))
        ratios = trend.filter(F.col("trend").isNotNull() & (F.col("trend") != 0)).withColumn(
            "r", F.col("taxa_desemprego") / F.col("trend"))
        raw = ratios.groupBy("cod_uf", "trimestre").agg(F.avg("r").alias("raw"))
        norm = raw.withColumn("fator_novo", F.col("raw") / F.avg("raw").over(Window.partitionBy("cod_uf")))
        new = (factors.join(norm.select("cod_uf", "trimestre", "fator_novo"), ["cod_uf", "trimestre"], "left")
                      .select("cod_uf", "trimestre", F.col("fator").alias("fator_antigo"),
                              F.coalesce("fator_novo", "fator").alias("fator"))
                      .checkpoint())
        change = new.agg(F.max(F.abs(F.col("fator") - F.col("fator_antigo")))).first()[0] or 0.0
        factors = new.select("cod_uf", "trimestre", "fator")
        if change < tol or iterations == max_iter:
            break
        if change < least:
            least, least_at = change, iterations
        elif iterations - least_at >= PATIENCE:
            raise ValueError(f"seasonal factors do not settle: after {iterations} passes they still move by "
                             f"{change:.3g}, and by no less than {least:.3g} before")
    out = base.join(factors, ["cod_uf", "trimestre"])
    return out.select("cod_uf", "ano", "trimestre", "taxa_desemprego",
                      F.col("fator").alias("fator_sazonal"),
                      (F.col("taxa_desemprego") / F.col("fator")).alias("taxa_dessazonalizada"),
                      F.lit(iterations).alias("iteracoes"), F.lit(change < tol).alias("estabilizou"))


# ---------------------------------------------------------------------------
# Municipality sector profiles (k-means)

SHARES = ("share_agro", "share_industria", "share_servicos", "share_publico")
SECTOR_NAMES = ("agro", "industria", "servicos", "publico")


def sector_clusters(shares: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Group municipalities by their mean sector shares with k-means.

    Centroids start at the four single-sector profiles, so each cluster is
    named by its dominant sector.  Each iteration assigns every municipality
    to its nearest centroid (centroids are literals in the expression, no
    join) and recomputes centroids with one aggregation; at most four rows
    of four numbers reach the driver per iteration.  Every move brings the
    municipalities closer to their centroids, so the loop settles.
    """
    checkpoint_dir(shares.sparkSession)
    feats = (shares.groupBy("cod_municipio_ibge", "uf")
                   .agg(F.count(F.lit(1)).alias("anos"), *[F.avg(c).alias(c) for c in SHARES])
                   .checkpoint())
    centroids = [[1.0 if i == j else 0.0 for j in range(4)] for i in range(4)]

    def assign(df: DataFrame, cents) -> DataFrame:
        d2 = [sum((F.col(c) - F.lit(cent[j])) ** 2 for j, c in enumerate(SHARES)) for cent in cents]
        dist = F.array(*d2)
        best = F.array_position(dist, F.array_min(dist)) - 1
        return df.withColumn("cluster", best.cast("int")).withColumn(
            "distancia", F.sqrt(F.array_min(dist)))

    for iterations in count(1):
        rows = (assign(feats, centroids).groupBy("cluster")
                .agg(*[F.avg(c).alias(c) for c in SHARES]).collect())
        new = [list(c) for c in centroids]
        for r in rows:
            new[r["cluster"]] = [r[c] for c in SHARES]
        shift = max(abs(a - b) for old, nw in zip(centroids, new) for a, b in zip(old, nw))
        centroids = new
        if shift < tol:
            break
    profile = F.element_at(F.array(*[F.lit(SECTOR_NAMES[max(range(4), key=lambda j: c[j])])
                                     for c in centroids]), F.col("cluster") + 1)
    out = assign(feats, centroids)
    return out.select("cod_municipio_ibge", "uf", "anos", *SHARES, "cluster",
                      profile.alias("perfil"), "distancia", F.lit(iterations).alias("iteracoes"))


# ---------------------------------------------------------------------------
# Benefit spending forecast

def spending_forecast(state_month: DataFrame, inflation: DataFrame, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months of benefit spending per state.

    Monthly totals are moved to prices of the latest inflation month; per
    state a least-squares trend is fitted over all its months with a value
    and projected past the last month paid (never below zero); projections
    are converted to the prices of each target month.  Past the last published
    month the AR(1) inflation forecast continues the price index, for payments
    as for projections.  Only months before a gap in the published index have
    no price and take no part.
    """
    checkpoint_dir(state_month.sparkSession)
    nominal = (state_month.filter(F.col("referencia_data").isNotNull() & F.col("uf").isNotNull()
                                  & F.col("valor_pago").isNotNull())
                          .withColumn("t", month_index(F.col("referencia_data"))).checkpoint())
    rel = price_relatives(inflation)
    paid_past_index = (nominal.agg(F.max("t")).first()[0] or 0) - (rel.agg(F.max("idx")).first()[0] or 0)
    # Price of each month relative to the base month.
    fc = S.inflation_ar_forecast(inflation, horizon=horizon + max(0, paid_past_index))
    wf = Window.orderBy("horizonte").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = fc.select(F.col("data_ref").alias("referencia_data"),
                      F.product(1 + F.col("previsao") / 100).over(wf).alias("rel"))
    prices = rel.select(F.col("data_ref").alias("referencia_data"), (1 / F.col("to_base")).alias("rel")).unionByName(ahead)

    d = nominal.join(prices, "referencia_data").withColumn("valor_real", F.col("valor_pago") / F.col("rel"))
    fit = d.groupBy("uf").agg(
        F.max("t").alias("t_last"), F.max("referencia_data").alias("d_last"),
        F.count(F.lit(1)).alias("meses_usados"), F.avg("t").alias("mt"), F.avg("valor_real").alias("my"),
        F.covar_pop("t", "valor_real").alias("cty"), F.var_pop("t").alias("vt"))
    fit = (fit.withColumn("b", F.when(F.col("vt") > 0, F.col("cty") / F.col("vt")).otherwise(0.0))
              .withColumn("a", F.col("my") - F.col("b") * F.col("mt")))
    fut = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    fut = fut.withColumn("referencia_data", F.add_months("d_last", F.col("h"))).withColumn(
        "valor_real_previsto",
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.col("t_last") + F.col("h"))))
    base = F.broadcast(rel.agg(F.max("base").alias("base")).withColumn("_k", F.lit(0)))  # one row
    out = fut.join(prices, "referencia_data", "left").withColumn("_k", F.lit(0)).join(base, "_k", "left")
    return out.select("uf", "referencia_data", "valor_real_previsto",
                      (F.col("valor_real_previsto") * F.col("rel")).alias("valor_nominal_previsto"),
                      "base", F.col("meses_usados").cast("int").alias("meses_usados"),
                      F.col("b").alias("tendencia_mensal_real"))


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables

def unemployment_seasonal_adjustment_query(spark, base_dir):
    return seasonal_adjustment(SD.gold_unemployment(read_table(spark, base_dir, API_PAYLOADS),
                                                    validate=False))


def municipality_sector_clusters_query(spark, base_dir):
    return sector_clusters(L.gdp_sector_shares(L.gold_gdp(read_table(spark, base_dir, LANDED_FILES))))


def benefit_spending_forecast_query(spark, base_dir):
    inflation = S.gold_inflation(read_table(spark, base_dir, API_PAYLOADS))
    return spending_forecast(B.benefits_state_month_query(spark, base_dir), inflation)
