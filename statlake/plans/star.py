"""The gold tables as facts that share a state and a year dimension.

Gold tables name a state by abbreviation or by code and a period by year or
date.  Each fact row carries the same two keys instead, so facts can be
crossed without losing rows: 0 is the unknown state or year, and datasets
without states have no state key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake import lake as K
from statlake.plans.refresh import SQL_NAMES, lake_in_checkpoint_dir, read_gold, refresh_all
from statlake.sources.tables import STATE_CODES, read_table

UNKNOWN = 0
LAYER = "star"

# Column holding the state, by how it names it, and column holding the period.
BY_ABBREVIATION = {"gold_benefits": "uf", "gold_gdp": "uf", "gold_pensions": "uf"}
BY_CODE = {"gold_unemployment": "cod_uf", "gold_hdi": "cod_ibge"}
YEARS = {"gold_revenue": "ano", "gold_budget": "exercicio", "gold_gdp": "ano", "gold_inflation": "ano",
         "gold_policy_rate": "ano", "gold_debt": "ano", "gold_unemployment": "ano", "gold_population": "ano",
         "gold_hdi": "ano"}
DATES = {"gold_benefits": "referencia_data", "gold_pensions": "data_referencia"}


def state_dimension(states: DataFrame) -> DataFrame:
    """Every state once, and the unknown state."""
    known = states.groupBy(F.col("code").cast("int").alias("cod_uf")).agg(
        F.min(F.struct("name", "abbreviation", "region")).alias("s")).select("cod_uf", "s.*")
    unknown = states.sparkSession.range(1).select(
        F.lit(UNKNOWN).alias("cod_uf"), *[F.lit(None).cast("string").alias(c) for c in ("name", "abbreviation", "region")])
    return known.unionByName(unknown)


def _year(dataset: str) -> Column:
    if dataset in DATES:
        return F.coalesce(F.year(DATES[dataset]), F.lit(UNKNOWN))
    # The labour force's period is a rolling quarter, which is not decoded.
    return F.coalesce(F.col(YEARS[dataset]), F.lit(UNKNOWN)) if dataset in YEARS else F.lit(UNKNOWN)


def fact(gold: DataFrame, dataset: str, states: DataFrame) -> DataFrame:
    """A gold table with its keys ``sk_uf`` and ``sk_ano``: every row once."""
    keyed = gold.withColumn("sk_ano", _year(dataset).cast("int"))
    if dataset in BY_ABBREVIATION:
        source, known = BY_ABBREVIATION[dataset], F.col("abbreviation")
    elif dataset in BY_CODE:
        source, known = BY_CODE[dataset], F.col("code")
    else:
        return keyed.withColumn("sk_uf", F.lit(None).cast("int"))
    # The 27 federative units: a fixed, tiny dimension, broadcast explicitly.
    codes = F.broadcast(states.groupBy(known.alias("_state")).agg(F.min("code").cast("int").alias("_code")))
    return (keyed.join(codes, keyed[source] == codes["_state"], "left")
                 .withColumn("sk_uf", F.coalesce("_code", F.lit(UNKNOWN))).drop("_state", "_code"))


def write_star(spark: SparkSession, states: DataFrame, lake: K.Lake) -> dict[str, DataFrame]:
    """Write a fact table for every gold table of the lake, then both
    dimensions.  Returns the facts as written, by published table name."""
    run_id = K.new_run_id()
    facts = {}
    for dataset, name in SQL_NAMES:
        try:
            gold = read_gold(spark, lake, dataset)
        except FileNotFoundError:
            continue
        path = lake.table(LAYER, f"fato_{name.removeprefix('fato_')}")
        K.publish_replace(fact(gold, dataset, states), path, run_id)
        facts[name] = K.read_current(spark, path)
    K.publish_replace(state_dimension(states), lake.table(LAYER, "dim_uf"), run_id)
    unknown = spark.range(1).select(F.lit(UNKNOWN).alias("ano"))
    years = reduce(DataFrame.unionByName,
                   [f.select(F.col("sk_ano").alias("ano")).distinct() for f in facts.values()], unknown)
    K.publish_replace(years.distinct(), lake.table(LAYER, "dim_ano"), run_id)
    return facts


def star_schema_query(spark, base_dir):
    """Refresh the gold tables, write the star and count its facts per state and year."""
    lake = lake_in_checkpoint_dir(spark, "star")
    refresh_all(spark, base_dir, lake)
    facts = write_star(spark, read_table(spark, base_dir, STATE_CODES), lake)
    return reduce(DataFrame.unionByName, [
        f.groupBy(F.col("sk_uf").alias("cod_uf"), F.col("sk_ano").alias("ano"))
         .agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("fato"), "cod_uf", "ano", "linhas")
        for name, f in facts.items()])
