"""Mix sources to target weights by choosing how often each document is taken.

Sources share the corpus's words by weight, but none gets more than
``most_repeats`` times its own words; what it cannot use goes to the others by
weight.  A source then takes all its documents as many whole times as fit its
target.  What is left of the budget is fitted as a subset sum over the counts
of documents of each exact length: the same share of every length first, then
single documents from long to short, then a bounded knapsack for the last few
thousand words.  Where one document is too long for what is left, others may
be taken once more instead.  Which documents of a length are taken depends on
a seed.

The plan needs one row per source and length, never a source's documents in
one place.  Null and empty texts have no words; a null source is a source of
its own, last in order.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.llm.columns import keeps_columns
from statlake.llm.numbering import number_within
from statlake.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
KNAPSACK_WORDS = 1 << 14


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.expr(f"regexp_count({text}, r'{WORD}')"), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Weights repeat over the sources in order of code points.  A source is
    held at its limit if all words would not suffice to bring every source,
    by weight, to where this one stops; sources by that point are a water
    level, so one running sum over the sources finds it.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    rising = Window.orderBy("_full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    picks = F.array(*map(F.lit, weights))
    own = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("_weight", F.element_at(picks, (F.row_number().over(by_name) - 1) % len(weights) + 1))
           .withColumn("_limit", F.col("source_size") * most_repeats)
           .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
           .withColumns({"_total": F.sum("source_size").over(everything),
                         "_heavier": F.sum("_weight").over(everything) - F.sum("_weight").over(rising),
                         "_used": F.sum("_limit").over(rising)})
           .withColumn("_held", F.col("_used") + F.col("_full_at") * F.col("_heavier") <= F.col("_total")))
    free = F.col("_total") - F.sum(F.when(F.col("_held"), F.col("_limit")).otherwise(0)).over(everything)
    weight = F.sum(F.when(F.col("_held"), 0).otherwise(F.col("_weight"))).over(everything)
    return own.select("source", "source_size", F.when(F.col("_held"), F.col("_limit")).otherwise(
        free * F.col("_weight") / weight).cast("double").alias("target"))


def fill_exactly(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size to take for the largest sum up to ``budget``.

    Reachable sums are the bits of one integer.  Counts are split into powers
    of two, and the sums before each part are kept to trace the choice back.
    """
    steps, sums, mask = [], 1, (1 << (budget + 1)) - 1
    for i in np.flatnonzero((sizes > 0) & (sizes <= budget) & (counts > 0)):
        left, part = min(int(counts[i]), budget // int(sizes[i])), 1
        while left and not sums >> budget & 1:
            part = min(part, left)
            steps.append((i, part, sums))
            sums |= sums << (part * int(sizes[i])) & mask
            left, part = left - part, part * 2
    taken, at = np.zeros(len(sizes), np.int64), sums.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(sizes[i])
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int,
               knapsack_words: int = KNAPSACK_WORDS) -> np.ndarray:
    """How many documents of each size to take so that their words come near ``budget``."""
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(sizes), np.int64)
    taken = np.minimum(np.floor(counts * (budget / total)).astype(np.int64), counts)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes):
        if left <= knapsack_words:
            break
        if taken[i] < counts[i] and 0 < sizes[i] <= left:
            taken[i] += 1
            left -= int(sizes[i])
    return taken + fill_exactly(sizes, counts - taken, max(0, min(left, knapsack_words)))


def _plan_source(most_repeats: int, knapsack_words: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size", ignore_index=True)
        own, target = int(lengths["source_size"].iloc[0]), round(lengths["target"].iloc[0])
        repeats = target // own if own else 0
        sizes, counts = lengths["size"].to_numpy(), lengths["count"].to_numpy()
        extra, left = np.zeros(len(sizes), np.int64), target - repeats * own
        for _ in range(most_repeats - repeats):
            more = fit_budget(sizes, counts, left, knapsack_words)
            extra, left = extra + more, left - int((more * sizes).sum())
        lengths["repeats"] = repeats + extra // counts
        lengths["extra"] = extra % counts
        return lengths

    return plan


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                knapsack_words: int = KNAPSACK_WORDS, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, its source's ``source_size``
    and ``target``, and ``copies``, how often the mix takes it.

    ``row_key`` is a hash of document id and text, equal for repeated rows.
    """
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count().alias("size"),
                        F.xxhash64("doc_id", "text").alias("row_key")).checkpoint()
    lengths = (sizes.groupBy("source", "size").count()
               .join(source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "_source"),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    plan = lengths.groupBy("source").applyInPandas(
        _plan_source(most_repeats, knapsack_words),
        "source string, size long, count long, source_size long, target double, repeats long, extra long")
    plan = plan.select(F.col("source").alias("_source"), F.col("size").alias("_size"),
                       "source_size", "target", "repeats", "extra")
    return (number_within(sizes, ["source", "size"], sizes.count(), seed)
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
            .select("doc_id", "row_key", "source", "size", "source_size", "target",
                    (F.col("repeats") + (F.col("number") < F.col("extra")).cast("long")).alias("copies")))


@keeps_columns
def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    copies = (mixing_plan(docs, **settings).groupBy("row_key").agg(F.sum("copies").alias("_copies"))
              .where("_copies > 0").withColumnRenamed("row_key", "_row_key"))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).dropDuplicates(["_row_key"])
    return (keyed.join(copies, "_row_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def source_mix_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    plan = mixing_plan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source")
