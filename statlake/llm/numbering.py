"""Number the rows of each group without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000


def number_within(rows: DataFrame, keys: list[str], total: int, seed: int = 0) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each group of equal ``keys`` (nulls are a group).

    The order is random but fixed by ``seed`` and the rows' values.  Rows are
    first dealt to blocks by hash, so many that no block outgrows
    ``ROWS_PER_BLOCK`` by much even if one group holds all ``total`` rows; a
    block is numbered in one task and starts after the blocks before it.
    Equal rows may swap numbers.
    """
    columns = rows.columns
    mixed = F.xxhash64(F.lit(seed), *columns)
    blocks = total // ROWS_PER_BLOCK + 1
    # Equal rows hash alike; a third hash input that tells copies apart is not
    # at hand, so copies of one row share a block.
    dealt = rows.withColumns({"_order": mixed, "_block": F.pmod(F.shiftright(mixed, 20), F.lit(blocks))})
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy(*keys, "_block").agg(F.count("*").alias("_rows"))
              .withColumn("_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_block").alias("_key_block"), "_first"))
    same = F.col("_block") == F.col("_key_block")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    place = Window.partitionBy(*keys, "_block").orderBy("_order", *columns)
    return (dealt.withColumn("_place", F.row_number().over(place) - 1).join(firsts, same)
            .select(*columns, (F.col("_first") + F.col("_place")).alias("number")))
