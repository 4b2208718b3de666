"""Repair of gold tables that runs only ever appended to.

Such a table holds a file twice that was loaded twice, and lacks one whose
load was lost.  It cannot say which, as its rows do not name their file.  So it
is compared with a rebuild from all files, and then replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake import lake as K


def row_differences(old: DataFrame, new: DataFrame, year: Column, month: Column) -> DataFrame:
    """Per month: rows of each table, and rows that the other has no partner for.

    Rows are equal if all columns are, amounts to the cent; equal rows are
    matched one to one.  Months that are null form groups of their own.
    Repeats are counted before the comparison, so they cost no more than one row.
    """
    def counted(table: DataFrame, side: str) -> DataFrame:
        cents = [F.round(name, 2).alias(name) if kind == "double" else F.col(name) for name, kind in new.dtypes]
        return table.select(*cents).withColumns({"_old": F.lit(int(side == "old")), "_new": F.lit(int(side == "new"))})

    rows = (counted(old, "old").unionByName(counted(new, "new")).groupBy(*new.columns)
            .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")))
    return rows.groupBy(year.alias("ano"), month.alias("mes")).agg(
        F.sum("_old").alias("linhas_antes"), F.sum("_new").alias("linhas_depois"),
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("a_mais"),
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("a_menos"))


def replace_appended(table_path: str, rebuilt: DataFrame, year: Column, month: Column) -> DataFrame:
    """Replace a table by its rebuild and report what was wrong, month by month.

    The old version stays current, and readable, until the new one is complete.
    """
    spark = rebuilt.sparkSession
    old = K.read_current(spark, table_path)
    K.publish_replace(rebuilt, table_path)
    return row_differences(old, K.read_current(spark, table_path), year, month)
