"""Municipal GDP from yearly releases: choose the archive, replace gold, report revisions.

A release is a folder with one or more zipped workbooks.  It covers all years
since 2010 and revises earlier ones, so the newest release replaces the table
as a whole; figures of two releases are never mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake import lake as K
from statlake.plans.landed import gdp_from_workbook

SERIES_MARK = "2010_"  # in the names of archives with the series since 2010
PREFERRED_FORMAT = "xlsx"


def newest_release(files: DataFrame) -> DataFrame:
    """The file to load, of ``files`` (file_id, path, content): one row, or none.

    It comes from the folder of greatest name that offers the series since
    2010; there an XLSX archive goes before any other, then the smaller name.
    Archives are compared by path, so only the chosen one is read.
    """
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_extract("path", "([^/]+)/[^/]+$", 1)
    best = (files.select("file_id", "path").where(name.contains(SERIES_MARK))
            .orderBy(folder.desc(), name.contains(PREFERRED_FORMAT).desc(), name, "file_id").limit(1))
    return files.join(best.select("file_id"), "file_id", "left_semi")


def load_newest_release(files: DataFrame, table_path: str) -> DataFrame:
    """Replace the GDP table by the newest release and return it.

    A release without a single readable row raises
    :class:`~statlake.lake.ValidationError`, and the earlier one stays current.
    """
    K.publish_replace(gdp_from_workbook(newest_release(files)), table_path, min_rows=1)
    return K.read_current(files.sparkSession, table_path)


def gdp_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """GDP of each state and year in two releases, and the change in percent.

    One row per state and year of ``after``; rows without a state form one group.
    """
    sides = [rows.select("uf", "ano", F.lit(new).alias("new"), "pib") for rows, new in ((before, False), (after, True))]
    totals = sides[0].unionByName(sides[1]).groupBy("uf", "ano").agg(
        F.sum(F.when(~F.col("new"), F.col("pib"))).alias("pib_antes"),
        F.sum(F.when(F.col("new"), F.col("pib"))).alias("pib_depois"), F.max("new").alias("new"))
    change = (F.col("pib_depois") - F.col("pib_antes")) / F.nullif("pib_antes", F.lit(0.0)) * 100
    return totals.where("new").select("uf", "ano", "pib_antes", "pib_depois", change.alias("revisao_pct"))
