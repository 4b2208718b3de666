"""Schema operators over DataFrames with drifting column names.

Names are resolved on the driver from ``df.columns`` (metadata only); the
row work is a single projection, so a chain of renames and conversions
stays one step of generated code.  Raw names may contain dots, spaces or
line breaks, so columns are always addressed with backquotes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Exact-name renaming; names absent from ``df`` are ignored."""
    return df.select(*[quoted(c).alias(mapping.get(c, c)) for c in df.columns])


def name_matches(name: str, include: tuple[str, ...], exclude: tuple[str, ...] = ()) -> bool:
    return any(w in name for w in include) and not any(w in name for w in exclude)


def convert_matching_columns(df: DataFrame, include: tuple[str, ...], exclude: tuple[str, ...],
                             convert: Callable[[Column], Column]) -> DataFrame:
    """Apply ``convert`` to every column whose name contains an include word
    and no exclude word, in one projection."""
    return df.select(*[convert(quoted(c)).alias(c) if name_matches(c, include, exclude)
                       else quoted(c) for c in df.columns])


def convert_matching_keys(values: Column, include: tuple[str, ...], exclude: tuple[str, ...],
                          convert: Callable[[Column], Column]) -> Column:
    """For a map of text keyed by column name: the converted values of the
    keys whose name contains an include word and no exclude word (used where
    each file brings its own header, so names are data)."""
    def keep(k: Column, _v: Column) -> Column:
        inc = F.lit(False)
        for w in include:
            inc = inc | k.contains(w)
        for w in exclude:
            inc = inc & ~k.contains(w)
        return inc
    return F.transform_values(F.map_filter(values, keep), lambda _k, v: convert(v))


def project_typed(df: DataFrame, spec: list[tuple[str | Column, str, str | None]]) -> DataFrame:
    """Select, rename and cast in one projection: ``(source, target, type)``
    where source is a column name or expression and type a DDL type or None.
    Casts use ``try_cast`` so bad text becomes null instead of failing."""
    cols = []
    for src, dst, typ in spec:
        c = quoted(src) if isinstance(src, str) else src
        cols.append((c.try_cast(typ) if typ else c).alias(dst))
    return df.select(*cols)
