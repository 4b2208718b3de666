"""Keep columns of the input apart from those that an operator adds on its way."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, clashes: Callable[[str], bool]) -> tuple[DataFrame, dict[str, str]]:
    """The table with clashing columns renamed, and the names that bring them back."""
    names = {c: f"input_column_{i}" for i, c in enumerate(docs.columns) if clashes(c)}
    return docs.withColumnsRenamed(names), {new: old for old, new in names.items()}


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator whose own columns start with ``_`` take a table that has such columns too."""
    @wraps(operator)
    def apply(docs: DataFrame, *args, **settings) -> DataFrame:
        named = [x for x in (*args, *settings.values()) if isinstance(x, str)]
        apart, back = set_aside(docs, lambda c: c.startswith("_") and c not in named)
        return operator(apart, *args, **settings).withColumnsRenamed(back)

    return apply
