"""Number dialects of the releases, as native Column expressions.

Three dialects disagree on the same text, so each dataset names the one it
uses and none is ever guessed:

* decimal comma (payments, GDP): ``,`` is the decimal point, a ``.`` makes
  the text invalid (``1.234,56`` is null);
* grouped (revenue, budget, HDI): every ``.`` is a thousands mark and is
  deleted, then ``,`` is the decimal point (``10.50`` is 1050);
* unsigned (unemployment, HDI): trimmed, ``,`` to ``.``, then only digits
  with an optional fraction are accepted, so signs and junk are null.

Unparsable text is always null (``try_cast``), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED = r"^[0-9]+(\.[0-9]+)?$"


def parse_decimal_comma(c: Column, to: str = "double") -> Column:
    """Every ',' becomes '.', then the text is cast; invalid gives null."""
    return F.translate(c, ",", ".").try_cast(to)


def parse_grouped_number(c: Column, to: str = "double") -> Column:
    """Every '.' is deleted, then ',' becomes '.', then cast; invalid gives null."""
    return F.translate(c, ",.", ".").try_cast(to)


def parse_unsigned_number(c: Column) -> Column:
    """Trimmed, ',' to '.', accepted only as digits with an optional fraction."""
    t = F.translate(F.trim(c), ",", ".")
    return F.when(t.rlike(_UNSIGNED), t.try_cast("double"))


def parse_grouped_unsigned(c: Column) -> Column:
    """Grouped rewrite then the unsigned check: '.' deleted, ',' to '.',
    digits with at most one dot, else null (the HDI cell rule)."""
    t = F.translate(F.trim(c), ",.", ".")
    return F.when(t.rlike(_UNSIGNED), t.try_cast("double"))


def money_sum(c: Column) -> Column:
    """Order-independent sum of money values, returned as double.

    Values are summed as exact decimals so the result does not depend on the
    order rows reach the aggregate; null when no value is present.
    """
    return F.sum(c.try_cast("decimal(38,6)")).cast("double")
