"""Period parsing as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_CODE = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def parse_day_first_date(c: Column) -> Column:
    """Strict ``dd/MM/yyyy``; impossible dates such as 31/02 give null."""
    return F.try_to_date(c, "dd/MM/yyyy")


def month_code_to_date(c: Column) -> Column:
    """First day of the month coded ``yyyyMM`` in the first six characters.

    Later characters are ignored; anything else gives null.
    """
    head = F.substring(c, 1, 6)
    # Built from numbers: a date pattern takes several times as long per row.
    return F.when(head.rlike(MONTH_CODE), F.make_date(F.substring(head, 1, 4).try_cast("int"),
                                                      F.substring(head, 5, 2).try_cast("int"), F.lit(1)))


def month_in_path(path: Column) -> Column:
    """First six-digit ``yyyyMM`` group in the file-name part of a path."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    code = F.regexp_extract(name, r"([0-9]{6})", 1)
    return F.when(code != "", F.try_to_date(code, "yyyyMM"))


def year_end_date(year: Column) -> Column:
    """Year to 31 December of that year."""
    return F.make_date(year, F.lit(12), F.lit(31))


def months_between_dates(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))


def month_index(d: Column) -> Column:
    """Running month number, so consecutive calendar months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1
