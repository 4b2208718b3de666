"""Text normalisation as native Column expressions.

Header names and labels of public releases drift in accents, case and
punctuation.  Every function here returns a Spark ``Column`` so the work
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COLUMN = "coluna_desconhecida"

# Separator and quote of the semicolon CSV dialect used by the releases.
_QUOTE = '"'
# A separator splits only when an even number of quotes follows it, so
# separators inside quoted fields are kept.  Possessive quantifiers keep the
# look-ahead linear in the line length.
_SPLIT_OUTSIDE_QUOTES = ';(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def _accent_table() -> tuple[str, str]:
    """Build the accent-stripping table from Unicode decomposition.

    Each Latin letter whose canonical decomposition is one base character
    plus combining marks (category Mn) maps to that base character.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(
            c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn"
        )
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def strip_accents(c: Column) -> Column:
    """Drop accents: decomposed base letter kept, combining marks removed."""
    return F.regexp_replace(F.translate(c, _ACCENTED, _PLAIN), r"\p{Mn}+", "")


def trim_ws(c: Column) -> Column:
    """Strip ASCII white space (space, tab, CR, LF, FF, VT) at both ends."""
    return F.regexp_replace(c, r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$", "")


def header_upper(c: Column) -> Column:
    """Accents removed, upper-cased, trimmed: the keyword-matching spelling."""
    return trim_ws(F.upper(strip_accents(c)))


def header_snake(c: Column) -> Column:
    """Accents removed, lower-cased, each space replaced by '_'; no trim."""
    return F.regexp_replace(F.lower(strip_accents(c)), " ", "_")


def header_slug(c: Column) -> Column:
    """Slug spelling: line breaks to spaces, '(...)' removed, accents removed,
    lower-cased, runs outside a-z0-9 to '_', outer '_' trimmed.  A null name,
    and one of which nothing is left, becomes ``coluna_desconhecida``."""
    s = F.regexp_replace(c, r"[\r\n]", " ")
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    s = F.lower(strip_accents(s))
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(c.isNull() | (s == ""), F.lit(UNKNOWN_COLUMN)).otherwise(s)


def clean_label(c: Column) -> Column:
    """Non-breaking spaces to spaces, then outer white space stripped."""
    return F.regexp_replace(
        F.translate(c, "\u00a0", " "), r"^\s+|\s+$", ""
    )


def unquote(c: Column) -> Column:
    """Remove the outer quotes of a quoted CSV field and undouble inner quotes."""
    quoted = c.startswith(_QUOTE) & c.endswith(_QUOTE) & (F.length(c) >= 2)
    inner = F.regexp_replace(F.substring(c, F.lit(2), F.length(c) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(c)


def split_fields(line: Column) -> Column:
    """Split one ';' CSV line into clean fields: separators inside quotes are
    kept and quoted fields are unquoted.

    Lines without a quote (nearly all) take the plain split; only quoted
    lines pay for the quote-aware split and per-field unquoting.
    """
    quoted = F.transform(F.split(line, _SPLIT_OUTSIDE_QUOTES, -1), unquote)
    return F.when(line.contains(_QUOTE), quoted).otherwise(F.split(line, ";", -1))


def split_header(header: Column) -> Column:
    """Split a header line into names, quotes removed."""
    return split_fields(header)


def field_at(fields: Column, idx0: Column) -> Column:
    """Field at a 0-based index, empty text as null; a null index gives null."""
    return F.nullif(F.try_element_at(fields, idx0 + 1), F.lit(""))
