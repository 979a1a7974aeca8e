"""Text column expressions: spreadsheet-style CSV fields, tag lists, number checks.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a comma: runs of plain characters or double-quoted spans in which
# a doubled quote stands for one quote; a span left open runs to the end of the line.
# Possessive quantifiers keep the Java regex engine from backtracking on long titles.
_FIELD_AFTER_COMMA = r',((?:[^,"]++|"(?:[^"]++|"")*+(?:"|$))*+)'
_QUOTED_SPAN = r'"((?:[^"]++|"")*+)(?:"|$)'

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_bom(line: Column | str) -> Column:
    """Removes a leading byte-order mark."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, "^\ufeff", "")


def csv_fields(line: Column | str) -> Column:
    """Splits a CSV line into fields the spreadsheet way.

    Commas inside double quotes do not split; quotes are removed, a doubled quote
    inside quotes becomes one quote, and each field is trimmed of spaces.  An empty
    line gives one empty field; callers treat blank lines separately.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.transform(
        raw,
        lambda f: F.trim(F.replace(F.regexp_replace(f, _QUOTED_SPAN, "$1"), F.lit('""'), F.lit('"'))),
    )


def is_integer_text(c: Column) -> Column:
    """True when the text is an optionally signed run of digits that fits a BIGINT."""
    return F.coalesce(c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number (optional sign, fraction, exponent)."""
    return F.coalesce(c.rlike(_DECIMAL), F.lit(False))


def null_if_empty(c: Column) -> Column:
    """NULL for NULL or empty text, otherwise the text unchanged."""
    return F.when(c != "", c)


def genre_tags(genres: Column | str) -> Column:
    """The tags of a ``|``-separated list: every non-empty piece, exact text, repeats kept.

    NULL input gives NULL, which ``explode`` turns into no rows.
    """
    genres = F.col(genres) if isinstance(genres, str) else genres
    return F.filter(F.split(genres, r"\|"), lambda t: t != "")
