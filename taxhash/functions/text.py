"""CSV fields from raw lines, and fixed-decimal number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a comma: either a quoted field (which may hold commas and
# "" for a quote) or a run of non-commas. Possessive, so long fields don't recurse.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(line: Column) -> Column:
    """Raw fields of a CSV line (quotes still on); '' gives one empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Value of a raw field: outer quotes removed, "" turned into ", '' to null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    value = F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)
    return F.nullif(value, F.lit(""))


def plain_fields(line: Column) -> Column:
    """Fields split on every comma, no quoting."""
    return F.split(line, ",", -1)


def fixed_decimals(value: Column, digits: int) -> Column:
    """Plain decimal text with exactly ``digits`` decimals.

    Rounds the exact binary value of the double, ties to even (0.125 gives
    0.12, 1.015 gives 1.01 because its binary value lies below the tie).
    """
    return F.regexp_replace(F.format_number(value, digits), ",", "")
