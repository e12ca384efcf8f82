"""Dataset names and taxonomy accessions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First run of non-whitespace; (?U) makes \S exclude every Unicode White_Space
# character (tab, U+00A0, U+2003, ...), not only ASCII space.
_TOKEN = r"(?U)(\S+)"


def display_name(name: Column, filename: Column) -> Column:
    """``name`` unless it is the empty string, else ``filename``; no trimming."""
    return F.when(F.coalesce(name, F.lit("")) != "", name).otherwise(filename)


def first_token(text: Column) -> Column:
    """First whitespace-delimited token, null when there is none."""
    return F.nullif(F.regexp_extract(text, _TOKEN, 1), F.lit(""))


def strip_version(identifier: Column) -> Column:
    """Text before the first '.', or all of it when it has none."""
    return F.substring_index(identifier, ".", 1)


def accession_of(display: Column) -> Column:
    """Taxonomy lookup key of a dataset: its first token without version."""
    return strip_version(first_token(display))
