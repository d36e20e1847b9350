"""String expressions used across the jobs; all run inside the JVM except NFC."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A token is a maximal run of Unicode letters or digits; combining marks,
# punctuation and spaces split tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Markdown characters that a chat would otherwise interpret.
MARKDOWN_SPECIALS = ["_", "*", "`", "["]


def lowercase(c: Column) -> Column:
    """Unicode lowercase; accents are kept."""
    return F.lower(c)


def contains_keyword(c: Column, keyword: str) -> Column:
    """Literal substring test with no word boundary (``LIKE '%k%'``)."""
    return c.contains(F.lit(keyword))


def tokens(c: Column) -> Column:
    """Array of tokens of the lowercased text."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def document_text(*cols: str | Column) -> Column:
    """Columns joined by one space, NULL parts skipped."""
    return F.concat_ws(" ", *cols)


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """Unicode NFC form (Spark has no built-in; Arrow-batched pandas UDF)."""
    return _nfc(c)


def fold_name(c: Column) -> Column:
    """NFC, lowercased, trimmed, inner white-space runs made one space.

    Used to find publisher names, titles and search phrases that differ only
    by case, padding or Unicode form.
    """
    return F.regexp_replace(strip_space(F.lower(nfc(c))), r"(?U)\s+", " ")


def strip_space(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def escape_markdown(c: Column) -> Column:
    """Backslash before every Markdown special character."""
    return F.regexp_replace(c, r"([_*`\[])", r"\\$1")


def none_if_null(c: Column) -> Column:
    """Render NULL as the text ``None``, as the digest prints missing values."""
    return F.coalesce(c.cast("string"), F.lit("None"))
