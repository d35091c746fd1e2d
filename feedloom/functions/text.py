"""Strict parsing of numbers held as text, blank detection and tokenising.

Every helper returns a Column built from JVM-side functions, so it stays inside
whole-stage code generation. Parsing never raises: text that is not a number of
the expected shape becomes NULL, as with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Java regex classes: \s is ASCII white space (space, \t, \n, \x0B, \f, \r).
_WS = r"\s"
INT_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_chars(col: Column | str, chars: str = _WS) -> Column:
    """Remove leading and trailing characters of a regex class (default: white space)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^[{chars}]+|[{chars}]+$", "")


def int_text(col: Column | str, chars: str = _WS, sql_type: str = "int") -> Column:
    """Parse integer text: optional minus and digits after stripping ``chars``.

    Out-of-range values give NULL (``try_cast``), as do ``NA``, ``12.0`` or ``1e2``.
    """
    s = strip_chars(col, chars)
    return F.when(s.rlike(INT_TEXT), s.try_cast(sql_type))


def decimal_text(col: Column | str, chars: str = _WS, sql_type: str = "double") -> Column:
    """Parse decimal-number text such as ``4``, ``4.0`` or ``3.5``; anything else is NULL."""
    s = strip_chars(col, chars)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(sql_type))


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or only ASCII white space (NULL counts as blank)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"^\s*$"), F.lit(True))


def tokens(col: Column | str) -> Column:
    """Split text on runs of ASCII white space and lower-case the pieces.

    Empty pieces are dropped; punctuation stays attached to its word and a
    no-break space is not a separator. NULL text gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), r"[ \t\n\r\f\x0B]+")
    return F.filter(F.coalesce(pieces, F.array().cast("array<string>")), lambda t: t != "")


TOKENS_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION tokens(text STRING) RETURNS ARRAY<STRING>
RETURN filter(coalesce(split(lower(text), '[ \\t\\n\\r\\f\\x0B]+'), array()), t -> t <> '')
"""
WORDS_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION words(text STRING) RETURNS TABLE (word STRING)
RETURN SELECT t.word FROM explode(split(lower(text), '[ \\t\\n\\r\\f\\x0B]+')) AS t(word) WHERE t.word <> ''
"""


def register_words(spark: SparkSession) -> None:
    """Register two functions for SQL that cut text as :func:`tokens` does.

    ``words(text)`` is a table function: ``FROM episodes, LATERAL words(summary)``
    gives one row per word. Spark runs it once per different text and joins the
    words back, which suits texts that repeat or are few. For large tables of
    different texts, ``tokens(text)`` gives an array inside the scan's own
    stage: ``SELECT explode(t) FROM (SELECT tokens(summary) AS t FROM episodes)``.
    """
    spark.sql(TOKENS_FUNCTION)
    spark.sql(WORDS_FUNCTION)


def delay_flag(dep_delay: Column | str, threshold: int = 15) -> Column:
    """1 when the departure delay parses as integer text and exceeds ``threshold``, else 0."""
    return F.when(int_text(dep_delay) > threshold, 1).otherwise(0)
