"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.numbers import col


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 only; tabs and line breaks stay."""
    return F.trim(col(c))


def strip_whitespace(c) -> Column:
    """Strip all leading and trailing white space (spaces, tabs, breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def has_visible_text(c) -> Column:
    """True when the text holds at least one non-white-space character."""
    return col(c).rlike(r"\S")


def full_name(first, last) -> Column:
    """first + ' ' + last; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def text_literal(s: str) -> str:
    """A string as a literal in Spark SQL text."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def escape_html(c) -> Column:
    """Escape &, <, >, double and single quotes for safe HTML."""
    c = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    for raw, safe in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(safe))
    return c


def word_tokens(c) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased, in order.

    Words are found before they are lower-cased, which can add marks that
    would cut them.
    """
    words = F.filter(F.split(col(c), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 0)
    return F.transform(words, F.lower)


def joined_words(c) -> Column:
    """The words of `word_tokens` as one text, with single spaces between them."""
    return F.lower(F.trim(F.regexp_replace(col(c), r"[^\p{L}\p{N}]+", " ")))
