"""String expressions that have no single built-in equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def capitalize_words(col, sep: str = " ") -> Column:
    """Upper-case the first character of each ``sep``-separated word, leaving the rest.

    Unlike ``initcap`` the remaining letters keep their case, so ``'civil eNGINEER'``
    becomes ``'Civil ENGINEER'``.  Runs entirely as native array functions.
    """
    words = F.split(_c(col), F.lit(sep), -1)
    capped = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.when(_c(col).isNotNull(), F.array_join(capped, sep))


def title_case_words(col) -> Column:
    """Trim, then each space-separated word's first letter upper-case and the rest lower-case."""
    trimmed = F.trim(_c(col))
    words = F.split(trimmed, F.lit(" "), -1)
    capped = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    return F.when(trimmed != "", F.array_join(capped, " "))


def html_escape(col) -> Column:
    """Escape the characters that are special in HTML text and attributes."""
    c = F.coalesce(_c(col).cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c
