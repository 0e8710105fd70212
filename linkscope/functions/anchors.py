"""Anchor-text normalisation as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkscope.functions.urls import EDGE_CONTROLS

# Runs of ASCII white space: space, tab, LF, U+000B, form feed and CR. Written
# out because some engines' \s class leaves out U+000B.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def normalize_anchor(text: Column | str) -> Column:
    """Lower-case (locale independent), trim U+0000..U+0020, collapse white space.

    Nothing else changes: no-break and zero-width spaces, inner control
    characters, entities and punctuation are kept. Blank text becomes ``""``.
    The result is idempotent and never starts or ends with a character up to
    U+0020.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(F.lower(col), F.lit(EDGE_CONTROLS), F.lit(""))
    return F.regexp_replace(trimmed, F.lit(WHITESPACE_RUN), F.lit(" "))
