"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Materialise the columns of ``df`` behind a generator node.

    Catalyst pushes filters below projections by substituting the projected
    expressions into the filter, so a filter on a parsed field would parse the
    payload a second time. A one-row ``inline`` is opaque to that rewrite:
    expressions computed under it run once per row, whatever is filtered above.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
