"""A plan barrier against predicate pushdown.

Catalyst pushes a filter below a projection by substituting the
projection's expressions into the filter. When those expressions are
expensive (parsers, iterated geodesics) the filter ends up evaluating a
second, inlined copy of them, and chains of such projections grow the
plan. Re-emitting a column through a one-element generator stops this:
a filter on a generator's output is never pushed below the generator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pin(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` re-emitted so that filters on it stay above."""
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(f"`{column}`"))).alias(column)).select(
        *[F.col(f"`{c}`") for c in df.columns])


def pin_all(df: DataFrame) -> DataFrame:
    """``df`` with all its columns re-emitted, so that no filter moves below.

    A join filters its keys for nulls, which would otherwise run their parsers again.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
