"""Shared helpers: whole-text columns and Arrow functions over them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# New entries that a Python worker remembers before it lets go of old ones.
REMEMBERED = 1 << 17


class Memory(dict):
    """Results by key, computed on first use.

    Words repeat, so remembering them saves most of the work. ``tidy``, called
    between texts, bounds the memory: entries that were not used since the last
    ``REMEMBERED`` new ones go. Results stay the same.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value

    def tidy(self) -> None:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


def whole_text(column: str = "text") -> Column:
    """The column as text, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def arrow_function(function: Callable, returns: str) -> Callable[..., Column]:
    """An Arrow-batched column function that Catalyst evaluates exactly once.

    These functions cost far more than the expressions around them. Marked
    as non-deterministic, they are never copied into a filter or into two
    projections.
    """
    return F.arrow_udf(function, returns).asNondeterministic()


def distinct_columns(df: DataFrame, *needed: str) -> DataFrame:
    """Only the named columns, so that no other input column can clash."""
    return df.select(*[F.col(f"`{c}`") for c in needed])
