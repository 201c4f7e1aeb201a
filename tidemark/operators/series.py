"""Joins of time series: the latest earlier row, gaps, and overlapping intervals.

A series may hold a third of all rows, so none is ever sorted whole in one task. Series
are cut into blocks of a day. Rows are ordered inside a block, and only one row per block
is ordered per series, to carry what a block ends with over to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import micros_between
from tidemark.operators.ids import stable


def _carried(rows: DataFrame, by: str, value: str, time: Column) -> DataFrame:
    """(``by``, _day, _before): the last ``value`` of the days before each day of a series."""
    days = rows.groupBy(by, "_day").agg(F.max_by(value, F.when(F.col(value).isNotNull(), time)).alias("_last"))
    earlier = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(by, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))


def latest_before(asked: DataFrame, known: DataFrame, by: str, time: str, values: dict[str, str]) -> DataFrame:
    """``asked`` with values of the latest row of ``known`` at or before its time.

    Rows belong together where ``by`` is equal; a null there matches nothing. ``values``
    maps columns of ``known`` to the names they get; all are null without an earlier row.
    Of several rows of ``known`` at one time, any may be taken.
    """
    found = F.struct(*[F.col(c).alias(name) for c, name in values.items()])
    both = stable(asked.withColumn("_asked", F.lit(True)).unionByName(
        known.where(F.col(by).isNotNull()).select(by, time, found.alias("_known"), F.lit(False).alias("_asked")),
        allowMissingColumns=True).withColumn("_day", F.col(time).cast("date")))
    until = Window.partitionBy(by, "_day").orderBy(time, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_known", F.last("_known", ignorenulls=True).over(until)).where("_asked")
    days = _carried(both, by, "_known", F.col(time)).where(F.col("_before").isNotNull())
    latest = F.coalesce("_known", "_before")
    return inside.join(days, [by, "_day"], "left").select(
        *asked.columns, *[latest[name].alias(name) for name in values.values()])


def gaps_longer_than(rows: DataFrame, by: str, time: str, minutes: int) -> DataFrame:
    """(``by``, start, end): times between one row of a series and the next that last longer."""
    rows = stable(rows.select(by, F.col(time).alias("end"), F.col(time).cast("date").alias("_day")))
    before = F.lag("end").over(Window.partitionBy(by, "_day").orderBy("end"))
    days = _carried(rows.withColumn("_time", F.col("end")), by, "_time", F.col("end"))
    return (rows.withColumn("start", before).join(days, [by, "_day"], "left")
            .select(by, F.coalesce("start", "_before").alias("start"), "end")
            .where(micros_between(F.col("start"), F.col("end")) > minutes * 60_000_000))


def overlapping(intervals: DataFrame, by: str) -> DataFrame:
    """Pairs of intervals (``by``, start, end) of different series that share more than an instant.

    Columns: first and second, the two series, the smaller one first; start and end of
    what they share. Intervals are filed under every day that they touch, and a pair is
    taken on the day on which its overlap starts.
    """
    start, end = F.col("start").cast("date"), F.col("end").cast("date")
    filed = intervals.select(F.col(by).alias("_by"), "start", "end", F.explode(F.sequence(start, end)).alias("_day"))
    one, other = filed.alias("a"), filed.alias("b")
    begins, ends = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
    return one.join(other, (F.col("a._day") == F.col("b._day")) & (F.col("a._by") < F.col("b._by"))).where(
        (begins < ends) & (begins.cast("date") == F.col("a._day"))).select(
        F.col("a._by").alias("first"), F.col("b._by").alias("second"), begins.alias("start"), ends.alias("end"))
