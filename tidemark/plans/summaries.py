"""Stored daily summaries that answer questions about any period.

A summary per feature and day holds counts and two mergeable sketches: one of the
distinct sources, one of the distribution of readings. Summaries of any days can be
merged, so a period is answered without reading signals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.maintenance import write_snapshot
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_signals

PERIODS = (("2015-01-01", "2025-12-31"), ("2020-03-10", "2020-03-16"), ("2023-01-01", "2024-06-30"))
SOURCE_BITS = 14  # distinct sources are estimated with a standard error of 0.8%
VALUE_ITEMS = 800  # ranks of readings are right within about 0.4% of their number
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_summaries(signals: DataFrame) -> DataFrame:
    """One row per feature and day: counts of signals and readings, and the two sketches."""
    return signals.groupBy("feature_type", F.col("timestamp").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("signals"), F.count("normalized_value").alias("readings"),
        F.hll_sketch_agg("source_id", SOURCE_BITS).alias("sources"),
        F.kll_sketch_agg_double("normalized_value", VALUE_ITEMS).alias("values"))


def summarise_periods(spark: SparkSession, summaries: DataFrame, periods: Iterable[tuple[str, str]] = PERIODS) -> DataFrame:
    """Sources and spread of readings per period (first and last date) and feature.

    Periods may overlap. distinct_sources is an estimate; the quantiles are readings near
    their rank, and null without readings. Features without signals in a period are absent.
    """
    days = spark.createDataFrame(list(periods), "first string, last string").distinct().select(
        F.col("first").cast("date").alias("first_date"), F.col("last").cast("date").alias("last_date"))
    days = days.where("first_date <= last_date").withColumn("date", F.explode(F.sequence("first_date", "last_date")))
    merged = summaries.join(days, "date").groupBy("first_date", "last_date", "feature_type").agg(
        F.sum("signals").alias("signals"), F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("distinct_sources"),
        F.kll_merge_agg_double(F.when(F.col("readings") > 0, F.col("values"))).alias("values"))
    return merged.select("first_date", "last_date", "feature_type", "signals", "readings", "distinct_sources", *[
        F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name)
        for name, q in QUANTILES.items()])


def summarise_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    summaries = write_snapshot(daily_summaries(read_signals(spark, tables_dir)), new_work_dir(spark, "daily-summaries"))
    return summarise_periods(spark, summaries)
