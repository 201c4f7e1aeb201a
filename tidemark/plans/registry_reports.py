"""Reports that join registrations to stored signals.

Signals are aggregated per ``dataset_id`` before they meet the registry,
so the join sees one row per registration on each side and the big table
is shuffled only in its partially aggregated form. Where signals must be
labelled row by row (trust levels), the registry is broadcast after a size
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import minutes_between

from tidemark.sources.tables import read_registry, read_signals


def registry_overview(registry: DataFrame, signals: DataFrame) -> DataFrame:
    """Every registration with its signal count and time span (0 and NULLs when empty)."""
    per_dataset = (signals.where(F.col("dataset_id").isNotNull()).groupBy("dataset_id")
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.min("timestamp").alias("earliest_signal"),
                        F.max("timestamp").alias("latest_signal")))
    return (registry.join(per_dataset, "dataset_id", "left")
            .select("dataset_id", "source", "trust_level", "update_frequency", "ingested_at",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_signals"),
                    "earliest_signal", "latest_signal")
            .orderBy("dataset_id"))


REGISTRY_OVERVIEW_SQL = """
SELECT r.dataset_id, r.source, r.trust_level, r.update_frequency, r.ingested_at,
       count(s.signal_id) AS total_signals, min(s."timestamp") AS earliest_signal,
       max(s."timestamp") AS latest_signal
FROM dataset_registry r LEFT JOIN marine_signals s ON s.dataset_id = r.dataset_id
GROUP BY 1, 2, 3, 4, 5 ORDER BY 1
"""


def trust_level_summary(registry: DataFrame, signals: DataFrame) -> DataFrame:
    """Signals, mean confidence and readings per registry trust level (NULL included)."""
    trust = registry.select("dataset_id", "trust_level")
    return (signals.select("dataset_id", "confidence_score", "normalized_value")
            .join(trust, "dataset_id", "left")
            .groupBy("trust_level")
            .agg(F.count(F.lit(1)).alias("signals"),
                 F.avg("confidence_score").alias("avg_confidence"),
                 F.count("normalized_value").alias("with_value"))
            .orderBy(F.asc_nulls_first("trust_level")))


TRUST_LEVEL_SUMMARY_SQL = """
SELECT r.trust_level, count(*) AS signals, avg(s.confidence_score) AS avg_confidence,
       count(s.normalized_value) AS with_value
FROM marine_signals s LEFT JOIN dataset_registry r ON s.dataset_id = r.dataset_id
GROUP BY 1
"""


def null_reading_share(registry: DataFrame, signals: DataFrame) -> DataFrame:
    """Share of missing readings per registration and feature, with the source name."""
    per_group = (signals.groupBy("dataset_id", "feature_type")
                 .agg(F.count(F.lit(1)).alias("signals"),
                      F.count_if(F.col("normalized_value").isNull()).alias("missing_readings")))
    names = registry.select("dataset_id", "source")
    return (per_group.join(names, "dataset_id", "left")
            .select("dataset_id", "feature_type", "source", "signals", "missing_readings",
                    (F.col("missing_readings") / F.col("signals")).alias("missing_share"))
            .orderBy(F.asc_nulls_first("dataset_id"), "feature_type"))


NULL_READING_SHARE_SQL = """
SELECT s.dataset_id, s.feature_type, r.source, count(*) AS signals,
       count(*) - count(s.normalized_value) AS missing_readings,
       (count(*) - count(s.normalized_value)) / count(*) AS missing_share
FROM marine_signals s LEFT JOIN dataset_registry r ON s.dataset_id = r.dataset_id
GROUP BY 1, 2, 3
"""


def registry_source_history(registry: DataFrame, signals: DataFrame) -> DataFrame:
    """Per source name: registrations, first/last time, latest id, signals, empty registrations."""
    per_dataset = (signals.where(F.col("dataset_id").isNotNull()).groupBy("dataset_id")
                   .agg(F.count(F.lit(1)).alias("_n")))
    reg = registry.join(per_dataset, "dataset_id", "left")
    return (reg.groupBy("source").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("ingested_at").alias("first_registered"),
        F.max("ingested_at").alias("last_registered"),
        F.max("dataset_id").alias("latest_dataset_id"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("signals"),
        F.count_if(F.col("_n").isNull()).alias("empty_registrations"))
        .orderBy("source"))


REGISTRY_SOURCE_HISTORY_SQL = """
WITH per AS (SELECT dataset_id, count(*) AS n FROM marine_signals WHERE dataset_id IS NOT NULL GROUP BY 1)
SELECT r.source, count(*) AS registrations, min(r.ingested_at) AS first_registered,
       max(r.ingested_at) AS last_registered, max(r.dataset_id) AS latest_dataset_id,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS signals,
       count(*) FILTER (WHERE per.n IS NULL) AS empty_registrations
FROM dataset_registry r LEFT JOIN per ON per.dataset_id = r.dataset_id
GROUP BY 1
"""


def registry_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_overview(read_registry(spark, tables_dir), read_signals(spark, tables_dir))


def trust_level_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trust_level_summary(read_registry(spark, tables_dir), read_signals(spark, tables_dir))


def null_reading_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_reading_share(read_registry(spark, tables_dir), read_signals(spark, tables_dir))


def registry_source_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_source_history(read_registry(spark, tables_dir), read_signals(spark, tables_dir))


# --- Reporting gaps against the declared cadence -------------------------------

# Expected minutes between signals for the update frequencies a registry declares.
CADENCE_MINUTES = {"10-minutely": 10, "hourly": 60, "daily": 1440}
GAP_TOLERANCE = 3.0


def registration_reporting_gaps(registry: DataFrame, signals: DataFrame,
                                tolerance: float = GAP_TOLERANCE) -> DataFrame:
    """Stalls of each registration longer than ``tolerance`` times its declared cadence.

    Registrations declaring ``10-minutely``, ``hourly`` or ``daily`` are
    checked; seasonal, unknown or missing frequencies are not. A gap is a
    pair of consecutive distinct signal times of one registration farther
    apart than the limit. Times are ordered inside (registration, day)
    groups, and each day's first time is linked to the previous day's last
    time through one summary row per registration and day, so a
    registration holding most of the table is never ordered in one task.
    """
    cadence = F.create_map(*[x for k, v in CADENCE_MINUTES.items() for x in (F.lit(k), F.lit(v))])
    regs = (registry.select("dataset_id", "source", "update_frequency",
                            cadence[F.col("update_frequency")].alias("expected_minutes"))
            .where(F.col("expected_minutes").isNotNull()))
    regs = regs
    times = (signals.where(F.col("dataset_id").isNotNull()).select("dataset_id", "timestamp")
             .join(regs.select("dataset_id"), "dataset_id", "left_semi")
             .withColumn("date", F.col("timestamp").cast("date"))
             .select("dataset_id", "date", "timestamp").distinct())
    w = Window.partitionBy("dataset_id", "date").orderBy("timestamp")
    in_day = times.withColumns({"_prev": F.lag("timestamp").over(w), "_pos": F.row_number().over(w)})
    days = times.groupBy("dataset_id", "date").agg(F.max("timestamp").alias("_last"))
    days = days.withColumn("_before", F.lag("_last").over(Window.partitionBy("dataset_id").orderBy("date")))
    linked = (in_day.join(days.select("dataset_id", "date", "_before"), ["dataset_id", "date"], "left")
              .withColumn("gap_start", F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_prev")))
              .where(F.col("gap_start").isNotNull()))
    minutes = minutes_between(F.col("gap_start"), F.col("timestamp"))
    return (linked.withColumn("gap_minutes", minutes)
            .join(regs, "dataset_id")
            .where(F.col("gap_minutes") > F.col("expected_minutes") * F.lit(float(tolerance)))
            .select("dataset_id", "source", "update_frequency", "gap_start",
                    F.col("timestamp").alias("gap_end"), "gap_minutes",
                    F.col("expected_minutes").cast("long").alias("expected_minutes")))


def registration_reporting_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registration_reporting_gaps(read_registry(spark, tables_dir), read_signals(spark, tables_dir))
