"""Reports over the stored signal table.

Every report is one declarative plan: filters and column choices reach
the Parquet scan, and every grouping is a hash aggregate with a map-side
partial step, so a hot feature or day is reduced inside each task before
any shuffle. Thresholds that depend on the whole table (outliers) are
scalar subqueries, evaluated once as their own small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import point_wkt, round3
from tidemark.operators.ids import stable
from tidemark.sources.tables import read_signals


def _has_value(signals: DataFrame) -> DataFrame:
    return signals.where(F.col("normalized_value").isNotNull())


def month_start(ts: Column) -> Column:
    """The first day of the timestamp's month at 00:00, without zone."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


# --- Density grid -----------------------------------------------------------

def density_grid(signals: DataFrame) -> DataFrame:
    """Readings per one-degree cell and feature, busiest cells first."""
    return (_has_value(signals)
            .groupBy(F.floor("latitude").alias("lat_grid"), F.floor("longitude").alias("lon_grid"),
                     "feature_type")
            .agg(F.count(F.lit(1)).alias("signal_count"),
                 F.avg("normalized_value").alias("_avg"),
                 F.min("normalized_value").alias("_min"),
                 F.max("normalized_value").alias("_max"))
            .select("lat_grid", "lon_grid", "feature_type", "signal_count",
                    round3(F.col("_avg")).alias("avg_value"),
                    round3(F.col("_min")).alias("min_value"),
                    round3(F.col("_max")).alias("max_value"))
            .orderBy(F.desc("signal_count"), "lat_grid", "lon_grid", "feature_type"))


DENSITY_GRID_SQL = """
SELECT CAST(floor(latitude) AS BIGINT) AS lat_grid, CAST(floor(longitude) AS BIGINT) AS lon_grid,
       feature_type, count(*) AS signal_count,
       CAST(round(CAST(avg(normalized_value) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_value,
       CAST(round(CAST(min(normalized_value) AS DECIMAL(38,9)), 3) AS DOUBLE) AS min_value,
       CAST(round(CAST(max(normalized_value) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_value
FROM marine_signals WHERE normalized_value IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY signal_count DESC
"""


# --- Monthly trend ----------------------------------------------------------

def monthly_trend(signals: DataFrame) -> DataFrame:
    """Monthly count, mean and sample deviation of readings per feature."""
    return (_has_value(signals)
            .groupBy("feature_type", month_start(F.col("timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 F.avg("normalized_value").alias("_avg"),
                 F.stddev_samp("normalized_value").alias("_sd"))
            .select("feature_type", "month", "reading_count",
                    round3(F.col("_avg")).alias("avg_value"),
                    round3(F.col("_sd")).alias("stddev_value"))
            .orderBy("feature_type", "month"))


MONTHLY_TREND_SQL = """
SELECT feature_type, date_trunc('month', "timestamp") AS month, count(*) AS reading_count,
       CAST(round(CAST(avg(normalized_value) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_value,
       CAST(round(CAST(stddev_samp(normalized_value) AS DECIMAL(38,9)), 3) AS DOUBLE) AS stddev_value
FROM marine_signals WHERE normalized_value IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


# --- Distributions and volumes ---------------------------------------------

def feature_distribution(signals: DataFrame) -> DataFrame:
    """Stored signals per feature type, largest first (NULL readings count)."""
    return (signals.groupBy("feature_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "feature_type"))


FEATURE_DISTRIBUTION_SQL = """
SELECT feature_type, count(*) AS count FROM marine_signals GROUP BY 1 ORDER BY 2 DESC
"""


def daily_volume(signals: DataFrame) -> DataFrame:
    """Stored signals per calendar day across all features."""
    return (signals.groupBy(F.col("timestamp").cast("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("signals")).orderBy("date"))


DAILY_VOLUME_SQL = """
SELECT CAST("timestamp" AS DATE) AS date, count(*) AS signals FROM marine_signals GROUP BY 1 ORDER BY 1
"""


def daily_feature_volume(signals: DataFrame) -> DataFrame:
    """Stored signals and non-missing readings per feature and day."""
    return (signals.groupBy("feature_type", F.col("timestamp").cast("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("signals"), F.count("normalized_value").alias("with_value"))
            .orderBy("feature_type", "date"))


DAILY_FEATURE_VOLUME_SQL = """
SELECT feature_type, CAST("timestamp" AS DATE) AS date, count(*) AS signals,
       count(normalized_value) AS with_value
FROM marine_signals GROUP BY 1, 2 ORDER BY 1, 2
"""


def dataset_daily_volume(signals: DataFrame) -> DataFrame:
    """Signals and missing readings per registration and day (NULL id is a group)."""
    return (signals.groupBy("dataset_id", F.col("timestamp").cast("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("signals"),
                 F.count_if(F.col("normalized_value").isNull()).alias("missing_readings"))
            .orderBy(F.asc_nulls_first("dataset_id"), "date"))


DATASET_DAILY_VOLUME_SQL = """
SELECT dataset_id, CAST("timestamp" AS DATE) AS date, count(*) AS signals,
       count(*) - count(normalized_value) AS missing_readings
FROM marine_signals GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def grid_monthly_means(signals: DataFrame) -> DataFrame:
    """Monthly count and mean of readings per one-degree cell and feature."""
    return (_has_value(signals)
            .groupBy(F.floor("latitude").alias("lat_grid"), F.floor("longitude").alias("lon_grid"),
                     "feature_type", month_start(F.col("timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reading_count"), F.avg("normalized_value").alias("_avg"))
            .select("lat_grid", "lon_grid", "feature_type", "month", "reading_count",
                    round3(F.col("_avg")).alias("avg_value")))


GRID_MONTHLY_MEANS_SQL = """
SELECT CAST(floor(latitude) AS BIGINT) AS lat_grid, CAST(floor(longitude) AS BIGINT) AS lon_grid,
       feature_type, date_trunc('month', "timestamp") AS month, count(*) AS reading_count,
       CAST(round(CAST(avg(normalized_value) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_value
FROM marine_signals WHERE normalized_value IS NOT NULL GROUP BY 1, 2, 3, 4
"""


# --- Outliers and thresholds ------------------------------------------------

def value_outliers(signals: DataFrame, k: float = 2.0) -> DataFrame:
    """Signals strictly above the table-wide mean + k sample deviations.

    One threshold pools every feature. With fewer than two readings the
    deviation is NULL and no row passes.
    """
    threshold = (_has_value(signals)
                 .agg((F.avg("normalized_value") + F.lit(float(k)) * F.stddev_samp("normalized_value"))
                      .alias("t")))
    return signals.where(F.col("normalized_value") > threshold.scalar())


VALUE_OUTLIERS_SQL = """
SELECT * FROM marine_signals
WHERE normalized_value > (SELECT avg(normalized_value) + 2 * stddev_samp(normalized_value) FROM marine_signals)
"""


def feature_outliers(signals: DataFrame, k: float = 2.0) -> DataFrame:
    """Readings strictly above their own feature's mean + k sample deviations.

    The thresholds have one row a kind of measurement and are broadcast: a
    shuffle by these few values would put most readings into a few tasks.
    """
    thresholds = (_has_value(signals).groupBy("feature_type")
                  .agg((F.avg("normalized_value") + F.lit(float(k)) * F.stddev_samp("normalized_value"))
                       .alias("threshold"))
                  .where(F.col("threshold").isNotNull()))
    return (_has_value(signals).select("signal_id", "feature_type", "normalized_value")
            .join(F.broadcast(thresholds), "feature_type")
            .where(F.col("normalized_value") > F.col("threshold"))
            .select("signal_id", "feature_type", "normalized_value", "threshold"))


FEATURE_OUTLIERS_SQL = """
WITH t AS (SELECT feature_type, avg(normalized_value) + 2 * stddev_samp(normalized_value) AS threshold
           FROM marine_signals WHERE normalized_value IS NOT NULL GROUP BY 1)
SELECT s.signal_id, s.feature_type, s.normalized_value, t.threshold
FROM marine_signals s JOIN t USING (feature_type)
WHERE s.normalized_value > t.threshold
"""


def high_confidence_signals(signals: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Signals whose confidence is strictly above the threshold (64-bit compare)."""
    return signals.where(F.col("confidence_score") > F.lit(float(threshold)).cast("double"))


HIGH_CONFIDENCE_SIGNALS_SQL = """
SELECT * FROM marine_signals WHERE confidence_score > CAST(0.85 AS DOUBLE)
"""


# --- Overviews --------------------------------------------------------------

def feature_overview(signals: DataFrame) -> DataFrame:
    """Counts, missing readings, distinct sources, time span and box per feature."""
    return (signals.groupBy("feature_type").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count("normalized_value").alias("with_value"),
        F.countDistinct("source_id").alias("distinct_sources"),
        F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
        F.countDistinct("dataset_id").alias("datasets"))
        .orderBy("feature_type"))


FEATURE_OVERVIEW_SQL = """
SELECT feature_type, count(*) AS signals, count(normalized_value) AS with_value,
       count(DISTINCT source_id) AS distinct_sources, min("timestamp") AS earliest, max("timestamp") AS latest,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       count(DISTINCT dataset_id) AS datasets
FROM marine_signals GROUP BY 1
"""


def latest_reading_per_location(signals: DataFrame) -> DataFrame:
    """Most recent reading per (feature, latitude, longitude), with the group size.

    The latest row is a grouped ``max`` of (timestamp, signal_id, value),
    which aggregates partially on the map side.
    """
    latest = F.max(F.struct("timestamp", "signal_id", "normalized_value")).alias("_latest")
    return (_has_value(signals).groupBy("feature_type", "latitude", "longitude")
            .agg(latest, F.count(F.lit(1)).alias("readings"))
            .select("feature_type", "latitude", "longitude",
                    F.col("_latest.timestamp").alias("timestamp"),
                    F.col("_latest.normalized_value").alias("normalized_value"),
                    F.col("_latest.signal_id").alias("signal_id"), "readings"))


LATEST_READING_PER_LOCATION_SQL = """
SELECT feature_type, latitude, longitude,
       arg_max("timestamp", ("timestamp", signal_id)) AS "timestamp",
       arg_max(normalized_value, ("timestamp", signal_id)) AS normalized_value,
       arg_max(signal_id, ("timestamp", signal_id)) AS signal_id,
       count(*) AS readings
FROM marine_signals WHERE normalized_value IS NOT NULL GROUP BY 1, 2, 3
"""


def approx_distinct_sources(signals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact signal count and approximate distinct source ids per registration.

    HyperLogLog++ keeps a fixed-size sketch per group, so memory does not
    grow with the number of sources.
    """
    return (signals.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("signals"),
        F.approx_count_distinct("source_id", rsd).alias("distinct_sources"))
        .orderBy(F.asc_nulls_first("dataset_id")))


def approx_value_quantiles(signals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of readings per feature and month."""
    q = F.percentile_approx("normalized_value", [0.05, 0.5, 0.95], accuracy)
    return (_has_value(signals)
            .groupBy("feature_type", month_start(F.col("timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("feature_type", "month", "readings",
                    F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
            .orderBy("feature_type", "month"))


def export_signals_wkt(signals: DataFrame) -> DataFrame:
    """Each signal's point as ``POINT(lon lat)`` text in plain decimals."""
    return signals.select(
        "signal_id",
        F.when(F.col("geom").isNotNull(), point_wkt(F.col("geom.lon"), F.col("geom.lat"))).alias("geom_wkt"))


# --- Jobs over a folder of tables ------------------------------------------

# --- Totals at every level ---------------------------------------------------

LEVELS = {"month": ("feature_type", "dataset_id", "month"), "registration": ("feature_type", "dataset_id"),
          "feature": ("feature_type",), "all": ()}


def signal_totals_by_level(signals: DataFrame) -> DataFrame:
    """Totals per feature, registration and month, with subtotals and a grand total.

    ``level`` says what a row sums up; columns that it does not group by are null. The
    signals are reduced once to one row per source, feature, registration and month.
    Totals of the upper levels add up those of the months. Sources do not add up, as one
    can occur in several groups: each source names the few groups it occurs in, and
    those are counted.
    """
    groups = LEVELS["month"]
    month = F.trunc(F.col("timestamp").cast("date"), "month")
    sources = stable(signals.groupBy("source_id", "feature_type", "dataset_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("signals"), F.count_if(F.col("normalized_value").isNull()).alias("missing"),
        F.min("timestamp").alias("first_signal"), F.max("timestamp").alias("last_signal")))
    months = stable(sources.groupBy(*groups).agg(
        F.sum("signals").alias("signals"), F.sum("missing").alias("missing"), F.count("source_id").alias("sources"),
        F.min("first_signal").alias("first_signal"), F.max("last_signal").alias("last_signal")))
    held = sources.where(F.col("source_id").isNotNull()).groupBy("source_id").agg(
        F.collect_set(F.struct("feature_type", "dataset_id")).alias("held"))
    nothing = {"feature_type": F.lit(None).cast("string"), "dataset_id": F.lit(None).cast("int")}

    def places(level: str):
        named = F.transform("held", lambda h: F.struct(F.lit(level).alias("level"), *[
            (h[c] if c in LEVELS[level] else empty).alias(c) for c, empty in nothing.items()]))
        return F.array_distinct(named)

    counted = held.select(F.inline(F.concat(*[places(level) for level in ("registration", "feature", "all")]))).groupBy(
        "level", *nothing).agg(F.count(F.lit(1)).alias("sources"))
    upper = counted.withColumns({"signals": F.lit(0), "missing": F.lit(0)})
    for level in ("registration", "feature", "all"):
        own = months.groupBy(*LEVELS[level]).agg(
            F.coalesce(F.sum("signals"), F.lit(0)).alias("signals"), F.coalesce(F.sum("missing"), F.lit(0)).alias("missing"),
            F.min("first_signal").alias("first_signal"), F.max("last_signal").alias("last_signal"))
        upper = upper.unionByName(own.withColumns({"level": F.lit(level), "sources": F.lit(0)}), allowMissingColumns=True)
    upper = upper.groupBy("level", *nothing).agg(
        *[F.sum(c).alias(c) for c in ("signals", "missing", "sources")],
        F.min("first_signal").alias("first_signal"), F.max("last_signal").alias("last_signal"))
    return months.withColumn("level", F.lit("month")).unionByName(upper, allowMissingColumns=True).select(
        "level", *groups, "signals", "missing", "sources", "first_signal", "last_signal")


SIGNAL_TOTALS_BY_LEVEL_SQL = """
SELECT CASE grouping_id(feature_type, dataset_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'registration'
            WHEN 3 THEN 'feature' ELSE 'all' END AS level,
       feature_type, dataset_id, month, count(*) AS signals, count(*) - count(normalized_value) AS missing,
       count(DISTINCT source_id) AS sources, min("timestamp") AS first_signal, max("timestamp") AS last_signal
FROM (SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM marine_signals)
GROUP BY GROUPING SETS ((feature_type, dataset_id, month), (feature_type, dataset_id), (feature_type), ())
"""


def signal_totals_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_totals_by_level(read_signals(spark, tables_dir))


def density_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density_grid(read_signals(spark, tables_dir))


def monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_trend(read_signals(spark, tables_dir))


def feature_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_distribution(read_signals(spark, tables_dir))


def daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_volume(read_signals(spark, tables_dir))


def daily_feature_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_feature_volume(read_signals(spark, tables_dir))


def dataset_daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset_daily_volume(read_signals(spark, tables_dir))


def grid_monthly_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid_monthly_means(read_signals(spark, tables_dir))


def value_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_outliers(read_signals(spark, tables_dir))


def feature_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_outliers(read_signals(spark, tables_dir))


def high_confidence_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_confidence_signals(read_signals(spark, tables_dir))


def feature_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_overview(read_signals(spark, tables_dir))


def latest_reading_per_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_reading_per_location(read_signals(spark, tables_dir))


def approx_distinct_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_sources(read_signals(spark, tables_dir))


def approx_value_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_value_quantiles(read_signals(spark, tables_dir))


def export_signals_wkt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_signals_wkt(read_signals(spark, tables_dir))
