"""Analytics over the groundwater well survey.

All of them start from the normalised survey (one signal per well and
season, see :func:`tidemark.operators.normalize.load_wells`), except the
cell census, which reads the raw wide table to tell dry wells from missing
readings, a distinction the load itself does not keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import micros_between
from tidemark.functions.geo import with_geodesic_distance
from tidemark.functions.text import (
    is_number_text, label_token, number_from_stripped, season_timestamp, strip_text,
)
from tidemark.operators.dedup import keep_first
from tidemark.operators.normalize import load_wells, seasonal_columns
from tidemark.operators.spatial_join import covering_cells
from tidemark.plans.load import LOAD_WELL_LEVELS_SQL
from tidemark.schema import NA_TOKENS
from tidemark.sources.tables import read_raw

TOP_K_SALT_BUCKETS = 64
TREND_ORIGIN = "2015-01-01 00:00:00"


def well_of(source_id: Column) -> Column:
    """The well id inside a well signal's source id (its last two parts are the season)."""
    return F.regexp_extract(source_id, r"^(.*)_[^_]*_[^_]*$", 1)


def _wells(signals: DataFrame) -> DataFrame:
    return signals.withColumn("well_id", well_of(F.col("source_id")))


def well_seasonal_fluctuation(well_signals: DataFrame) -> DataFrame:
    """Per well and year: pre- and post-monsoon depth and the rise between them."""
    v = _wells(well_signals).where(F.col("normalized_value").isNotNull())
    month = F.month("timestamp")

    def season_value(m: int) -> Column:
        return F.min_by(F.when(month == m, F.col("normalized_value")),
                        F.when(month == m, F.col("source_id")))

    return (v.groupBy("well_id", "latitude", "longitude", F.year("timestamp").alias("year"))
            .agg(season_value(6).alias("pre_level"), season_value(11).alias("post_level"))
            .where(F.col("pre_level").isNotNull() & F.col("post_level").isNotNull())
            .withColumn("rise_m", F.col("pre_level") - F.col("post_level")))


def well_level_trend(well_signals: DataFrame) -> DataFrame:
    """Least-squares slope of depth to water per well, in metres per year."""
    origin = F.lit(TREND_ORIGIN).cast("timestamp_ntz")
    x = (micros_between(origin, F.col("timestamp")) / F.lit(86400e6)) / F.lit(365.25)
    v = (_wells(well_signals).where(F.col("normalized_value").isNotNull())
         .withColumn("x", x).withColumn("y", F.col("normalized_value")))
    return (v.groupBy("well_id", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("y").alias("mean_level"),
                 F.regr_slope("y", "x").alias("slope_m_per_year"),
                 F.min("x").alias("_x0"), F.max("x").alias("_x1"))
            .where((F.col("readings") >= 3) & (F.col("_x0") < F.col("_x1")))
            .select("well_id", "latitude", "longitude", "readings", "mean_level", "slope_m_per_year"))


def deepest_wells_per_season(well_signals: DataFrame, k: int = 10) -> DataFrame:
    """Top-k depths to water per season date.

    Two rounds of ranking: first inside (season, salt bucket) groups, then
    over at most ``k`` candidates per bucket. A season never lands whole
    in one task, however many wells it holds.
    """
    order = [F.desc("normalized_value"), F.asc("source_id"), F.asc("latitude"), F.asc("longitude")]
    v = (well_signals.where(F.col("normalized_value").isNotNull())
         .select("timestamp", "source_id", "latitude", "longitude", "normalized_value")
         .withColumn("_bucket", F.pmod(F.xxhash64("source_id", "latitude", "longitude"),
                                       F.lit(TOP_K_SALT_BUCKETS))))
    local = v.withColumn("_r", F.row_number().over(
        Window.partitionBy("timestamp", "_bucket").orderBy(*order))).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("timestamp").orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .select("timestamp", F.col("rank").cast("int"), "source_id", "latitude", "longitude",
                    "normalized_value"))


def dry_well_counts(raw_wells: DataFrame) -> DataFrame:
    """Per seasonal column: cells that say dry, are missing, hold a number or something else."""
    parts = []
    for name in seasonal_columns(raw_wells):
        c = F.col(f"`{name}`").cast("string")
        t = strip_text(c)
        missing = c.isNull() | (t == "") | c.isin(*NA_TOKENS)
        dry = ~missing & (F.lower(t) == "dry")
        numeric = ~missing & ~dry & is_number_text(c)
        parts += [F.count_if(dry).alias(f"{name}|dry"), F.count_if(missing).alias(f"{name}|missing"),
                  F.count_if(numeric).alias(f"{name}|numeric"),
                  F.count_if(~missing & ~dry & ~numeric).alias(f"{name}|other")]
    counts = raw_wells.agg(*parts)
    rows = F.array(*[F.struct(F.lit(name).alias("season_label"),
                              F.col(f"`{name}|dry`").alias("dry"),
                              F.col(f"`{name}|missing`").alias("missing"),
                              F.col(f"`{name}|numeric`").alias("numeric"),
                              F.col(f"`{name}|other`").alias("other"))
                     for name in seasonal_columns(raw_wells)])
    return counts.select(F.inline(rows))


def well_dry_streaks(raw_wells: DataFrame) -> DataFrame:
    """Per well, runs of consecutive survey seasons reported dry.

    A well is its id and position; of lines that repeat one, the first counts.
    Seasons follow their date. Any other cell, a missing one too, ends a run.
    One line holds all seasons of a well, so runs are found inside the row.
    Columns: well_id, latitude, longitude, first_season, last_season, seasons.
    """
    names = seasonal_columns(raw_wells)
    cells = F.array(*[F.struct(season_timestamp(F.lit(name)).alias("season"), F.lit(i).alias("pos"),
                               label_token(F.lit(name)).alias("token"),
                               F.coalesce(F.lower(strip_text(F.col(f"`{name}`").cast("string"))) == "dry",
                                          F.lit(False)).alias("dry"))
                      for i, name in enumerate(names)])
    lines = raw_wells.select(
        F.coalesce("well_id", F.lit("nan")).alias("well_id"),
        number_from_stripped(strip_text("latitude")).alias("latitude"),
        number_from_stripped(strip_text("longitude")).alias("longitude"), "row_no", cells.alias("cells"))
    wells = keep_first(lines.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
                       ["well_id", "latitude", "longitude"], ["row_no"])
    # Columns that differ only in punctuation name the same season; the first one counts.
    wells = wells.withColumn("cells", F.array_sort(F.filter("cells", lambda c: c.season.isNotNull() & ~F.exists(
        "cells", lambda o: (o.pos < c.pos) & (o.season == c.season) & (o.token == c.token)))))

    def dry(at: Column) -> Column:
        return F.coalesce(F.get("cells", at).dry, F.lit(False))

    places = F.transform("cells", lambda c, i: i)
    first = F.filter(places, lambda i: dry(i) & ~dry(i - 1))
    last = F.filter(places, lambda i: dry(i) & ~dry(i + 1))
    runs = wells.select("well_id", "latitude", "longitude", "cells",
                        F.inline(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("first", "last"))
    return runs.select("well_id", "latitude", "longitude",
                       F.get("cells", F.col("first")).season.alias("first_season"),
                       F.get("cells", F.col("last")).season.alias("last_season"),
                       (F.col("last") - F.col("first") + 1).cast("long").alias("seasons"))


def groundwater_level_forecast(well_signals: DataFrame) -> DataFrame:
    """Forecast each well's depth to water for the next pre- and post-monsoon season.

    Per well and season type, an ordinary least-squares line of depth on
    year is fitted over that season's readings; with a single reading, or
    all readings in one year, the forecast is the mean. The target is the
    same season of the year after the survey's last year. Wells with no
    reading for a season type get no forecast for it.
    """
    v = _wells(well_signals).where(F.col("normalized_value").isNotNull())
    v = v.withColumn("season", F.when(F.month("timestamp") == 6, F.lit("premonsoon"))
                     .otherwise(F.lit("postmonsoon"))).withColumn("year", F.year("timestamp"))
    next_year = well_signals.agg((F.max(F.year("timestamp")) + 1).alias("y")).scalar()
    fit = (v.groupBy("well_id", "latitude", "longitude", "season")
           .agg(F.count(F.lit(1)).alias("readings"), F.avg("normalized_value").alias("mean_level"),
                F.regr_slope("normalized_value", "year").alias("slope"),
                F.regr_intercept("normalized_value", "year").alias("intercept"),
                F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    trend = F.col("slope").isNotNull() & (F.col("first_year") < F.col("last_year"))
    month = F.when(F.col("season") == "premonsoon", F.lit(6)).otherwise(F.lit(11))
    return fit.select(
        "well_id", "latitude", "longitude", "season",
        F.make_timestamp_ntz(next_year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("target_date"),
        F.when(trend, F.col("intercept") + F.col("slope") * next_year)
        .otherwise(F.col("mean_level")).alias("predicted_level"),
        F.when(trend, F.col("slope")).otherwise(F.lit(0.0)).alias("slope_m_per_year"),
        "readings", F.when(trend, F.lit("trend")).otherwise(F.lit("mean")).alias("method"))


# --- Jobs over a folder of tables ------------------------------------------

MAP_CELL_DEG = 0.25
MAP_RADIUS_M = 50_000.0


def groundwater_depth_map(well_signals: DataFrame, cell_deg: float = MAP_CELL_DEG,
                          radius_m: float = MAP_RADIUS_M) -> DataFrame:
    """Depth to water on a regular grid for every season, by inverse distance squared.

    A grid cell takes the readings within ``radius_m`` of its centre; a reading
    exactly at the centre outweighs all others. Cells out of reach of every
    reading are absent. Readings are first summed by season and place, and
    distances are measured once per place, not once per season.
    """
    place = ["latitude", "longitude"]
    readings = (well_signals.where(F.col("normalized_value").isNotNull() & F.col("latitude").between(-90, 90))
                .groupBy("timestamp", *place)
                .agg(F.count(F.lit(1)).alias("n"), F.sum("normalized_value").alias("total")))
    reached = (readings.select(*place).distinct()
               .withColumn("_cell", F.explode(covering_cells(F.col("latitude"), F.col("longitude"), radius_m, cell_deg)))
               .select(*place, ((F.col("_cell.cell_lat") + 0.5) * cell_deg).alias("cell_latitude"),
                       ((F.col("_cell.cell_lon") + 0.5) * cell_deg).alias("cell_longitude"))
               .where(F.abs("cell_latitude") < 90))
    reached = with_geodesic_distance(reached, "cell_latitude", "cell_longitude", "latitude", "longitude", "metres").where(
        F.col("metres") <= radius_m)
    at_centre, weight = F.col("metres") == 0, F.try_divide(F.lit(1.0), F.col("metres") * F.col("metres"))
    return (readings.join(reached, place).groupBy("timestamp", "cell_latitude", "cell_longitude")
            .agg(F.sum("n").alias("readings"),
                 F.coalesce(F.try_divide(F.sum(F.when(at_centre, F.col("total"))), F.sum(F.when(at_centre, F.col("n")))),
                            F.sum(F.col("total") * weight) / F.sum(F.col("n") * weight)).alias("depth_m")))


def normalized_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_wells(read_raw(spark, tables_dir, "well_levels"), None)


def well_seasonal_fluctuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return well_seasonal_fluctuation(normalized_survey(spark, tables_dir))


def well_level_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return well_level_trend(normalized_survey(spark, tables_dir))


def deepest_wells_per_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deepest_wells_per_season(normalized_survey(spark, tables_dir))


def dry_well_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dry_well_counts(read_raw(spark, tables_dir, "well_levels"))


def well_dry_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return well_dry_streaks(read_raw(spark, tables_dir, "well_levels"))


def groundwater_depth_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groundwater_depth_map(normalized_survey(spark, tables_dir))


def groundwater_level_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groundwater_level_forecast(normalized_survey(spark, tables_dir))


# --- Reference SQL (DuckDB), over the normalised survey ------------------------

_SURVEY = "WITH survey AS (" + LOAD_WELL_LEVELS_SQL + "), " + """
wells AS (SELECT *, regexp_extract(source_id, '^(.*)_[^_]*_[^_]*$', 1) AS well_id FROM survey)
"""

WELL_SEASONAL_FLUCTUATION_SQL = _SURVEY + """
SELECT well_id, latitude, longitude, CAST(year("timestamp") AS INTEGER) AS year,
       arg_min(normalized_value, source_id) FILTER (WHERE month("timestamp") = 6) AS pre_level,
       arg_min(normalized_value, source_id) FILTER (WHERE month("timestamp") = 11) AS post_level,
       pre_level - post_level AS rise_m
FROM wells WHERE normalized_value IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING pre_level IS NOT NULL AND post_level IS NOT NULL
"""

WELL_LEVEL_TREND_SQL = _SURVEY + """, pts AS (
  SELECT well_id, latitude, longitude, normalized_value AS y,
         (epoch_us("timestamp") - epoch_us(TIMESTAMP '2015-01-01 00:00:00')) / 86400e6 / 365.25 AS x
  FROM wells WHERE normalized_value IS NOT NULL)
SELECT well_id, latitude, longitude, count(*) AS readings, avg(y) AS mean_level,
       regr_slope(y, x) AS slope_m_per_year
FROM pts GROUP BY 1, 2, 3 HAVING count(*) >= 3 AND min(x) < max(x)
"""

DEEPEST_WELLS_PER_SEASON_SQL = _SURVEY + """
SELECT "timestamp", CAST(rank AS INTEGER) AS rank, source_id, latitude, longitude, normalized_value FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp"
                               ORDER BY normalized_value DESC, source_id, latitude, longitude) AS rank
  FROM survey WHERE normalized_value IS NOT NULL) WHERE rank <= 10
"""

DRY_WELL_COUNTS_SQL = r"""
WITH w AS (SELECT * EXCLUDE (block) FROM well_levels),
u AS (FROM w UNPIVOT INCLUDE NULLS (cell FOR season_label IN (COLUMNS('(?i).*monsoon.*')))),
c AS (
  SELECT season_label, cell, regexp_replace(cell, '^\s+|\s+$', '', 'g') AS t,
         cell IS NULL OR regexp_replace(cell, '^\s+|\s+$', '', 'g') = ''
           OR cell IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
                       '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AS missing
  FROM u),
k AS (
  SELECT season_label, missing,
         NOT missing AND lower(t) = 'dry' AS dry,
         NOT missing AND lower(t) <> 'dry'
           AND regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(t AS DOUBLE)) AS numeric
  FROM c)
SELECT season_label, count(*) FILTER (WHERE dry) AS dry, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE numeric) AS numeric,
       count(*) FILTER (WHERE NOT missing AND NOT dry AND NOT numeric) AS other
FROM k GROUP BY 1
"""
