"""Radius, band and distance-join queries on the WGS84 ellipsoid.

Each radius query first applies a latitude/longitude box built from
literals, which Parquet uses to skip row groups (and which a table
clustered by grid cell turns into whole-file skipping), then computes the
exact geodesic distance only for the rows left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.geo import CONVERGED_M, WGS84_A, geodesic_m, radius_box, with_geodesic_distance
from tidemark.functions.numeric import round3, whole_km
from tidemark.operators.nearest import nearest_points
from tidemark.operators.spatial_join import distance_join
from tidemark.plans.signal_reports import month_start
from tidemark.schema import SIGNAL_COLUMNS
from tidemark.sources.tables import read_signals, read_table, spread

# Default search centre (longitude, latitude) and radius of the proximity queries.
PROXIMITY_CENTRE = (72.8777, 19.0760)
PROXIMITY_RADIUS_M = 1_000_000.0
REGION_CENTRE = (72.87, 19.07)
REGION_RADIUS_M = 50_000.0
REGION_START = "2020-01-01 00:00:00"
REGION_END = "2022-12-31 00:00:00"


def distance_to_point(signals: DataFrame, lon0: float, lat0: float, out: str = "distance_m") -> DataFrame:
    """``signals`` that have a geom, with their distance in metres to a point anywhere on Earth.

    Rows around the antipode of the point, where the native formula does not
    converge, are read by a box of their own and measured in Arrow batches.
    """
    reach = math.pi * WGS84_A - CONVERGED_M
    across = radius_box("geom.lat", "geom.lon", -lat0, lon0 - 180.0 if lon0 >= 0 else lon0 + 180.0, reach)
    near = with_geodesic_distance(signals.where(~across), "geom.lat", "geom.lon", lat0, lon0, out)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point = batch.column("geom")
            metres = geodesic_m(lat0, lon0, *(point.field(c).to_numpy(zero_copy_only=False) for c in ("lat", "lon")))
            yield batch.append_column(out, pa.array(metres, pa.float64()))

    schema = T.StructType([*signals.schema.fields, T.StructField(out, T.DoubleType())])
    return near.unionByName(signals.where(across).mapInArrow(measure, schema))


def within_radius(signals: DataFrame, lon0: float, lat0: float, radius_m: float,
                  out: str = "distance_m") -> DataFrame:
    """Signals with non-NULL geom within the radius, with the distance added."""
    boxed = signals.where(F.col("geom").isNotNull()
                          & radius_box("geom.lat", "geom.lon", lat0, lon0, radius_m))
    boxed = spread(boxed, "signal_id" if "signal_id" in boxed.columns else None)
    if radius_m > CONVERGED_M:
        d = distance_to_point(boxed, lon0, lat0, out)
    else:
        d = with_geodesic_distance(boxed, "geom.lat", "geom.lon", lat0, lon0, out)
    return d.where(F.col(out) <= F.lit(float(radius_m)))


def proximity_search(signals: DataFrame, lon0: float = PROXIMITY_CENTRE[0], lat0: float = PROXIMITY_CENTRE[1],
                     radius_m: float = PROXIMITY_RADIUS_M) -> DataFrame:
    """Readings within the radius, nearest first, with whole-kilometre distance."""
    cols = ["signal_id", "source_id", "feature_type", "normalized_value", "timestamp",
            "latitude", "longitude"]
    base = signals.where(F.col("normalized_value").isNotNull()).select(*cols, "geom")
    return (within_radius(base, lon0, lat0, radius_m)
            .select(*cols, whole_km(F.col("distance_m")).alias("distance_km"))
            .orderBy("distance_km", "signal_id"))


def region_time_search(signals: DataFrame, lon0: float = REGION_CENTRE[0], lat0: float = REGION_CENTRE[1],
                       radius_m: float = REGION_RADIUS_M, start: str = REGION_START,
                       end: str = REGION_END) -> DataFrame:
    """All signals (missing readings included) within the radius and time range.

    On a clustered store (which carries the ``year`` folder column) the
    range also selects the year folders, so other years are never listed.
    """
    timed = signals.where(F.col("timestamp").between(
        F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
    if "year" in signals.columns:
        timed = timed.where(F.col("year").between(int(start[:4]), int(end[:4])))
    return within_radius(timed, lon0, lat0, radius_m).select(*SIGNAL_COLUMNS)


def geodesic_distance(signals: DataFrame, lon0: float = PROXIMITY_CENTRE[0],
                      lat0: float = PROXIMITY_CENTRE[1]) -> DataFrame:
    """Metres from every signal with a point to the given point."""
    base = spread(signals.where(F.col("geom").isNotNull()).select("signal_id", "geom"), "signal_id")
    return distance_to_point(base, lon0, lat0).select("signal_id", "distance_m")


def proximity_band_counts(signals: DataFrame, lon0: float = PROXIMITY_CENTRE[0], lat0: float = PROXIMITY_CENTRE[1],
                          radius_m: float = PROXIMITY_RADIUS_M, band_m: float = 100_000.0) -> DataFrame:
    """Readings per feature in distance bands (floor of metres / band) within the radius."""
    base = (signals.where(F.col("normalized_value").isNotNull())
            .select("feature_type", "normalized_value", "geom"))
    return (within_radius(base, lon0, lat0, radius_m)
            .groupBy("feature_type", F.floor(F.col("distance_m") / F.lit(band_m)).alias("band"))
            .agg(F.count(F.lit(1)).alias("signal_count"), F.avg("normalized_value").alias("avg_value"))
            .orderBy("feature_type", "band"))


def monthly_trend_near_point(signals: DataFrame, lon0: float = REGION_CENTRE[0],
                             lat0: float = REGION_CENTRE[1],
                             radius_m: float = REGION_RADIUS_M) -> DataFrame:
    """Monthly count, mean and deviation of readings within a radius of a point."""
    base = (signals.where(F.col("normalized_value").isNotNull())
            .select("feature_type", "timestamp", "normalized_value", "geom"))
    return (within_radius(base, lon0, lat0, radius_m)
            .groupBy("feature_type", month_start(F.col("timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reading_count"), F.avg("normalized_value").alias("_avg"),
                 F.stddev_samp("normalized_value").alias("_sd"))
            .select("feature_type", "month", "reading_count", round3(F.col("_avg")).alias("avg_value"),
                    round3(F.col("_sd")).alias("stddev_value"))
            .orderBy("feature_type", "month"))


def signals_near_stations(stations: DataFrame, signals: DataFrame,
                          radius_m: float = 25_000.0) -> DataFrame:
    """Every (station, reading) pair within the radius, with the distance in metres."""
    st = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
          .select("station_code", F.col("latitude").alias("_st_lat"), F.col("longitude").alias("_st_lon")))
    sig = (signals.where(F.col("normalized_value").isNotNull() & F.col("geom").isNotNull())
           .select("signal_id", F.col("geom.lat").alias("_sg_lat"), F.col("geom.lon").alias("_sg_lon")))
    return distance_join(st, sig, radius_m, "_st_lat", "_st_lon", "_sg_lat", "_sg_lon").select(
        "station_code", "signal_id", "distance_m")


# --- Jobs over a folder of tables ------------------------------------------

def nearest_stations(signals: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """The k nearest stations of every distinct signal location, however far away."""
    return nearest_points(signals, stations, "station_code", k)


def nearest_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_stations(read_signals(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def proximity_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proximity_search(read_signals(spark, tables_dir))


def region_time_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_time_search(read_signals(spark, tables_dir))


def geodesic_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geodesic_distance(read_signals(spark, tables_dir))


def proximity_band_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proximity_band_counts(read_signals(spark, tables_dir))


def monthly_trend_near_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_trend_near_point(read_signals(spark, tables_dir))


def signals_near_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals_near_stations(read_table(spark, tables_dir, "stations"), read_signals(spark, tables_dir))
