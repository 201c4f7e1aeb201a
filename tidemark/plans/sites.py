"""Grouping stored locations into sites and scoring readings against local norms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.geo import with_geodesic_distance, wrap_longitude
from tidemark.operators.ids import stable
from tidemark.operators.components import component_labels
from tidemark.operators.spatial_join import distance_join
from tidemark.sources.tables import read_signals

SITE_LINK_M = 100.0


# Upper bound of the length of one degree of latitude, and of longitude at
# the equator, on the WGS84 ellipsoid (111,694 m), rounded up.
M_PER_DEG_MAX = 111_700.0
MICRO_SIDE_M = 24.0


def _micro_cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Cell of a point such that any two points of touching cells are within 100 m.

    Rows are 24 m of latitude; inside a row, columns are 24 m of longitude
    measured on the row's edge nearest the equator, where a degree of
    longitude is longest. Going along the meridian, then along the
    parallel, bounds the distance by 48 + 48 m.
    """
    dlat = MICRO_SIDE_M / M_PER_DEG_MAX
    row = F.floor(lat / F.lit(dlat))
    lo = row * F.lit(dlat)
    hi = lo + F.lit(dlat)
    edge = F.when(lo >= 0, lo).when(hi <= 0, -hi).otherwise(F.lit(0.0))
    width = F.least(F.lit(MICRO_SIDE_M) / (F.lit(M_PER_DEG_MAX) * F.cos(F.radians(edge))), F.lit(360.0))
    col = F.floor((wrap_longitude(lon) + F.lit(180.0)) / width)
    return row, col


def _max_distance_bound(a: str, b: str) -> Column:
    """An upper bound, in metres, of the distance between any points of two cell boxes."""
    lat_span = F.greatest(F.col(f"{a}.hi_lat"), F.col(f"{b}.hi_lat")) - F.least(F.col(f"{a}.lo_lat"),
                                                                               F.col(f"{b}.lo_lat"))

    def wrapped(x: Column) -> Column:
        return F.abs(F.pmod(x + F.lit(180.0), F.lit(360.0)) - F.lit(180.0))

    lon_span = F.greatest(wrapped(F.col(f"{a}.hi_lon") - F.col(f"{b}.lo_lon")),
                          wrapped(F.col(f"{b}.hi_lon") - F.col(f"{a}.lo_lon")))
    low_abs_lat = F.least(*[F.abs(F.col(f"{x}.{e}")) for x in (a, b) for e in ("lo_lat", "hi_lat")])
    crosses = (F.least(F.col(f"{a}.lo_lat"), F.col(f"{b}.lo_lat")) <= 0) & (
        F.greatest(F.col(f"{a}.hi_lat"), F.col(f"{b}.hi_lat")) >= 0)
    widest = F.when(crosses, F.lit(0.0)).otherwise(low_abs_lat)
    return (lat_span * F.lit(M_PER_DEG_MAX)
            + lon_span * F.lit(M_PER_DEG_MAX) * F.cos(F.radians(widest)))


def with_micro_cells(locations: DataFrame) -> DataFrame:
    """Locations (latitude, longitude) with their micro-cell, as ``_cell``."""
    row, col = _micro_cell(F.col("latitude"), F.col("longitude"))
    return locations.withColumn("_cell", F.struct(row.alias("r"), col.alias("c")))


def cells_of(locations: DataFrame) -> DataFrame:
    """One row per occupied micro-cell: its smallest location, their number and their box."""
    return locations.groupBy("_cell").agg(
        F.min(F.struct("latitude", "longitude")).alias("rep"), F.count(F.lit(1)).alias("n"),
        F.min("latitude").alias("lo_lat"), F.max("latitude").alias("hi_lat"),
        F.min("longitude").alias("lo_lon"), F.max("longitude").alias("hi_lon"))


def linked_cells(cells: DataFrame, link_m: float) -> tuple[DataFrame, DataFrame]:
    """Cells linked by their boxes alone, and the pairs that their points must decide.

    Returns (node, label) of the components, and (a_cell, b_cell) of nearby
    cells in different ones.
    """
    box = F.struct("lo_lat", "hi_lat", "lo_lon", "hi_lon")
    a, b = (cells.select(F.col("_cell").alias(f"{x}_cell"), F.col("rep.latitude").alias(f"{x}_lat"),
                         F.col("rep.longitude").alias(f"{x}_lon"), box.alias(f"{x}_box")) for x in "ab")
    # Cells holding a linked pair have representatives within 100 + 2 x 48 m.
    near = stable(distance_join(a, b, 2 * link_m, "a_lat", "a_lon", "b_lat", "b_lon")
                  .where(F.col("a_cell") < F.col("b_cell"))
                  .select("a_cell", "b_cell", (_max_distance_bound("a_box", "b_box") <= F.lit(float(link_m))).alias("sure")))
    labels = stable(component_labels(near.where("sure").select(F.col("a_cell").alias("src"), F.col("b_cell").alias("dst"))))
    a_label, b_label = (labels.select(F.col("node").alias(f"{x}_cell"), F.col("label").alias(f"_{x}")) for x in "ab")
    undecided = (near.where("not sure").join(a_label, "a_cell", "left").join(b_label, "b_cell", "left")
                 .where(F.coalesce("_a", "a_cell") != F.coalesce("_b", "b_cell")).select("a_cell", "b_cell"))
    return labels, undecided


def colocated_site_groups(signals: DataFrame, link_m: float = SITE_LINK_M) -> DataFrame:
    """Sites: locations linked by chains of hops of at most ``link_m`` metres.

    Locations are the distinct (latitude, longitude) pairs of signals with a
    point, so a station that reports a million times is one location.
    Locations are bucketed into micro-cells so small that touching cells
    always link, so a dense area becomes one site without comparing any of its
    points. Nearby cells are found by a grid-cell distance join on one point
    per cell. Only those that lie apart and are still in different sites
    compare their points with the exact geodesic. Sites are the connected
    components, each named after its smallest (latitude, longitude).
    """
    if link_m != SITE_LINK_M:
        raise ValueError("micro-cells are sized for a 100 m link distance")
    locs = stable(with_micro_cells(signals.where(F.col("geom").isNotNull())
                                   .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("signals"))))
    cells = stable(cells_of(locs))
    linked, undecided = linked_cells(cells, link_m)
    pa, pb = (locs.select(F.col("_cell").alias(f"{x}_cell"), F.col("latitude").alias(f"p{x}_lat"),
                          F.col("longitude").alias(f"p{x}_lon")) for x in "ab")
    point_pairs = undecided.join(pa, "a_cell").join(pb, "b_cell")
    checked = (with_geodesic_distance(point_pairs, "pa_lat", "pa_lon", "pb_lat", "pb_lon", "_d")
               .where(F.col("_d") <= F.lit(float(link_m)))
               .select(F.col("a_cell").alias("src"), F.col("b_cell").alias("dst")).distinct())
    known = linked.select(F.col("node").alias("src"), F.col("label").alias("dst"))
    labels = component_labels(known.unionByName(checked))
    cell_site = (cells.join(labels, F.col("_cell") == F.col("node"), "left")
                 .withColumn("_component", F.coalesce(F.col("label"), F.col("_cell"))))
    sites = cell_site.groupBy("_component").agg(F.min("rep").alias("_site"), F.sum("n").alias("locations"))
    cell_to_site = cell_site.join(sites, "_component").select("_cell", "_site", "locations")
    return (locs.join(cell_to_site, "_cell")
            .select("latitude", "longitude", F.col("_site.latitude").alias("site_latitude"),
                    F.col("_site.longitude").alias("site_longitude"), "locations", "signals"))


def colocated_site_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colocated_site_groups(read_signals(spark, tables_dir))


# --- Seasonal anomaly scores --------------------------------------------------------

MIN_BASELINE = 8
ANOMALY_Z = 3.0
CELL_DEG = 1.0


def seasonal_anomaly_scores(signals: DataFrame, min_count: int = MIN_BASELINE,
                            z_limit: float = ANOMALY_Z, cell_deg: float = CELL_DEG) -> DataFrame:
    """Score every reading against the normal values of its feature, place and season.

    Normal values are learned from the non-missing readings of the table:
    mean and sample deviation per (feature, one-degree cell, calendar
    month). A cell-month with fewer than ``min_count`` readings or no
    spread falls back to the feature's calendar month, then to the feature
    as a whole. ``z_score`` is (value - mean) / deviation; a reading is an
    anomaly when its absolute score exceeds ``z_limit``. Missing readings
    are listed with NULL scores. The baselines of features and their months
    have at most 13 rows a kind of measurement and are broadcast, so that the
    readings are never shuffled by these few values.
    """
    s = signals.select(
        "signal_id", "feature_type", "normalized_value",
        F.floor(F.col("latitude") / F.lit(cell_deg)).alias("lat_cell"),
        F.floor(F.col("longitude") / F.lit(cell_deg)).alias("lon_cell"),
        F.month("timestamp").alias("month_of_year"))
    v = s.where(F.col("normalized_value").isNotNull())

    def baseline(keys, prefix):
        return v.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"), F.avg("normalized_value").alias(f"{prefix}_mean"),
            F.stddev_samp("normalized_value").alias(f"{prefix}_sd"))

    cell = baseline(["feature_type", "lat_cell", "lon_cell", "month_of_year"], "c")
    month = baseline(["feature_type", "month_of_year"], "m")
    whole = baseline(["feature_type"], "f")
    j = (s.join(cell, ["feature_type", "lat_cell", "lon_cell", "month_of_year"], "left")
         .join(F.broadcast(month), ["feature_type", "month_of_year"], "left")
         .join(F.broadcast(whole), ["feature_type"], "left"))

    def usable(p):
        return (F.col(f"{p}_n") >= F.lit(min_count)) & (F.col(f"{p}_sd") > 0)

    level = (F.when(usable("c"), F.lit("cell_month"))
             .when(usable("m"), F.lit("feature_month"))
             .when(usable("f"), F.lit("feature")))

    def pick(field):
        return (F.when(usable("c"), F.col(f"c_{field}"))
                .when(usable("m"), F.col(f"m_{field}"))
                .when(usable("f"), F.col(f"f_{field}")))

    out = j.select("signal_id", "feature_type", "lat_cell", "lon_cell", "month_of_year", "normalized_value",
                   level.alias("baseline_level"), pick("mean").alias("baseline_mean"),
                   pick("sd").alias("baseline_stddev"), pick("n").alias("baseline_count"))
    z = (F.col("normalized_value") - F.col("baseline_mean")) / F.col("baseline_stddev")
    return out.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > F.lit(z_limit), F.lit(False)))


def seasonal_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal_anomaly_scores(read_signals(spark, tables_dir))
