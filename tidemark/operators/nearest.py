"""The k nearest points of a small table for every place, however far away.

No radius bounds the search, so no fixed set of neighbouring cells is enough.
Instead, places are put into nested grid cells, and each cell keeps the points that can
be among the k nearest of any place in it: those no farther from it than the k-th
nearest point surely is. Smaller cells only look at what their parent kept. Cells are
measured on a sphere; a margin covers the difference from the ellipsoid, on which the
last few candidates of each place are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.functions.geo import CONVERGED_M, WGS84_A, geodesic_m, with_geodesic_distance, wrap_longitude
from tidemark.operators.ids import stable

CELLS = (30.0, 6.0, 1.2)  # degrees; each divides the one before
# Distances on the ellipsoid differ from those on a sphere by less than this share.
FLATTENING_MARGIN = 0.007
# Places that one task measures. Their rows are small but costly, so their size is no guide.
PLACES_PER_TASK = 100_000
PAIR = ("latitude", "longitude", "_lat", "_lon")  # a place and a point


def located(df: DataFrame, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Rows with a latitude within 90 degrees and a finite longitude."""
    return df.where((F.abs(latitude) <= 90.0) & (F.abs(longitude) < float("inf")))


def _arc(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Angle between two points on a sphere, in radians; arguments in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    square = F.pow(F.sin(half_lat), F.lit(2)) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(half_lon), F.lit(2))
    return 2 * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _prune(candidates: DataFrame, size: float, k: int) -> DataFrame:
    """Candidates (_y, _x, point columns) that may be among the k nearest of a place in their cell."""
    lat, lon = (F.col("_y") + 0.5) * size, (F.col("_x") + 0.5) * size
    reach = F.greatest(*[_arc(lat, lon, lat + side, lon + size / 2) for side in (-size / 2, size / 2)])
    cell = Window.partitionBy("_y", "_x")
    near = candidates.withColumns({"_reach": reach, "_arc": _arc(lat, lon, F.col("_lat"), F.col("_lon"))})
    near = near.withColumn("_rank", F.row_number().over(cell.orderBy("_arc")))
    near = near.withColumn("_kth", F.max(F.when(F.col("_rank") <= k, F.col("_arc"))).over(cell))
    may = (F.col("_arc") - F.col("_reach")) * (1 - FLATTENING_MARGIN) <= (F.col("_kth") + F.col("_reach")) * (
        1 + FLATTENING_MARGIN)
    return near.where(may).select(*candidates.columns)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metres = geodesic_m(*(batch[c].to_numpy() for c in PAIR))
        yield batch.append_column("distance_m", pa.array(metres, pa.float64()))


def _with_metres(pairs: DataFrame) -> DataFrame:
    """``pairs`` with distance_m. Nearly antipodal pairs, for which the plain formula fails, are rare."""
    arc = _arc(*map(F.col, PAIR)) * WGS84_A
    far = pairs.where(arc > CONVERGED_M)
    schema = StructType([*far.schema.fields, StructField("distance_m", DoubleType())])
    return with_geodesic_distance(pairs.where(arc <= CONVERGED_M), *PAIR).unionByName(far.mapInArrow(_measure, schema))


def nearest_points(places: DataFrame, points: DataFrame, code: str, k: int) -> DataFrame:
    """The k nearest ``points`` of each distinct place, with rank and distance in metres.

    Both frames need latitude and longitude; rows of either without a position take no
    part. Columns: latitude, longitude, rank, ``code``, distance_m. Equal distances rank
    by code. With fewer than k points, a place has as many rows as there are points.
    """
    spots = located(places).select("latitude", "longitude").distinct()
    finest = CELLS[-1]
    # The pole itself belongs to the cells below it.
    y = F.least(F.floor(F.col("latitude") / finest), F.lit(round(90 / finest) - 1))
    spots = spots.withColumns({"_y": y, "_x": F.floor(wrap_longitude(F.col("longitude")) / finest)})
    spots = stable(spots)
    parts = max(spots.sparkSession.sparkContext.defaultParallelism, -(-spots.count() // PLACES_PER_TASK))
    occupied = stable(spots.select("_y", "_x").distinct())
    first = CELLS[0]
    everywhere = F.array(*[F.struct(F.lit(a).cast("long").alias("_y"), F.lit(b).cast("long").alias("_x"))
                           for a in range(-round(90 / first), round(90 / first))
                           for b in range(-round(180 / first), round(180 / first))])
    kept = located(points).select(F.col(code), F.col("latitude").cast("double").alias("_lat"),
                                  F.col("longitude").cast("double").alias("_lon")).select("*", F.inline(everywhere))
    for above, size in zip((first, *CELLS), CELLS):
        inside, split = round(size / finest), round(above / size)
        cells = occupied.select(*[F.floor(F.col(c) / inside).alias(c) for c in ("_y", "_x")]).distinct()
        if split > 1:
            cells = cells.withColumns({"_above_y": F.floor(F.col("_y") / split), "_above_x": F.floor(F.col("_x") / split)})
            kept = cells.join(kept.withColumnsRenamed({"_y": "_above_y", "_x": "_above_x"}), ["_above_y", "_above_x"]).drop(
                "_above_y", "_above_x")
        else:
            kept = kept.join(cells, ["_y", "_x"], "left_semi")
        kept = _prune(kept, size, k)
    pairs = spots.join(kept, ["_y", "_x"]).drop("_y", "_x")
    measured = _with_metres(pairs.repartition(parts, "latitude", "longitude"))
    rank = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("distance_m", code))
    return measured.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "latitude", "longitude", "rank", code, "distance_m")
