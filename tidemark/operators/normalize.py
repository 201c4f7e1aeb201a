"""Normalisers: raw source shapes in, signal rows out.

Each source has two steps:

* ``tag_<source>`` parses every raw row (or well cell) with native column
  expressions and tags it with the reason it cannot be loaded
  (``time`` or ``position``), or NULL when it is ready. Stage counts and
  the quarantine of rejected rows read this tagged frame, so the counts
  always add up to the input.
* ``load_<source>`` keeps the ready rows and de-duplicates them on the
  natural key, keeping the first row in file order.

Nothing here touches Python per row; rows stay in the JVM from scan to
write. Values are never scaled or converted between units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.geo import wrap_longitude
from tidemark.functions.text import (
    hhmm_timestamp, label_token, number_from_stripped, season_timestamp,
    station_timestamp_from_stripped, strip_text, whole_from_number,
)
from tidemark.operators.barrier import pin
from tidemark.schema import (
    BATCH_COLUMNS, DRIFTING_CONFIDENCE, DRIFTING_FEATURE, DRIFTING_SOURCE_REFERENCE,
    STATION_CONFIDENCE, STATION_FEATURE, WELL_CONFIDENCE, WELL_FEATURE,
    WELL_SOURCE_REFERENCE,
)

REASON = "drop_reason"
# Columns that identify a raw row in tagged frames: the file-order number,
# and for wells the seasonal column and its position in the file.
REF = "row_ref"
SEASON = "seasonal_column"
SUBORDER = "column_pos"
# Lines that one task reduces to one per station and time.
LINES_PER_TASK = 250_000


def _geom(lon: Column, lat: Column) -> Column:
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def _batch(ts: Column, lat: Column, lon: Column, geom: Column, source_id: Column,
           feature: str, value: Column, source_reference: Column, dataset_id,
           confidence: float) -> list[Column]:
    return [
        source_id.alias("source_id"),
        ts.alias("timestamp"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        geom.alias("geom"),
        F.lit(feature).alias("feature_type"),
        value.alias("normalized_value"),
        source_reference.alias("source_reference"),
        F.lit(dataset_id).cast("int").alias("dataset_id"),
        F.lit(confidence).cast("double").alias("confidence_score"),
    ]


def file_order(df: DataFrame) -> Column:
    """Position of a tagged row in its file; of a well cell, also its column's.

    One number where rows are numbered, which aggregates can hash; rows of CSV files
    are ordered by (file, offset, position) instead.
    """
    column = F.col(SUBORDER) if SUBORDER in df.columns else F.lit(0)
    if isinstance(df.schema[REF].dataType, StructType):
        return F.struct(F.col(REF), column)
    return F.shiftleft(F.col(REF).cast("long"), 16) + column


def first_signals(ready: DataFrame) -> DataFrame:
    """One signal per natural key of tagged rows: the first in file order, even without a reading.

    All columns but the reading follow from the natural key within one load, so only
    the reading has to be chosen.
    """
    same = [c for c in BATCH_COLUMNS if c != "normalized_value"]
    return ready.groupBy(*same).agg(F.min_by("normalized_value", file_order(ready)).alias("normalized_value")).select(
        *BATCH_COLUMNS)


# --- Drifting buoys -------------------------------------------------------

def tag_drifting(raw: DataFrame, dataset_id: int | None,
                 source_reference: str = DRIFTING_SOURCE_REFERENCE,
                 order_col: str = "row_no") -> DataFrame:
    """Parse drifting-buoy rows and tag each with its drop reason.

    Time is checked first: date parts and HHMM must be whole numbers forming
    a real date-time. Then position: both coordinates must be numbers and
    the latitude within ±90.

    Parsing is staged (strip, then number, then whole number, then time) so
    each regular expression runs once per cell.
    """
    fields = ("year", "month", "day", "time", "latitude", "longitude", "water_temp")
    buoy = F.col("buoy_id") if "buoy_id" in raw.columns else F.lit(None).cast("string")
    stage = raw.select(F.col(order_col).alias(REF), buoy.alias("buoy_id"),
                       *[strip_text(c).alias(f"_s_{c}") for c in fields])
    stage = stage.select(REF, "buoy_id", *[number_from_stripped(F.col(f"_s_{c}")).alias(f"_n_{c}")
                                            for c in fields])
    stage = stage.select(REF, "buoy_id", *[whole_from_number(F.col(f"_n_{c}")).alias(f"_w_{c}")
                                            for c in ("year", "month", "day", "time")],
                         F.col("_n_latitude").alias("_lat"), F.col("_n_longitude").alias("_lon"),
                         F.col("_n_water_temp").alias("_value"))
    y, mo, d, t = (F.col(f"_w_{c}") for c in ("year", "month", "day", "time"))
    stage = stage.withColumn("_ts", hhmm_timestamp(y, mo, d, t))
    ts, plat, plon = F.col("_ts"), F.col("_lat"), F.col("_lon")
    reason = (F.when(ts.isNull(), F.lit("time"))
              .when(plat.isNull() | plon.isNull() | (F.abs(plat) > 90), F.lit("position")))
    source_id = F.concat(F.lit("DRIFTING_"), y.cast("string"), mo.cast("string"),
                         d.cast("string"), F.lit("_"), t.cast("string"))
    tagged = stage.select(
        F.col(REF), F.col("buoy_id"), reason.alias(REASON),
        *_batch(ts, plat, plon, _geom(wrap_longitude(plon), plat), source_id,
                DRIFTING_FEATURE, F.col("_value"), F.lit(source_reference), dataset_id,
                DRIFTING_CONFIDENCE))
    return pin(tagged, REASON)


def load_drifting(raw: DataFrame, dataset_id: int | None,
                  source_reference: str = DRIFTING_SOURCE_REFERENCE,
                  order_col: str = "row_no") -> DataFrame:
    """Signal rows of a drifting-buoy file; first row in file order per natural key."""
    ready = tag_drifting(raw, dataset_id, source_reference, order_col).where(F.col(REASON).isNull())
    return first_signals(ready)


# --- Fixed stations -------------------------------------------------------

def parsed_lines(raw: DataFrame, order_col: str) -> DataFrame:
    """Station lines with their time (_ts) and reading (_value) parsed."""
    extra = [c for c in ("received_at", "_arrival") if c in raw.columns]
    stage = raw.select(F.col(order_col).alias(REF), "station_code", *extra,
                       strip_text("timestamp").alias("_s_ts"), strip_text("water_temp").alias("_s_v"))
    return stage.select(REF, "station_code", *extra,
                        station_timestamp_from_stripped(F.col("_s_ts")).alias("_ts"),
                        number_from_stripped(F.col("_s_v")).alias("_value"))


def timed_lines(raw: DataFrame, order_col: str) -> DataFrame:
    """Parsed station lines that have a time, with all lines of a station and time in one partition.

    Nearly every line has its own station and time, so reducing them takes memory for each
    line. There are more partitions for more lines, and a task never has many more than
    ``LINES_PER_TASK``.
    """
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // LINES_PER_TASK))
    # Pinned, so that the filter does not parse the times again.
    return pin(parsed_lines(raw, order_col), "_ts").where(F.col("_ts").isNotNull()).repartition(
        parts, "station_code", "_ts")


def station_positions(stations: DataFrame) -> DataFrame:
    """Code, position and reference of the stations."""
    return stations.select(
        F.col("station_code").alias("_code"),
        F.col("latitude").cast("double").alias("_lat"),
        F.col("longitude").cast("double").alias("_lon"),
        F.col("source_reference").alias("_ref"))


def tag_lines(lines: DataFrame, positions: DataFrame, dataset_id: int | None) -> DataFrame:
    """Attach station positions to parsed lines and tag drop reasons."""
    extra = [c for c in lines.columns if c not in ("station_code", "_ts", "_value")]
    joined = lines.join(positions, lines["station_code"] == positions["_code"], "left")
    ts, lat, lon = F.col("_ts"), F.col("_lat"), F.col("_lon")
    reason = (F.when(ts.isNull(), F.lit("time"))
              .when(lat.isNull() | lon.isNull(), F.lit("position")))
    source_id = F.concat(F.col("station_code"), F.lit("_"), F.substring(ts.cast("string"), 1, 19))
    tagged = joined.select(
        *extra, F.col("station_code"), reason.alias(REASON),
        *_batch(ts, lat, lon, _geom(lon, lat), source_id, STATION_FEATURE,
                F.col("_value"), F.col("_ref"), dataset_id, STATION_CONFIDENCE))
    return pin(tagged, REASON)


def tag_station(raw: DataFrame, stations: DataFrame, dataset_id: int | None,
                order_col: str = "line_no") -> DataFrame:
    """Parse station lines, attach station positions and tag drop reasons.

    ``stations`` is a small dimension (one row per station code); callers
    decide whether to broadcast it. Time is checked first, then position:
    unknown station codes and stations without a position are dropped.
    """
    return tag_lines(parsed_lines(raw, order_col), station_positions(stations), dataset_id)


def load_station(raw: DataFrame, stations: DataFrame, dataset_id: int | None,
                 order_col: str = "line_no") -> DataFrame:
    """Signal rows of station lines; smallest line number per natural key.

    A station's code and the time determine the natural key, so lines are reduced by
    these two before they get the far wider columns of a signal.
    """
    first = timed_lines(raw, order_col).groupBy("station_code", "_ts").agg(F.min_by("_value", REF).alias("_value"))
    return tag_lines(first, station_positions(stations).distinct(), dataset_id).where(
        F.col(REASON).isNull()).select(*BATCH_COLUMNS)


# --- Wide seasonal well survey --------------------------------------------

def seasonal_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains 'monsoon' in any case, in file order."""
    return [c for c in df.columns if "monsoon" in c.lower()]


def unpivot_wells(raw: DataFrame, order_col: str = "row_no", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per well line and seasonal column; empty cells kept as NULL.

    Columns: row_no, well_id, latitude, longitude (raw text), season_label,
    raw_value, column_pos (position of the seasonal column), season_ts and
    token (the column's season date and id token), plus any ``carry``
    columns. The last two depend only on the column name, so Catalyst folds
    them to constants: they are computed once per column, not per cell.
    """
    seasons = seasonal_columns(raw)
    if not seasons:
        raise ValueError("no seasonal column (name containing 'monsoon') in the well survey")
    # One struct per cell; inline keeps NULL cells, and carries the column
    # position so that ties on row number resolve in file order.
    cells = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(name).alias("label"),
                               F.col(f"`{name}`").cast("string").alias("value"),
                               season_timestamp(F.lit(name)).alias("season_ts"),
                               label_token(F.lit(name)).alias("token"))
                      for i, name in enumerate(seasons)])
    return raw.select(
        F.col(order_col).alias("row_no"), F.col("well_id"),
        F.col("latitude").cast("string").alias("latitude"),
        F.col("longitude").cast("string").alias("longitude"), *carry,
        F.inline(cells)).select(
        "row_no", "well_id", "latitude", "longitude",
        F.col("label").alias("season_label"), F.col("value").alias("raw_value"),
        F.col("pos").alias(SUBORDER), "season_ts", "token", *carry)


def tag_wells(raw: DataFrame, dataset_id: int | None,
              source_reference: str = WELL_SOURCE_REFERENCE,
              order_col: str = "row_no") -> DataFrame:
    """Unpivot the well survey, parse each cell and tag drop reasons.

    Position is checked first (both coordinates must be numbers), then the
    season date from the column label. Coordinates are parsed once per well
    line, before the unpivot multiplies the rows.
    """
    lines = raw.select("*", number_from_stripped(strip_text("latitude")).alias("_lat"),
                       number_from_stripped(strip_text("longitude")).alias("_lon"))
    parsed = (unpivot_wells(lines, order_col, ("_lat", "_lon"))
              .select(F.col("row_no").alias(REF), F.col("season_label").alias(SEASON), F.col(SUBORDER),
                      F.coalesce(F.col("well_id"), F.lit("nan")).alias("_well"), "_lat", "_lon",
                      F.col("season_ts").alias("_ts"), "token",
                      number_from_stripped(strip_text("raw_value")).alias("_value")))
    plat, plon, pts = F.col("_lat"), F.col("_lon"), F.col("_ts")
    reason = (F.when(plat.isNull() | plon.isNull(), F.lit("position"))
              .when(pts.isNull(), F.lit("time")))
    source_id = F.concat(F.col("_well"), F.lit("_"), F.col("token"))
    tagged = parsed.select(
        F.col(REF), F.col(SEASON), F.col(SUBORDER), reason.alias(REASON),
        *_batch(pts, plat, plon, _geom(plon, plat), source_id, WELL_FEATURE,
                F.col("_value"), F.lit(source_reference), dataset_id, WELL_CONFIDENCE))
    return pin(tagged, REASON)


def load_wells(raw: DataFrame, dataset_id: int | None,
               source_reference: str = WELL_SOURCE_REFERENCE,
               order_col: str = "row_no") -> DataFrame:
    """Signal rows of the well survey; smallest row number per natural key."""
    ready = tag_wells(raw, dataset_id, source_reference, order_col).where(F.col(REASON).isNull())
    return first_signals(ready)


# --- Column and batch housekeeping -----------------------------------------

def empty_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> list[str]:
    """Columns of ``df`` with no value in any row (NULL or a missing-value token).

    One aggregate pass; columns in ``keep`` (those a load needs) are never
    reported, so a source whose readings are all missing still loads.
    """
    from tidemark.functions.text import is_missing_text
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    cols = [c for c in df.columns if c not in keep]
    if not cols:
        return []
    filled = df.agg(*[F.count_if(~is_missing_text(F.col(c)) if c in text else F.col(c).isNotNull()).alias(c)
                      for c in cols]).first()
    return [c for c in cols if filled[c] == 0]
