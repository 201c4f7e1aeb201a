"""Live buoy fixes paired with readings of their nearest station at about the same time.

Two streams feed the pairs. The first gives every landed buoy row its nearest station and
commits it to a side table. The second joins that table with the landed station lines.
Both sides wait for as long as the stream lives, because a partner may arrive at any time
later. They wait in tables of the store, not in the memory of tasks: each micro-batch adds
its own rows there and is joined with the earlier ones. Joins go by station and half hour,
so a station that sends a third of all lines is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.clock import micros_between, wall_time_bounds
from tidemark.operators.ids import stable
from tidemark.operators.nearest import nearest_points
from tidemark.operators.normalize import REASON, REF, tag_drifting, tag_station
from tidemark.sources.store import SignalStore
from tidemark.streaming.buoy_feed import BUOY_ROW_SCHEMA
from tidemark.streaming.sinks import batch_commit_id, committed_stream, exactly_once, landing_stream
from tidemark.streaming.station_feed import STATION_LINE_SCHEMA

MINUTES_APART = 30
_REACH = MINUTES_APART * 60_000_000

PLACED_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()), T.StructField("buoy_id", T.StringType()),
    T.StructField("buoy_time", T.TimestampNTZType()), T.StructField("buoy_temp", T.DoubleType()),
    T.StructField("station_code", T.StringType())])
READING_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("station_code", T.StringType()),
    T.StructField("station_time", T.TimestampNTZType()), T.StructField("station_temp", T.DoubleType())])
PAIR_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("buoy_id", T.StringType()), T.StructField("station_code", T.StringType()),
    T.StructField("buoy_time", T.TimestampNTZType()), T.StructField("station_time", T.TimestampNTZType()),
    T.StructField("difference", T.DoubleType())])


def _measured(tagged: DataFrame) -> DataFrame:
    """Rows that a load accepts and that have a water temperature."""
    return tagged.where(F.col(REASON).isNull() & F.col("normalized_value").isNotNull())


def placed_fixes(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Usable buoy rows with the code of their nearest station."""
    fixes = stable(_measured(tag_drifting(rows, None)).select(
        F.col(REF).alias("row_no"), "buoy_id", F.col("timestamp").alias("buoy_time"),
        F.col("normalized_value").alias("buoy_temp"), "latitude", "longitude"))
    nearest = nearest_points(fixes, stations, "station_code", 1)
    return fixes.join(nearest, ["latitude", "longitude"]).select(*PLACED_SCHEMA.names)


def start_placed_fixes(spark: SparkSession, source: str, stations: DataFrame, store: SignalStore, checkpoint: str,
                       table: str = "stream_placed_fixes", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Give landing buoy rows their nearest station, each row exactly once."""
    rows = landing_stream(spark, source, BUOY_ROW_SCHEMA, max_files_per_trigger)
    return (rows.writeStream.foreachBatch(exactly_once(store, table, lambda batch, _: placed_fixes(batch, stations)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _slot(time: Column) -> Column:
    return F.floor(micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time) / _REACH)


def readings_of(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Station lines that can have partners, each line number once."""
    return _measured(tag_station(lines, stations, None)).select(
        F.col(REF).alias("line_no"), "station_code", F.col("timestamp").alias("station_time"),
        F.col("normalized_value").alias("station_temp")).dropDuplicates(["line_no"])


def pairs_of(fixes: DataFrame, readings: DataFrame) -> DataFrame:
    """Placed fixes with the readings of their station at most half an hour away.

    A reading lies in one slot of half an hour; a fix looks for it there and in the slots beside it.
    """
    slot = _slot(F.col("buoy_time"))
    looking = fixes.withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1)))
    return looking.join(readings.withColumn("slot", _slot(F.col("station_time"))), ["station_code", "slot"]).where(
        F.abs(micros_between(F.col("buoy_time"), F.col("station_time"))) <= _REACH).withColumn(
        "difference", F.col("buoy_temp") - F.col("station_temp")).select(*PAIR_SCHEMA.names)


def _near_in_time(waiting: DataFrame, time: str, new: DataFrame, new_time: str) -> DataFrame:
    """Waiting rows in the time span of new ones, half an hour more on both sides."""
    first, last = wall_time_bounds(new, new_time)
    return waiting.where(F.col(time).between(F.timestamp_add("MINUTE", F.lit(-MINUTES_APART), first),
                                             F.timestamp_add("MINUTE", F.lit(MINUTES_APART), last)))


def start_pairs(spark: SparkSession, source: str, stations: DataFrame, store: SignalStore, checkpoint: str,
                placed: str = "stream_placed_fixes", table: str = "stream_feed_pairs",
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every pair of a placed fix and a landing station line to ``table``, exactly once.

    The rows of both sides wait in ``<table>_fixes`` and ``<table>_readings``.
    """
    fixes = committed_stream(spark, store, placed, PLACED_SCHEMA, max_files_per_trigger)
    lines = landing_stream(spark, source, STATION_LINE_SCHEMA, max_files_per_trigger)
    both = fixes.select(F.struct(*PLACED_SCHEMA.names).alias("fix")).unionByName(
        lines.select(F.struct(*STATION_LINE_SCHEMA.names).alias("line")), allowMissingColumns=True)

    def new_pairs(batch: DataFrame, batch_id: int) -> DataFrame:
        commit = batch_commit_id(batch_id)
        # A batch that is repeated after a stop finds what it stored, and only counts earlier batches as waiting.
        store.commit(f"{table}_fixes", batch.where(F.col("fix").isNotNull()).select("fix.*"), commit)
        new_fixes = store.read_commit(f"{table}_fixes", commit)
        old_fixes = store.read_appends(f"{table}_fixes", PLACED_SCHEMA, before=commit)
        old_readings = store.read_appends(f"{table}_readings", READING_SCHEMA, before=commit)
        readings = readings_of(batch.where(F.col("line").isNotNull()).select("line.*"), stations)
        if batch_id and old_readings is not None:
            readings = readings.join(old_readings.select("line_no"), "line_no", "left_anti")
        store.commit(f"{table}_readings", readings.select(*READING_SCHEMA.names), commit)
        new_readings = store.read_commit(f"{table}_readings", commit)
        pairs = pairs_of(new_fixes, new_readings)
        if batch_id:
            if old_readings is not None:
                pairs = pairs.unionByName(pairs_of(new_fixes, _near_in_time(
                    old_readings, "station_time", new_fixes, "buoy_time")))
            pairs = pairs.unionByName(pairs_of(_near_in_time(old_fixes, "buoy_time", new_readings, "station_time"), new_readings))
        return pairs

    return (both.writeStream.foreachBatch(exactly_once(store, table, new_pairs))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
