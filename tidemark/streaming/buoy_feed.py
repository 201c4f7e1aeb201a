"""Streaming normalisation of drifting-buoy rows in file order.

Rows land as Parquet files in ``row_no`` order. Within a micro-batch the
smallest row number of a natural key wins; across batches a key already
committed by an earlier batch (which held smaller row numbers) is
skipped, so the final table equals the batch load of the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.clock import wall_time_bounds
from tidemark.operators.normalize import load_drifting
from tidemark.schema import BATCH_COLUMNS, NATURAL_KEY, SIGNAL_SCHEMA
from tidemark.sources.store import SignalStore
from tidemark.streaming.sinks import exactly_once, landing_stream

BUOY_ROW_SCHEMA = T.StructType([T.StructField("row_no", T.LongType())] + [
    T.StructField(c, T.StringType()) for c in
    ("buoy_id", "year", "month", "day", "time", "latitude", "longitude", "water_temp", "air_temp")])

BUOY_SIGNAL_SCHEMA = T.StructType([f for f in SIGNAL_SCHEMA.fields if f.name in BATCH_COLUMNS])


def new_buoy_signals(batch: DataFrame, dataset_id: int, stored: DataFrame | None) -> DataFrame:
    rows = load_drifting(batch, dataset_id)
    if stored is None:
        return rows
    keys = stored.where(F.col("timestamp").between(*wall_time_bounds(rows, "timestamp")))
    return rows.join(keys.select(*NATURAL_KEY), NATURAL_KEY, "left_anti").select(*BATCH_COLUMNS)


def start_buoy_signals(spark: SparkSession, source: str, dataset_id: int, store: SignalStore,
                       checkpoint: str, table: str = "stream_buoy_signals", trigger: dict | None = None,
                       max_files_per_trigger: int | None = None):
    rows = landing_stream(spark, source, BUOY_ROW_SCHEMA, max_files_per_trigger)

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        return new_buoy_signals(batch, dataset_id, store.read_appends(table, BUOY_SIGNAL_SCHEMA))

    return (rows.writeStream.foreachBatch(exactly_once(store, table, transform))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
