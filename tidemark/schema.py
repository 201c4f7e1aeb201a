"""Schemas, natural key and per-source constants of the signal model.

A *signal* is one measurement at one place and time, in long format, with
``feature_type`` naming what was measured. A *registration* is one
provenance row per load of a source.
"""

from __future__ import annotations

from pyspark.sql import types as T

GEOM_TYPE = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

# The twelve stored signal columns, in table order.
SIGNAL_SCHEMA = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("geom", GEOM_TYPE),
    T.StructField("feature_type", T.StringType()),
    T.StructField("normalized_value", T.DoubleType()),
    T.StructField("source_reference", T.StringType()),
    T.StructField("dataset_id", T.IntegerType()),
    T.StructField("confidence_score", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
SIGNAL_COLUMNS = [f.name for f in SIGNAL_SCHEMA.fields]

# The ten columns a normaliser produces (no id, no load time yet).
BATCH_COLUMNS = [c for c in SIGNAL_COLUMNS if c not in ("signal_id", "created_at")]

REGISTRY_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("update_frequency", T.StringType()),
    T.StructField("trust_level", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
])
REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]

# A signal is identified by where, when and what it measured, and by the
# source row it came from. The dataset and the value are not part of it.
NATURAL_KEY = ["source_id", "timestamp", "latitude", "longitude", "feature_type"]

# Feature names stamped by the three normalisers.
DRIFTING_FEATURE = "drifting_buoy_reading"
STATION_FEATURE = "meteorological_buoy_reading"
WELL_FEATURE = "groundwater_level"

# Rule-based confidence per source (a per-source constant, independent of trust).
DRIFTING_CONFIDENCE = 0.8
STATION_CONFIDENCE = 0.85
WELL_CONFIDENCE = 0.9

# Default provenance texts.
DRIFTING_SOURCE_REFERENCE = "NOAA Drifting Buoy"
WELL_SOURCE_REFERENCE = "ATAL JAL Disclosed Ground Water Level India 2015-2022"

# Registry constraint limits (characters).
MAX_SOURCE_LENGTH = 200
MAX_SCHEMA_VERSION_LENGTH = 20
MAX_UPDATE_FREQUENCY_LENGTH = 50
MAX_SOURCE_ID_LENGTH = 200
MAX_SOURCE_REFERENCE_LENGTH = 200
MAX_FEATURE_TYPE_LENGTH = 100
TRUST_LEVELS = ("high", "medium", "low")

# Text that CSV readers treat as a missing cell (the pandas default NA set).
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
