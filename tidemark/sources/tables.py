"""Readers for the raw inputs and the stored tables.

Raw inputs are read with every field as text, because the jobs parse
dirty cells themselves; the file-order column (``row_no`` / ``line_no``)
stays a number so it can order rows. Stored tables are read with their
declared schema so the column types never drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import REGISTRY_COLUMNS, SIGNAL_COLUMNS, SIGNAL_SCHEMA, REGISTRY_SCHEMA
from tidemark.session import table_path

RAW_ORDER_COLUMNS = {"buoy_tracks": "row_no", "well_levels": "row_no", "station_readings": "line_no"}


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan over every core when it arrives in fewer splits than cores.

    A table stored as one large file with a single row group is read by a
    single task, which then also runs every per-row expression up to the
    first shuffle. When the scan has fewer partitions than the default
    parallelism, the rows are spread by hashing ``key`` (a unique row
    number, so a retried task gets the same rows without the local sort a
    round-robin repartition needs); tables that already arrive in many
    splits (the normal case at scale) are left alone. Filters and column
    pruning still reach the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, F.col(key)) if key else df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def as_text(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast every column to text except the ones in ``keep``."""
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw input table with every field as text (file-order and arrival columns kept).

    Raw rows go through regular-expression parsing, so the scan is spread
    over the cores when it arrives in too few splits.
    """
    keep = tuple(c for c in (RAW_ORDER_COLUMNS.get(name), "received_at") if c)
    return spread(as_text(read_table(spark, tables_dir, name), keep), RAW_ORDER_COLUMNS.get(name))


def conform_signals(df: DataFrame) -> DataFrame:
    """Select the twelve signal columns with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SIGNAL_SCHEMA.fields])


def conform_registry(df: DataFrame) -> DataFrame:
    """Select the registry columns with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTRY_SCHEMA.fields])


def read_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored signal table of a folder of tables."""
    return read_table(spark, tables_dir, "marine_signals").select(*SIGNAL_COLUMNS)


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset registry of a folder of tables."""
    return read_table(spark, tables_dir, "dataset_registry").select(*REGISTRY_COLUMNS)
