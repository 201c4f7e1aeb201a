"""Registering sources: one provenance row per load of a source.

A registration is appended even when the source is already known: each
load run is its own dataset, so the registry records every run and a
registration without signals stays visible in overviews.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import MAX_SOURCE_LENGTH, REGISTRY_SCHEMA, TRUST_LEVELS


@dataclass(frozen=True)
class SourceDescriptor:
    """What a load run declares about one source. Omitted fields take defaults."""
    source: str | None
    schema_version: str = "1.0"
    update_frequency: str = "unknown"
    trust_level: str = "medium"
    notes: str = ""

    def problems(self) -> list[str]:
        out = []
        if self.source is None:
            out.append("source is required")
        elif len(self.source) > MAX_SOURCE_LENGTH:
            out.append(f"source longer than {MAX_SOURCE_LENGTH} characters")
        if self.trust_level not in TRUST_LEVELS:
            out.append("trust_level must be exactly high, medium or low")
        return out


# The three sources of a full load run, in registration order.
DEFAULT_SOURCES = (
    SourceDescriptor("NOAA Drifting Buoy - Korean Waters", "1.0", "hourly", "high"),
    SourceDescriptor("NOAA NDBC Station 51001 - NW Hawaii", "1.0", "10-minutely", "high"),
    SourceDescriptor("ATAL JAL Disclosed Ground Water Level India 2015-2022", "1.0",
                     "seasonal (pre/post monsoon)", "medium"),
)


def split_descriptors(descriptors) -> tuple[list[SourceDescriptor], list[tuple[SourceDescriptor, list[str]]]]:
    """Accepted descriptors in order, and rejected ones with their problems."""
    accepted, rejected = [], []
    for d in descriptors:
        problems = d.problems()
        if problems:
            rejected.append((d, problems))
        else:
            accepted.append(d)
    return accepted, rejected


def register_datasets(spark: SparkSession, registry: DataFrame, load_ts: str,
                      descriptors=DEFAULT_SOURCES) -> tuple[DataFrame, list]:
    """New registry rows for the accepted descriptors, and the rejected ones.

    ``dataset_id`` continues after the largest existing id in descriptor
    order; ``ingested_at`` is the run's load time. Existing rows are not
    touched; the caller appends the returned rows.
    """
    accepted, rejected = split_descriptors(descriptors)
    rows = [(i + 1, d.source, d.schema_version, d.update_frequency, d.trust_level, d.notes)
            for i, d in enumerate(accepted)]
    new = spark.createDataFrame(rows, "pos int, source string, schema_version string, "
                                      "update_frequency string, trust_level string, notes string")
    top = registry.agg(F.coalesce(F.max("dataset_id"), F.lit(0)).alias("m"))
    out = new.select(
        (top.scalar() + F.col("pos")).cast("int").alias("dataset_id"),
        "source", "schema_version", "update_frequency", "trust_level",
        F.lit(load_ts).cast("timestamp_ntz").alias("ingested_at"), "notes")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields]), rejected

