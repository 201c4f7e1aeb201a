"""The signal store: stored tables plus atomically committed appends.

A table of the store is read as the union of an optional *base* (what
earlier loads left, for example a Parquet table) and every committed
append under ``<root>/<table>/``. An append is first written to a hidden
staging folder (its name starts with ``_``, which Spark's file listing
skips) and then renamed to ``commit=<id>``. A directory rename is a single
metadata operation on HDFS and local file systems, so readers see either
the whole batch or nothing, and a failed or killed job leaves only a
hidden folder behind.

The commit folders double as the progress log of a run: a restarted job
asks :meth:`SignalStore.is_committed` and skips what is already there.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.schema import REGISTRY_SCHEMA, SIGNAL_SCHEMA
from tidemark.sources.tables import conform_registry, conform_signals

_COMMIT_ID = re.compile(r"^[A-Za-z0-9._-]+$")


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for a location."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


class SignalStore:
    """Signals, registry and audit tables under one root folder."""

    SCHEMAS = {"signals": SIGNAL_SCHEMA, "registry": REGISTRY_SCHEMA}

    def __init__(self, spark: SparkSession, root: str,
                 base_signals: DataFrame | None = None,
                 base_registry: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = {"signals": base_signals, "registry": base_registry}

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def commit_dir(self, table: str, commit_id: str) -> str:
        return f"{self.table_dir(table)}/commit={commit_id}"

    def is_committed(self, table: str, commit_id: str) -> bool:
        return path_exists(self.spark, self.commit_dir(table, commit_id))

    def commit_ids(self, table: str) -> list[str]:
        """Ids of the committed appends of a table, in text order."""
        fs, p = hadoop_path(self.spark, self.table_dir(table))
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(name.removeprefix("commit=") for name in names if name.startswith("commit="))

    def read_appends(self, table: str, schema: T.StructType | None = None, before: str | None = None) -> DataFrame | None:
        """Every committed append of a table (with an id ``before`` this one), or None when there is none."""
        path = self.table_dir(table)
        if not self.commit_ids(table):
            return None
        reader = self.spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("commit", T.StringType())]))
        appends = reader.parquet(path)
        return (appends if before is None else appends.where(appends["commit"] < before)).drop("commit")

    def read_commit(self, table: str, commit_id: str) -> DataFrame:
        schema = self.SCHEMAS.get(table)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.commit_dir(table, commit_id))

    def _union(self, table: str, conform) -> DataFrame:
        schema = self.SCHEMAS[table]
        parts = []
        if self.base[table] is not None:
            parts.append(conform(self.base[table]))
        appended = self.read_appends(table, schema)
        if appended is not None:
            parts.append(conform(appended))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        return out

    def signals(self) -> DataFrame:
        """The signal table as readers see it now."""
        return self._union("signals", conform_signals)

    def registry(self) -> DataFrame:
        """The dataset registry as readers see it now."""
        return self._union("registry", conform_registry)

    def commit(self, table: str, df: DataFrame, commit_id: str) -> bool:
        """Write ``df`` as one atomic append. Returns False when already committed."""
        if not _COMMIT_ID.match(commit_id):
            raise ValueError(f"commit id must be path-safe: {commit_id!r}")
        final = self.commit_dir(table, commit_id)
        if path_exists(self.spark, final):
            return False
        staging = f"{self.table_dir(table)}/_staging-{commit_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(staging)
        fs, src = hadoop_path(self.spark, staging)
        _, dst = hadoop_path(self.spark, final)
        if not fs.rename(src, dst):
            # Another writer committed first; our staged copy is ours to remove.
            fs.delete(src, True)
            return False
        return True
