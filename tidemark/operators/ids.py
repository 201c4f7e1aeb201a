"""Dense, increasing surrogate ids without moving the data to one task.

A global ``row_number()`` would sort the whole batch in a single task.
Instead the batch is checkpointed (so every read sees the same rows in
the same partitions), each partition is counted, and a row's id is

    start + rows in earlier partitions + position inside its partition.

Only the per-partition counts (one row per partition) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import shared_dir

_POSITION_MASK = (1 << 33) - 1


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def assign_ids(df: DataFrame, start_after: int, column: str = "signal_id",
               already_stable: bool = False) -> DataFrame:
    """Add ``column`` holding ``start_after + 1 ... start_after + n``, each once."""
    spark: SparkSession = df.sparkSession
    base = df if already_stable else stable(df)
    tagged = base.withColumns({
        "_pid": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)),
    })
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    out = tagged.join(F.broadcast(offset_df), "_pid")
    ident = F.lit(int(start_after)).cast("long") + F.lit(1) + F.col("_offset") + F.col("_pos")
    return out.select(ident.alias(column), *[F.col(c) for c in df.columns])


def max_signal_id(signals: DataFrame) -> int:
    """Largest stored signal id, 0 for an empty table."""
    value = signals.agg(F.max("signal_id").alias("m")).first()["m"]
    return int(value) if value is not None else 0
