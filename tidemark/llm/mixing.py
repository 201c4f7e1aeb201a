"""Mixing sources to target weights by repeating documents.

Sources get shares of the total size by weight. A source's share may not call
for more than ``MOST_REPEATS`` copies of it; what it cannot take is shared
among the others by weight, until none is above its limit. A source's rate is
its target divided by its size. Each document is taken floor(rate) times, plus
once more with a probability equal to the rest, decided by a hash of its id and
text, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import whole_text
from tidemark.operators.ids import assign_ids
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

MOST_REPEATS = 3
SEED = 20240517


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    bare = F.regexp_replace(whole_text(text), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.regexp_replace(bare, r"[\x20\x09-\x0D]+", "")).cast("long")


def cycling_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by position from 1."""
    return ((position - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weights: Callable[[Column], Column] = cycling_weights) -> DataFrame:
    """Targets for sources, one row each, with columns source, source_size.

    The weight of a source follows from its position when sources are sorted
    by code point, null last. The result adds ``target``. Sources of size 0
    have the target 0. The level at which sources are filled is found from a
    few sums over the table; only those sums reach the driver.
    """
    ordered = assign_ids(sizes.orderBy(F.col("source").asc_nulls_last()), 0, "_position")
    weighed = ordered.withColumns({"_weight": weights(F.col("_position")),
                                   "_most": F.col("source_size") * float(MOST_REPEATS)})
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    full, level = -1, 0.0
    while True:
        at_limit = F.col("_most") <= F.col("_weight") * level
        taken, open_weight, now_full = weighed.agg(
            F.sum(F.when(at_limit, F.col("_most")).otherwise(0.0)),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("_weight"))),
            F.sum(at_limit.cast("long"))).first()
        if now_full is None or now_full == full or not open_weight:
            break
        full, level = now_full, (total - taken) / open_weight
    target = F.least(F.col("_most"), F.col("_weight") * level)
    return weighed.select("source", "source_size", target.alias("target"))


def with_copies(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``df`` with the columns size, source_size, target and copies.

    Every row stays; ``copies`` says how often the mix takes it (0 to 3).
    Columns of these names are replaced. Rows with a null source form a source
    of their own; texts without words have the size 0 and follow the rate of
    their source. Rows that share a key, or have none, are decided by their texts.
    """
    spark = df.sparkSession
    sized = df.drop("size", "source_size", "target", "copies").withColumn("size", word_count(text))
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    # Written out, the targets have a known size: Spark broadcasts them if they are small enough.
    path = new_work_dir(spark, "mixing-targets")
    source_targets(totals).write.parquet(path)
    targets = spark.read.parquet(path).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.pmod(F.xxhash64(F.col(key), F.col(text), F.lit(SEED)), F.lit(1 << 52)) / float(1 << 52)
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")
    return (sized.join(targets, F.col(source).eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("copies", copies.cast("int")))


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed table: each row of ``df`` as often as the mix takes it."""
    counted = with_copies(df, key, text, source)
    return (counted.where(F.col("copies") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*df.columns))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the mix takes each document.

    Columns: doc_id; size in words; source_size and target of its source;
    taken, the words that the mix takes of it, repeats counted.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return with_copies(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
