"""From raw documents to token ids, in five stages.

Toxic documents go, one document of each near-duplicate group stays, personal
data is replaced by its kind, sources are mixed to their target weights, and
the result is tokenised. Every stage works on all that the one before kept and
is written out in full before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, mixing, near_duplicates, personal_data, toxicity
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit_on_tables(spark, docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.with_toxicity(docs, model, toxicity="_toxicity")
    return scored.where(F.col("_toxicity.score") < 0.5).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new length."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document. Columns: doc_id, source, ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
    return byte_pairs.encode(docs.select("doc_id", "source", "text"), ranks).select("doc_id", "source", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
