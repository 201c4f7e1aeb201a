"""CSV sources and the committed store."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from tidemark.sources.store import SignalStore


def test_store_commits_are_atomic_and_idempotent(spark):
    store = SignalStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    assert store.commit("t", df, "c1") is True
    assert store.commit("t", df, "c1") is False
    assert store.is_committed("t", "c1") and not store.is_committed("t", "c2")
    assert store.read_appends("t").count() == 10
    hidden = [n for n in os.listdir(store.table_dir("t")) if n.startswith("_")]
    assert hidden == []
