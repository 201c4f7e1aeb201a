"""Values at the edge of what times, coordinates and statistics can hold."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.functions.geo import wrap_longitude
from tidemark.functions.text import station_timestamp
from tidemark.plans.load import BatchInvalid, RawInputs, open_store, run_full_load
from tidemark.sources.tables import read_raw, read_signals


def _values(spark, column, values):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    return [r[0] for r in rows.select(column).collect()]


def test_seconds_are_cut_not_rounded(spark):
    row = spark.sql("SELECT '2024-01-01 10:20:59.9999999' AS t").select(station_timestamp("t")).first()
    assert row[0] == dt.datetime(2024, 1, 1, 10, 20, 59, 999999)


def test_longitudes_in_range_are_unchanged(spark):
    assert _values(spark, wrap_longitude(F.col("v")), [126.02, -180.0, 180.0, 190.0]) == [126.02, -180.0, -180.0, -170.0]


def test_second_load_appends_nothing_in_any_driver_zone(small_dir):
    code = f"""
import tempfile
from tidemark.session import build_session
from tidemark.plans.load import append_new_signals, load_drifting
from tidemark.sources.tables import read_raw, read_signals
from tidemark.schema import BATCH_COLUMNS
s = build_session("local[2]", shuffle_partitions=2, extra_conf={{"spark.checkpoint.dir": tempfile.mkdtemp()}})
batch = load_drifting(read_raw(s, {small_dir!r}, "buoy_tracks"), 1).select(*BATCH_COLUMNS)
rows, _ = append_new_signals(s, batch, read_signals(s, {small_dir!r}), "2026-01-01 00:00:00")
stored = read_signals(s, {small_dir!r}).unionByName(rows)
print("again", append_new_signals(s, batch, stored, "2026-01-02 00:00:00")[0].count())
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=root, timeout=300,
                          env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": root})
    assert "again 0" in done.stdout, done.stderr[-2000:]


def test_failed_load_writes_only_its_violations(spark, small_dir):
    store = open_store(spark, small_dir, tempfile.mkdtemp())
    raw = RawInputs.from_tables(spark, small_dir)
    # Made up for this test: a provenance text longer than the table allows.
    raw.stations = raw.stations.withColumn("source_reference", F.repeat(F.lit("x"), 5000))
    before = store.registry().count(), store.signals().count()
    with pytest.raises(BatchInvalid):
        run_full_load(spark, store, raw, "2026-03-01 00:00:00")
    assert (store.registry().count(), store.signals().count()) == before
    assert os.listdir(store.table_dir("violations"))


LINE = "2024-01-01 00:00:00"
