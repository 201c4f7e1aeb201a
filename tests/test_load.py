"""The full load run: ids, rerun safety, resume after a stop, counts and summary."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.ids import assign_ids
from tidemark.operators.registry import SourceDescriptor, register_datasets
from tidemark.plans import load
from tidemark.schema import NATURAL_KEY
from tidemark.sources.tables import read_registry, read_signals

TS = "2026-02-01 00:00:00"


def _store(spark, d):
    return load.open_store(spark, d, tempfile.mkdtemp(prefix="store-"))


def test_assign_ids_dense_after_maximum(spark):
    df = spark.range(0, 1000).repartition(7).withColumn("x", F.col("id") * 2)
    out = assign_ids(df, 41).collect()
    assert sorted(r.signal_id for r in out) == list(range(42, 1042))


def test_register_datasets_rules(spark, small_dir):
    reg = read_registry(spark, small_dir)
    top = reg.agg(F.max("dataset_id")).first()[0]
    descs = [SourceDescriptor("A"), SourceDescriptor(None), SourceDescriptor("B", trust_level="High"),
             SourceDescriptor("x" * 201), SourceDescriptor("C", "2.0", "daily", "low", "n")]
    rows, rejected = register_datasets(spark, reg, TS, descs)
    got = sorted(map(tuple, rows.collect()))
    assert [r[:5] for r in got] == [(top + 1, "A", "1.0", "unknown", "medium"),
                                    (top + 2, "C", "2.0", "daily", "low")]
    assert len(rejected) == 3


def test_full_load_then_rerun_appends_nothing(spark, small_dir):
    store = _store(spark, small_dir)
    raw = load.RawInputs.from_tables(spark, small_dir)
    stored = read_signals(spark, small_dir)
    top = stored.agg(F.max("signal_id")).first()[0]
    first = load.run_full_load(spark, store, raw, TS).collect()
    assert first, "a first load appends signals"
    ids = sorted(r.signal_id for r in first)
    assert ids == list(range(top + 1, top + 1 + len(first)))
    keys = {tuple(r[k] for k in NATURAL_KEY) for r in first}
    assert len(keys) == len(first)
    stored_keys = {tuple(r[k] for k in NATURAL_KEY) for r in stored.collect() if r.source_id is not None}
    assert not keys & stored_keys
    assert {str(r.created_at) for r in first} == {TS}
    # A second run with the same inputs registers three more datasets but appends nothing.
    second = load.run_full_load(spark, store, raw, "2026-02-02 00:00:00").collect()
    assert second == []
    assert store.registry().count() == read_registry(spark, small_dir).count() + 6
    summary = {r.dataset_name: r.inserted for r in
               store.read_commit("load_summary", load.run_id_for(TS)).collect()}
    assert summary["TOTAL"] == len(first)
    assert summary["TOTAL"] == summary["drifting_buoy"] + summary["met_buoy_51001"] + summary["groundwater"]


@pytest.mark.parametrize("stops", [("register",), ("batch",), ("append",), ("audit",),
                                   ("register", "batch", "append")])
def test_resume_equals_uninterrupted(spark, small_dir, stops):
    raw = load.RawInputs.from_tables(spark, small_dir)
    clean = load.run_full_load(spark, _store(spark, small_dir), raw, TS).drop("signal_id")
    store = _store(spark, small_dir)
    for step in stops:
        with pytest.raises(load.LoadInterrupted):
            load.run_full_load(spark, store, raw, TS, stop_after=step)
    resumed = load.run_full_load(spark, store, raw, TS).drop("signal_id")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, clean.collect()))
    assert store.registry().count() == read_registry(spark, small_dir).count() + 3


def test_stage_counts_laws(spark, small_dir):
    counts = {(r.source, r.stage): r.row_count for r in load.load_stage_counts_job(spark, small_dir).collect()}
    for s in ("drifting", "station", "wells"):
        total = counts[(s, "unpivoted")] if s == "wells" else counts[(s, "raw")]
        assert total == counts[(s, "no_time")] + counts[(s, "no_position")] + counts[(s, "ready")]
        assert counts[(s, "ready")] == (counts[(s, "duplicates")] + counts[(s, "already_stored")]
                                        + counts[(s, "inserted")])
    assert counts[("wells", "unpivoted")] == counts[("wells", "raw")] * counts[("wells", "seasonal_columns")]


def test_append_new_signals_error_mode(spark, small_dir):
    stored = read_signals(spark, small_dir)
    batch = load.load_drifting(load.read_raw(spark, small_dir, "buoy_tracks"), 99)
    rows, conflicts = load.append_new_signals(spark, batch, stored, TS, on_conflict="error")
    if conflicts.count():
        assert rows.count() == 0
    skip_rows, _ = load.append_new_signals(spark, batch, stored, TS)
    assert skip_rows.count() == batch.count() - conflicts.count()


def test_changed_readings_are_stored_keys_with_other_values(spark, small_dir):
    got = load.changed_readings_report_job(spark, small_dir).collect()
    for r in got:
        assert r.stored_value != r.batch_value


def test_load_writes_quarantine_matching_stage_counts(spark, small_dir):
    store = _store(spark, small_dir)
    load.run_full_load(spark, store, load.RawInputs.from_tables(spark, small_dir), TS)
    run = load.run_id_for(TS)
    counts = {(r.source, r.stage): r.row_count for r in store.read_commit("stage_counts", run).collect()}
    q = store.read_commit("quarantine", run).groupBy("source", "reason").count().collect()
    got = {(r.source, r.reason): r["count"] for r in q}
    for s in ("drifting", "station", "wells"):
        assert got.get((s, "time"), 0) == counts[(s, "no_time")]
        assert got.get((s, "position"), 0) == counts[(s, "no_position")]
        assert got.get((s, "duplicate"), 0) == counts[(s, "duplicates")]


def test_interrupted_loads_never_share_dataset_ids(spark, small_dir):
    store = _store(spark, small_dir)
    raw = load.RawInputs.from_tables(spark, small_dir)
    with pytest.raises(load.LoadInterrupted):
        load.run_full_load(spark, store, raw, TS, stop_after="register")
    load.run_full_load(spark, store, raw, "2026-02-03 00:00:00")
    load.run_full_load(spark, store, raw, TS)
    registered = store.registry()
    assert registered.count() == registered.select("dataset_id").distinct().count()
    assert registered.count() == read_registry(spark, small_dir).count() + 6


def test_restart_uses_the_kept_batch_and_leaves_out_what_others_stored(spark, small_dir):
    store = _store(spark, small_dir)
    raw = load.RawInputs.from_tables(spark, small_dir)
    with pytest.raises(load.LoadInterrupted):
        load.run_full_load(spark, store, raw, TS, stop_after="batch")
    assert store.is_committed("batch", load.run_id_for(TS))
    other = load.run_full_load(spark, store, raw, "2026-02-03 00:00:00")
    assert not other.isEmpty()
    assert load.run_full_load(spark, store, raw, TS).isEmpty()
