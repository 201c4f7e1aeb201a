"""Each query with reference SQL returns what that SQL returns, on real and odd tables."""

import pytest
from tidemark.plans import  signal_reports, stations


def test_ordered_reports_are_ordered(spark, small_dir):
    grid = signal_reports.density_grid_job(spark, small_dir).collect()
    counts = [r.signal_count for r in grid]
    assert counts == sorted(counts, reverse=True)
    trend = [(r.feature_type, r.month) for r in signal_reports.monthly_trend_job(spark, small_dir).collect()]
    assert trend == sorted(trend)
    days = [r.date for r in signal_reports.daily_volume_job(spark, small_dir).collect()]
    assert days == sorted(days)


def test_reporting_gaps_against_pandas(spark, small_dir):
    from tidemark.plans.registry_reports import CADENCE_MINUTES, registration_reporting_gaps_job
    from tidemark.sources.tables import read_registry, read_signals
    reg = read_registry(spark, small_dir).toPandas()
    sig = read_signals(spark, small_dir).select("dataset_id", "timestamp").toPandas()
    want = set()
    for _, r in reg.iterrows():
        cad = CADENCE_MINUTES.get(r.update_frequency)
        if cad is None:
            continue
        ts = sorted(set(sig[sig.dataset_id == r.dataset_id]["timestamp"]))
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() / 60 > 3 * cad:
                want.add((r.dataset_id, a, b))
    got = {(x.dataset_id, x.gap_start, x.gap_end) for x in registration_reporting_gaps_job(spark, small_dir).collect()}
    assert got == want
