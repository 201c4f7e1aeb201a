"""Plan properties that keep the queries scalable, checked on every read-only batch query."""

import re

import pytest

from tidemark.plans import registry_reports, signal_reports, sites, spatial, stations, wells

JOBS = [getattr(m, n) for m in (signal_reports, registry_reports, spatial, wells, stations)
        for n in sorted(dir(m)) if n.endswith("_job")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_side_and_partitioned(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    # A window must always be partitioned: "Window [..], [<partition keys>], [<order>]".
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), "unpartitioned window"


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(signal_reports.daily_volume_job(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert schema == "timestamp:timestamp_ntz"


def test_grid_aggregates_partially_before_shuffle(spark, small_dir):
    plan = _plan(signal_reports.density_grid_job(spark, small_dir))
    assert "partial_count" in plan and "partial_avg" in plan


def test_window_check_sees_windows(spark, small_dir):
    plan = _plan(wells.deepest_wells_per_season_job(spark, small_dir))
    keys = [m.group(1) for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan)]
    assert len(keys) >= 2 and all(k.strip() for k in keys)


def test_few_valued_keys_do_not_shuffle_readings(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        for job in (signal_reports.feature_outliers_job, sites.seasonal_anomaly_scores_job):
            joins = re.findall(r"(\w+Join) \[feature_type#\d+(?:, month_of_year#\d+)?\]", _plan(job(spark, small_dir)))
            assert joins and set(joins) == {"BroadcastHashJoin"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
