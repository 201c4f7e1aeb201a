"""Track and survey analytics against straightforward per-group Python versions."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import vincenty_m
from tidemark.plans import stations, wells
from tidemark.sources.tables import read_raw


def _sessions(fixes, gap_h):
    by_buoy = defaultdict(list)
    for f in fixes:
        by_buoy[f["buoy_id"]].append(f)
    out = set()
    for b, fs in by_buoy.items():
        fs.sort(key=lambda f: f["timestamp"])
        start, n, km = None, 0, 0.0
        for i, f in enumerate(fs):
            if i == 0 or f["timestamp"] - fs[i - 1]["timestamp"] > dt.timedelta(hours=gap_h):
                if start is not None:
                    out.add((b, start, fs[i - 1]["timestamp"], n, round(km, 6)))
                start, n, km = f["timestamp"], 0, 0.0
            else:
                km += vincenty_m(fs[i - 1]["latitude"], fs[i - 1]["longitude"], f["latitude"], f["longitude"]) / 1000
            n += 1
        out.add((b, start, fs[-1]["timestamp"], n, round(km, 6)))
    return out


def test_top_k_wells_matches_full_sort(spark, small_dir):
    survey = wells.normalized_survey(spark, small_dir)
    rows = [r for r in survey.collect() if r.normalized_value is not None]
    want = []
    for ts in {r.timestamp for r in rows}:
        season = sorted((r for r in rows if r.timestamp == ts),
                        key=lambda r: (-r.normalized_value, r.source_id, r.latitude, r.longitude))[:3]
        want += [(ts, i + 1, r.source_id) for i, r in enumerate(season)]
    got = [(r.timestamp, r.rank, r.source_id) for r in wells.deepest_wells_per_season(survey, 3).collect()]
    assert sorted(got) == sorted(want)


def test_forecast_beats_last_value_on_held_out_year(spark, small_dir):
    from pyspark.sql import functions as F
    survey = wells.normalized_survey(spark, small_dir)
    train = survey.where(F.year("timestamp") < 2022)
    test = {(r.source_id.rsplit("_", 2)[0], r.latitude, r.longitude,
             "premonsoon" if r.timestamp.month == 6 else "postmonsoon"): r.normalized_value
            for r in survey.where((F.year("timestamp") == 2022) & F.col("normalized_value").isNotNull()).collect()}
    fc = {(r.well_id, r.latitude, r.longitude, r.season): r for r in
          wells.groundwater_level_forecast(train).collect()}
    assert fc and all(r.target_date.year == 2022 for r in fc.values())
    last = {}
    for r in train.where(F.col("normalized_value").isNotNull()).orderBy("timestamp").collect():
        last[(r.source_id.rsplit("_", 2)[0], r.latitude, r.longitude,
              "premonsoon" if r.timestamp.month == 6 else "postmonsoon")] = r.normalized_value
    pairs = [(fc[k].predicted_level, last[k], v) for k, v in test.items() if k in fc and k in last]
    assert len(pairs) > 10
    err_model = sum(abs(p - v) for p, _, v in pairs) / len(pairs)
    err_last = sum(abs(lv - v) for _, lv, v in pairs) / len(pairs)
    assert err_model <= err_last * 1.05


def test_feed_backlog_against_pandas(spark, small_dir):
    import pandas as pd
    from tidemark.functions.text import station_timestamp
    raw = read_raw(spark, small_dir, "station_readings")
    parsed = raw.select("station_code", "line_no", "received_at",
                        station_timestamp("timestamp").alias("ts")).toPandas()
    parsed = parsed[parsed["ts"].notna()].drop_duplicates("line_no")
    parsed["date"] = parsed["ts"].dt.date
    late = parsed[parsed["received_at"] >= pd.to_datetime(parsed["date"]) + pd.Timedelta(days=1)]
    want = {k: len(g) for k, g in late.groupby(["station_code", "date"])}
    got = {(r.station_code, r.date): r.late_lines for r in stations.station_feed_backlog_job(spark, small_dir).collect()}
    assert got == want


def test_feed_backlog_sorts_no_lines(spark):
    lines = spark.createDataFrame(
        [("S", 1, "2024-03-01 23:00:00", "2024-03-02 01:00:00"), ("S", 1, "2024-03-01 23:00:00", "2024-03-02 02:00:00")],
        "station_code string, line_no long, timestamp string, received_at string").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    backlog = stations.station_feed_backlog(lines)
    assert [(r.late_lines, r.max_delay_minutes) for r in backlog.collect()] == [(1, 120.0)]
    assert "SortAggregate" not in backlog._jdf.queryExecution().executedPlan().toString()
