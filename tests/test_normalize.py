"""Normalisers on small hand-made raw files, including the awkward rows.

The rows below are made up for the tests; they mimic the raw shapes of a
drifting-buoy file, a station feed and a wide well survey.
"""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import normalize
from tidemark.operators.normalize import (
    REASON, load_drifting, load_station, load_wells, tag_drifting, tag_station, tag_wells,
)
from tidemark.plans.load import RawInputs, quarantine, unpivot_well_seasons

DRIFT_COLS = "row_no long, buoy_id string, year string, month string, day string, time string, " \
             "latitude string, longitude string, water_temp string, air_temp string"
DRIFT_ROWS = [
    (0, "B1", "2026", "3", "15", "1400", "37.24", "126.02", "5.4", "MM"),
    (1, "B1", "2026", "3", "15", "1300", "37.24", "126.02", "5.5", None),
    (2, "B1", "2026", "3", "15", "30", "37.24", "126.02", "MM", None),
    (3, "B1", "2026", "3", "15", "1400", "37.24", "126.02", "9.9", None),
    (4, "B1", "2026", "3", "15", "2400", "37.24", "126.02", "5.0", None),
    (5, "B1", "2026", "3", "15", "1260", "37.24", "126.02", "5.0", None),
    (6, "B1", "2026", "2", "30", "100", "37.24", "126.02", "5.0", None),
    (7, "B1", "2026", "3", "15", "1200", None, "126.02", "5.0", None),
    (8, "B1", "2026", "1", "11", "0", "37.24", "126.02", "4.0", None),
    (9, "B1", "2026", "11", "1", "0", "37.24", "126.02", "6.0", None),
    (10, "B2", "2026", "3", "16", "1400.0", "95.0", "126.02", "1.0", None),
    (11, "B2", "2026", "3", "16", "1400.0", "10.0", "190.0", "999.0 ", None),
    (12, "B2", "2026", "3", "16", "MM", "10.0", "10.0", "1.0", None),
    (13, "B2", "2026", "3", "16", "100", "MM", "10.0", "1.0", None),
]


def test_drifting_rows(spark):
    raw = spark.createDataFrame(DRIFT_ROWS, DRIFT_COLS)
    got = {(r.source_id, r.timestamp): r for r in load_drifting(raw, 7).collect()}
    assert set(got) == {
        ("DRIFTING_2026315_1400", dt.datetime(2026, 3, 15, 14, 0)),
        ("DRIFTING_2026315_1300", dt.datetime(2026, 3, 15, 13, 0)),
        ("DRIFTING_2026315_30", dt.datetime(2026, 3, 15, 0, 30)),
        ("DRIFTING_2026111_0", dt.datetime(2026, 1, 11, 0, 0)),
        ("DRIFTING_2026111_0", dt.datetime(2026, 11, 1, 0, 0)),
        ("DRIFTING_2026316_1400", dt.datetime(2026, 3, 16, 14, 0)),
    }
    assert got[("DRIFTING_2026315_1400", dt.datetime(2026, 3, 15, 14, 0))].normalized_value == 5.4
    assert got[("DRIFTING_2026315_30", dt.datetime(2026, 3, 15, 0, 30))].normalized_value is None
    wrapped = got[("DRIFTING_2026316_1400", dt.datetime(2026, 3, 16, 14, 0))]
    assert wrapped.longitude == 190.0 and wrapped.geom.lon == -170.0 and wrapped.normalized_value == 999.0
    one = next(iter(got.values()))
    assert one.feature_type == "drifting_buoy_reading" and one.confidence_score == 0.8
    assert one.dataset_id == 7 and one.source_reference == "NOAA Drifting Buoy"
    reasons = {r.row_ref: r[REASON] for r in tag_drifting(raw, 7).collect()}
    assert [reasons[i] for i in (4, 5, 6, 7, 10, 12, 13)] == [
        "time", "time", "time", "position", "position", "time", "position"]


STATION_COLS = "station_code string, line_no long, timestamp string, water_temp string, " \
               "visibility string, tide string, received_at timestamp"
_RECV = dt.datetime(2026, 3, 15, 16, 0)
STATION_ROWS = [
    ("ST1", 0, "2026-03-15 15:00:00", "23.6", None, None, _RECV),
    ("ST1", 0, "2026-03-15 15:00:00", "23.6", None, None, _RECV),
    ("ST1", 1, "2026-03-15 15:10:00", "NaN", None, None, _RECV),
    ("ST1", 2, "2026-03-15 15:20:00", "MM", None, None, _RECV),
    ("ST1", 3, "2026-03-15T15:00:00", "30.0", None, None, _RECV),
    ("ST1", 4, "junk", "23.0", None, None, _RECV),
    ("ST1", 5, None, "23.0", None, None, _RECV),
    ("ST9", 6, "2026-03-15 15:00:00", "23.0", None, None, _RECV),
    ("ST2", 7, "2026-03-15 15:00:00", "23.0", None, None, _RECV),
]
STATIONS = [("ST1", "Moored Buoy Ō", 23.445, -162.279, "Station ST1 (23.445N, 162.279W)"),
            ("ST2", "Coastal", None, None, "Station ST2")]
STATION_DIM = "station_code string, station_name string, latitude double, longitude double, source_reference string"


def test_station_rows(spark):
    raw = spark.createDataFrame(STATION_ROWS, STATION_COLS)
    st = spark.createDataFrame(STATIONS, STATION_DIM)
    got = sorted(load_station(raw, st, 2).collect(), key=lambda r: r.timestamp)
    assert [r.source_id for r in got] == ["ST1_2026-03-15 15:00:00", "ST1_2026-03-15 15:10:00",
                                          "ST1_2026-03-15 15:20:00"]
    assert [r.normalized_value for r in got] == [23.6, None, None]
    assert got[0].latitude == 23.445 and got[0].geom.lon == -162.279
    assert got[0].source_reference == "Station ST1 (23.445N, 162.279W)"
    reasons = sorted((r.row_ref, r[REASON]) for r in tag_station(raw, st, 2).collect() if r[REASON])
    assert reasons == [(4, "time"), (5, "time"), (6, "position"), (7, "position")]


WELL_COLS = "row_no long, well_id string, block string, latitude string, longitude string, " \
            "`Pre-monsoon_2015 (m)` string, `Post-monsoon_2022` string, Monsoon_note string"
WELL_ROWS = [
    (0, "G_1_BK_021", "Ā", "24.4425", "72.42", "16.3", "12.3", "x"),
    (1, "W_é", "B", "19.07", "72.87", " DRY ", None, "x"),
    (2, "G_1_BK_021", "Ā", "24.4425", "72.42", "1.0", "2.0", "x"),
    (3, "W_3", "C", None, "72.0", "3.0", "4.0", "x"),
    (4, None, "D", "10.0", "70.0", "5.5", "-", None),
]


def test_well_rows(spark):
    raw = spark.createDataFrame(WELL_ROWS, WELL_COLS)
    assert unpivot_well_seasons(raw).count() == 15
    got = {r.source_id: r for r in load_wells(raw, 3).collect()}
    assert set(got) == {"G_1_BK_021_Premonsoon_2015m", "G_1_BK_021_Postmonsoon_2022",
                        "W_é_Premonsoon_2015m", "W_é_Postmonsoon_2022",
                        "nan_Premonsoon_2015m", "nan_Postmonsoon_2022"}
    assert got["G_1_BK_021_Premonsoon_2015m"].normalized_value == 16.3
    assert got["G_1_BK_021_Premonsoon_2015m"].timestamp == dt.datetime(2015, 6, 1)
    assert got["W_é_Postmonsoon_2022"].timestamp == dt.datetime(2022, 11, 1)
    assert got["W_é_Premonsoon_2015m"].normalized_value is None
    assert got["nan_Postmonsoon_2022"].normalized_value is None
    tagged = tag_wells(raw, 3).groupBy(REASON).count().collect()
    assert {r[REASON]: r["count"] for r in tagged} == {None: 8, "position": 3, "time": 4}


def test_quarantine_accounts_for_every_row(spark):
    raw = RawInputs(spark.createDataFrame(DRIFT_ROWS, DRIFT_COLS),
                    spark.createDataFrame(STATION_ROWS, STATION_COLS),
                    spark.createDataFrame(STATIONS, STATION_DIM),
                    spark.createDataFrame(WELL_ROWS, WELL_COLS))
    q = quarantine(raw).collect()
    by = {}
    for r in q:
        by.setdefault(r.source, []).append((r.row_ref, r.seasonal_column, r.reason))
    assert len(by["drifting"]) + load_drifting(raw.buoy_tracks, 1).count() == len(DRIFT_ROWS)
    assert len(by["station"]) + load_station(raw.station_readings, raw.stations, 1).count() == len(STATION_ROWS)
    assert len(by["wells"]) + load_wells(raw.well_levels, 1).count() == 15
    assert sorted(x for x in by["station"] if x[2] == "duplicate") == [(0, None, "duplicate"),
                                                                        (3, None, "duplicate")]
    assert (3, None, "duplicate") in by["drifting"]
    assert sorted(x[1] for x in by["wells"] if x[2] == "duplicate") == ["Post-monsoon_2022",
                                                                         "Pre-monsoon_2015 (m)"]


def test_loads_do_not_depend_on_partitioning(spark):
    raw = spark.createDataFrame(DRIFT_ROWS * 1, DRIFT_COLS)
    a = sorted(map(tuple, load_drifting(raw.repartition(1), 1).collect()))
    b = sorted(map(tuple, load_drifting(raw.repartition(7, F.col("row_no")), 1).collect()))
    assert a == b


def test_empty_columns_are_found_but_required_ones_are_not(spark):
    from tidemark.operators.normalize import empty_columns
    raw = spark.createDataFrame([(r[0], r[1], r[2], None, r[4], r[5], r[6]) for r in STATION_ROWS], STATION_COLS)
    assert empty_columns(raw, keep=("water_temp",)) == ["visibility", "tide"]


def test_loads_keep_first_rows_by_hashing(spark):
    raw = spark.createDataFrame(DRIFT_ROWS, DRIFT_COLS)
    plan = load_drifting(raw, 1)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_empty_batch_writes_nothing(spark):
    import tempfile
    from tidemark.plans.load import load_into_store
    from tidemark.sources.store import SignalStore
    store = SignalStore(spark, tempfile.mkdtemp(prefix="empty-"))
    raw = spark.createDataFrame([DRIFT_ROWS[4], DRIFT_ROWS[7]], DRIFT_COLS)
    assert load_into_store(store, load_drifting(raw, 1), "c1") == 0
    assert not store.is_committed("signals", "c1")
    assert load_into_store(store, load_drifting(spark.createDataFrame(DRIFT_ROWS, DRIFT_COLS), 1), "c2") == 6
    assert load_into_store(store, load_drifting(spark.createDataFrame(DRIFT_ROWS, DRIFT_COLS), 1), "c2") == 6


def test_station_lines_are_reduced_by_code_and_time(spark):
    lines = spark.createDataFrame(
        [(1, "S", "2024-03-01 00:00:00", "7"), (0, "S", "2024-03-01T00:00Z", "5"), (2, "S", "MM", "9")],
        "line_no long, station_code string, timestamp string, water_temp string")
    stations = spark.createDataFrame([("S", 1.0, 2.0, "ref")] * 2,
                                     "station_code string, latitude double, longitude double, source_reference string")
    signals = load_station(lines, stations, 1)
    assert [(r.source_id, r.normalized_value) for r in signals.collect()] == [("S_2024-03-01 00:00:00", 5.0)]
    plan = signals._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(station_code" in plan and "hashpartitioning(source_id" not in plan


def test_more_station_lines_are_dealt_to_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(normalize, "LINES_PER_TASK", 10)
    rows = [("S1", n, f"2024-01-01 00:{n % 60:02d}:00" if n else None, "1.5") for n in range(200)]
    lines = spark.createDataFrame(rows, "station_code string, line_no long, timestamp string, water_temp string")
    timed = normalize.timed_lines(lines, "line_no")
    assert timed.rdd.getNumPartitions() == 20
    assert timed.count() == 199
