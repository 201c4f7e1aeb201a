"""Sensor quality reports against brute force, and loads from files and of single sources."""

import os
import random
import tempfile
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F
from tidemark.plans import load
from tidemark.plans.stations import station_quality_flags
from tidemark.plans.wells import well_dry_streaks
from tidemark.schema import NATURAL_KEY

START = datetime(2024, 3, 1, 20, 0)
TS = "2026-02-01 00:00:00"


def _expected_flags(readings):
    """Flags of one station's (time, value) readings, by the definition."""
    hour = timedelta(hours=1)
    checked = [(t, v) for t, v in readings if v is not None and -2 <= v <= 40]
    flags = {t: "missing" if v is None else "range" for t, v in readings}
    chains = []
    for i, (t, v) in enumerate(checked):
        if i and checked[i - 1][1] == v and t - checked[i - 1][0] <= hour:
            chains[-1].append(t)
        else:
            chains.append([t])
        flags[t] = "good"
    for chain in chains:
        if len(chain) >= 4:
            flags |= dict.fromkeys(chain, "stuck")
    for (t0, a), (t, v), (t1, b) in zip(checked, checked[1:], checked[2:]):
        if t - t0 <= hour and t1 - t <= hour and abs(v - (a + b) / 2) > 1 + 1e-9:
            flags[t] = "spike"
    return flags


def test_station_flags_match_their_definition(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for code in ("ST_1", "ST_2"):  # an underscore inside the code must survive
        at, readings = START, []
        for _ in range(600):
            at += timedelta(minutes=rng.choice([10, 10, 20, 60, 61]))
            readings.append((at, rng.choice([None, 999.0, -2.0, 40.0, 20.0, 20.0, 20.0, 20.0, 20.0, 20.5, 21.0, 22.5])))
        rows += [(f"{code}_{t}", t, v) for t, v in readings]
        want |= {(code, t): f for t, f in _expected_flags(readings).items()}
    df = spark.createDataFrame(rows, "source_id string, timestamp timestamp_ntz, normalized_value double")
    got = {(r.station_code, r.timestamp): r.flag for r in station_quality_flags(df).collect()}
    assert got == want
    assert set(want.values()) == {"missing", "range", "spike", "stuck", "good"}


def test_dry_streaks_by_season_date(spark):
    columns = ["Post-monsoon_2015 (m)", "Pre-monsoon_2015 (m)", "Pre-monsoon_2016 (m)", "Post-monsoon_2016", "monsoon note"]
    rows = [(1, "w1", "10", "70", " Dry", "DRY", "dry", "3.5", "dry"),
            (2, "w1", "10.0", "70", "1", "1", "1", "dry", None),  # repeats the well above
            (3, None, "11", "71", "dry", None, "2", "dry", None),
            (4, "w4", "x", "71", "dry", "dry", "dry", "dry", None)]
    df = spark.createDataFrame(rows, "row_no long, well_id string, latitude string, longitude string, "
                               + ", ".join(f"`{c}` string" for c in columns))
    got = sorted((r.well_id, str(r.first_season)[:10], str(r.last_season)[:10], r.seasons)
                 for r in well_dry_streaks(df).collect())
    assert got == [("nan", "2015-11-01", "2015-11-01", 1), ("nan", "2016-11-01", "2016-11-01", 1),
                   ("w1", "2015-06-01", "2016-06-01", 3)]


def _new_store(spark, tables_dir):
    return load.open_store(spark, tables_dir, tempfile.mkdtemp(prefix="store-"))


def test_single_source_load_appends_once(spark, small_dir):
    store, raw = _new_store(spark, small_dir), load.RawInputs.from_tables(spark, small_dir)
    before = store.signals().count()
    inserted = load.load_one_source(spark, store, raw, "drifting", TS)
    assert inserted > 0 and store.signals().count() == before + inserted
    ids = [r.signal_id for r in store.signals().select("signal_id").collect()]
    assert len(set(ids)) == len(ids)
    assert load.load_one_source(spark, store, raw, "drifting", TS) == 0
    raw.buoy_tracks = raw.buoy_tracks.limit(0)
    assert load.load_one_source(spark, store, raw, "drifting", TS) == 0
    with pytest.raises(ValueError):
        load.load_one_source(spark, store, raw, "wells", TS, dataset_id=10 ** 6)
    assert store.signals().count() == before + inserted


# Made-up provider files: a quoted line break, missing-value tokens, a repeated key and a Latin-1 well name.
BUOYS = ['note,year,month,day,time,latitude,longitude,water_temp',
         '"two\nlines",2024,1,2,30,35.5,125.25,11.5', ',2024,1,2,30,35.5,125.25,12.5', 'NA,2024,1,3,30,35.5,125.25,"NA"']
STATIONS = ['water_temp,timestamp,station_code,tide', '20.5,2024-01-02 00:10:00,S1,', '21.5,2024-01-02 00:20:00,nowhere,']
WELLS = ['well_id,latitude,longitude,Pre-monsoon_2020 (m)', 'Bés,18.5,73.5,4.25', 'W2,18.5,73.5,Dry']


def _write(lines, encoding="utf-8", parts=1):
    folder = tempfile.mkdtemp(prefix="provider-")
    size = -(-(len(lines) - 1) // parts)
    for i in range(parts):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding=encoding) as out:
            out.write("\n".join(lines[:1] + lines[1 + i * size:1 + (i + 1) * size]) + "\n")
    return folder


@pytest.mark.parametrize("parts", [1, 2])
def test_full_load_from_csv_files(spark, small_dir, parts):
    stations = spark.createDataFrame([("S1", 23.5, -162.25, "Buoy S1")],
                                     "station_code string, latitude double, longitude double, source_reference string")
    raw = load.RawInputs.from_csv(spark, _write(BUOYS, parts=parts), _write(STATIONS, parts=parts),
                                  _write(WELLS, "latin-1", parts), stations)
    store = _new_store(spark, small_dir)
    got = load.run_full_load(spark, store, raw, TS)
    assert {(r.source_id, r.normalized_value) for r in got.collect()} == {
        ("DRIFTING_202412_30", 11.5), ("DRIFTING_202413_30", None), ("S1_2024-01-02 00:10:00", 20.5),
        ("Bés_Premonsoon_2020m", 4.25), ("W2_Premonsoon_2020m", None)}
    again = load.run_full_load(spark, store, raw, "2026-02-02 00:00:00")
    assert again.join(got, NATURAL_KEY).isEmpty() and again.agg(F.count("*")).first()[0] == 0
