"""Parsing rules for raw text cells."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.text import (
    hhmm_timestamp, is_missing_text, label_token, number_or_null, season_timestamp, station_timestamp,
    whole_number_or_null,
)


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_accept_only_finite_decimals(spark):
    values = ["23.4", " 5 ", "-1", ".5", "1e3", "999.0", "NaN", "MM", "inf", "1d", "1_000", "", None,
              "dry", "1e999", "12.5\t"]
    assert _one(spark, values, number_or_null) == [
        23.4, 5.0, -1.0, 0.5, 1000.0, 999.0, None, None, None, None, None, None, None, None, None, 12.5]


def test_whole_numbers_allow_trailing_zero_fraction(spark):
    assert _one(spark, ["1400", "1400.0", "1400.5", "x", None], whole_number_or_null) == [
        1400, 1400, None, None, None]


def test_hhmm_times(spark):
    df = spark.createDataFrame([(2026, 3, 15, t) for t in (1400, 30, 2400, 1260, 0, -30)],
                               "y long, m long, d long, t long")
    got = [r[0] for r in df.select(hhmm_timestamp(F.col("y"), F.col("m"), F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 3, 15, 14, 0), dt.datetime(2026, 3, 15, 0, 30), None, None,
                   dt.datetime(2026, 3, 15, 0, 0), None]
    bad_date = spark.createDataFrame([(2026, 2, 30, 100), (0, 1, 1, 0)], "y long, m long, d long, t long")
    assert [r[0] for r in bad_date.select(
        hhmm_timestamp(F.col("y"), F.col("m"), F.col("d"), F.col("t"))).collect()] == [None, None]


def test_station_times_with_zones(spark):
    values = ["2024-03-05 10:20:30", "2024-03-05T10:20:30", "2024-03-05T10:20:30Z", "2024-03-05 10:20",
              "2024-03-05T10:20:30+05:30", "2024-03-05T01:20:30-03:00", "  2024-03-05 10:20:30  ",
              "2024-02-30 10:00:00", "N/A", "sensor fault", "--", "", None, "2024-03-05 24:00:00",
              "2024-03-05 10:20:60", "2024-03-05 10:20:30.250000", "2024-03-05T10:20:30+25:00"]
    got = _one(spark, values, station_timestamp)
    assert got == [
        dt.datetime(2024, 3, 5, 10, 20, 30), dt.datetime(2024, 3, 5, 10, 20, 30),
        dt.datetime(2024, 3, 5, 10, 20, 30), dt.datetime(2024, 3, 5, 10, 20),
        dt.datetime(2024, 3, 5, 4, 50, 30), dt.datetime(2024, 3, 5, 4, 20, 30),
        dt.datetime(2024, 3, 5, 10, 20, 30), None, None, None, None, None, None, None, None,
        dt.datetime(2024, 3, 5, 10, 20, 30, 250000), None]


def test_season_labels(spark):
    labels = ["premonsoon_2015", "Post-monsoon_2022 (m)", "Pre-monsoon_2015 (m)", "monsoon_remarks",
              "monsoon", "winter_2015", "POSTMONSOON_2019"]
    assert _one(spark, labels, season_timestamp) == [
        dt.datetime(2015, 6, 1), dt.datetime(2022, 11, 1), dt.datetime(2015, 6, 1), None, None, None,
        dt.datetime(2019, 11, 1)]
    assert _one(spark, ["Pre-monsoon_2015 (m)", "premonsoon_2015", "Ré-monsoon_2016"], label_token) == [
        "Premonsoon_2015m", "premonsoon_2015", "Rémonsoon_2016"]


def test_missing_tokens(spark):
    assert _one(spark, ["", "NA", "n/a", "#N/A N/A", "x", None, " NA"], is_missing_text) == [
        True, True, True, True, False, True, False]
