"""Property tests: the number rule against a Python reference, and partition independence."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.text import number_or_null
from tidemark.plans import load

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def reference_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


cells = st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+-eE ", max_size=8),
    st.from_regex(r"\A ?[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})? ?\Z"),
    st.sampled_from(["NaN", "MM", "Dry", "inf", "1d", "1_000", "", "  ", "999.0", "1e400"]),
), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(cells)
def test_number_rule_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(number_or_null(F.col("v"))).collect()]
    assert got == [reference_number(v) for v in values]


def test_normalised_batch_does_not_depend_on_partitioning(spark, small_dir):
    raw = load.RawInputs.from_tables(spark, small_dir)
    a = sorted(map(tuple, load.batch_of(load.tagged_union(raw, (1, 2, 3))).collect()), key=str)
    spread = load.RawInputs(raw.buoy_tracks.repartition(3), raw.station_readings.repartition(5),
                            raw.stations, raw.well_levels.repartition(2))
    b = sorted(map(tuple, load.batch_of(load.tagged_union(spread, (1, 2, 3))).collect()), key=str)
    assert a == b
