"""Analytics over the normalised fixed-station feed.

Both reports group by station and a time bucket, so a station that sends
a tenth of all lines is still spread over many groups, and every group is
reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import station_timestamp
from tidemark.functions.clock import micros_between, minutes_between
from tidemark.operators.barrier import pin
from tidemark.operators.ids import stable
from tidemark.operators.normalize import load_station
from tidemark.operators.series import gaps_longer_than, overlapping
from tidemark.plans.load import LOAD_STATION_READINGS_SQL, stations_dim
from tidemark.sources.tables import read_raw

SLOTS_PER_DAY = 144


def with_station_code(df: DataFrame) -> DataFrame:
    """The station code: the source id without its last part, a time of 19 characters."""
    return df.withColumn("station_code", F.substring(F.col("source_id"), F.lit(1), F.length("source_id") - 20))


def station_daily_completeness(station_signals: DataFrame) -> DataFrame:
    """Per station and day: filled ten-minute slots (of 144), readings and values.

    A day has at most 144 slots, so the set of filled slots per group has a
    fixed bound and is kept as a small set during partial aggregation.
    """
    s = with_station_code(station_signals)
    minute_of_day = F.hour("timestamp") * 60 + F.minute("timestamp")
    slot = F.floor(minute_of_day / F.lit(10)).cast("int")
    return (s.groupBy("station_code", F.col("timestamp").cast("date").alias("date"))
            .agg(F.size(F.collect_set(slot)).cast("long").alias("slots_filled"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count("normalized_value").alias("with_value"))
            .withColumn("completeness", F.col("slots_filled") / F.lit(float(SLOTS_PER_DAY))))


def station_monthly_climatology(station_signals: DataFrame) -> DataFrame:
    """Per station and calendar month across years: count, mean and range of readings."""
    s = with_station_code(station_signals).where(F.col("normalized_value").isNotNull())
    return (s.groupBy("station_code", F.month("timestamp").alias("month_of_year"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("normalized_value").alias("mean_value"),
                 F.min("normalized_value").alias("min_value"), F.max("normalized_value").alias("max_value")))


def station_quality_flags(station_signals: DataFrame, low: float = -2.0, high: float = 40.0, spike: float = 1.0,
                          stuck: int = 4, gap_hours: int = 1) -> DataFrame:
    """Every station reading flagged as missing, range, spike, stuck or good.

    Readings inside the range are checked against the same station's readings
    just before and after, where those are at most ``gap_hours`` away: a spike
    lies more than ``spike`` from their mean, and a stuck reading belongs to
    ``stuck`` or more equal ones in a row. Only readings a few gaps away matter,
    so each station is cut into days that also see their surroundings, and a
    busy station spreads over many tasks.
    """
    gap = gap_hours * 3600 * 1_000_000
    reach = F.expr(f"INTERVAL {max(stuck - 1, 1) * gap_hours} HOURS")
    value, ts = F.col("normalized_value"), F.col("timestamp")
    days = F.sequence((ts - reach).cast("date"), (ts + reach).cast("date"))
    spread = (with_station_code(station_signals)
              .select("station_code", "timestamp", "normalized_value",
                      F.coalesce(value.between(low, high), F.lit(False)).alias("_checked"), F.explode(days).alias("_day")))
    group = ["station_code", "_day", "_checked"]
    w = Window.partitionBy(*group).orderBy("timestamp")

    def neighbour(row: Column) -> Column:
        near = F.abs(micros_between(row.timestamp, ts)) <= gap
        return F.when(near, row.normalized_value)

    reading = F.struct("timestamp", "normalized_value")
    seen = spread.select("*", neighbour(F.lag(reading).over(w)).alias("_before"),
                         neighbour(F.lead(reading).over(w)).alias("_after"))
    changed = ~F.coalesce(F.col("_before") == value, F.lit(False))
    seen = seen.withColumn("_run", F.sum(changed.cast("int")).over(w))
    seen = seen.withColumn("_equal", F.count(F.lit(1)).over(Window.partitionBy(*group, "_run")))
    flag = (F.when(value.isNull(), "missing").when(~F.col("_checked"), "range")
            .when(F.abs(value - (F.col("_before") + F.col("_after")) / 2) > spike + 1e-9, "spike")
            .when(F.col("_equal") >= stuck, "stuck").otherwise("good"))
    return (seen.where(F.col("_day") == ts.cast("date"))
            .select("station_code", "timestamp", "normalized_value", flag.alias("flag")))


def station_feed_backlog(raw_lines: DataFrame) -> DataFrame:
    """Per station and observation day: lines that landed after the day ended.

    Lines are counted once per line number (repeated deliveries are
    copies) and only when their time parses. ``late_lines`` counts lines
    received after midnight ending their observation day; the delays are
    measured from the observation time, in minutes. A station and day
    appears only when it has such lines. This sizes the lateness allowance
    a live feed needs.
    """
    # Pinned, so that no filter parses the times again.
    lines = pin(raw_lines.select("station_code", "line_no", "received_at", station_timestamp("timestamp").alias("ts")), "ts")
    # Copies of a line agree in all but their arrival.
    once = lines.where(F.col("ts").isNotNull()).groupBy("line_no", "station_code", "ts").agg(
        F.min("received_at").alias("received_at"))
    day_end = F.date_add(F.col("ts").cast("date"), 1).cast("timestamp_ntz")
    delay_min = minutes_between(F.col("ts"), F.col("received_at"))
    return (once.where(F.col("received_at") >= day_end)
            .groupBy("station_code", F.col("ts").cast("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("late_lines"), F.max(delay_min).alias("max_delay_minutes"),
                 F.avg(delay_min).alias("mean_delay_minutes")))


def shared_station_outages(station_signals: DataFrame, minutes: int = 30) -> DataFrame:
    """Pairs of stations that were silent at the same time, with how often and how long.

    A station is silent between two of its rows more than ``minutes`` apart; missing
    readings are rows too. Before its first and after its last row it is not.
    """
    outages = gaps_longer_than(with_station_code(station_signals), "station_code", "timestamp", minutes)
    shared = overlapping(stable(outages), "station_code")
    return shared.groupBy(F.col("first").alias("station_a"), F.col("second").alias("station_b")).agg(
        F.count(F.lit(1)).alias("shared_outages"),
        (F.sum(micros_between(F.col("start"), F.col("end"))) / F.lit(60e6)).alias("shared_minutes"),
        F.min("start").alias("first_shared"))


def station_temperature_shifts(station_signals: DataFrame, days: int = 3, least: int = 30, low: float = -2.0,
                               high: float = 40.0) -> DataFrame:
    """The reading of each station at which the mean before and after it differ most.

    Means are over the ``days`` before the reading and the ``days`` from it on, with
    ``least`` readings on both sides, all between ``low`` and ``high``. Each station is
    cut into blocks of that many days that also see their neighbours. Within a block,
    means follow from running totals, so a reading costs the same however many are near.
    """
    span = days * 86_400_000_000
    at = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("timestamp"))
    readings = (with_station_code(station_signals).where(F.col("normalized_value").between(low, high))
                .select("station_code", "timestamp", "normalized_value", at.alias("_at"))
                .withColumn("_own", F.floor(F.col("_at") / span))
                .withColumn("_block", F.explode(F.sequence(F.col("_own") - 1, F.col("_own") + 1))))
    series = Window.partitionBy("station_code", "_block").orderBy("_at")

    def until(offset: int) -> Column:
        """Number and sum of the readings up to ``offset`` microseconds after each reading."""
        frame = series.rangeBetween(Window.unboundedPreceding, offset)
        # Sums of decimals are exact, so differences between running totals are too.
        total = F.sum(F.col("normalized_value").cast("decimal(20,12)")).over(frame)
        return F.struct(F.count(F.lit(1)).over(frame).alias("n"), F.coalesce(total, F.lit(0)).alias("total"))

    seen = readings.withColumns({"_early": until(-span - 1), "_now": until(-1), "_late": until(span - 1)})
    before, after = F.col("_now.n") - F.col("_early.n"), F.col("_late.n") - F.col("_now.n")
    mean_before = (F.col("_now.total") - F.col("_early.total")).cast("double") / before
    mean_after = (F.col("_late.total") - F.col("_now.total")).cast("double") / after
    moved = (seen.where((F.col("_block") == F.col("_own")) & (before >= least) & (after >= least))
             .select("station_code", F.col("timestamp").alias("shift_time"), (mean_after - mean_before).alias("shift"),
                     mean_before.alias("mean_before"), mean_after.alias("mean_after"),
                     before.alias("readings_before"), after.alias("readings_after")))
    most = F.max_by(F.struct(*[c for c in moved.columns if c != "station_code"]), F.abs("shift"))
    return moved.groupBy("station_code").agg(most.alias("s")).select("station_code", "s.*")


def normalized_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_station(read_raw(spark, tables_dir, "station_readings"), stations_dim(spark, tables_dir), None)


def station_daily_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_daily_completeness(normalized_feed(spark, tables_dir))


def station_monthly_climatology_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_climatology(normalized_feed(spark, tables_dir))


def station_quality_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_quality_flags(normalized_feed(spark, tables_dir))


def shared_station_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_station_outages(normalized_feed(spark, tables_dir))


def station_temperature_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_temperature_shifts(normalized_feed(spark, tables_dir))


def station_feed_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_feed_backlog(read_raw(spark, tables_dir, "station_readings"))


# --- Reference SQL (DuckDB), over the normalised feed --------------------------

_FEED = "WITH feed AS (" + LOAD_STATION_READINGS_SQL + """),
st AS (SELECT *, split_part(source_id, '_', 1) AS station_code FROM feed)
"""

STATION_DAILY_COMPLETENESS_SQL = _FEED + """
SELECT station_code, CAST("timestamp" AS DATE) AS date,
       count(DISTINCT (hour("timestamp") * 60 + minute("timestamp")) // 10) AS slots_filled,
       count(*) AS readings, count(normalized_value) AS with_value,
       count(DISTINCT (hour("timestamp") * 60 + minute("timestamp")) // 10) / 144.0 AS completeness
FROM st GROUP BY 1, 2
"""

STATION_MONTHLY_CLIMATOLOGY_SQL = _FEED + """
SELECT station_code, CAST(month("timestamp") AS INTEGER) AS month_of_year, count(*) AS readings,
       avg(normalized_value) AS mean_value, min(normalized_value) AS min_value, max(normalized_value) AS max_value
FROM st WHERE normalized_value IS NOT NULL GROUP BY 1, 2
"""
