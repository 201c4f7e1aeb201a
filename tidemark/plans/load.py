"""Loading raw sources into the signal store.

A full load run (:func:`run_full_load`) is a short sequence of steps, each
committed atomically to the store so that a run stopped at any point can
be restarted with the same ``load_ts`` and end exactly as one
uninterrupted run:

1. ``register``: append three registrations (commit ``registry/<run>``).
   A restart reads the ids back from that commit instead of registering
   again.
2. ``batch``: normalise the three sources, union them, keep the first row of
   each natural key and commit these rows in short form (``batch/<run>``), with
   the quarantined rows. A restart that finds this commit does not normalise again.
3. ``append``: leave out keys that are stored by now, assign ids, validate and
   commit the rest as ``signals/<run>``. A restart that finds this commit skips
   steps 2-3, so no signal is written twice.
4. ``audit``: commit stage counts and the load summary.

Only the three lazy normaliser plans, one shuffle for keep-first
de-duplication and one anti-join against the stored keys run over the
data; every count comes from an aggregate. Rows are shuffled in short form:
texts that all rows of a station share are put back afterwards.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.clock import wall_time_bounds
from tidemark.functions.geo import wrap_longitude
from tidemark.functions.text import is_missing_text
from tidemark.operators.dedup import dropped_copies
from tidemark.operators.ids import assign_ids, max_signal_id, stable
from tidemark.operators.integrity import signal_violations
from tidemark.operators.normalize import (
    REASON, REF, SEASON, SUBORDER, empty_columns, file_order, load_drifting, load_station, load_wells,
    seasonal_columns, tag_drifting, tag_station, tag_wells, unpivot_wells,
)
from tidemark.operators.registry import DEFAULT_SOURCES, register_datasets
from tidemark.schema import (
    BATCH_COLUMNS, DRIFTING_FEATURE, NATURAL_KEY, REGISTRY_COLUMNS, REGISTRY_SCHEMA, SIGNAL_COLUMNS,
)
from tidemark.session import new_work_dir
from tidemark.sources.csv import read_csv_text
from tidemark.sources.store import SignalStore
from tidemark.sources.tables import read_raw, read_registry, read_signals, read_table

# Load time used by the registered jobs so that repeated runs are reproducible.
DEFAULT_LOAD_TS = "2026-01-01 00:00:00"

# Names of the three registrations of a run in the load summary.
SUMMARY_NAMES = ("drifting_buoy", "met_buoy_51001", "groundwater")
SOURCES = ("drifting", "station", "wells")
# Station columns a load needs even when every cell is empty.
STATION_REQUIRED = ("station_code", "line_no", "timestamp", "water_temp", "received_at")


class LoadInterrupted(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


def run_id_for(load_ts: str) -> str:
    """A path-safe run id derived from the load time."""
    return "run-" + re.sub(r"[^0-9A-Za-z]", "", load_ts)


def next_dataset_id(registry: DataFrame):
    """Lazy scalar: the id a new registration would receive."""
    return registry.agg((F.coalesce(F.max("dataset_id"), F.lit(0)) + 1).alias("d")).scalar()


# --- Single-source jobs -----------------------------------------------------

def unpivot_well_seasons(raw_wells: DataFrame) -> DataFrame:
    """One row per well line and seasonal column, raw text and NULL cells kept."""
    return unpivot_wells(raw_wells).select("row_no", "well_id", "latitude", "longitude",
                                           "season_label", "raw_value")


def empty_columns_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name) of every column with no value at all.

    Text cells holding a CSV missing-value token count as missing. One
    aggregate per table; a table with no rows reports all its columns.
    """
    parts = []
    for name, df in tables.items():
        text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
        present = [F.count_if(~is_missing_text(F.col(c)) if c in text else F.col(c).isNotNull()).alias(c)
                   for c in df.columns]
        counts = df.agg(*present)
        long = counts.unpivot([], df.columns, "column_name", "filled")
        parts.append(long.where(F.col("filled") == 0).select(
            F.lit(name).alias("table_name"), "column_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stations_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def load_drifting_buoys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_registry(spark, tables_dir)
    return load_drifting(read_raw(spark, tables_dir, "buoy_tracks"), None).withColumn(
        "dataset_id", next_dataset_id(registry).cast("int")).select(*BATCH_COLUMNS)


def load_station_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_registry(spark, tables_dir)
    return load_station(read_raw(spark, tables_dir, "station_readings"), stations_dim(spark, tables_dir),
                        None).withColumn("dataset_id", next_dataset_id(registry).cast("int")).select(
        *BATCH_COLUMNS)


def load_well_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_registry(spark, tables_dir)
    return load_wells(read_raw(spark, tables_dir, "well_levels"), None).withColumn(
        "dataset_id", next_dataset_id(registry).cast("int")).select(*BATCH_COLUMNS)


def unpivot_well_seasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_well_seasons(read_raw(spark, tables_dir, "well_levels"))


def empty_columns_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("buoy_tracks", "station_readings", "well_levels", "stations")
    return empty_columns_report({n: read_table(spark, tables_dir, n) for n in names})


# --- Appending only new keys, ids -------------------------------------------

def stored_keys_near(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored natural keys restricted to the batch's features and time span.

    The bounds are literals, so a store partitioned by feature and year
    prunes whole folders and Parquet statistics skip the rest.
    """
    features = batch.agg(F.collect_set("feature_type")).first()[0]
    keys = stored.where(F.col("source_id").isNotNull()).select(*NATURAL_KEY)
    return keys.where(F.col("feature_type").isin(*features)
                      & F.col("timestamp").between(*wall_time_bounds(batch, "timestamp")))


def new_signals_only(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Batch rows whose natural key is not stored (exact compare; NULL matches nothing)."""
    return batch.join(stored_keys, NATURAL_KEY, "left_anti")


def conflicting_keys(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Natural keys of the batch that are already stored."""
    return batch.select(*NATURAL_KEY).join(stored_keys.distinct(), NATURAL_KEY, "left_semi")


def append_new_signals(spark: SparkSession, batch: DataFrame, stored: DataFrame, load_ts: str,
                       on_conflict: str = "skip") -> tuple[DataFrame, DataFrame]:
    """Rows to append (with ids and created_at) and the conflicting keys.

    With ``on_conflict="error"`` and any conflict, the rows are empty.
    """
    if on_conflict not in ("skip", "error"):
        raise ValueError("on_conflict must be 'skip' or 'error'")
    batch = stable(batch)
    keys = stored_keys_near(batch, stored)
    conflicts = conflicting_keys(batch, keys)
    fresh = new_signals_only(batch, keys)
    if on_conflict == "error" and not conflicts.isEmpty():
        fresh = fresh.where(F.lit(False))
    with_ids = assign_ids(fresh, max_signal_id(stored))
    rows = with_ids.withColumn("created_at", F.lit(load_ts).cast("timestamp_ntz")).select(*SIGNAL_COLUMNS)
    return rows, conflicts


def append_new_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New drifting-buoy signals against the stored table, as a new registration would load them."""
    registry = read_registry(spark, tables_dir)
    batch = load_drifting(read_raw(spark, tables_dir, "buoy_tracks"), None).withColumn(
        "dataset_id", next_dataset_id(registry).cast("int")).select(*BATCH_COLUMNS)
    store = open_store(spark, tables_dir)
    rows, _ = append_new_signals(spark, batch, store.signals(), DEFAULT_LOAD_TS)
    return committed(store, "signals", rows)


def assign_signal_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-survey signals with ids continuing after the stored maximum."""
    registry = read_registry(spark, tables_dir)
    batch = load_wells(read_raw(spark, tables_dir, "well_levels"), None).withColumn(
        "dataset_id", next_dataset_id(registry).cast("int")).select(*BATCH_COLUMNS)
    return assign_ids(batch, max_signal_id(read_signals(spark, tables_dir)))


def changed_readings(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose key is stored with a different reading (NULL differs from a number)."""
    s = stored.where(F.col("source_id").isNotNull()).select(
        *NATURAL_KEY, "signal_id", F.col("normalized_value").alias("stored_value"))
    b = batch.select(*NATURAL_KEY, F.col("normalized_value").alias("batch_value"))
    return (b.join(s, NATURAL_KEY)
            .where(~F.col("stored_value").eqNullSafe(F.col("batch_value")))
            .select(*NATURAL_KEY, "signal_id", "stored_value", "batch_value"))


def changed_readings_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_registry(spark, tables_dir)
    batch = load_drifting(read_raw(spark, tables_dir, "buoy_tracks"), None).withColumn(
        "dataset_id", next_dataset_id(registry).cast("int"))
    return changed_readings(batch, read_signals(spark, tables_dir))


# --- Full load run ------------------------------------------------------------

@dataclass
class RawInputs:
    buoy_tracks: DataFrame
    station_readings: DataFrame
    stations: DataFrame
    well_levels: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "RawInputs":
        return cls(read_raw(spark, tables_dir, "buoy_tracks"),
                   read_raw(spark, tables_dir, "station_readings"),
                   stations_dim(spark, tables_dir),
                   read_raw(spark, tables_dir, "well_levels"))

    @classmethod
    def from_csv(cls, spark: SparkSession, buoy_path: str, station_path: str, well_path: str,
                 stations: DataFrame) -> "RawInputs":
        """Raw inputs from provider files (or folders of them); the well survey arrives as Latin-1."""
        return cls(read_csv_text(spark, buoy_path),
                   read_csv_text(spark, station_path, order_column="line_no"),
                   stations,
                   # Surveyors' remarks may run over several lines.
                   read_csv_text(spark, well_path, encoding="ISO-8859-1", line_breaks=True))


def tagged_sources(raw: RawInputs, ids: tuple[int, int, int]) -> dict[str, DataFrame]:
    """Every raw row (well cell) of the three sources with its drop reason."""
    return {
        "drifting": tag_drifting(raw.buoy_tracks, ids[0]),
        "station": tag_station(raw.station_readings, raw.stations, ids[1]),
        "wells": tag_wells(raw.well_levels, ids[2]),
    }


def tagged_union(raw: RawInputs, ids: tuple[int, int, int]) -> DataFrame:
    """Every raw row (well cell) of the three sources, parsed and tagged, in one frame.

    Columns: source, row_ref, column_pos (0 outside wells), seasonal_column
    (NULL outside wells), drop_reason and the ten batch columns.
    """
    tagged = tagged_sources(raw, ids)
    parts = []
    for source in SOURCES:
        wells = source == "wells"
        sub = F.col(SUBORDER) if wells else F.lit(0)
        season = F.col(SEASON) if wells else F.lit(None).cast("string")
        # Rows of CSV files are ordered by (file, offset, position), rows of tables by number.
        in_file = isinstance(tagged[source].schema[REF].dataType, StructType)
        ref = F.col(REF) if in_file else F.col(REF).cast("long")
        parts.append(tagged[source].select(
            F.lit(source).alias("source"), ref.alias(REF), sub.cast("int").alias(SUBORDER),
            season.alias(SEASON), F.col(REASON), *BATCH_COLUMNS))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reason_counts_of(tagged: DataFrame) -> dict[str, dict[str, int]]:
    """Raw rows, time drops and position drops per source of a tagged union."""
    rows = tagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(REASON) == "time").alias("time"),
        F.count_if(F.col(REASON) == "position").alias("position")).collect()
    out = {s: {"n": 0, "time": 0, "position": 0} for s in SOURCES}
    for r in rows:
        out[r["source"]] = {"n": r["n"], "time": r["time"], "position": r["position"]}
    return out


# Columns that the rows of one station or survey share, and a short number that stands for them.
SHARED = ["source_reference", "dataset_id", "confidence_score"]
SHARED_REF = "_shared"
# Place in its file of the row that was kept for a key.
PLACE = "_at"


def short_rows(tagged: DataFrame) -> DataFrame:
    """Ready rows of a tagged union with their place, and a number for the columns they share."""
    return tagged.where(F.col(REASON).isNull()).select(
        *NATURAL_KEY, "normalized_value", F.xxhash64(*SHARED).alias(SHARED_REF), file_order(tagged).alias(PLACE))


def shared_columns(tagged: DataFrame) -> DataFrame:
    """What the numbers of :func:`short_rows` stand for: one row per station, and one per other source."""
    return tagged.where(F.col(REASON).isNull()).select(*SHARED).distinct().withColumn(SHARED_REF, F.xxhash64(*SHARED))


def short_batch(tagged: DataFrame) -> DataFrame:
    """First row in file order per natural key, in short form.

    The natural key contains the feature type, so the three sources never
    share a key and one shuffle de-duplicates all of them.
    """
    return short_rows(tagged).groupBy(*NATURAL_KEY, SHARED_REF).agg(
        F.min_by("normalized_value", PLACE).alias("normalized_value"), F.min(PLACE).alias(PLACE))


def whole_signals(short: DataFrame, shared: DataFrame) -> DataFrame:
    """Signals with all batch columns from their short form."""
    longitude = F.when(F.col("feature_type") == DRIFTING_FEATURE, wrap_longitude(F.col("longitude"))).otherwise(
        F.col("longitude"))
    return short.join(F.broadcast(shared), SHARED_REF).withColumn(
        "geom", F.struct(longitude.alias("lon"), F.col("latitude").alias("lat"))).select(*BATCH_COLUMNS)


def batch_of(tagged: DataFrame) -> DataFrame:
    """Ready rows of a tagged union, first in file order per natural key."""
    return whole_signals(short_batch(tagged), shared_columns(tagged))


FEATURE_SOURCE = {"drifting_buoy_reading": "drifting", "meteorological_buoy_reading": "station",
                  "groundwater_level": "wells"}


def per_source_counts(df: DataFrame) -> dict[str, int]:
    """Rows per source of a batch of signals (by feature type)."""
    out = {s: 0 for s in SOURCES}
    for r in df.groupBy("feature_type").agg(F.count(F.lit(1)).alias("n")).collect():
        out[FEATURE_SOURCE.get(r["feature_type"], r["feature_type"])] = r["n"]
    return out


def stage_rows(raw: RawInputs, reasons: dict, kept: dict, inserted: dict) -> list[tuple]:
    """(source, stage, row_count) rows from the counts of each step."""
    rows = []
    n_cols = len(seasonal_columns(raw.well_levels))
    for source in SOURCES:
        c = reasons[source]
        ready = c["n"] - c["time"] - c["position"]
        if source == "wells":
            rows += [(source, "raw", c["n"] // max(n_cols, 1)), (source, "seasonal_columns", n_cols),
                     (source, "unpivoted", c["n"])]
        else:
            rows.append((source, "raw", c["n"]))
        rows += [(source, "no_time", c["time"]), (source, "no_position", c["position"]),
                 (source, "ready", ready), (source, "duplicates", ready - kept[source]),
                 (source, "already_stored", kept[source] - inserted[source]),
                 (source, "inserted", inserted[source])]
    return rows


def stage_counts(spark: SparkSession, raw: RawInputs, ids: tuple[int, int, int],
                 stored: DataFrame) -> DataFrame:
    """(source, stage, row_count) for every normalisation stage of each source."""
    tagged = stable(tagged_union(raw, ids))
    batch = stable(short_batch(tagged))
    fresh = new_signals_only(batch, stored_keys_near(batch, stored))
    rows = stage_rows(raw, reason_counts_of(tagged), per_source_counts(batch), per_source_counts(fresh))
    return spark.createDataFrame(rows, "source string, stage string, row_count long")


def quarantine_of(tagged: DataFrame, batch: DataFrame) -> DataFrame:
    """Every raw row (well cell) a load drops, with the reason, from a tagged union and its short batch.

    ``time`` / ``position`` for failed checks, ``duplicate`` for copies
    removed by keep-first de-duplication (one row per dropped copy, so a
    line delivered twice and dropped gives two rows).
    """
    out_cols = [F.col("source"), F.col(REF).alias("row_ref"), F.col(SEASON).alias("seasonal_column")]
    failed = tagged.where(F.col(REASON).isNotNull()).select(*out_cols, F.col(REASON).alias("reason"))
    # Places are only comparable within a source.
    ready = tagged.where(F.col(REASON).isNull()).withColumn(PLACE, F.struct("source", file_order(tagged).alias(PLACE)))
    source = F.create_map(*[F.lit(x) for pair in FEATURE_SOURCE.items() for x in pair])[F.col("feature_type")]
    kept = batch.select(F.struct(source.alias("source"), PLACE).alias(PLACE))
    dups = dropped_copies(ready, kept, PLACE, ["source", REF, SEASON])
    return failed.unionByName(dups.select(*out_cols, F.lit("duplicate").alias("reason")))


def quarantine(raw: RawInputs, ids: tuple[int, int, int] = (None, None, None)) -> DataFrame:
    """Every raw row (well cell) the loads of ``raw`` drop, with the reason."""
    tagged = tagged_union(raw, ids)
    return quarantine_of(tagged, short_batch(tagged))


def quarantine_rejected_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return committed(open_store(spark, tables_dir), "quarantine", quarantine(RawInputs.from_tables(spark, tables_dir)))


def load_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawInputs.from_tables(spark, tables_dir)
    return stage_counts(spark, raw, (None, None, None), read_signals(spark, tables_dir))


def committed(store: SignalStore, table: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a table of the store and read them back from there."""
    run = run_id_for(DEFAULT_LOAD_TS)
    store.commit(table, rows, run)
    return store.read_commit(table, run)


def load_into_store(store: SignalStore, rows: DataFrame, commit_id: str, table: str = "signals") -> int:
    """Append ``rows`` as one commit and return how many were written.

    A batch with no rows writes nothing and returns 0; a commit that already
    exists is not written again and counts its stored rows.
    """
    if store.is_committed(table, commit_id):
        return store.read_commit(table, commit_id).count()
    if rows.isEmpty():
        return 0
    store.commit(table, rows, commit_id)
    return store.read_commit(table, commit_id).count()


def load_one_source(spark: SparkSession, store: SignalStore, raw: RawInputs, source: str, load_ts: str,
                    dataset_id: int | None = None) -> int:
    """Append one source's new signals under a registration; returns how many were inserted.

    ``source`` is drifting, station or wells; ``dataset_id`` defaults to the
    largest registered one. An unregistered id raises ValueError before
    anything is written. Signals whose natural key is stored are left out, so
    loading a source again writes nothing and returns 0.
    """
    if source not in SOURCES:
        raise ValueError(f"source must be one of {', '.join(SOURCES)}: {source!r}")
    registry = store.registry()
    if dataset_id is None:
        dataset_id = registry.agg(F.max("dataset_id")).first()[0]
    if dataset_id is None or registry.where(F.col("dataset_id") == dataset_id).isEmpty():
        raise ValueError(f"dataset {dataset_id} is not registered")
    if source == "drifting":
        batch = load_drifting(raw.buoy_tracks, dataset_id)
    elif source == "station":
        batch = load_station(raw.station_readings, raw.stations, dataset_id)
    else:
        batch = load_wells(raw.well_levels, dataset_id)
    rows, _ = append_new_signals(spark, batch, store.signals(), load_ts)
    return load_into_store(store, rows, f"{source}-{run_id_for(load_ts)}-{uuid.uuid4().hex[:8]}")


def load_one_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three sources one after another. Columns: source, inserted, stored_after."""
    store = open_store(spark, tables_dir)
    raw = RawInputs.from_tables(spark, tables_dir)
    rows = [(source, load_one_source(spark, store, raw, source, DEFAULT_LOAD_TS), store.signals().count())
            for source in SOURCES]
    return spark.createDataFrame(rows, "source string, inserted long, stored_after long")


class BatchInvalid(RuntimeError):
    """The normalised batch breaks a signal constraint; its violations were stored, no signal or registration."""


def known_registrations(store: SignalStore) -> DataFrame:
    """The registry with the registrations that other, unfinished loads have planned."""
    planned = store.read_appends("planned_registry", REGISTRY_SCHEMA)
    return store.registry() if planned is None else store.registry().unionByName(planned.select(*REGISTRY_COLUMNS))


def run_full_load(spark: SparkSession, store: SignalStore, raw: RawInputs, load_ts: str,
                  descriptors=DEFAULT_SOURCES, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) one full load; returns the signals committed by this run.

    ``stop_after`` names a step (register, batch, append, audit) after which
    the run raises :class:`LoadInterrupted`, to rehearse restarts.
    """
    run = run_id_for(load_ts)

    # 1. Registrations, planned here and reused on restart. The registry gets them with the signals.
    if not store.is_committed("planned_registry", run):
        new_rows, rejected = register_datasets(spark, known_registrations(store), load_ts, descriptors)
        if rejected:
            raise ValueError(f"rejected source descriptors: {rejected}")
        store.commit("planned_registry", new_rows, run)
    registrations = store.read_commit("planned_registry", run).select(*REGISTRY_COLUMNS)
    ids = tuple(r["dataset_id"] for r in registrations.orderBy("dataset_id").select("dataset_id").collect())
    if stop_after == "register":
        raise LoadInterrupted("register")

    # 2-3. Batch and append, skipped when already committed.
    if not store.is_committed("empty_columns", run):
        found = empty_columns(raw.station_readings, keep=STATION_REQUIRED)
        store.commit("empty_columns", spark.createDataFrame(
            [("station_readings", c) for c in found], "table_name string, column_name string"), run)
    dropped = [r["column_name"] for r in store.read_commit("empty_columns", run).collect()]
    raw = replace(raw, station_readings=raw.station_readings.drop(*dropped))
    if not store.is_committed("signals", run):
        # The batch is kept for restarts, but not after it broke a constraint: its input may be mended by then.
        kept = f"{run}-{uuid.uuid4().hex[:8]}" if store.is_committed("violations", run) else run
        if not store.is_committed("batch", kept):
            tagged = stable(tagged_union(raw, ids))
            store.commit("batch_shared", shared_columns(tagged), kept)
            short = stable(short_batch(tagged))
            reasons = reason_counts_of(tagged)
            store.commit("reason_counts", spark.createDataFrame(
                [(s, c["n"], c["time"], c["position"]) for s, c in reasons.items()],
                "source string, n long, time long, position long"), kept)
            store.commit("pending_quarantine", quarantine_of(tagged, short), kept)
            store.commit("batch", short.drop(PLACE), kept)
        if stop_after == "batch":
            raise LoadInterrupted("batch")
        # What other loads stored meanwhile is left out.
        stored = store.signals()
        batch = store.read_commit("batch", kept)
        reasons = {r["source"]: r.asDict() for r in store.read_commit("reason_counts", kept).collect()}
        new = new_signals_only(batch, stored_keys_near(batch, stored))
        fresh = stable(whole_signals(new, store.read_commit("batch_shared", kept)))
        rows = assign_ids(fresh, max_signal_id(stored), already_stable=True).withColumn(
            "created_at", F.lit(load_ts).cast("timestamp_ntz")).select(*SIGNAL_COLUMNS)
        problems = stable(signal_violations(rows, store.registry().unionByName(registrations)))
        if not problems.isEmpty():
            if not store.is_committed("violations", run):
                store.commit("violations", problems, run)
            raise BatchInvalid(f"{problems.count()} constraint violations in the batch")
        if not store.is_committed("registry", run):
            store.commit("registry", registrations, run)
        # Stage counts are known now. They are committed before the signals, so a
        # restart that finds the signals committed also finds the counts.
        counts = stage_rows(raw, reasons, per_source_counts(batch), per_source_counts(fresh))
        store.commit("pending_stage_counts", spark.createDataFrame(
            counts, "source string, stage string, row_count long"), run)
        store.commit("quarantine", store.read_commit("pending_quarantine", kept), run)
        store.commit("signals", rows, run)
    if stop_after == "append":
        raise LoadInterrupted("append")

    # 4. Audit tables.
    appended = store.read_commit("signals", run)
    if not store.is_committed("load_summary", run):
        store.commit("load_summary", load_summary(spark, appended, ids, load_ts), run)
    if not store.is_committed("stage_counts", run):
        store.commit("stage_counts", store.read_commit("pending_stage_counts", run), run)
    if stop_after == "audit":
        raise LoadInterrupted("audit")
    return appended


def load_summary(spark: SparkSession, appended: DataFrame, ids: tuple[int, int, int],
                 load_ts: str) -> DataFrame:
    """Signals inserted per registration of the run, zeros included, plus a TOTAL row."""
    names = spark.createDataFrame(list(zip(SUMMARY_NAMES, ids, range(3))),
                                  "dataset_name string, dataset_id int, _pos int")
    counts = appended.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    per = (names.join(counts, "dataset_id", "left")
           .select("dataset_name", "dataset_id", F.coalesce(F.col("_n"), F.lit(0)).alias("inserted"), "_pos"))
    total = per.agg(F.lit("TOTAL").alias("dataset_name"), F.lit(None).cast("int").alias("dataset_id"),
                    F.sum("inserted").alias("inserted"), F.lit(3).alias("_pos"))
    return (per.unionByName(total).orderBy("_pos")
            .select("dataset_name", "dataset_id", F.col("inserted").cast("long"),
                    F.lit(load_ts).cast("timestamp_ntz").alias("report_time")))


def open_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> SignalStore:
    """A store over the stored tables of a folder, appending under ``root``."""
    return SignalStore(spark, root or new_work_dir(spark, "store"),
                       base_signals=read_signals(spark, tables_dir),
                       base_registry=read_registry(spark, tables_dir))


def load_all_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = open_store(spark, tables_dir)
    return run_full_load(spark, store, RawInputs.from_tables(spark, tables_dir), DEFAULT_LOAD_TS)


def register_datasets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registrations that a run appended; rejected descriptors are in a table beside the registry."""
    store = open_store(spark, tables_dir)
    rows, rejected = register_datasets(spark, store.registry(), DEFAULT_LOAD_TS)
    store.commit("rejected_descriptors", spark.createDataFrame(
        [(d.source, "; ".join(problems)) for d, problems in rejected], "source string, problems string"),
        run_id_for(DEFAULT_LOAD_TS))
    return committed(store, "registry", rows)


def load_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = open_store(spark, tables_dir)
    run_full_load(spark, store, RawInputs.from_tables(spark, tables_dir), DEFAULT_LOAD_TS)
    return store.read_commit("load_summary", run_id_for(DEFAULT_LOAD_TS))


def resume_interrupted_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped after registering and again after batching, then finished."""
    store = open_store(spark, tables_dir)
    raw = RawInputs.from_tables(spark, tables_dir)
    for step in ("register", "batch"):
        try:
            run_full_load(spark, store, raw, DEFAULT_LOAD_TS, stop_after=step)
        except LoadInterrupted:
            pass
    appended = run_full_load(spark, store, raw, DEFAULT_LOAD_TS)
    return appended.drop("signal_id")


# --- Reference SQL (DuckDB) for the single-source loads -----------------------
# Each mirrors the rules of its normaliser independently of the Spark code:
# text is stripped, numbers must be finite plain or exponent decimals, and the
# first row in file order wins per natural key.

LOAD_DRIFTING_BUOYS_SQL = r"""
WITH s AS (
  SELECT row_no,
         regexp_replace(year, '^\s+|\s+$', '', 'g') AS y, regexp_replace(month, '^\s+|\s+$', '', 'g') AS mo,
         regexp_replace(day, '^\s+|\s+$', '', 'g') AS d, regexp_replace("time", '^\s+|\s+$', '', 'g') AS t,
         regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS la, regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS lo,
         regexp_replace(water_temp, '^\s+|\s+$', '', 'g') AS v
  FROM buoy_tracks),
n AS (
  SELECT row_no,
    CASE WHEN regexp_full_match(y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(y AS DOUBLE) END AS y,
    CASE WHEN regexp_full_match(mo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(mo AS DOUBLE) END AS mo,
    CASE WHEN regexp_full_match(d, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(d AS DOUBLE) END AS d,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS t,
    CASE WHEN regexp_full_match(la, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(la AS DOUBLE) END AS la,
    CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lo AS DOUBLE) END AS lo,
    CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS v
  FROM s),
w AS (
  SELECT row_no, la, lo, v,
    CASE WHEN y = floor(y) AND abs(y) < 1e15 THEN CAST(y AS BIGINT) END AS y,
    CASE WHEN mo = floor(mo) AND abs(mo) < 1e15 THEN CAST(mo AS BIGINT) END AS mo,
    CASE WHEN d = floor(d) AND abs(d) < 1e15 THEN CAST(d AS BIGINT) END AS d,
    CASE WHEN t = floor(t) AND abs(t) < 1e15 THEN CAST(t AS BIGINT) END AS t
  FROM n),
p AS (
  SELECT *,
    CASE WHEN y BETWEEN 1 AND 9999 AND t >= 0 AND t // 100 BETWEEN 0 AND 23 AND t % 100 BETWEEN 0 AND 59
              AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
         THEN TRY_CAST(lpad(CAST(y AS VARCHAR), 4, '0') || '-' || lpad(CAST(mo AS VARCHAR), 2, '0') || '-'
                       || lpad(CAST(d AS VARCHAR), 2, '0') || ' ' || lpad(CAST(t // 100 AS VARCHAR), 2, '0') || ':'
                       || lpad(CAST(t % 100 AS VARCHAR), 2, '0') || ':00' AS TIMESTAMP) END AS ts
  FROM w),
ready AS (
  SELECT row_no, 'DRIFTING_' || y || mo || d || '_' || t AS source_id, ts AS "timestamp", la AS latitude,
         lo AS longitude, v AS normalized_value
  FROM p WHERE ts IS NOT NULL AND la IS NOT NULL AND lo IS NOT NULL AND abs(la) <= 90),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, "timestamp", latitude, longitude ORDER BY row_no) AS rn
  FROM ready)
SELECT source_id, "timestamp", latitude, longitude,
       {'lon': ((longitude + 180) % 360 + 360) % 360 - 180, 'lat': latitude} AS geom,
       'drifting_buoy_reading' AS feature_type, normalized_value, 'NOAA Drifting Buoy' AS source_reference,
       (SELECT CAST(max(dataset_id) + 1 AS INTEGER) FROM dataset_registry) AS dataset_id,
       CAST(0.8 AS DOUBLE) AS confidence_score
FROM ranked WHERE rn = 1
"""

LOAD_STATION_READINGS_SQL = r"""
WITH s AS (
  SELECT line_no, station_code, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS t,
         regexp_replace(water_temp, '^\s+|\s+$', '', 'g') AS v
  FROM station_readings),
p AS (
  SELECT line_no, station_code,
    CASE WHEN regexp_full_match(t, '([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|([+-])([0-9]{2}):([0-9]{2}))?')
         THEN TRY_CAST(substr(t, 1, 10) || ' ' || substr(t, 12, 5) || ':' ||
                       CASE WHEN substr(t, 17, 1) = ':' THEN substr(t, 18, 2) ELSE '00' END AS TIMESTAMP)
              - to_minutes(CASE WHEN substr(t, length(t) - 5, 1) IN ('+', '-')
                                THEN (CASE WHEN substr(t, length(t) - 5, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(t, length(t) - 4, 2) AS BIGINT) * 60 + CAST(substr(t, length(t) - 1, 2) AS BIGINT))
                                ELSE 0 END)
    END AS ts,
    CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS v
  FROM s),
ready AS (
  SELECT p.line_no, p.station_code || '_' || strftime(p.ts, '%Y-%m-%d %H:%M:%S') AS source_id, p.ts AS "timestamp",
         st.latitude, st.longitude, p.v AS normalized_value, st.source_reference
  FROM p JOIN stations st ON st.station_code = p.station_code
  WHERE p.ts IS NOT NULL AND st.latitude IS NOT NULL AND st.longitude IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, "timestamp", latitude, longitude ORDER BY line_no) AS rn
  FROM ready)
SELECT source_id, "timestamp", latitude, longitude, {'lon': longitude, 'lat': latitude} AS geom,
       'meteorological_buoy_reading' AS feature_type, normalized_value, source_reference,
       (SELECT CAST(max(dataset_id) + 1 AS INTEGER) FROM dataset_registry) AS dataset_id,
       CAST(0.85 AS DOUBLE) AS confidence_score
FROM ranked WHERE rn = 1
"""

LOAD_WELL_LEVELS_SQL = r"""
WITH w AS (SELECT * EXCLUDE (block) FROM well_levels),
u AS (FROM w UNPIVOT INCLUDE NULLS (raw_value FOR season_label IN (COLUMNS('(?i).*monsoon.*')))),
s AS (
  SELECT row_no, coalesce(well_id, 'nan') AS well, season_label,
         regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS la, regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS lo,
         regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS v,
         string_split(trim(split_part(season_label, '(', 1)), '_') AS parts
  FROM u),
p AS (
  SELECT row_no, well, season_label,
    CASE WHEN regexp_full_match(la, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(la AS DOUBLE) END AS la,
    CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lo AS DOUBLE) END AS lo,
    CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS v,
    CASE WHEN regexp_full_match(trim(parts[-1]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[-1]) AS BIGINT) BETWEEN 1 AND 9999
         THEN CASE WHEN contains(lower(parts[1]), 'pre')
                   THEN make_timestamp(CAST(trim(parts[-1]) AS BIGINT), 6, 1, 0, 0, 0)
                   WHEN contains(lower(parts[1]), 'post')
                   THEN make_timestamp(CAST(trim(parts[-1]) AS BIGINT), 11, 1, 0, 0, 0) END
    END AS ts
  FROM s),
ready AS (
  SELECT row_no, well || '_' || regexp_replace(season_label, '[^\p{L}\p{N}_]', '', 'g') AS source_id,
         ts AS "timestamp", la AS latitude, lo AS longitude, v AS normalized_value
  FROM p WHERE la IS NOT NULL AND lo IS NOT NULL AND ts IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, "timestamp", latitude, longitude ORDER BY row_no) AS rn
  FROM ready)
SELECT source_id, "timestamp", latitude, longitude, {'lon': longitude, 'lat': latitude} AS geom,
       'groundwater_level' AS feature_type, normalized_value,
       'ATAL JAL Disclosed Ground Water Level India 2015-2022' AS source_reference,
       (SELECT CAST(max(dataset_id) + 1 AS INTEGER) FROM dataset_registry) AS dataset_id,
       CAST(0.9 AS DOUBLE) AS confidence_score
FROM ranked WHERE rn = 1
"""
