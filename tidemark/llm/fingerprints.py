"""Document fingerprints from improbable features, compared by bit overlap.

A feature is a window of 64 bytes. Its rarity follows from its entropy: the
fewer windows of the corpus have that entropy, the rarer it is. Of each run of
64 neighbouring windows the rarest scores a point; windows with at least
``POINTS`` points characterise the text and are selected. Each sets five bits
in a Bloom filter of 2048 bits; after 160 features the next filter starts.
Texts with fewer than ``FEW`` such windows also get features from windows of 16
and then of 4 bytes, chosen in the same way among as many neighbours.

Two fingerprints are compared filter by filter: each filter of the shorter one
is matched with the filter of the other that shares most bits with it, counted
above what chance gives, and the matches are averaged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import arrow_function, whole_text
from tidemark.sources.tables import read_table

WINDOW = 64
LEVELS = 1000  # entropy is measured in steps of one thousandth of its maximum
POINTS = 16
WIDTHS = (WINDOW, 16, 4)  # bytes of a window; the shorter ones serve texts with few features
FEW = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
HASHES = 5
ROWS_TOGETHER = 1000  # documents that share a range of ids when neighbours are paired, at least
MOST_RANGES = 10_000  # more documents make the ranges longer, not more

# Texts are worked on in pieces of about this many bytes, to bound memory.
_BYTES_AT_ONCE = 1 << 17

# Scaled contributions of a byte value that occurs c times in a window.
_PART = np.array([0] + [round(c * np.log2(c) * 2 ** 20) for c in range(1, WINDOW + 1)], dtype=np.int64)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                     0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], dtype=np.uint64)


def window_entropies(data: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Entropy level (0 to ``LEVELS``) of every window of a byte array.

    From one window to the next a byte leaves and a byte enters; either changes
    the entropy by an amount that depends on how often its value occurs in the
    bytes between.
    """
    n, most = len(data), int(_PART[width])
    if n < width:
        return np.empty(0, dtype=np.int64)
    before, after = np.zeros(n, dtype=np.uint8), np.zeros(n, dtype=np.uint8)
    for lag in range(1, width):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    entering = _PART[before[width:] + 1] - _PART[before[width:]]
    leaving = _PART[after[:-width]] - _PART[after[:-width] + 1]
    total = np.cumsum(np.concatenate([[_PART[np.bincount(data[:width], minlength=256)].sum()], entering + leaving]))
    return (most - total) * LEVELS // most


def _batches(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Joined texts: index of the first, all bytes, and where each text starts."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size < _BYTES_AT_ONCE):
            size += len(texts[end])
            end += 1
        part = texts[start:end]
        yield start, np.frombuffer(b"".join(part), dtype=np.uint8), np.cumsum([0] + [len(t) for t in part])
        start = end


def _complete(starts: np.ndarray, windows: int, width: int = WINDOW) -> np.ndarray:
    """Marks of the windows that lie within one text."""
    inside = np.ones(max(windows, 0), dtype=bool)
    for edge in starts[1:-1].tolist():
        inside[max(edge - width + 1, 0):edge] = False
    return inside


def entropy_counts(df: DataFrame, text: str = "text") -> list[int]:
    """How many windows of all texts have each entropy level, for one of ``WIDTHS`` after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(WIDTHS), LEVELS + 1), dtype=np.int64)
        for batch in batches:
            for _, data, starts in _batches([t.encode() for t in batch[0].to_pylist()]):
                for own, width in zip(counts, WIDTHS):
                    levels = window_entropies(data, width)
                    own += np.bincount(levels[_complete(starts, len(levels), width)], minlength=LEVELS + 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"level": pa.array(seen, pa.int32()), "windows": pa.array(counts.ravel()[seen])})

    rows = df.select(whole_text(text)).mapInArrow(run, "level int, windows long").groupBy("level").agg(
        F.sum("windows").alias("windows")).collect()
    counts = [0] * (len(WIDTHS) * (LEVELS + 1))
    for row in rows:
        counts[row["level"]] = row["windows"]
    return counts


class Fingerprinter:
    """Makes fingerprints; rarer entropy levels rank first, ties to the lower level."""

    def __init__(self, counts: list[int]):
        every = np.zeros(len(WIDTHS) * (LEVELS + 1), dtype=np.int64)
        every[:len(counts)] = counts
        self.ranks = {}
        for width, own in zip(WIDTHS, every.reshape(len(WIDTHS), -1)):
            self.ranks[width] = np.empty(LEVELS + 1, dtype=np.int64)
            self.ranks[width][np.argsort(own, kind="stable")] = np.arange(LEVELS + 1)

    def digest(self, texts: list[str]) -> list[bytes]:
        """Bloom filters of each text, one after the other; a text too short for any window is one feature."""
        given = [t.encode("utf-8") for t in texts]
        features = self._features(given, WINDOW)
        for width in WIDTHS[1:]:
            few = [i for i, own in enumerate(features) if len(own) < FEW and given[i]]
            for i, more in zip(few, self._features([given[i] for i in few], width)):
                features[i] = np.concatenate([features[i], more])
        for i, text in enumerate(given):
            if text and not len(features[i]):
                features[i] = np.frombuffer(hashlib.blake2b(text, digest_size=8).digest(), dtype=np.uint64)
        return [self._filters(own) for own in features]

    def _features(self, texts: list[bytes], width: int) -> list[np.ndarray]:
        """Hashes of the selected windows of each text."""
        result: list[np.ndarray] = []
        for _, data, starts in _batches(texts):
            levels = window_entropies(data, width)
            selected = self._select(levels, _complete(starts, len(levels), width), width)
            size = min(width, 8)
            words = np.lib.stride_tricks.as_strided(
                data, (max(len(data) - size + 1, 0), size), (1, 1), writeable=False)
            features = np.zeros(len(selected), dtype=np.uint64)
            for k, factor in enumerate(_FACTORS[:width // size]):
                word = np.ascontiguousarray(words[selected + size * k]).view(f"u{size}").ravel()
                features = (features ^ word) * factor
                features ^= features >> np.uint64(29)
            bounds = np.searchsorted(selected, starts)
            result += [features[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return result

    def _select(self, levels: np.ndarray, inside: np.ndarray, width: int) -> np.ndarray:
        """Positions of the windows that are the rarest of many neighbourhoods."""
        if len(levels) < 1:
            return np.empty(0, dtype=np.int64)
        # Rank and position in one number: the minimum is the rarest window, the leftmost of equals.
        key = np.where(inside, self.ranks[width][levels], LEVELS + 1) << 32 | np.arange(len(levels))
        best, step = key, 1
        while step < width:
            if len(best) <= step:
                return np.empty(0, dtype=np.int64)
            best = np.minimum(best[:-step], best[step:])
            step *= 2
        # Neighbourhoods that reach into another text do not count.
        outside = np.concatenate([[0], np.cumsum(~inside)])
        whole = outside[width:width + len(best)] == outside[:len(best)]
        points = np.bincount(best[whole] & 0xFFFFFFFF, minlength=len(levels))
        return np.flatnonzero(points >= POINTS * width // WINDOW)

    @staticmethod
    def _filters(features: np.ndarray) -> bytes:
        filters = -(-len(features) // FEATURES_PER_FILTER)
        bits = np.zeros(filters * FILTER_BITS, dtype=bool)
        base = np.arange(len(features)) // FEATURES_PER_FILTER * FILTER_BITS
        for k in range(HASHES):
            bits[base + ((features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
        return np.packbits(bits).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Likeness of two fingerprints from 0 to 1; two empty ones are alike."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.unpackbits(np.frombuffer(v, dtype=np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for v in (a, b))
    if len(x) > len(y):
        x, y = y, x
    nx, ny = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    chance = nx * ny / FILTER_BITS
    above = (x @ y.T - chance) / np.maximum(np.minimum(nx, ny) - chance, 1.0)
    return float(np.clip(above.max(axis=1), 0.0, 1.0).mean())


def with_fingerprint(df: DataFrame, counts: list[int], text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint (binary) of each whole text.

    ``counts`` are the entropy counts of a corpus; equal texts have equal
    fingerprints under equal counts. Null and empty texts have an empty one.
    All rows and other columns are kept; a column of that name is replaced.
    """
    maker = Fingerprinter(counts)
    return df.withColumn(fingerprint, arrow_function(
        lambda texts: pa.array(maker.digest(texts.to_pylist()), pa.binary()), "binary")(whole_text(text)))


def _range_of(edges: np.ndarray):
    """Column function: the index of the range of ids that an id lies in."""
    return arrow_function(lambda ids: pa.array(np.searchsorted(edges, ids.to_numpy(zero_copy_only=False)), pa.int64()),
                          "long")


def with_next_text(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, text, next_text): the text that follows in descending order of id.

    The last row is followed by the first. Ids must be integers; rows that
    repeat an id follow each other in order of their text. Rows are paired
    within ranges of ids. A range also gets the row that follows its last one,
    so texts are shuffled once and no task sees more than its range.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), whole_text(text).alias("text"))
    parts = min(MOST_RANGES, max(1, rows.count() // ROWS_TOGETHER))
    shares = [i / parts for i in range(1, parts)]
    edges = np.unique(rows.agg(F.percentile_approx("id", shares, 20 * parts)).first()[0]) if shares else np.empty(0)
    ranged = rows.select("id").withColumn("range", _range_of(edges)("id"))
    # The row after a range's last one is the highest of the nearest lower range; after the lowest range, of all.
    highest = sorted((r["range"], r["id"]) for r in ranged.groupBy("range").agg(F.max("id").alias("id")).collect())
    also = {highest[i - 1][1]: highest[i][0] for i in range(len(highest))}
    table = df.sparkSession.createDataFrame(list(also.items()) or [(0, 0)], "id long, also long")
    placed = (rows.withColumn("range", _range_of(edges)("id")).join(F.broadcast(table), "id", "left")
              .select("id", "text", F.explode(F.array(
                  F.struct(F.col("range"), F.lit(0).alias("extra")),
                  F.struct(F.col("also").alias("range"), F.lit(1).alias("extra")))).alias("place"))
              .where("place.range is not null"))
    order = Window.partitionBy("place.range").orderBy("place.extra", F.desc("id"), "text")
    return (placed.withColumn("next_text", F.lead("text").over(order)).where("place.extra = 0")
            .select("id", "text", F.coalesce("next_text", "text").alias("next_text")))


def edited_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints follow edits: every document against an edited copy and its neighbour.

    The edited text replaces the last third of a document by the beginning of
    the next one, in descending order of doc_id. Columns: doc_id; n_chars;
    edited_sha256; fingerprint and edited_fingerprint (hexadecimal);
    near_edited and near_next, the likeness of the document's fingerprint to
    the edited text's and to the next document's.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    maker = spark.sparkContext.broadcast(Fingerprinter(entropy_counts(documents)))

    def compare(texts: pa.Array, edited: pa.Array, following: pa.Array) -> pa.Array:
        given, after = texts.to_pylist(), following.to_pylist()
        own, changed = maker.value.digest(given), maker.value.digest(edited.to_pylist())
        # The next document is mostly the next row, whose fingerprint is at hand.
        new = [i for i, t in enumerate(after) if i + 1 == len(given) or given[i + 1] != t]
        after = own[1:] + [b""]
        for i, digest in zip(new, maker.value.digest([following[i].as_py() for i in new])):
            after[i] = digest
        return pa.array([{"own": a.hex(), "edited": b.hex(), "near_edited": likeness(a, b), "near_next": likeness(a, c)}
                         for a, b, c in zip(own, changed, after)],
                        pa.struct([("own", pa.string()), ("edited", pa.string()),
                                   ("near_edited", pa.float64()), ("near_next", pa.float64())]))

    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    pairs = with_next_text(documents).select(
        F.col("id").alias("doc_id"), size.cast("long").alias("n_chars"), "text", "next_text",
        F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third)).alias("edited"))
    marks = arrow_function(compare, "struct<own:string,edited:string,near_edited:double,near_next:double>")
    return (pairs.withColumn("marks", marks("text", "edited", "next_text"))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    F.col("marks.own").alias("fingerprint"), F.col("marks.edited").alias("edited_fingerprint"),
                    "marks.near_edited", "marks.near_next"))
