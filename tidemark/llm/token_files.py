"""Token ids in compact files: an adaptive range coder over context predictions.

A file is a Parquet file whose rows are segments: whole documents in order of
their id, with their sizes, and their ids as one coded string. Parquet brings
the file to any store that Spark writes to, and a lost task leaves no traces.

A segment is cut into blocks of ``BLOCK`` ids. Every block starts with fresh
models and has its own checksum, so that damage stays local and many blocks are
coded side by side, one id of each at a time, in numpy. Three predictions of the
next id are added up by weight: its frequency (order 0), what followed the last id
before (order 1), and what followed the last two (order 2). The coder narrows its
interval to the id's share of that sum. Orders 1 and 2 and all weights adapt in each block; the
frequencies are those of the segment.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.byte_pairs import PieceEncoder
from tidemark.llm.columns import whole_text
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 2

BLOCK = 4096
SEGMENT = 1 << 22  # ids; a segment ends with the document that reaches this number
_WINDOW_BITS = 56  # the coder's interval lies in so many bits; full bytes leave at the top
_KEEP = 1 << (_WINDOW_BITS - 8)
_WINDOW = (1 << _WINDOW_BITS) - 1
_SHARES = 1 << 17  # frequencies of a segment add up to this
_WEIGHTS = 1 << 12  # weights of the three orders add up to this
_TOTAL = _SHARES * _WEIGHTS
_SIDE_BY_SIDE = 1024  # blocks coded at once
_SLOTS = 4096  # contexts remembered per block and order
_SURE = 4  # a prediction's record: 0 if there is none, then 1 to 4 by how often it was right
_HEAD = struct.Struct("<4sII")
_MAGIC = b"TMT2"


def _starting_counts() -> np.ndarray:
    """Made-up experience of how often (neither, order 1, order 2) is right, by both records and agreement."""
    counts = np.zeros((_SURE + 1, _SURE + 1, 2, 3), dtype=np.int64)
    counts[..., 0] = 8
    for record in range(1, _SURE + 1):
        counts[record, :, 0, 1] = 2 * record
        counts[:, record, :, 2] = 4 * record
    return counts.reshape(-1, 3)


_START = _starting_counts()


class _Mixer:
    """The mixed predictions for blocks side by side; ids are positions in the segment's table.

    Order 0 gives every id the frequency it has in the segment. Orders 1 and 2 name the id
    that followed the last one, or the last two, before. Their weights follow how often each
    was right in this block.
    """

    def __init__(self, blocks: int, shares: np.ndarray):
        self.lanes = np.arange(blocks)
        self.below = np.concatenate([[0], np.cumsum(shares)])
        self.shares = shares
        self.holder = np.repeat(np.arange(len(shares)), shares)
        self.followers = np.zeros((2, blocks * _SLOTS), dtype=np.int32)
        self.right = np.tile(_START, (blocks, 1))
        self.last = np.zeros(blocks, dtype=np.int64)
        self.before = np.zeros(blocks, dtype=np.int64)

    def predict(self, k: int) -> None:
        """Predictions of orders 1 and 2 and the weights of all orders, for the first k blocks."""
        last, before = self.last[:k] * 0x9E3B, self.before[:k] * 0x5F35
        self.at = [self.lanes[:k] * _SLOTS + (context >> 4 & _SLOTS - 1) for context in (last, last + before)]
        self.known = [followers.take(at) for followers, at in zip(self.followers, self.at)]
        (one, sure), (two, surer) = [(known >> 3, known & 7) for known in self.known]
        same = (one == two) & (one > 0)
        self.row = self.lanes[:k] * len(_START) + (sure * (_SURE + 1) + surer) * 2 + same
        none, first, second = self.right.take(self.row, axis=0).T
        self.experience = none + first + second
        first, second = (right * (_WEIGHTS - 1) // self.experience for right in (first, second))
        self.rest = _WEIGHTS - first - second
        # Where both orders name the same id, all their weight counts as that of order 2.
        self.guesses = np.where(same, 0, one) - 1, two - 1
        self.extras = np.where(same, 0, first) * _SHARES, np.where(same, first + second, second) * _SHARES

    def _own_part(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.below.take(ids) * self.rest, self.shares.take(ids) * self.rest

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the ids' parts of ``_TOTAL``, the three predictions added up."""
        start, length = self._own_part(ids)
        for guess, extra in zip(self.guesses, self.extras):
            start += (guess < ids) * extra
            length += (guess == ids) * extra
        return start, length

    def find(self, spot: np.ndarray) -> np.ndarray:
        """The ids whose parts hold the spots."""
        found = np.full(len(spot), -1)
        (one, two), (first, second) = self.guesses, self.extras
        swap = one > two
        for guess, extra in ((np.where(swap, two, one), np.where(swap, second, first)),
                             (np.where(swap, one, two), np.where(swap, first, second))):
            start, length = self._own_part(np.maximum(guess, 0))
            ahead = (extra > 0) & (found < 0) & (spot >= start)
            inside = ahead & (spot < start + length + extra)
            found[inside] = guess[inside]
            spot = spot - np.where(ahead, extra, 0)
        other = np.flatnonzero(found < 0)
        found[other] = self.holder.take(spot[other] // self.rest[other])
        return found

    def learn(self, ids: np.ndarray) -> None:
        k = len(ids)
        one, two = self.guesses
        self.right[self.row, np.where(two == ids, 2, one == ids)] += 16
        full = self.row[self.experience > 4000]
        self.right[full] = (self.right[full] + 1) >> 1
        for followers, at, known in zip(self.followers, self.at, self.known):
            followers[at] = (ids + 1) << 3 | np.where(known >> 3 == ids + 1, np.minimum((known & 7) + 1, _SURE), 1)
        self.before[:k], self.last[:k] = self.last[:k], ids + 1


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, at least 1 and ``_SHARES`` together."""
    names, counts = np.unique(ids, return_counts=True)
    if len(names) > _SHARES // 2:
        raise ValueError("too many distinct ids in a segment")
    shares = 1 + counts * (_SHARES - len(names)) // counts.sum()
    shares[shares.argmax()] += _SHARES - shares.sum()
    return names, shares


def _steps(n: int) -> Iterator[tuple[int, int]]:
    """For n ids in blocks side by side: each step and how many blocks still have an id; only the last is shorter."""
    blocks = -(-n // BLOCK)
    tail = n - (blocks - 1) * BLOCK
    for t in range(BLOCK if blocks > 1 else tail):
        yield t, blocks if t < tail else blocks - 1


def _encode_blocks(ids: np.ndarray, shares: np.ndarray) -> list[bytes]:
    blocks = -(-len(ids) // BLOCK)
    mixer = _Mixer(blocks, shares)
    low = np.zeros(blocks, dtype=np.int64)
    span = np.full(blocks, _WINDOW, dtype=np.int64)
    out = np.zeros((blocks, 4 * BLOCK + 16), dtype=np.uint16)
    used = np.ones(blocks, dtype=np.int64)  # byte 0 takes a carry out of the first one; it stays 0
    lanes = np.arange(blocks)

    def shift(full: np.ndarray) -> None:
        out[full, used[full]] = low[full] >> (_WINDOW_BITS - 8)
        used[full] += 1
        low[full] = (low[full] & (_KEEP - 1)) << 8
        span[full] <<= 8

    for t, k in _steps(len(ids)):
        now = ids[lanes[:k] * BLOCK + t]
        mixer.predict(k)
        start, length = mixer.interval(now)
        unit = span[:k] // _TOTAL
        low[:k] += unit * start
        carry = np.flatnonzero(low[:k] > _WINDOW)
        out[carry, used[carry] - 1] += 1
        low[carry] &= _WINDOW
        span[:k] = unit * length
        small = np.flatnonzero(span[:k] < _KEEP)
        while len(small):
            shift(small)
            small = small[span[small] < _KEEP]
        mixer.learn(now)
    for _ in range(_WINDOW_BITS // 8):
        shift(lanes)
    while len(over := np.argwhere(out > 255)):
        out[over[:, 0], over[:, 1]] &= 255
        np.add.at(out, (over[:, 0], over[:, 1] - 1), 1)
    return [out[b, 1:used[b]].astype(np.uint8).tobytes() for b in range(blocks)]


def _decode_blocks(coded: np.ndarray, first: np.ndarray, n: int, shares: np.ndarray) -> np.ndarray:
    """n ids of blocks whose bytes start at ``first``."""
    blocks = len(first)
    mixer = _Mixer(blocks, shares)
    value = np.zeros(blocks, dtype=np.int64)
    span = np.full(blocks, _WINDOW, dtype=np.int64)
    after = first.copy()
    lanes = np.arange(blocks)

    def shift(short: np.ndarray) -> None:
        value[short] = value[short] << 8 | coded[np.minimum(after[short], len(coded) - 1)]
        after[short] += 1

    for _ in range(_WINDOW_BITS // 8):
        shift(lanes)
    ids = np.zeros(blocks * BLOCK, dtype=np.int64)
    for t, k in _steps(n):
        mixer.predict(k)
        unit = span[:k] // _TOTAL
        now = mixer.find(np.minimum(value[:k] // unit, _TOTAL - 1))
        start, length = mixer.interval(now)
        value[:k] -= unit * start
        span[:k] = unit * length
        small = np.flatnonzero(span[:k] < _KEEP)
        while len(small):
            shift(small)
            span[small] <<= 8
            small = small[span[small] < _KEEP]
        ids[lanes[:k] * BLOCK + t] = now
        mixer.learn(now)
    return ids[:n]


def _groups(n: int) -> Iterator[slice]:
    """The ids of a segment in groups of blocks that are coded at once."""
    for start in range(0, n, BLOCK * _SIDE_BY_SIDE):
        yield slice(start, min(start + BLOCK * _SIDE_BY_SIDE, n))


def _checksums(ids: np.ndarray) -> np.ndarray:
    raw = ids.astype("<i4")
    return np.array([zlib.crc32(raw[at:at + BLOCK]) for at in range(0, len(ids), BLOCK)], dtype="<u4")


def encode_ids(ids: np.ndarray) -> bytes:
    """Code a segment of ids (non-negative, below 2**31 - 1)."""
    ids = np.asarray(ids, dtype=np.int64)
    if not len(ids):
        return _HEAD.pack(_MAGIC, 0, 0)
    names, shares = _frequencies(ids)
    index = np.searchsorted(names, ids)
    parts = [part for group in _groups(len(ids)) for part in _encode_blocks(index[group], shares)]
    table = zlib.compress(np.concatenate([np.diff(names, prepend=0), shares]).astype("<i4").tobytes())
    sizes = np.array([len(part) for part in parts], dtype="<u4")
    return b"".join([_HEAD.pack(_MAGIC, len(ids), len(table)), table, _checksums(ids).tobytes(), sizes.tobytes(), *parts])


def decode_ids(coded: bytes) -> np.ndarray:
    """The ids of a segment; an error names the first damaged block."""
    magic, n, size = _HEAD.unpack_from(coded)
    if magic != _MAGIC:
        raise ValueError("not a segment of token ids")
    if not n:
        return np.empty(0, dtype=np.int64)
    at = _HEAD.size
    table = np.frombuffer(zlib.decompress(coded[at:at + size]), dtype="<i4").astype(np.int64).reshape(2, -1)
    names, shares = np.cumsum(table[0]), table[1]
    at += size
    blocks = -(-n // BLOCK)
    sums, sizes = np.frombuffer(coded, dtype="<u4", count=2 * blocks, offset=at).reshape(2, -1)
    data = np.frombuffer(coded, dtype=np.uint8, offset=at + 8 * blocks)
    first = np.cumsum(sizes, dtype=np.int64) - sizes
    ids = names[np.concatenate([
        _decode_blocks(data, first[group.start // BLOCK:-(-group.stop // BLOCK)], group.stop - group.start, shares)
        for group in _groups(n)])]
    damaged = np.flatnonzero(_checksums(ids) != sums)
    if len(damaged):
        raise ValueError(f"block {damaged[0]} of a segment is damaged")
    return ids


SEGMENTS = "part int, before long, doc_ids array<long>, sizes array<int>, n_ids long, ids binary"


def write_token_files(df: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Tokenise every text and write the ids to ``path``, in ascending order of key.

    ``vocabulary`` names a tokenizer file whose pre-tokens follow the split
    pattern of ``byte_pairs``. No special tokens are added but ``end_id`` after
    each document, so null and empty texts have one id. Keys must be integers;
    rows that repeat a key are written in order of their text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast({"json": file.read()})

    def encoder() -> PieceEncoder:
        own = shared.value
        if "encoder" not in own:
            tokenizer = Tokenizer.from_str(own["json"])
            tokenizer.encode_special_tokens = True
            own["encoder"] = PieceEncoder(lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids)
        return own["encoder"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, coder, end = TaskContext.get().partitionId(), encoder(), np.array([end_id], dtype=np.int32).tobytes()
        before, names, sizes, parts, size = 0, [], [], [], 0

        def segment() -> pa.RecordBatch:
            coded = encode_ids(np.frombuffer(b"".join(parts), dtype=np.int32))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([names], pa.list_(pa.int64())),
                pa.array([sizes], pa.list_(pa.int32())), pa.array([size], pa.int64()), pa.array([coded], pa.binary()),
            ], names=["part", "before", "doc_ids", "sizes", "n_ids", "ids"])

        for batch in batches:
            for name, own in zip(batch[0].to_pylist(), batch[1]):
                data = coder.encode(own.as_py()) if len(own.as_py()) else b""
                names.append(name)
                sizes.append(len(data) // 4 + 1)
                parts += [data, end]
                size += sizes[-1]
                if size >= SEGMENT:
                    yield segment()
                    before, names, sizes, parts, size = before + size, [], [], [], 0
        if names:
            yield segment()

    ordered = (df.select(F.col(key).cast("long").alias("doc_id"), whole_text(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files at ``path``.

    ``start`` is the number of ids of all documents before it; ``ids`` holds
    little-endian 32-bit integers.
    """
    stored = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, names, sizes, coded = (batch[c][row] for c in ("part", "before", "doc_ids", "sizes", "ids"))
                data = decode_ids(coded.as_py()).astype("<i4").tobytes()
                ends = np.cumsum(sizes.values.to_numpy(), dtype=np.int64)
                starts = ends - sizes.values.to_numpy()
                for a in range(0, len(starts), 1000):
                    b = min(a + 1000, len(starts))
                    yield pa.RecordBatch.from_arrays([
                        names.values[a:b], pa.array([part.as_py()] * (b - a), pa.int32()),
                        pa.array(starts[a:b] + before.as_py()),
                        pa.array([data[4 * s:4 * e] for s, e in zip(starts[a:b], ends[a:b])], pa.binary()),
                    ], names=["doc_id", "part", "start", "ids"])

    # One row for each written partition, of which there are as many as the session sets.
    totals = sorted(stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect(), key=lambda r: r["part"])
    offsets, running = [], 0
    for row in totals:
        offsets.append((row["part"], running))
        running += row["n"]
    table = spark.createDataFrame(offsets or [(0, 0)], "part int, offset long")
    return (stored.select("part", "before", "doc_ids", "sizes", "ids")
            .mapInArrow(run, "doc_id long, part int, start long, ids binary").join(F.broadcast(table), "part")
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back.

    Columns: doc_id; start, the number of ids before the document's; n_tokens
    with the end id; ids_crc32, the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
