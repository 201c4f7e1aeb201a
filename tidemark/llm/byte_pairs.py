"""Byte-level BPE encoding and decoding by a vocabulary of ranks.

A pre-token is looked up in two tiers. Tier one is a minimal perfect hash
over the vocabulary's byte strings: one slot per entry, no empty slots, one
comparison to confirm. It resolves every pre-token that is a vocabulary entry
as a whole. Tier two merges the rest: the bytes form a linked list, a heap
holds the mergeable neighbours by rank and position, and each merge looks at
two new neighbours only, so a pre-token of n bytes costs O(n log n).

Words repeat, so each Python worker remembers pre-tokens it has met. The
memory is bounded, which changes the speed and never the result.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import Memory, arrow_function, whole_text
from tidemark.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The published split pattern of the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MASK64 = (1 << 64) - 1
_ID_BITS = 24
_POSITION_BITS = 40
_POSITION = (1 << _POSITION_BITS) - 1
_DEAD = -1  # the id of a node that has merged into its left neighbour
_KEYS_PER_BUCKET = 4


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in rank order (ranks are 0, 1, 2, ...)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Minimal perfect hash of distinct byte strings by displacement.

    Keys fall into buckets of about four. Starting with the fullest bucket,
    each bucket takes the first displacement that sends all its keys to free
    slots; a bucket of one key names its slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, -(-self.size // _KEYS_PER_BUCKET))
        self.shift = [0] * self.buckets
        self.slots = [-1] * self.size
        self.keys = keys
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            members[h % self.buckets].append(i)
        free = np.ones(self.size, dtype=bool)
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        singles = [b for b in order if len(members[b]) == 1]
        for b in order:
            if len(members[b]) < 2:
                break
            own = np.array([hashes[i] for i in members[b]], dtype=np.uint64)
            start = 0
            while True:
                tries = np.arange(start, start + 256, dtype=np.uint64)
                to = self._spread(own[:, None], tries[None, :])
                good = free[to].all(axis=0)
                for column in np.flatnonzero(good):
                    chosen = to[:, column]
                    if len(set(chosen.tolist())) == len(chosen):
                        break
                else:
                    start += 256
                    continue
                self.shift[b] = start + int(column)
                free[chosen] = False
                for i, slot in zip(members[b], chosen.tolist()):
                    self.slots[slot] = i
                break
        for b, slot in zip(singles, np.flatnonzero(free).tolist()):
            self.shift[b] = -slot - 1
            self.slots[slot] = members[b][0]

    def _spread(self, hashes, displacement):
        mixed = (hashes ^ (displacement * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def index(self, key: bytes) -> int:
        """Position of ``key`` in the list of keys, -1 when it is not there."""
        if not self.size:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.buckets]
        if d < 0:
            slot = -d - 1
        else:
            mixed = ((h ^ (d * 0x9E3779B97F4A7C15 & _MASK64)) * 0xD6E8FEB86659FD93) & _MASK64
            slot = (mixed >> 32) % self.size
        found = self.slots[slot]
        return found if self.keys[found] == key else -1


class _Irregular(Exception):
    """A stretch between two spaces that white space borders."""


class PieceEncoder:
    """Encodes whole texts given the ids of one pre-token at a time.

    ``piece_ids`` returns the ids of a pre-token. In running text a single
    space between two words always starts a pre-token, so the stretches
    between spaces can be encoded and remembered separately. A text in which
    white space borders a space, or an end, is split as a whole instead.
    """

    def __init__(self, piece_ids: Callable[[str], list[int]], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.pieces = Memory(lambda piece: array("i", piece_ids(piece)).tobytes())
        self.first = Memory(lambda word: self._stretch(word, ""))
        self.later = Memory(lambda word: self._stretch(word, " "))

    def _stretch(self, word: str, before: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Irregular
        return b"".join(map(self.pieces.__getitem__, self.split(before + word)))

    def encode(self, text: str) -> bytes:
        """Ids of the text as 32-bit integers in the machine's byte order."""
        for memory in (self.pieces, self.first, self.later):
            memory.tidy()
        words = text.split(" ")
        try:
            return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))
        except _Irregular:
            return b"".join(map(self.pieces.__getitem__, self.split(text)))


class BytePairCoder:
    """Encoder and decoder of one vocabulary, built from its byte strings by rank."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.pattern = pattern
        self.whole = PerfectHash(tokens)
        self._encoder = None

    def __getstate__(self):
        return self.__dict__ | {"_encoder": None}

    def _prepare(self) -> PieceEncoder:
        ids = {token: i for i, token in enumerate(self.tokens)}
        self.bytes = [ids[bytes([b])] for b in range(256)]
        self.merged = {}
        for token, i in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << _ID_BITS | right] = i << _POSITION_BITS
        self.byte_pairs = [self.merged.get(a << _ID_BITS | b, -1) for a in self.bytes for b in self.bytes]
        return PieceEncoder(self.piece_ids, self.pattern)

    def piece_ids(self, piece: str) -> list[int]:
        data = piece.encode("utf-8")
        found = self.whole.index(data)
        return [found] if found >= 0 else self._merge(data)

    def _merge(self, data: bytes) -> list[int]:
        get, n = self.merged.get, len(data)
        ids = [*map(self.bytes.__getitem__, data), _DEAD]
        after, before = list(range(1, n + 2)), list(range(-1, n))  # both ends lead to the dead last node
        heap = [rank + i for i, (a, b) in enumerate(zip(data, data[1:])) if (rank := self.byte_pairs[a << 8 | b]) >= 0]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            i = top & _POSITION
            j = after[i]
            if get(ids[i] << _ID_BITS | ids[j]) != top - i:
                continue  # one of the two has merged with another neighbour since
            ids[i], ids[j] = top >> _POSITION_BITS, _DEAD
            after[i] = k = after[j]
            before[k] = i
            if (rank := get(ids[i] << _ID_BITS | ids[k])) is not None:
                heapq.heappush(heap, rank + i)
            k = before[i]
            if (rank := get(ids[k] << _ID_BITS | ids[i])) is not None:
                heapq.heappush(heap, rank + k)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> np.ndarray:
        if self._encoder is None:
            self._encoder = self._prepare()
        return np.frombuffer(self._encoder.encode(text), dtype=np.int32) if text else np.empty(0, np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _shared(spark: SparkSession, ranks_path: str, pattern: str):
    """The coder as a broadcast value: its size is that of the vocabulary file."""
    return spark.sparkContext.broadcast(BytePairCoder(read_ranks(ranks_path), pattern))


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with ``ids``, the token ids (array<int>) of each whole text.

    A null or empty text gets an empty array. No special tokens are made:
    their names in a text are ordinary text. Every other column and row is
    kept; a column already named ``ids`` is replaced.
    """
    coder = _shared(df.sparkSession, ranks_path, pattern)

    def run(texts: pa.Array) -> pa.Array:
        each = [coder.value.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0] + [len(x) for x in each], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each) if each else [], pa.int32()))

    return df.withColumn(ids, arrow_function(run, "array<int>")(whole_text(text)))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """``df`` with ``data``, the bytes (binary) that each array of ids stands for.

    Null ids give null; an id outside the vocabulary is an error. The bytes
    are those of the encoded text, so casting them to string restores it.
    """
    coder = _shared(df.sparkSession, ranks_path, SPLIT_PATTERN)

    def run(arrays: pa.Array) -> pa.Array:
        return pa.array([None if not a.is_valid else coder.value.decode(a.values.to_numpy().tolist()) for a in arrays],
                        pa.binary())

    return df.withColumn(data, arrow_function(run, "binary")(F.col(ids)))


def round_trip_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests show that nothing is lost.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas), decoded_sha256 (of the decoded bytes).
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return decode(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
