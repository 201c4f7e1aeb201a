"""Texts that share nearly all their word triples, joined by overlap search.

A text is the set of its runs of three words (A to Z in lower case, split at ASCII white
space); a shorter text is one run. Two texts link when their sets have a Jaccard
similarity of at least 0.9.

1. Equal sets are represented by one of them.
2. Sets that may link are brought together. Two linked sets of at most u elements
   differ in at most 2u/19 of them. Elements are dealt into one part more than that,
   by hash, so that at least one part is equal in both. A passage that many texts share
   fills no part by itself, so it brings no texts together.
3. Texts connected by equal parts form a neighbourhood, in which overlaps are counted.
   Elements that few texts hold are counted through inverted lists. Those that many
   hold, as variants of one text do, are bits of each text, so 64 of them are compared
   at once. Only connected groups are wanted, so a text leaves the neighbourhood once it
   is found and is then searched for itself.

Neighbourhoods with many elements are cut into blocks, and every pair of blocks is
searched in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import Memory, arrow_function, whole_text
from tidemark.operators.components import component_labels
from tidemark.operators.ids import stable
from tidemark.sources.tables import read_table

RUN = 3  # words
SHARED, OF_ALL = 90, 100  # two sets link when OF_ALL * intersection >= SHARED * union
BLOCK = 1 << 20  # elements
COMMON = 64  # an element is common when more than one in this many sets holds it
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]

_words = Memory(xxhash.xxh3_64_intdigest)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of three words."""
    words = text.lower().split()  # of bytes: A to Z only, and ASCII white space
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    runs = max(len(words) - RUN + 1, min(len(words), 1))
    mixed = np.zeros(runs, dtype=np.uint64)
    for k in range(min(RUN, len(words))):
        mixed = _mix(mixed + hashes[k:k + runs])
    return np.unique(mixed)


def size_classes(size: int) -> tuple[int, int]:
    """Upper limits of the class of a size and of the next class.

    Sizes of linked sets lie in one class or in neighbouring ones, as each class reaches
    to more than 1 / 0.9 of the limit below it.
    """
    limit = 1
    while limit < size:
        limit = limit * OF_ALL // SHARED + 1
    return limit, limit * OF_ALL // SHARED + 1


def parts(elements: np.ndarray) -> np.ndarray:
    """A key for each part of a set, in its own size class and in the next.

    Linked, different sets have a key in common.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mix(elements), dtype=np.uint64)])
    keys = []
    for limit in size_classes(len(elements)):
        differing = 2 * limit * (OF_ALL - SHARED) // (OF_ALL + SHARED)
        if differing:  # otherwise only equal sets link
            count = differing + 1
            borders = np.arange(1, count, dtype=np.uint64) * np.uint64((1 << 64) // count)
            at = np.concatenate([[0], np.searchsorted(elements, borders), [len(elements)]])
            keys.append(_mix(sums[at[1:]] - sums[at[:-1]] + _mix(np.arange(count, dtype=np.uint64) + np.uint64(limit << 32))))
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def _sketch(texts: pa.Array) -> pa.Array:
    """For each text with words: size and digest of its set, and the keys of its parts."""
    rows = []
    for text in texts:
        _words.tidy()
        elements = shingles(text.as_py())
        digest = [int(_mix(elements ^ salt).sum(dtype=np.uint64).astype(np.int64)) for salt in _MIX[:2]]
        rows.append({"size": len(elements), "digest": {"a": digest[0], "b": digest[1]},
                     "parts": parts(elements).view(np.int64)} if len(elements) else None)
    digest = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.array(rows, pa.struct([("size", pa.int64()), ("digest", digest), ("parts", pa.list_(pa.int64()))]))


def _elements(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


class OverlapSearch:
    """A collection of sets, which sets leave once they are found.

    Elements that many sets hold are bits of each set; the others have lists of their holders.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, element, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = holders * COMMON > len(sets)
        bit = (np.cumsum(common) - 1)[element]
        self.bits = np.zeros((len(sets), -(-int(common.sum()) // 64)), dtype=np.uint64)
        held = common[element]
        np.bitwise_or.at(self.bits, (owner[held], bit[held] >> 6), np.uint64(1) << (bit[held] & 63).astype(np.uint64))
        self.common = np.bincount(owner[held], minlength=len(sets))
        # An element of a single set links nothing.
        listed = ~held & (holders[element] > 1)
        order = np.argsort(element[listed], kind="stable")
        self.holders = owner[listed][order]
        self.ends = np.cumsum(np.where(common | (holders < 2), 0, holders))
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.listed = np.split(element[listed], np.cumsum(np.bincount(owner[listed], minlength=len(sets)))[:-1])
        self.present = np.ones(len(sets), dtype=bool)

    def take(self, query: int) -> list[int]:
        """The present sets that link with a set. They leave the collection."""
        size, elements = int(self.sizes[query]), self.listed[query]
        # A linked set is no smaller than the overlap, so the overlap is at least this share of the query.
        missing = -(-size * SHARED // OF_ALL) - int(self.common[query])
        if len(elements) < missing:
            return []
        lists = [self.holders[a:b] for a, b in zip(self.starts[elements].tolist(), self.ends[elements].tolist())]
        found, overlap = np.unique(np.concatenate(lists), return_counts=True) if lists else (np.empty(0, int),) * 2
        if missing > 0:  # the common elements alone do not suffice
            chosen = self.present[found] & (overlap >= missing)
            found, overlap = found[chosen], overlap[chosen]
        else:
            listed, counts = found, overlap
            found = np.flatnonzero(self.present)
            overlap = np.zeros(len(self.sizes), dtype=np.int64)
            overlap[listed] = counts
            overlap = overlap[found]
        needed = -(-(size + self.sizes[found]) * SHARED // (OF_ALL + SHARED))
        possible = overlap + np.minimum(self.common[query], self.common[found]) >= needed
        found, overlap, needed = found[possible], overlap[possible], needed[possible]
        overlap = overlap + np.bitwise_count(self.bits[found] & self.bits[query]).sum(axis=1, dtype=np.int64)
        linked = found[overlap >= needed]
        self.present[linked] = False
        return linked.tolist()


def linked_groups(sets: list[np.ndarray]) -> list[int]:
    """For each set, the position of the first set that links lead to."""
    search, first = OverlapSearch(sets), list(range(len(sets)))
    for start in range(len(sets)):
        if search.present[start]:
            search.present[start] = False
            waiting = [start]
            while waiting:
                for found in search.take(waiting.pop()):
                    first[found] = start
                    waiting.append(found)
    return first


def _links(sets: pa.Table) -> pa.Table:
    """(src, dst): each linked set of a task with the first of its group."""
    sets = sets.combine_chunks()
    ids = sets["id"]
    first = linked_groups([s.values.to_numpy() for s in sets["elements"]])
    own = [i for i, f in enumerate(first) if f != i]
    return pa.table({"src": ids.take(pa.array(own, pa.int64())), "dst": ids.take(pa.array([first[i] for i in own], pa.int64()))})


def linked_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_shingles, component_id) for every distinct key.

    n_shingles is the size of the text's set. component_id is the smallest key that
    links lead to; a text without links has its own. Null texts and texts without
    words have the size 0 and no links. Rows that repeat a key belong together and
    show the largest of their sizes; rows without a key link with nothing and are
    one row. Other columns are not read.
    """
    texts = df.select(F.col(f"`{key}`").alias("id"), whole_text(f"`{text}`").cast("binary").alias("text"))
    sketches = stable(texts.select("id", arrow_function(
        _sketch, "struct<size:long,digest:struct<a:long,b:long>,parts:array<long>>")("text").alias("sketch")))
    sketched = sketches.where(F.col("id").isNotNull() & F.col("sketch").isNotNull())
    copies = sketched.groupBy("sketch.digest").agg(F.min("id").alias("first"))
    members = stable(sketched.select("id", "sketch.digest").join(copies, "digest").select("id", "first").distinct())
    filed = (sketched.join(members.where("id = first"), "id", "left_semi")
             .select("id", F.explode("sketch.parts").alias("part")))
    met = filed.groupBy("part").agg(F.min("id").alias("dst"), F.max("id").alias("_last")).where("dst < _last").drop("_last")
    together = stable(filed.join(met, "part").where("id > dst").select(F.col("id").alias("src"), "dst").distinct())
    near = component_labels(together)
    sets = stable(texts.join(near.withColumnRenamed("node", "id"), "id").select(
        "id", "label", arrow_function(_elements, "array<long>")("text").alias("elements")))
    blocks = sets.groupBy("label").agg(F.ceil(F.sum(F.size("elements")) / F.lit(BLOCK)).cast("int").alias("blocks"))
    tiles = (sets.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "elements", "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    kind = df.schema[key].dataType.simpleString()
    links = tiles.groupBy("label", "low", "high").applyInArrow(
        lambda table: _links(table.select(["id", "elements"])), f"src {kind}, dst {kind}")
    copied = members.where("id > first").select(F.col("id").alias("src"), F.col("first").alias("dst"))
    labels = component_labels(links.unionByName(copied)).withColumnRenamed("node", "id")
    sizes = sketches.groupBy("id").agg(F.coalesce(F.max("sketch.size"), F.lit(0)).alias("n_shingles"))
    return sizes.join(labels, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("label", "id").alias("component_id"))


def linked_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share nearly all word triples. Columns: doc_id, n_shingles, component_id."""
    return linked_texts(read_table(spark, tables_dir, "documents"))
