"""Near-duplicate texts: weighted MinHash signatures, banding and exact checks.

A text is the multiset of its runs of five words (lower case, split at white
space); a shorter text is one run. Two texts are near duplicates when the
weighted Jaccard similarity of their multisets, the sum of the smaller counts
over the sum of the larger ones, is at least 0.8. Groups are the connected
components of that relation.

Signatures follow BagMinHash. Every run of words owns Poisson processes over
its possible counts, which are cut into intervals [0,1), [1,2), [2,4), [4,8)
and so on. A process spreads its points over the components of the signature
and over the counts of its interval; a text sees the points below its own
count. Each component keeps the earliest point it sees, so two texts agree
there with a probability equal to their similarity. Points are drawn in order
of time and only until every component has one, which takes about the same
number of them for every text.

Rows of a signature form bands. Of two texts as alike as the threshold, all but
about one pair in 150,000 share a band. Texts that share one are compared
exactly, but not all with all:

1. Texts with equal multisets are represented by one of them.
2. In each band value, every text is compared with the most central one: the
   one that shares most of its bands with others. Edited copies of a text may
   differ too much from each other, but each is close to the original.
3. Where a band value still holds several components, its texts are compared
   across components by prefix filtering: sorted from the rarest element of the
   multisets to the most frequent, near duplicates must share an element early
   on. Variants of one text whose edits differ share only its frequent part and
   never meet, however many there are. Texts of the component that holds an element
   most often are only compared with texts of others, not with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import Memory, arrow_function, whole_text
from tidemark.operators.components import component_labels
from tidemark.operators.ids import stable
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

RUN = 5  # words
SIMILAR = 0.8
BANDS, ROWS = 30, 5
COMPONENTS = BANDS * ROWS

# Texts are worked on in groups of about this many words, to bound memory.
_WORDS_AT_ONCE = 1 << 17
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_ODD = np.array([xxhash.xxh3_64_intdigest(b"%d" % i) | 1 for i in range(max(RUN, ROWS))], dtype=np.uint64)

_words = Memory(lambda word: xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "surrogatepass")))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def weighted_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, hash, count) of every distinct run of words, by text."""
    _words.tidy()
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words])
    padding = RUN - 1  # zeros after each text, so that runs never reach into the next
    hashes = np.zeros(sizes.sum() + padding * len(texts), dtype=np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    at = np.arange(len(owner)) + owner * padding
    hashes[at] = np.fromiter(map(_words.__getitem__, chain.from_iterable(words)), np.uint64, len(owner))
    position = np.arange(len(owner)) - first[owner]
    starts = position < np.maximum(sizes - padding, 1)[owner]
    owner, at = owner[starts], at[starts]
    runs = np.zeros(len(at), dtype=np.uint64)
    for k in range(RUN):
        runs += hashes[at + k] * _ODD[k]
    runs = _mix(runs)
    _, index, counts = np.unique(runs ^ _mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
    order = np.argsort(owner[index], kind="stable")
    return owner[index][order], runs[index][order], counts[order]


def _gap(seed: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Exponentially distributed waiting times of rate one."""
    bits = _mix(seed ^ (draw * _MIX[1])) >> np.uint64(11)
    return -np.log((bits.astype(np.float64) + 0.5) / (1 << 53))


def signatures(owner: np.ndarray, runs: np.ndarray, counts: np.ndarray, texts: int,
               components: int = COMPONENTS) -> np.ndarray:
    """BagMinHash signatures (texts x components) of weighted runs.

    Every text index from 0 to ``texts`` - 1 must own at least one run.
    """
    intervals = np.ceil(np.log2(counts)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(runs)), intervals)
    level = np.arange(len(which)) - (np.cumsum(intervals) - intervals)[which]
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    length = np.maximum(low, 1)
    seen = np.minimum(counts[which] - low, length)  # how much of the interval the text covers
    state = {"text": owner[which], "seed": _mix(runs[which] + level.astype(np.uint64) * _MIX[2]),
             "length": length, "seen": seen, "draw": np.zeros(len(which), dtype=np.uint64)}
    state["time"] = _gap(state["seed"], state["draw"]) / length
    enough = components * (math.log(components) + 3)
    limit = enough / np.bincount(owner, weights=counts, minlength=texts)
    earliest = np.full(texts * components, np.inf)
    value = np.zeros(texts * components, dtype=np.uint64)
    waiting: list[dict] = []
    while True:
        due = state["time"] <= limit[state["text"]]
        waiting.append({k: v[~due] for k, v in state.items()})
        state = {k: v[due] for k, v in state.items()}
        if not len(state["time"]):
            missing = np.isinf(earliest).reshape(texts, components).any(axis=1)
            if not missing.any():
                return value.reshape(texts, components)
            limit[missing] *= 1.5
            state = {k: np.concatenate([w[k] for w in waiting]) for k in state}
            state = {k: v[missing[state["text"]]] for k, v in state.items()}
            waiting = []
            continue
        point = _mix(state["seed"] + (state["draw"] + np.uint64(1)) * _MIX[0])
        count = ((point >> np.uint64(32)) % state["length"].astype(np.uint64)).astype(np.int64)
        inside = count < state["seen"]
        slot = (state["text"] * components + ((point & np.uint64(0xFFFFFFFF)) % np.uint64(components)).astype(np.int64))[
            inside]
        time = state["time"][inside]
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        value[slot[won]] = point[inside][won]
        state["draw"] = state["draw"] + np.uint64(1)
        state["time"] = state["time"] + _gap(state["seed"], state["draw"]) / state["length"]


def text_groups(lengths: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Start and end of runs of texts that hold about ``_WORDS_AT_ONCE`` words each."""
    start = end = size = 0
    for end, length in enumerate(lengths, 1):
        size += length // 6
        if size > _WORDS_AT_ONCE:
            yield start, end
            start, size = end, 0
    if start < end:
        yield start, end


def _in_groups(texts: pa.Array) -> Iterator[list[str]]:
    for start, end in text_groups(pc.binary_length(texts).to_pylist()):
        yield texts.slice(start, end - start).to_pylist()


def _sketch(texts: pa.Array) -> pa.Array:
    """For each text with words: digest of its multiset, and a key for each band."""
    rows = []
    for part in _in_groups(texts):
        full = [i for i, t in enumerate(part) if t and not t.isspace()]
        own: list[dict | None] = [None] * len(part)
        if full:
            owner, runs, counts = weighted_runs([part[i] for i in full])
            weighed = counts.astype(np.uint64)
            first = np.searchsorted(owner, np.arange(len(full)))
            digests = [np.add.reduceat(_mix(runs ^ salt) * weighed, first).astype(np.int64) for salt in _MIX[:2]]
            rows_of = signatures(owner, runs, counts, len(full)).reshape(len(full), BANDS, ROWS)
            bands = _mix((rows_of * _ODD[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            for i, a, b, keys in zip(full, *map(np.ndarray.tolist, digests), bands.astype(np.int64).tolist()):
                own[i] = {"digest": {"a": a, "b": b}, "bands": keys}
        rows += own
    digest = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.array(rows, pa.struct([("digest", digest), ("bands", pa.list_(pa.int64()))]))


def _elements(texts: pa.Array) -> pa.Array:
    """Each text's multiset as a set: the k-th copy of a run is an element of its own."""
    rows = []
    for part in _in_groups(texts):
        owner, runs, counts = weighted_runs(part)
        which = np.repeat(np.arange(len(runs)), counts)
        copy = np.arange(len(which)) - (np.cumsum(counts) - counts)[which]
        elements = (_mix(runs[which] + copy.astype(np.uint64) * _MIX[2]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        ends = np.searchsorted(owner[which], np.arange(len(part) + 1))
        rows += [elements[a:b] for a, b in zip(ends[:-1], ends[1:])]
    return pa.array(rows, pa.list_(pa.int32()))


def _sets(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, elements) of the named texts."""
    return stable(texts.join(ids.select("id").distinct(), "id", "left_semi").select(
        "id", arrow_function(_elements, "array<int>")("text").alias("elements")))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose texts are near duplicates, by exact overlap."""
    both = (pairs.join(sets.select(F.col("id").alias("src"), F.col("elements").alias("a")), "src")
            .join(sets.select(F.col("id").alias("dst"), F.col("elements").alias("b")), "dst"))
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(shared >= SIMILAR * (F.size("a") + F.size("b") - shared)).select("src", "dst")


def _pairs_across(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of different components that may be near duplicates; none that are is missing.

    Two sets of n and m elements as alike as the threshold t share at least
    t / (1 + t) * (n + m) of them. In any common order, the first shared
    element therefore has that many elements from it onwards in both sets. It
    lies in the first fifth of the larger set and the first ninth of the
    smaller one.
    """
    common = SIMILAR / (1 + SIMILAR)
    elements = sets.select("id", F.explode("elements").alias("element"))
    held = elements.groupBy("element").agg(F.count(F.lit(1)).alias("holders"))
    early = (elements.join(held, "element").groupBy("id")
             .agg(F.array_sort(F.collect_list(F.struct("holders", "element"))).alias("order"))
             .join(labels, "id").withColumn("n", F.size("order"))
             .select("id", "label", "n", F.posexplode(F.slice(
                 "order", F.lit(1), F.floor(F.col("n") * (1 - SIMILAR) + 1e-6).cast("int") + 1)).alias("at", "early"))
             .where("early.holders > 1")
             .select("id", "label", "n", (F.col("n") - F.col("at")).alias("left"), "early.element"))
    # Only elements of several components can lead from one to another.
    spread = (early.groupBy("element", "label").agg(F.count(F.lit(1)).alias("texts"))
              .groupBy("element").agg(F.max_by("label", F.struct("texts", "label")).alias("most"), F.count(F.lit(1)).alias("labels"))
              .where("labels > 1").select("element", "most"))
    early = stable(early.join(spread, "element"))
    x_larger = F.struct("x.n", "x.id") > F.struct("y.n", "y.id")
    small_left, small_size = (F.when(x_larger, F.col(f"y.{c}")).otherwise(F.col(f"x.{c}")) for c in ("left", "n"))
    enough = common * (F.col("x.n") + F.col("y.n")) - 1e-6
    return (early.alias("x").join(early.where("label <> most").alias("y"), F.col("x.element") == F.col("y.element"))
            .where((F.col("x.label") != F.col("y.label")) & (small_left >= 2 * common * small_size - 1e-6)
                   & (F.least("x.left", "y.left") >= enough))
            .select(F.greatest("x.id", "y.id").alias("src"), F.least("x.id", "y.id").alias("dst")).distinct())


def _labelled(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id of each row's component."""
    labels = component_labels(edges).withColumnRenamed("node", "id")
    return ids.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, group) for every distinct key: the smallest key of its group.

    A text without near duplicates is its own group; so is every text without
    words, null ones included. Rows that repeat a key belong together. Other
    columns are not read.
    """
    texts = df.select(F.col(key).alias("id"), whole_text(text).alias("text"))
    sketches = stable(texts.select("id", arrow_function(_sketch, "struct<digest:struct<a:long,b:long>,bands:array<long>>")(
        "text").alias("sketch")))
    sketched = sketches.where(F.col("sketch").isNotNull()).select("id", "sketch.digest", "sketch.bands")
    copies = sketched.groupBy("digest").agg(F.min("id").alias("first"))
    members = stable(sketched.select("id", "digest").join(copies, "digest").select("id", "first").distinct())
    banded = (sketched.join(members.where("id = first"), "id", "left_semi")
              .select("id", F.explode("bands").alias("band")))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    banded = stable(banded.join(sizes, "band"))
    central = banded.groupBy("id").agg(F.sum("size").alias("shared"))
    banded = banded.select("id", "band").join(central, "id")
    hubs = banded.groupBy("band").agg(F.max_by("id", F.struct("shared", "id")).alias("hub"))
    banded = stable(banded.select("id", "band").join(hubs, "band"))
    compared = stable(banded.where("id <> hub").select(
        F.greatest("id", "hub").alias("src"), F.least("id", "hub").alias("dst")).distinct())
    links = stable(_links(compared, _sets(compared.select(F.explode(F.array("src", "dst")).alias("id")), texts)))
    parts = stable(_labelled(banded.select("id").distinct(), links))
    parted = banded.select("id", "band").join(parts, "id")
    several = parted.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    sets = _sets(parted.join(several, "band", "left_semi"), texts)
    more = _links(_pairs_across(sets, parts), sets)
    copied = members.where("id > first").select(F.col("id").alias("src"), F.col("first").alias("dst"))
    groups = _labelled(sketches.select("id").distinct(), links.unionByName(more).unionByName(copied))
    return groups.select(F.col("id").alias(key), F.col("label").alias("group"))


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each group: the one of the smallest key.

    Rows are told apart by a number of their own, so keys may be null or
    repeated: rows without a key stay unless a row like them has one, and of
    copies that share a key one stays.
    """
    # Written out, every later read sees the same numbers.
    path = new_work_dir(df.sparkSession, "numbered")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    order = F.struct(F.col(key).isNull(), F.col(key), F.col("_row"))
    first = (duplicate_groups(rows, "_row", text).join(rows.select("_row", order.alias("order")), "_row")
             .groupBy("group").agg(F.min_by("_row", "order").alias("_row")))
    return rows.join(first, "_row", "left_semi").select(*[F.col(f"`{c}`") for c in df.columns])


def duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document. Columns: doc_id, group."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
