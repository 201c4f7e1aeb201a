"""Spelling variants: rare words that are one edit away from a frequent one.

Two words are near when one inserted, deleted or replaced character separates
them. That is so exactly when their common prefix and their common suffix
together reach the longer word's length minus one.

Words are compared in tiles: the characters of many words form one padded
matrix, and whole columns are compared at once. Only words that may be near share
a tile. The longer word's positions are cut into ``SEGMENTS`` parts; the edit lies
in one of them, so the words agree before and after that part. Each word is filed
under what remains of it without each part, both for its own length and for the
length above. Files with many words are cut into blocks, and every pair of blocks
becomes a tile of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import arrow_function, whole_text
from tidemark.operators.ids import stable

SHORTEST = 6  # characters of a word that takes part
LEAST_USES = 5
TIMES_MORE = 5  # how much more frequent a word's usual form is
SEGMENTS = 3
BLOCK = 512  # words
_CELLS_AT_ONCE = 1 << 23  # characters compared at once
_WORDS_AT_ONCE = 1 << 19  # different words that a task gathers before it passes them on

# Latin-1: letters A to Z in lower case, a to z and everything from U+00C0 on; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of the letters A to Z and U+00C0 to U+00FF in Latin-1, with A to Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def counted() -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in held]
        batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held.clear()
        return batch

    for batch in batches:
        for text in batch.column(0).to_pylist():
            held.update(words_of(text))
            if len(held) > _WORDS_AT_ONCE:
                yield counted()
    yield counted()


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all words of at least six characters that occur at least five times.

    Null texts have no words; repeated rows count as often as they occur.
    """
    return (df.select(whole_text(f"`{text}`")).mapInArrow(_count_words, "word string, n long")
            .where(F.length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_USES))


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows."""
    differ = one != other
    return np.where(differ.any(axis=1), differ.argmax(axis=1), one.shape[1])


def near_pairs(words: list[str], length: int, tile: np.ndarray, segment: np.ndarray, block: np.ndarray,
               across: np.ndarray) -> Iterator[tuple[int, int]]:
    """Index pairs of near words that share a tile, each pair in one segment only.

    Words of a tile are neighbours in the list and have ``length`` characters or
    one less. Where ``across`` is set, only words of different blocks are compared.
    """
    codes = np.zeros((2, len(words), length), dtype=np.uint32)  # words, padded; reversed words, padded
    sizes = np.array([len(w) for w in words])
    for short in (length - 1, length):
        rows = np.flatnonzero(sizes == short)
        letters = np.frombuffer("".join(words[i] for i in rows).encode("utf-32-le"), dtype=np.uint32).reshape(-1, short)
        codes[0, rows, :short], codes[1, rows, :short] = letters, letters[:, ::-1]
    starts = np.flatnonzero(np.diff(tile, prepend=-1))
    end = np.repeat(np.append(starts[1:], len(words)), np.diff(np.append(starts, len(words))))
    partners = end - np.arange(len(words)) - 1
    done = np.concatenate([[0], np.cumsum(partners)])
    at_once = max(_CELLS_AT_ONCE // length, 1)
    for low in range(0, int(done[-1]), at_once):
        pair = np.arange(low, min(low + at_once, int(done[-1])))
        a = np.searchsorted(done, pair, side="right") - 1
        b = a + 1 + pair - done[a]
        wanted = (np.maximum(sizes[a], sizes[b]) == length) & ~(across[a] & (block[a] == block[b]))
        a, b = a[wanted], b[wanted]
        start, finish = (_common(c[a], c[b]) for c in codes)
        # The segment before this one would have found the pair if the suffix reached into it.
        first = (segment[a] == 0) | (finish < length - segment[a] * length // SEGMENTS)
        near = (start + finish >= length - 1) & first
        yield from zip(a[near].tolist(), b[near].tolist())


def _near_words(tiles: pa.Array) -> pa.Array:
    """For each tile: its words with near ones in it, how many, and the most frequent of them."""
    lengths = tiles.field("length").to_numpy()
    members = tiles.field("members")
    offsets = members.offsets.to_numpy() - members.offsets[0].as_py()
    flat = members.flatten()
    words, uses = flat.field("word").to_pylist(), flat.field("n").to_pylist()
    tile = np.repeat(np.arange(len(tiles)), np.diff(offsets))
    block = flat.field("block").to_numpy()
    segment, across = (tiles.field(c).to_numpy(zero_copy_only=False)[tile] for c in ("segment", "across"))
    found: dict[int, list] = {}
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths[tile] == length)
        for pair in near_pairs([words[i] for i in at], length, tile[at], segment[at], block[at], across[at]):
            a, b = int(at[pair[0]]), int(at[pair[1]])
            for word, other in ((a, b), (b, a)):
                most = (-uses[other], words[other])
                known = found.get(word)
                found[word] = [1, most] if known is None else [known[0] + 1, min(known[1], most)]
    rows: list[list] = [[] for _ in range(len(tiles))]
    for i, (near, most) in found.items():
        rows[tile[i]].append({"word": words[i], "near": near, "most": {"less": most[0], "word": most[1]}})
    return pa.array(rows, pa.list_(pa.struct([
        ("word", pa.string()), ("near", pa.int64()),
        ("most", pa.struct([("less", pa.int64()), ("word", pa.string())]))])))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): near words of each word that has any, and the most frequent one.

    ``words`` has distinct words and their counts n. Of equally frequent near words the first
    in code-point order is named.
    """
    length = F.length("word")
    keys = []
    for longer in (length, length + 1):
        for k in range(SEGMENTS):
            start, end = (F.floor(longer * i / F.lit(SEGMENTS)).cast("int") for i in (k, k + 1))
            rest = F.concat(F.substr("word", F.lit(1), start), F.lit(" "),
                            F.substr("word", length - (longer - end) + 1, longer - end))
            keys.append(F.struct(longer.alias("length"), F.lit(k).alias("segment"), rest.alias("rest")))
    filed = words.select("word", "n", F.inline(F.array(*keys)))
    key = ["length", "segment", "rest"]
    sizes = filed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("blocks"),
                                    F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    tiles = (filed.join(sizes, key).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("word", "n", "block")).alias("members")))
    near = tiles.select(F.inline(arrow_function(
        _near_words, "array<struct<word:string,near:long,most:struct<less:long,word:string>>>")(
        F.struct("length", "segment", (F.col("low") < F.col("high")).alias("across"), "members"))))
    return near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("most").alias("most")).select(
        "word", "n_near", F.col("most.word").alias("form"), (-F.col("most.less")).alias("form_n"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of each word of a table of distinct words and their counts.

    Columns: word; form, the most frequent near word if it is at least five times
    as frequent as the word, else null; root, the end of the chain of forms that
    starts at the word; n; n_near, the number of near words; form_n, the count of the
    form. Words shorter than six characters may be missed by the search, so
    ``word_counts`` leaves them out. An empty table gives an empty result.
    """
    usual = F.col("form_n") >= TIMES_MORE * F.col("n")
    found = stable(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"),
        F.when(usual, F.col("form_n")).alias("form_n")))
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Counts grow by a factor with each step, which bounds the chains; each round doubles the steps taken.
    most = found.agg(F.max("form_n")).first()[0] or 0
    reached = 1
    while TIMES_MORE ** reached < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stable(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        reached *= 2
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
