"""How far the sources of a language differ in their words.

Every source of a language, and the language as a whole, gives each kept term a
share of its words. Two sources are compared by the triangular discrimination
(p - q)^2 / (p + q), summed over all terms; the terms that set a source apart
from its language are those with the largest summands.

The counts of a source are the leaves of a segment tree over the term ids. Trees
are hash-consed: subtrees with the same counts are one node, whichever source they
belong to. Two trees are priced by walking both at once from their roots, and a pair
of nodes that occurs again is priced once. Most terms are rare, so most of a tree
repeats. The terms of a language are dealt into blocks, each with trees of its own,
so that the work spreads and no task holds a whole vocabulary.

All arithmetic is on integers: shares are in billionths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import arrow_function
from tidemark.operators.ids import stable
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

LEAST_DOCUMENTS = 10  # of a language, for a term to be kept
TOP_TERMS = 10
WHOLE = 10 ** 9  # a share of one
CELLS = 1 << 16  # terms times sources in a block
_ENTRIES_AT_ONCE = 1 << 19  # counts that a task gathers before it passes them on

# ASCII letters in lower case and all bytes of other characters; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters, with A to Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts (lang, source, term, n, documents) of a task's texts."""
    held: dict = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> pa.RecordBatch:
        rows = [(lang, source, term, n, documents[term])
                for (lang, source), (words, documents) in held.items() for term, n in words.items()]
        held.clear()
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        entries = sum(len(words) for words, _ in held.values())
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            words, documents = held[lang, source]
            entries -= len(words)
            found = terms_of(text)
            words.update(found)
            documents.update(set(found))
            entries += len(words)
            if entries > _ENTRIES_AT_ONCE:
                yield counted()
                entries = 0
    yield counted()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Share of each count in ``total`` words, smoothed by two per term, in billionths."""
    distinct, at = np.unique(counts, return_inverse=True)
    return np.array([1 + WHOLE * (n + 2) // (total + 2 * terms) for n in distinct.tolist()], dtype=np.int64)[at]


def discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _pairs_of(*parts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct combinations of the given ids, and which of them each position has."""
    key = np.zeros(len(parts[0]), dtype=np.int64)
    for part in parts:
        key = np.unique(key, return_inverse=True)[1] * (int(part.max(initial=0)) + 1) + part
    _, first, at = np.unique(key, return_index=True, return_inverse=True)
    return [part[first] for part in parts], at


def tree_differences(counts: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """Summed discrimination of every pair of rows of a table of counts (sources x terms).

    ``totals`` has each source's words and ``terms`` the number of terms in the
    whole vocabulary, of which the table may hold a part. Pairs are ordered as
    ``np.triu_indices`` orders them.
    """
    sources, width = counts.shape
    leaves = np.full((sources, 1 << max(width - 1, 0).bit_length()), -1, dtype=np.int64)  # -1: no term
    leaves[:, :width] = counts
    values, nodes = np.unique(leaves, return_inverse=True)
    nodes = nodes.reshape(leaves.shape)
    children = []
    while nodes.shape[1] > 1:
        kinds, at = _pairs_of(nodes[:, ::2].ravel(), nodes[:, 1::2].ravel())
        children.append(kinds)
        nodes = at.reshape(sources, -1)
    one, other = np.triu_indices(sources, 1)
    pair, a, b = np.arange(len(one)), nodes[one, 0], nodes[other, 0]
    repeats = []
    for left, right in reversed(children):
        (pair, a, b), at = _pairs_of(np.tile(pair, 2), np.concatenate([left[a], right[a]]),
                                     np.concatenate([left[b], right[b]]))
        repeats.append(at)
    share = np.stack([shares(values, total, terms) for total in totals])
    price = np.where(values[a] < 0, 0, discrimination(share[one[pair], a], share[other[pair], b]))
    for at in reversed(repeats):
        price = price[at].reshape(2, -1).sum(axis=0)
    return price


def _compare(blocks: pa.Array) -> pa.Array:
    """For each block of terms: differences of all pairs of sources, and telling terms."""
    rows = []
    for row in range(len(blocks)):
        block = blocks[row]
        sources = [s["source"] for s in block["sources"].as_py()]
        totals = [s["total"] for s in block["sources"].as_py()]
        vocabulary = block["terms"].as_py()
        if block["held"].values is None or not len(block["held"].values):
            pairs = [{"a": a, "b": b, "value": 0} for i, a in enumerate(sources) for b in sources[i + 1:]]
            rows.append({"pairs": pairs, "telling": []})
            continue
        held = block["held"].values
        terms, each = held.field("term").to_pylist(), held.field("counts")
        per_term = np.diff(each.offsets.to_numpy())
        each = each.flatten()
        at = pc.index_in(each.field("source"), value_set=pa.array(sources, each.field("source").type)).to_numpy()
        counts = np.zeros((len(sources), len(terms)), dtype=np.int64)
        counts[at, np.repeat(np.arange(len(terms)), per_term)] = each.field("n").to_numpy()
        together = counts.sum(axis=0)
        # Frequent terms first: rare ones then fill subtrees that many sources share.
        values = tree_differences(counts[:, np.argsort(-together, kind="stable")], totals, vocabulary)
        one, other = np.triu_indices(len(sources), 1)
        pairs = [{"a": sources[i], "b": sources[j], "value": v}
                 for i, j, v in zip(one.tolist(), other.tolist(), values.tolist())]
        by_name = np.array(sorted(range(len(terms)), key=terms.__getitem__))
        q = shares(together, sum(totals), vocabulary)
        telling = []
        for source, own, total in zip(sources, counts, totals):
            p = shares(own, total, vocabulary)
            kept = by_name[((own > 0) & (p > q))[by_name]]
            value = discrimination(p[kept], q[kept])
            telling += [{"source": source, "term": terms[kept[k]], "value": int(value[k])}
                        for k in np.argsort(-value, kind="stable")[:TOP_TERMS]]
        rows.append({"pairs": pairs, "telling": telling})
    long, text = pa.int64(), pa.string()
    return pa.array(rows, pa.struct([
        ("pairs", pa.list_(pa.struct([("a", text), ("b", text), ("value", long)]))),
        ("telling", pa.list_(pa.struct([("source", text), ("term", pa.binary()), ("value", long)])))]))


def source_divergence(df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Differences between the sources of each language, and their telling terms.

    Columns: lang, source; part is 'pair' or 'term'; item is the other source or
    the term; value is the difference in billionths; rank counts from 1 by falling
    value, ties by item. A source has one row for every other source of its
    language and up to ten terms that it uses more than the language as a whole.

    Terms that fewer than ten rows of the language hold are left out. Null
    languages, sources and texts are read as empty. A source without terms takes
    part; in a language without kept terms all differences are 0. Repeated rows
    count as often as they occur. Other columns are not read.
    """
    def given(column: str):
        return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))

    texts = df.select(given(lang).alias("lang"), given(source).alias("source"), given(text).cast("binary").alias("text"))
    counts = (texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, documents long")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = stable(counts.groupBy("lang", "term")
                  .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
                  .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))
    totals = (kept.select("lang", F.explode("counts").alias("count"))
              .groupBy("lang", F.col("count.source").alias("source")).agg(F.sum("count.n").alias("total")))
    languages = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                 .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct(
                     "source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
                 .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
                 .na.fill(0, ["terms"]))
    # Written out, the languages have a known size: Spark broadcasts them if they are small enough.
    path = new_work_dir(df.sparkSession, "languages")
    languages.write.parquet(path)
    languages = df.sparkSession.read.parquet(path)
    blocks = F.ceil(F.col("terms") * F.size("sources") / F.lit(CELLS))
    held = (kept.join(languages, "lang")
            .groupBy("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"))
            .agg(F.any_value("sources").alias("sources"), F.any_value("terms").alias("terms"),
                 F.collect_list(F.struct("term", "counts")).alias("held")))
    blocks_and_bare = held.drop("block").unionByName(languages.where("terms = 0"), allowMissingColumns=True)
    compared = stable(blocks_and_bare.select("lang", arrow_function(
        _compare, "struct<pairs:array<struct<a:string,b:string,value:long>>,"
                  "telling:array<struct<source:string,term:binary,value:long>>>")(
        F.struct("sources", "terms", "held")).alias("found")))
    pairs = (compared.select("lang", F.inline("found.pairs")).groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = pairs.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value"),
        F.struct(F.col("b").alias("source"), F.lit("pair").alias("part"), F.col("a").alias("item"), "value"))))
    telling = compared.select("lang", F.inline("found.telling")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (both.unionByName(telling).withColumn("rank", rank)
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ. Columns: lang, source, part, item, value, rank."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
