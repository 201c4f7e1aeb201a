"""Toxic passages by maximum-scoring segment search.

Every word carries the logarithm of how much likelier toxic documents are to
use it than others are, estimated from labelled documents with a Dirichlet
prior in proportion to the word's overall frequency. Word beginnings count like
words, so that unseen forms of a known word weigh too. Words without a
significant difference share one small negative weight. One pass over a
document then finds all maximal segments of positive score, in time linear in
its length.

Long documents reach high scores by chance. Extreme-value theory says by how
much: the best segment of n unremarkable words exceeds s with probability
1 - exp(-K n exp(-s)). A document's passages are therefore weighed as
s - ln n, and a logistic curve fitted to the labelled documents turns that
into a probability.

The model is small by construction: at most ``MODEL_WORDS`` words and a few
numbers, learnt from about ``TRAINING_ROWS`` labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import Memory, arrow_function, whole_text
from tidemark.llm.near_duplicates import signatures, text_groups, weighted_runs
from tidemark.operators.ids import stable
from tidemark.sources.tables import read_table

TRAINING_ROWS = 50_000
MODEL_WORDS = 20_000
CHANCE = 2.5  # growth of the largest difference that chance gives, see ``least_difference``
PRIOR_DOCUMENTS = 2.0  # weight of the prior, in documents
BEGINNINGS = range(3, 9)  # lengths of word beginnings that count as words
ORDINARY = -0.25  # weight of a word without a significant difference
COPY_MARKS = 7  # odd, so that the median is one of them
FOLDS = 5  # one fold in five is held out

RESULT = "struct<score:double,passages:array<struct<start:int,end:int,score:double>>>"

_EDGES = ".,;:!?\"'()[]{}<>*%$&#|-_/\\"


def plain_word(word: str) -> str:
    """A word as it is counted: lower case, without punctuation at its ends."""
    return word.strip(_EDGES).lower()


def segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end exclusive, score), by start.

    The linear-time algorithm of Ruzzo and Tompa: each positive weight opens a
    candidate that is merged leftwards while that raises its score. Each candidate
    knows the last one before it that starts lower, so those between them are not
    looked at again. Only positions of positive weight are visited one by one.
    """
    before = np.concatenate([[0.0], np.cumsum(weights, dtype=np.float64)])
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, total before it and after it, last lower one
    for i in np.flatnonzero(weights > 0).tolist():
        start, end, low, high = i, i + 1, before[i], before[i + 1]
        lower = len(kept) - 1
        while True:
            while lower >= 0 and kept[lower][2] >= low:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][3] >= high:
                break
            start, _, low, _, before_it = kept[lower]
            del kept[lower:]
            lower = before_it
        kept.append((start, end, low, high, lower))
    return [(s, e, float(high - low)) for s, e, low, high, _ in kept]


def word_features(word: str) -> tuple[str, ...]:
    """The plain word and its beginnings, which are marked by a star."""
    plain = plain_word(word)
    return (plain, *[plain[:k] + "*" for k in BEGINNINGS if k <= len(plain)]) if plain else ()


@dataclass
class ToxicityModel:
    """Log-odds and significance by word or word beginning, and the calibration curve."""

    weights: dict[str, tuple[float, float]]
    slope: float = 1.0
    level: float = 1.0
    _seen: Memory | None = field(default=None, repr=False)

    def _weight(self, word: str) -> float:
        known = [self.weights[f] for f in word_features(word) if f in self.weights]
        return max(known, key=lambda w: w[1])[0] if known else ORDINARY

    def word_weights(self, text: str) -> np.ndarray:
        if self._seen is None:
            self._seen = Memory(self._weight)
        self._seen.tidy()
        words = text.split()
        return np.fromiter(map(self._seen.__getitem__, words), dtype=np.float64, count=len(words))

    def evidence(self, weights: np.ndarray) -> float:
        """Score of the best segment, less what chance gives a text of that length."""
        if not len(weights):
            return 0.0
        total = np.concatenate([[0.0], np.cumsum(weights)])
        best = float((total - np.minimum.accumulate(total)).max())
        return best - math.log(len(weights))

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-min(max(self.slope * (evidence - self.level), -500.0), 500.0)))

    def __getstate__(self):
        return self.__dict__ | {"_seen": None}


def _copy_marks(texts: pa.Array) -> pa.Array:
    """``COPY_MARKS`` numbers for each text; two texts agree in as large a share of them as they are alike."""
    given = texts.to_pylist()
    marks = np.zeros((len(given), COPY_MARKS), dtype=np.int64)
    full = np.array([i for i, t in enumerate(given) if t and not t.isspace()], dtype=np.int64)
    for start, end in text_groups(len(given[i]) for i in full):
        part = full[start:end]
        marks[part] = signatures(*weighted_runs([given[i] for i in part]), len(part), COPY_MARKS).view(np.int64)
    return pa.array(list(marks), pa.list_(pa.int64()))


def _copy_weights(rows: DataFrame) -> DataFrame:
    """(row, weight): one over the number of texts that share most marks with the row's text.

    The median over the marks passes over texts that have only a line or some
    common words in common.
    """
    marks = rows.select("row", F.posexplode("marks").alias("place", "mark"))
    shared = marks.groupBy("place", "mark").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return (marks.join(F.broadcast(shared), ["place", "mark"], "left")
            .groupBy("row").agg((1 / F.median(F.coalesce("texts", F.lit(1)))).alias("weight")))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted number of toxic and of other documents that use each word."""
    features = Memory(word_features)
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label, weight in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "weight"))):
            counts = toxic if label else other
            for feature in set().union(*map(features.__getitem__, set(text.split()))):
                counts[feature] += weight
        features.clear()
        names = list(toxic.keys() | other.keys())
        yield pa.RecordBatch.from_pydict({"word": pa.array(names, pa.string()),
                                          "a": pa.array([float(toxic[n]) for n in names]),
                                          "b": pa.array([float(other[n]) for n in names])})


def least_difference(documents: float) -> float:
    """Least root of a word's likelihood ratio between the labels that counts as significant.

    The more documents, the more words are compared, and the largest of their
    chance differences grows with the root of the logarithm of their number.
    """
    return math.sqrt(CHANCE * math.log(max(documents, 2.0)))


def _fit_words(labelled: DataFrame) -> ToxicityModel:
    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.sum("weight").alias("n")).collect()}
    if not totals.get(0) or not totals.get(1):
        return ToxicityModel({})
    n1, n0 = float(totals[1]), float(totals[0])
    a, b = F.col("a"), F.col("b")
    share = (a + b) / (n1 + n0)

    def surprise(seen, expected):
        return F.when(seen > 1e-9, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (surprise(a, share * n1) + surprise(b, share * n0)
                 + surprise(n1 - a, (1 - share) * n1) + surprise(n0 - b, (1 - share) * n0))
    prior = share * PRIOR_DOCUMENTS
    odds = F.log((a + prior) / (n1 + PRIOR_DOCUMENTS)) - F.log((b + prior) / (n0 + PRIOR_DOCUMENTS))
    rows = (labelled.mapInArrow(_count_documents, "word string, a double, b double")
            .groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
            .where(a > share * n1)
            .select("word", odds.alias("odds"), F.sqrt(F.greatest(ratio, F.lit(0.0))).alias("z"))
            .where(F.col("z") > least_difference(n1 + n0)).orderBy(F.desc("z"), "word").limit(MODEL_WORDS).collect())
    return ToxicityModel({r["word"]: (r["odds"], r["z"]) for r in rows})


def _fit_curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and midpoint of the logistic curve through (evidence, toxic, number) points."""
    x, y, n = (np.array(v, dtype=float) for v in zip(*points))
    center, scale = np.average(x, weights=n), max(x.std(), 1e-6)
    u = (x - center) / scale
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta[0] + beta[1] * u, -30, 30)))
        design = np.stack([np.ones_like(u), u], axis=1)
        gradient = design.T @ (n * (y - p)) - 0.01 * beta
        curvature = design.T @ (design * (n * p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    slope = max(beta[1], 1e-3)
    return slope / scale, center - beta[0] / slope * scale


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn the word weights and the curve from labelled texts.

    ``labelled`` is read several times and should be small; rows whose label is
    neither 0 nor 1 are left out. Copies of a text would lend its rare words
    the weight of many, so a text and its copies, edited ones too, count as one
    together. Without rows of both labels, or without any telling word, the
    model finds no text toxic.
    """
    rows = labelled.select(whole_text(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1)).withColumn("marks", arrow_function(_copy_marks, "array<long>")("text")).withColumn(
        "row", F.monotonically_increasing_id())
    # Materialised, the sample is looked up and parsed once. The lists joined to it are hardly longer than the sample.
    rows = stable(rows)
    rows = rows.join(F.broadcast(_copy_weights(rows)), "row").select("text", "toxic", "weight")
    model = _fit_words(rows)
    if not model.weights:
        return model
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.evidence(shared.value.word_weights(t)) for t in texts.to_pylist()])

    # Rounded to half units, the evidence takes few values, whatever the number of rows.
    points = (rows.select(F.round(F.greatest(F.lit(-50.0), F.least(F.lit(500.0), arrow_function(run, "double")("text")))
                                  * 2).alias("x2"), "toxic", "weight")
              .groupBy("x2", "toxic").agg(F.sum("weight").alias("n")).collect())
    model.slope, model.level = _fit_curve([(r["x2"] / 2, r["toxic"], r["n"]) for r in points])
    return model


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", toxicity: str = "toxicity") -> DataFrame:
    """``df`` with ``toxicity``: a score from 0 to 1 and every significant passage.

    A passage is a maximal segment that would by itself make a text of this
    length more likely toxic than not; its offsets count code points. Null and
    empty texts get the score of no evidence. All rows and other columns are
    kept; a column named ``toxicity`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        own, results = shared.value, []
        for t in texts.to_pylist():
            weights = own.word_weights(t)
            evidence = own.evidence(weights)
            passages = []
            if evidence > own.level:
                least = own.level + math.log(len(weights))
                words = [m.span() for m in re.finditer(r"\S+", t)]
                passages = [{"start": words[s][0], "end": words[e - 1][1], "score": score}
                            for s, e, score in segments(weights) if score > least]
            results.append({"score": own.probability(evidence), "passages": passages})
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(results, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    return df.withColumn(toxicity, arrow_function(run, RESULT)(whole_text(text)))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that never trains a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def fit_on_tables(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out fold.

    When more than ``TRAINING_ROWS`` labels are at hand, that many are drawn
    by a hash of their id, which keeps the broadcast list of them small.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = min(1.0, TRAINING_ROWS / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return fit(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones.

    Columns: doc_id; held_out, whether the document's fold was kept from
    training; score from 0 to 1; predicted, 1 from a score of one half;
    n_passages, the number of significant toxic passages.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on_tables(spark, documents, read_table(spark, tables_dir, "labels"))
    return with_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"))
