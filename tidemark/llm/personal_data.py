"""Personal data in whole texts: exact rules plus a sequence tagger.

Four rules find what has a strict written form: e-mail addresses, IPv4
addresses, payment cards and international phone numbers. A linear-chain
conditional random field adds what the rules miss, such as phone numbers
without a country code. It labels the words of each line from their shapes
(``(212)`` and ``(646)`` share the shape ``(999)``) and from the shapes beside
them, learns from a small labelled table, and decodes with the Viterbi
algorithm over many lines at once. What the rules found always stays; a tagged
span that overlaps one of theirs is dropped.

All offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import REMEMBERED, Memory, arrow_function, whole_text
from tidemark.llm.pii_examples import EXAMPLES
from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)  # the label of ordinary words
LABELS = OUTSIDE + 1

SPANS = "array<struct<kind:string,start:int,end:int,by_rule:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")

# Tagged words are decoded in groups of about this many, to bound memory.
_WORDS_AT_ONCE = 1 << 20


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str):
    free = 0  # local parts may not reach back past this point
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every rule match, by start, then kind."""
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                     for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m.group())
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= len(_DIGITS.sub("", m.group())) <= 15]
    return sorted(found)


def word_features(word: str) -> tuple[str, ...]:
    """Shape features of one word; words without a digit or @ share few shapes."""
    bare = word.strip(".,;:!?\"'")
    if bare.isalpha():
        return ("letters",)
    digits = sum(c.isdigit() for c in bare)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", bare))
    ends = (shape[:1] + ".." + shape[-1:]) if shape else "none"
    features = [f"ends {ends}", f"digits {min(digits, 20)}", "at" if "@" in bare else "no at"]
    features.append(f"shape {shape}" if len(shape) <= 24 else "long")
    features.append(f"runs {re.sub('9+', '9', shape)}" if len(shape) <= 24 else f"long {digits > 0}")
    return tuple(features)


class Tagger:
    """Linear-chain conditional random field over word shapes.

    The score of a label at a word sums the weights of the word's features,
    of its left neighbour's and of its right neighbour's, and of the step from
    the label before.
    """

    def __init__(self):
        self.columns: dict[str, int] = {}
        self.weights = np.zeros((3, 1, LABELS), dtype=np.float32)  # word itself, left neighbour, right neighbour
        self.steps = np.zeros((LABELS, LABELS), dtype=np.float32)
        self._rows = None

    # -- decoding ---------------------------------------------------------------

    def _forget(self) -> None:
        self._table = [np.zeros((3, LABELS), dtype=np.float32)]  # row 0: beyond either end
        self._by_features: dict[tuple[str, ...], int] = {}
        self._rows = Memory(self._row)

    def _row(self, word: str) -> int:
        """Row of a word in the score table; words of equal features share it."""
        features = word_features(word)
        row = self._by_features.get(features)
        if row is None:
            known = [self.columns[f] for f in features if f in self.columns]
            row = self._by_features[features] = len(self._table)
            self._table.append(self.weights[:, known].sum(axis=1))
        return row

    def tag(self, lines: list[list[str]]) -> list[np.ndarray | None]:
        """Best labels for each line of words; None where all are ordinary.

        Lines whose words have the same features in the same order have the
        same labels, so each such sequence is decoded once.
        """
        if self._rows is None or len(self._rows) > REMEMBERED:
            self._forget()
        row = self._rows.__getitem__
        alike: dict[bytes, list[int]] = {}
        for i, words in enumerate(lines):
            if words:
                alike.setdefault(array("i", map(row, words)).tobytes(), []).append(i)
        table = np.stack(self._table)
        keys = sorted(alike, key=len, reverse=True)
        labels: list[np.ndarray | None] = [None] * len(lines)
        at = 0
        while at < len(keys):
            upto, size = at, 0
            while upto < len(keys) and (upto == at or size < _WORDS_AT_ONCE):
                size += len(keys[upto]) // 4
                upto += 1
            for key, found in zip(keys[at:upto], self._viterbi(
                    [np.frombuffer(k, dtype=np.int32) for k in keys[at:upto]], table)):
                if found is not None:
                    for i in alike[key]:
                        labels[i] = found
            at = upto
        return labels

    def _viterbi(self, rows: list[np.ndarray], table: np.ndarray) -> list[np.ndarray | None]:
        """Decode lines sorted from long to short, one word position at a time."""
        sizes = np.array([len(r) for r in rows])
        width = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # lines longer than t
        first = np.concatenate([[0], np.cumsum(width)])
        flat = np.zeros(sizes.sum(), dtype=np.int64)
        for i, row in enumerate(rows):
            flat[first[:len(row)] + i] = row
        own = table[:, 0][flat]
        beside = np.zeros_like(own)
        for t in range(1, len(width)):
            k = width[t]
            here, back = slice(first[t], first[t] + k), slice(first[t - 1], first[t - 1] + k)
            beside[here] += table[:, 1][flat[back]]
            beside[back] += table[:, 2][flat[here]]
        own += beside
        came = np.zeros((len(flat), LABELS), dtype=np.uint8)
        best = own[:width[0]].copy()
        for t in range(1, len(width)):
            k = width[t]
            paths = best[:k, :, None] + self.steps
            came[first[t]:first[t] + k] = paths.argmax(axis=1)
            best[:k] = paths.max(axis=1) + own[first[t]:first[t] + k]
        state = best.argmax(axis=1)
        chosen = np.empty(len(flat), dtype=np.uint8)
        for t in range(len(width) - 1, -1, -1):
            k = width[t]
            chosen[first[t]:first[t] + k] = state[:k]
            if t:
                state[:k] = came[first[t] + np.arange(k), state[:k]]
        marked = np.zeros(len(rows), dtype=bool)
        for t in range(len(width)):
            marked[:width[t]] |= chosen[first[t]:first[t] + width[t]] != OUTSIDE
        return [chosen[first[:sizes[i]] + i] if marked[i] else None for i in range(len(rows))]

    # -- training ---------------------------------------------------------------

    def fit(self, lines: list[list[str]], labels: list[list[int]], rounds: int = 150, shrink: float = 0.02) -> Tagger:
        """Maximise the penalised likelihood of the labelled lines by AdaGrad."""
        names = sorted({f for words in lines for w in words for f in word_features(w)})
        self.columns = {f: i for i, f in enumerate(names)}
        features = [[[self.columns[f] for f in word_features(w)] for w in words] for words in lines]
        weights = np.zeros((3, len(names), LABELS))
        steps = np.zeros((LABELS, LABELS))
        seen_w, seen_s = np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)
        for _ in range(rounds):
            grad_w, grad_s = -shrink * weights, -shrink * steps
            for columns, truth in zip(features, labels):
                n = len(columns)
                own = np.array([weights[0, c].sum(axis=0) for c in columns])
                for t in range(1, n):
                    own[t] += weights[1, columns[t - 1]].sum(axis=0)
                    own[t - 1] += weights[2, columns[t]].sum(axis=0)
                ahead, back = np.zeros((n, LABELS)), np.zeros((n, LABELS))
                ahead[0] = own[0]
                for t in range(1, n):
                    ahead[t] = own[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + steps, axis=0)
                for t in range(n - 2, -1, -1):
                    back[t] = np.logaddexp.reduce(steps + own[t + 1] + back[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                error = -np.exp(ahead + back - total)
                error[np.arange(n), truth] += 1
                for t in range(n):
                    grad_w[0, columns[t]] += error[t]
                    if t:
                        grad_w[1, columns[t - 1]] += error[t]
                        grad_w[2, columns[t]] += error[t - 1]
                        grad_s -= np.exp(ahead[t - 1][:, None] + steps + own[t] + back[t] - total)
                        grad_s[truth[t - 1], truth[t]] += 1
            seen_w += grad_w ** 2
            seen_s += grad_s ** 2
            weights += 0.5 * grad_w / np.sqrt(seen_w)
            steps += 0.5 * grad_s / np.sqrt(seen_s)
        self._rows = None
        self.weights, self.steps = weights.astype(np.float32), steps.astype(np.float32)
        return self


_MARK = re.compile(r"\[(email|ip|card|phone):((?:[^\]\[]|\[[^\]]*\])*)\]")


def read_examples(lines: list[str]) -> tuple[list[list[str]], list[list[int]]]:
    """Words and labels of annotated lines such as ``call [phone:(212) 555-0142]``."""
    words, labels = [], []
    for line in lines:
        plain, marks, at = "", [], 0
        for m in _MARK.finditer(line):
            plain += line[at:m.start()]
            marks.append((len(plain), len(plain) + len(m[2]), KINDS.index(m[1])))
            plain += m[2]
            at = m.end()
        plain += line[at:]
        found = list(re.finditer(r"\S+", plain))
        words.append([m.group() for m in found])
        labels.append([next((k for s, e, k in marks if m.start() < e and s < m.end()), OUTSIDE) for m in found])
    return words, labels


def fit_tagger(examples: list[str] = EXAMPLES) -> Tagger:
    return Tagger().fit(*read_examples(examples))


def _tagged_spans(line: str, offset: int, labels: np.ndarray):
    """(start, kind index, end) of runs of equal labels, without outer punctuation."""
    words = list(re.finditer(r"\S+", line))
    t = 0
    while t < len(words):
        kind, u = int(labels[t]), t + 1
        while u < len(words) and labels[u] == kind:
            u += 1
        if kind != OUTSIDE:
            run = line[words[t].start():words[u - 1].end()]
            start = words[t].start() + len(run) - len(run.lstrip(".,;:!?\"'"))
            end = words[t].start() + len(run.rstrip(".,;:!?\"'"))
            if start < end:
                yield offset + start, kind, offset + end
        t = u


def _possible(kind: int, found: str) -> bool:
    """Whether a tagged piece can be what it was tagged as: card numbers end in a check digit."""
    digits = _DIGITS.sub("", found)
    return KINDS[kind] != "card" or (12 <= len(digits) <= 19 and _luhn(digits))


def find_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """(start, kind index, end, by rule) of all personal data in each text."""
    lines = [text.split("\n") for text in texts]
    labels = iter(tagger.tag([line.split() for own in lines for line in own]))
    result = []
    for text, own in zip(texts, lines):
        ruled, offset = rule_spans(text), 0
        spans = [(*s, True) for s in ruled]
        for line in own:
            if (tags := next(labels)) is not None:
                spans += [(s, k, e, False) for s, k, e in _tagged_spans(line, offset, tags)
                          if not any(s < re_ and rs < e for rs, _, re_ in ruled) and _possible(k, text[s:e])]
            offset += len(line) + 1
        result.append(sorted(spans))
    return result


def with_spans(df: DataFrame, text: str = "text", spans: str = "spans", tagger: Tagger | None = None) -> DataFrame:
    """``df`` with ``spans``: kind, start, end and by_rule of all personal data.

    Spans are ordered by start, then kind. Null and empty texts have none. All
    rows and other columns are kept; a column named ``spans`` is replaced.
    """
    model = df.sparkSession.sparkContext.broadcast(tagger or fit_tagger())

    def run(texts: pa.Array) -> pa.Array:
        found = find_spans(texts.to_pylist(), model.value)
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "by_rule": r} for s, k, e, r in own]
                         for own in found],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                            ("by_rule", pa.bool_())])))

    return df.withColumn(spans, arrow_function(run, SPANS)(whole_text(text)))


def redact(df: DataFrame, text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """``df`` with each piece of personal data in ``text`` replaced by its kind, as in ``<phone>``.

    Overlapping spans become one replacement, named after the first. Null
    texts stay null. All other columns and all rows are kept.
    """
    model = df.sparkSession.sparkContext.broadcast(tagger or fit_tagger())

    def run(texts: pa.Array) -> pa.Array:
        given = texts.to_pylist()
        cleaned = []
        for original, own in zip(given, find_spans([t or "" for t in given], model.value)):
            parts, at = [], 0
            for start, kind, end, _ in own:
                if start >= at:
                    parts += [original[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            cleaned.append("".join([*parts, original[at:]]) if parts else original)
        return pa.array(cleaned, pa.string())

    return df.withColumn(text, arrow_function(run, "string")(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document.

    Columns: doc_id; n_email, n_ip, n_card and n_phone, the rule matches of
    each kind; base_sha256, the digest of the listed rule matches; spans, all
    matches listed as kind:start:end.
    """
    found = with_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    ruled = F.filter("spans", lambda s: s["by_rule"])
    return found.select(
        "doc_id",
        *[_number_of(ruled, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(ruled).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
