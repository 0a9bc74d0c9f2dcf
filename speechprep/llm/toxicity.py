"""Toxicity scores from a weighted lexicon, matched with Aho-Corasick.

Texts are folded first: full-width and other compatibility forms, look-alike letters and
digits that stand for letters become the plain lower-case letter, accents and invisible
signs go, and everything between words becomes one space. The lexicon
holds beginnings of words with their weight of evidence, learned from labelled
documents. Phrases that a larger share of clean than of toxic documents uses are
exceptions and count nothing. Weights are summed, also per length of the text, and a logistic curve
turns both into a score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.functions.rank import materialize
from speechprep.llm.batches import bounded_sample, fold
from speechprep.llm.shingles import read_table

SAMPLE_DOCS = 20_000             # labelled documents that the lexicon is learned from
STEM_LENGTHS = range(3, 11)      # characters of a word's beginning
MIN_TOXIC_DOCS = 5               # toxic documents that must hold an entry
MIN_WEIGHT = 2.0                 # log odds
MAX_ENTRIES = 200_000            # candidate entries, most frequent first

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOK_ALIKES = str.maketrans("аеорсухіјѕкмнтвοαερικνυτ" "0134578@$",
                            "aeopcyxijskmhtboaepikvyt" "oieastbas")
#: Combining marks, soft hyphens, zero-width signs and variation selectors.
_HIDDEN = re.compile("[\u0300-\u036f\u00ad\u034f\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff]+")
_BETWEEN = re.compile(r"[\W_]+")


def fold_text(text: str | None) -> str:
    """`` word word `` with one space around each word."""
    text = text or ""
    if not text.isascii():
        text = _HIDDEN.sub("", unicodedata.normalize("NFKD", text))
    return f" {_BETWEEN.sub(' ', text.lower().translate(LOOK_ALIKES)).strip()} "


def _stems(text: str) -> set[str]:
    return {word[:n] for word in set(text.split()) for n in STEM_LENGTHS if n <= len(word)}


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def matches(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Word, the same with the next word, and weight, for each match in folded text."""
        if not self.weights:
            return
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._automaton.add_word(" " + stem, (len(stem), weight))
            self._automaton.make_automaton()
        best: dict[int, float] = {}
        for end, (length, weight) in self._automaton.iter(text):
            start = end - length + 1
            best[start] = max(weight, best.get(start, 0.0))
        for start, weight in best.items():
            end = text.index(" ", start)
            after = text.find(" ", end + 1)
            yield text[start:end], text[start:after if after > 0 else end], weight

    def features(self, text: str | None) -> tuple[float, float]:
        """Evidence in the whole text, and evidence normalised by length."""
        folded = fold_text(text)
        total = sum(weight for word, phrase, weight in self.matches(folded)
                    if word not in self.exceptions and phrase not in self.exceptions)
        return float(np.log1p(total)), float(total / np.sqrt(20 + folded.count(" ")))

    def score(self, text: str | None) -> float:
        a, b, c = self.curve
        x, y = self.features(text)
        return float(1 / (1 + np.exp(-np.clip(a + b * x + c * y, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([1e-6, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _tally(rows: DataFrame, keys) -> DataFrame:
    """Toxic and clean documents per key, where ``keys`` lists those of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic")), strict=True):
                found[toxic].update(keys(fold_text(text)))
            every = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *[pa.array([c[k] for k in every], pa.int64())
                                                 for c in reversed(found)]], ["key", "toxic", "clean"])
    return rows.mapInArrow(count, "key string, toxic bigint, clean bigint").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """Lexicon, exceptions and curve from documents (doc_id, text) with labels (doc_id, toxic).

    At most about SAMPLE_DOCS labelled documents are used. Null labels are ignored.
    Without both kinds of documents the lexicon is empty and every score is low.
    """
    chosen = bounded_sample(labels.filter("toxic in (0, 1) and doc_id is not null")
                            .select("doc_id", "toxic").dropDuplicates(["doc_id"]), SAMPLE_DOCS, "doc_id")
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                       .select("text", F.col("toxic").cast("int").alias("toxic")))
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({})
    frequent = {r["key"]: r["toxic"] for r in _tally(rows.filter("toxic = 1"), _stems)
                .filter(F.col("toxic") >= MIN_TOXIC_DOCS)
                .orderBy(F.desc("toxic"), "key").limit(MAX_ENTRIES).collect()}
    clean = {r["key"]: r["clean"] for r in _tally(
        rows.filter("toxic = 0"), lambda text: _stems(text) & frequent.keys()).collect()}
    weights: dict[str, float] = {}
    for stem in sorted(frequent, key=lambda s: (len(s), s)):
        weight = float(np.log((frequent[stem] + 0.5) / n_toxic)
                       - np.log((clean.get(stem, 0) + 1.0) / n_clean))
        shorter = max((weights.get(stem[:n], 0.0) for n in range(1, len(stem))), default=0.0)
        if weight >= MIN_WEIGHT and weight > shorter + 0.5:
            weights[stem] = weight
    lexicon = Lexicon(weights)
    phrases = _tally(rows, lambda text: {p for word, phrase, _ in lexicon.matches(text)
                                         for p in (word, phrase)})
    lexicon.exceptions = frozenset(exceptions) | {
        r["key"] for r in phrases.filter(
            (F.col("clean") >= 2) & (F.col("clean") * n_toxic > F.col("toxic") * n_clean)).collect()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([lexicon.features(t) for t in batch.column("text").to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("toxic")], ["x", "y", "toxic"])

    seen = rows.mapInArrow(measure, "x double, y double, toxic int").toPandas()
    lexicon.curve = tuple(_logistic(seen[["x", "y"]].to_numpy(), seen["toxic"].to_numpy(float)).tolist())
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every row, from its whole text.

    A null or empty text has no evidence and so the lowest score.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([lexicon.score(t) for t in batch.column("text").to_pylist()], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return rows.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    scored = score_toxicity(docs, learn_lexicon(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
