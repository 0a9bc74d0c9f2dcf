"""Sample a corpus so that sources, languages and topics meet target shares of the tokens.

Iterative proportional fitting rakes the token weights of all (source, language, topic)
cells until each of the three marginals fits its target. No cell can keep more than it
has, so others of the same source, language and topic make up for full ones. The ratio
of a cell's raked weight to its tokens is, up to one common factor, the probability with
which its documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechprep.functions.rank import materialize
from speechprep.llm.batches import SAMPLE_SCALE, bounded_sample, with_computed
from speechprep.llm.shingles import read_table, words

DIMENSIONS = ("source", "lang", "topic")
TEMPERATURE = 0.7                # target share of a value: its share of tokens to this power
MINOR_SHARE = 0.01               # values with fewer of the tokens don't limit the size of the mixture
TOLERANCE = 0.001                # largest relative error of a marginal
SWEEPS, MAX_ROUNDS = 4, 10       # rakes of all marginals per job; jobs at most

TOPICS = 8
BUCKETS = 512                    # hashed words of a document's profile
SAMPLE_DOCS = 4_000              # documents that the first topic centres come from
PASSES = 5                       # over all documents, at most, to move the centres
SETTLED = 0.01                   # largest change of a centre's elements that ends them
FIXED_POINT = 1 << 24            # sums of profiles are whole numbers of this fraction


def _profiles(buckets: pa.Array) -> np.ndarray:
    """Damped counts of hashed words, a row per document."""
    lists = buckets.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = pa.compute.fill_null(pa.compute.list_value_length(buckets), 0).to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(rows * BUCKETS + lists, minlength=len(sizes) * BUCKETS)
    return np.log1p(counts.reshape(-1, BUCKETS))


def _buckets(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)).cast("smallint"))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Topics:
    """Average word profile of each language, and centres of what documents differ by.

    Without their language's average, documents fall into topics that all languages
    share; topics of one language each would contradict the language targets.
    """
    averages: dict[str, np.ndarray]
    centres: np.ndarray

    def differences(self, buckets: pa.Array, langs: pa.Array) -> np.ndarray:
        none = np.zeros(BUCKETS)
        return _unit(_profiles(buckets)) - np.array([self.averages.get(x, none) for x in langs.to_pylist()])


def _profiled(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns``, lang and the hashed words of ``docs``, stored so that they are found only once."""
    return materialize(docs.select(*columns, "lang", _buckets(F.col("text")).alias("buckets")))


def _totals(profiled: DataFrame, vectors: Callable[[pa.Array, pa.Array], tuple[np.ndarray, np.ndarray]]
            ) -> dict[str, np.ndarray]:
    """Per key, the sum of all documents' vectors, and their number as its last element.

    ``vectors`` returns keys and vectors of some documents. Whole numbers are added, so
    the sums do not depend on the order.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 512):
                keys, x = vectors(*batch.slice(at, 512).columns)
                x = np.rint(np.column_stack([x, np.ones(len(x))]) * FIXED_POINT).astype(np.int64)
                for key in set(keys.tolist()):
                    sums[key] = sums.get(key, 0) + x[keys == key].sum(0)
        for key, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([str(key)] * len(total)), pa.array(range(len(total)), pa.int32()),
                                              pa.array(total)], ["key", "place", "total"])

    rows = (profiled.filter(F.size("buckets") > 0).select("buckets", F.coalesce("lang", F.lit("")))
            .mapInArrow(add, "key string, place int, total bigint").groupBy("key", "place")
            .agg(F.sum("total").alias("total")).toArrow().to_pydict())
    found: dict[str, np.ndarray] = {}
    for key, place, total in zip(rows["key"], rows["place"], rows["total"], strict=True):
        found.setdefault(key, np.zeros(BUCKETS + 1))[place] = total / FIXED_POINT
    return found


def _topics_of(profiled: DataFrame) -> Topics:
    averages = {lang: total[:-1] / total[-1] for lang, total in _totals(
        profiled, lambda buckets, langs: (np.array(langs.to_pylist(), object), _unit(_profiles(buckets)))).items()}
    topics = Topics(averages, np.zeros((1, BUCKETS)))
    first = bounded_sample(profiled.filter(F.size("buckets") > 0), SAMPLE_DOCS, "doc_id").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "buckets").toArrow().sort_by("doc_id").combine_chunks()
    if not len(first):
        return topics
    x = topics.differences(*(first.column(c).combine_chunks() for c in ("buckets", "lang")))
    centres = x[np.linspace(0, len(x) - 1, TOPICS).astype(int)]
    for _ in range(20):
        nearest = (x @ _unit(centres).T).argmax(1)
        centres = np.array([x[nearest == k].sum(0) if (nearest == k).any() else centres[k]
                            for k in range(TOPICS)])
    topics.centres = _unit(centres)

    def nearest_centre(buckets: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = topics.differences(buckets, langs)
        return (x @ topics.centres.T).argmax(1), x

    for _ in range(PASSES):
        moved = _totals(profiled, nearest_centre)
        centres = _unit(np.array([moved[str(k)][:-1] if str(k) in moved else topics.centres[k]
                                  for k in range(TOPICS)]))
        step = np.abs(centres - topics.centres).max()
        topics.centres = centres
        if step < SETTLED:
            break
    return topics


def learn_topics(docs: DataFrame) -> Topics:
    """Topics by spherical k-means over all documents, begun on a sample of them."""
    return _topics_of(_profiled(docs, "doc_id"))


def with_topics(docs: DataFrame, topics: Topics, buckets: Column | None = None) -> DataFrame:
    """``docs`` plus topic and tokens (words, at least 1), from the text or its hashed words."""
    def assign(buckets: pa.Array, langs: pa.Array) -> list[np.ndarray]:
        near, size = [], []
        for at in range(0, len(buckets), 512):
            x = topics.differences(buckets.slice(at, 512), langs.slice(at, 512))
            near.append((x @ topics.centres.T).argmax(1))
            size.append(np.maximum(1, pa.compute.fill_null(
                pa.compute.list_value_length(buckets.slice(at, 512)), 0).to_numpy()))
        return [np.concatenate([np.zeros(0), *near]).astype(np.int32),
                np.concatenate([np.zeros(0), *size]).astype(np.int64)]
    return with_computed(docs, [_buckets(F.col("text")) if buckets is None else buckets,
                                F.coalesce("lang", F.lit(""))],
                         {"topic": "int", "tokens": "bigint"}, assign)


def _fit(cells: DataFrame, dimension: str, size: float) -> DataFrame:
    """Scale ``weight`` per value of ``dimension`` until its cells keep the value's target.

    A cell keeps its weight, but at most its tokens. With the cells that fill up first
    taken as full, the others have to share the rest; the largest scale that any number
    of full cells asks for is the right one.
    """
    value = Window.partitionBy(dimension)
    open_cells = value.orderBy(F.desc(F.col("tokens") / F.col("weight"))).rowsBetween(Window.unboundedPreceding, 0)
    full = F.sum("tokens").over(value) - F.sum("tokens").over(open_cells)
    scale = (F.col(f"target_{dimension}") * size - full) / F.sum("weight").over(open_cells)
    return (cells.withColumn("scale", scale)
            .withColumn("weight", F.col("weight") * F.max("scale").over(value)).drop("scale"))


def rake(cells: DataFrame, size: float) -> tuple[DataFrame, float]:
    """Fit ``weight`` so that the tokens kept meet the targets of all marginals.

    ``cells``: the columns of DIMENSIONS, tokens, and target_<dimension> with the wanted
    share of the cell's value in that dimension. A cell keeps the smaller of weight and
    tokens, and others of its values make up for it. Where too few tokens are left for
    that, ``size``, the number of tokens to keep, shrinks; the one reached is returned too.
    """
    fitted, before = cells.withColumn("weight", F.col("tokens").cast("double")), 0.0
    for last in [False] * (MAX_ROUNDS - 1) + [True]:
        for _ in range(SWEEPS):
            for d in DIMENSIONS:
                fitted = _fit(fitted, d, size)
        fitted = materialize(fitted)
        met = []
        for d in DIMENSIONS:
            share = F.sum(F.least("weight", "tokens")) / F.max(F.col(f"target_{d}") * size)
            met.append(fitted.groupBy(d).agg(share.alias("met")).agg(F.min("met"), F.max("met")).first())
        least, most = min(m[0] or 1.0 for m in met), max(m[1] or 1.0 for m in met)
        if last or max(1 - least, most - 1) <= TOLERANCE:
            break
        if least > before + TOLERANCE:           # else a smaller mixture wouldn't fit better
            size *= least
        before = max(before, least)
    return fitted, size


def mixing_plan(marked: DataFrame) -> DataFrame:
    """Raked weight and keeping probability of every cell of ``marked`` documents.

    As many tokens are kept as the targets allow: of the values with MINOR_SHARE of the
    tokens or more, the one that is scarcest for its target is kept whole. Smaller values
    that have less than their target are kept whole too, and what they lack is shared among
    the others, so a stray source or a misspelt language costs the mixture nothing. Weights
    sum to the number of tokens.
    """
    cells = materialize(marked.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    owned, size = {}, total
    for d in DIMENSIONS:
        own = cells.groupBy(d).agg(F.sum("tokens").alias("t"))
        powers, scarcest = own.agg(
            F.sum(F.pow("t", F.lit(TEMPERATURE))),
            F.min(F.when(F.col("t") >= MINOR_SHARE * total, F.pow("t", F.lit(1 - TEMPERATURE))))).first()
        size = min(size, (powers or 0.0) * (scarcest or float("inf")))
        owned[d] = own.withColumn("share", F.pow("t", F.lit(TEMPERATURE)) / (powers or 1.0))
    aimed = cells
    for d, own in owned.items():
        lacks = F.col("t") < F.col("share") * size * (1 - TOLERANCE)
        whole, others = own.agg(F.sum(F.when(lacks, F.col("t"))), F.sum(F.when(~lacks, F.col("share")))).first()
        rest = (1 - (whole or 0.0) / (size or 1.0)) / (others or 1.0)
        targets = own.select(F.col(d).alias("value"), F.when(lacks, F.col("t") / (size or 1.0)).otherwise(
            F.col("share") * rest).alias(f"target_{d}"))
        aimed = aimed.join(targets, F.col(d).eqNullSafe(F.col("value"))).drop("value")
    raked, size = rake(materialize(aimed), size)
    probability = F.least(F.lit(1.0), F.col("weight") / F.col("tokens"))
    ratio = probability * (total / (size or 1.0))
    return raked.select(*DIMENSIONS, (ratio * F.col("tokens")).alias("weight"), ratio.alias("ratio"),
                        probability.alias("probability"))


def sample_by_plan(marked: DataFrame, plan: DataFrame) -> DataFrame:
    """``marked`` documents with ratio, probability and kept, drawn by a hash of doc_id."""
    same = [marked[d].eqNullSafe(plan[d]) for d in DIMENSIONS]
    draw = F.pmod(F.xxhash64(F.lit("mix"), marked["doc_id"]), F.lit(SAMPLE_SCALE)) / SAMPLE_SCALE
    return marked.join(plan, same, "left").select(
        marked["*"], "ratio", "probability", (draw < F.col("probability")).alias("kept"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, lang, topic, tokens, ratio, probability and kept of every document.

    A null source or language is a value of its own. A null or empty text counts as one token.
    """
    profiled = _profiled(docs, "doc_id", "source")
    marked = materialize(with_topics(profiled, _topics_of(profiled), F.col("buckets")).drop("buckets"))
    return sample_by_plan(marked, mixing_plan(marked))


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mixture keeps."""
    profiled = _profiled(docs, "doc_id", "source")
    topics = _topics_of(profiled)
    plan = mixing_plan(with_topics(profiled, topics, F.col("buckets")).drop("buckets"))
    marked = with_topics(docs.select("doc_id", "source", "lang", "text", F.struct(
        *[f"`{c}`" for c in docs.columns]).alias("row")), topics)
    return sample_by_plan(marked, plan).filter("kept").select("row.*")


def corpus_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the tempered mixture of sources, languages and topics keeps."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
