"""Recognised words and keyword hits judged against the transcripts.

Words compare without regard to case and accent spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechprep.functions.keys import whitespace_tokens
from speechprep.sources.models import folded


def word_errors(reference: list[str], hypothesis: list[str]) -> int:
    """Fewest insertions, deletions and substitutions that turn one word list into the other."""
    places = {w: i for i, w in enumerate({*reference, *hypothesis})}
    other = np.array([places[w] for w in hypothesis], np.int64)
    columns = np.arange(len(other) + 1)
    row = columns
    for word in reference:
        changed = np.concatenate([[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (other != places[word]))])
        # An insertion costs one per column, so the best start of a run of them is a running minimum.
        row = np.minimum.accumulate(changed - columns) + columns
    return int(row[-1])


def hypotheses(words: DataFrame) -> DataFrame:
    """(utt_id, hypothesis): the distinct recognised words of each utterance by start, length and bytes."""
    order = F.struct("start", "dur", "word", "channel", "conf")
    return words.distinct().groupBy("utt_id").agg(F.transform(
        F.sort_array(F.collect_list(order)), lambda w: w["word"]).alias("hypothesis"))


def utterance_errors(pairs: DataFrame) -> DataFrame:
    """``pairs`` (text, hypothesis, ...) with n_words and errors instead; a null hypothesis has no words."""
    kept = [c for c in pairs.columns if c not in ("text", "hypothesis")]
    rows = pairs.select(*kept, whitespace_tokens("text").alias("text"), "hypothesis")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[folded(w) for w in t or []] for t in batch.column("text").to_pylist()]
            others = [[folded(w) for w in t or []] for t in batch.column("hypothesis").to_pylist()]
            errors = [word_errors(a, b) for a, b in zip(texts, others, strict=True)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(map(len, texts), pa.int64()),
                                              pa.array(errors, pa.int64())], [*kept, "n_words", "errors"])
    schema = rows.select(*kept, F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("errors")).schema
    return rows.mapInArrow(count, schema)


def error_rates(counted: DataFrame) -> DataFrame:
    """Errors per speaker, and of all under spk_id ``*``."""
    sums = counted.groupBy("spk_id").agg(
        F.count(F.lit(1)).alias("n_utts"), F.count_if(F.col("errors") > 0).alias("n_wrong_utts"),
        F.sum("n_words").alias("n_words"), F.sum("errors").alias("errors"))
    names = ["n_utts", "n_wrong_utts", "n_words", "errors"]
    total = sums.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]).select(
        F.lit("*").alias("spk_id"), *names)
    return sums.union(total).withColumn("wer", F.try_divide(F.lit(100.0) * F.col("errors"), F.col("n_words")))


def keyword_occurrences(utterances: DataFrame, keywords: dict[str, list[str]]) -> DataFrame:
    """(utt_id, kw_id, n_true) wherever the words of a keyword follow each other; places may overlap."""
    starts: dict[str, list[tuple[str, list[str]]]] = {}
    for kw_id, words in keywords.items():
        if words:
            starts.setdefault(folded(words[0]), []).append((kw_id, [folded(w) for w in words]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], int] = {}
            for utt_id, text in zip(batch.column("utt_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = [folded(w) for w in text or []]
                for i, word in enumerate(words):
                    for kw_id, phrase in starts.get(word, []):
                        if words[i:i + len(phrase)] == phrase:
                            found[utt_id, kw_id] = found.get((utt_id, kw_id), 0) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                pa.array(found.values(), pa.int64())], ["utt_id", "kw_id", "n_true"])
    return utterances.select("utt_id", whitespace_tokens("text").alias("text")).mapInArrow(
        find, "utt_id string, kw_id string, n_true bigint")


def term_weighted_values(occurrences: DataFrame, hits: DataFrame, keywords: DataFrame, seconds: float,
                         beta: float = 999.9) -> DataFrame:
    """Correct hits, misses, false alarms and term-weighted value per listed keyword, and of all (``*``).

    ``hits``: (utt_id, kw_id) of every positive decision. In an utterance as many hits are
    correct as the keyword occurs there.
    """
    found = hits.groupBy("utt_id", "kw_id").agg(F.count(F.lit(1)).alias("n_hits"))
    each = occurrences.join(found, ["utt_id", "kw_id"], "full").fillna(0, ["n_true", "n_hits"])
    sums = each.groupBy("kw_id").agg(F.sum("n_true").alias("n_true"), F.sum("n_hits").alias("n_hits"),
                                     F.sum(F.least("n_true", "n_hits")).alias("n_correct"))
    rows = keywords.select("kw_id").distinct().join(sums, "kw_id", "left").fillna(0).select(
        "kw_id", "n_true", "n_correct", (F.col("n_true") - F.col("n_correct")).alias("n_missed"),
        (F.col("n_hits") - F.col("n_correct")).alias("n_false"))
    true = F.col("n_true")
    value = 1 - F.col("n_missed") / true - F.lit(beta) * F.col("n_false") / (F.lit(seconds) - true)
    valued = rows.withColumn("twv", F.when((true > 0) & (true < seconds), value))
    counts = ["n_true", "n_correct", "n_missed", "n_false"]
    return valued.union(valued.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                                   F.avg("twv").alias("twv")).select(F.lit("*").alias("kw_id"), *counts, "twv"))
