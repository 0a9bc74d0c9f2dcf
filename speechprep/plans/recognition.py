"""Recognition results: lattices, sentence costs, word errors and keyword scores."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.functions.keys import whitespace_tokens
from speechprep.operators import keywords as kws
from speechprep.operators import lattices, scoring
from speechprep.plans.corpus import repaired
from speechprep.sources import models
from speechprep.sources.resources import KEYWORDS, tokens_of
from speechprep.sources.tables import Tables


def lattice_tables(spark: SparkSession, tables_dir: str, word_to_node: bool = False) -> DataFrame:
    """One row per node and per link of every well-formed lattice, told apart by ``part``."""
    parts = lattices.lattice_parts(lattices.read_lattices(Tables(spark, tables_dir).lattice_lines),
                                   word_to_node=word_to_node).filter(F.col("error").isNull())
    key = ["file", "line_no", "utt_id"]
    nodes = parts.select(*key, F.lit("node").alias("part"), F.inline("nodes"))
    links = parts.select(*key, F.lit("link").alias("part"), F.inline("links"))
    return nodes.unionByName(links, allowMissingColumns=True)


def malformed_lattices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lattices that are set aside, with the reason."""
    parts = lattices.lattice_parts(lattices.read_lattices(Tables(spark, tables_dir).lattice_lines))
    return parts.filter(F.col("error").isNotNull()).select("file", "line_no", "utt_id", "error")


def rescore_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neural language model's cost of every transcript, with penalties for unknown words."""
    model = models.recurrent_model(Tables(spark, tables_dir).model_lines)
    texts = repaired(spark, tables_dir).utterances.select("utt_id", whitespace_tokens("text").alias("words"))

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = lattices.sentence_costs(model, batch.column("words").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("utt_id"), pa.array(costs, pa.float64())], ["utt_id", "cost"])
    return texts.mapInArrow(cost, "utt_id string, cost double")


def rescore_lattices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every lattice after its best paths were judged by the neural language model too."""
    t = Tables(spark, tables_dir)
    return lattices.rescore(lattices.read_lattices(t.lattice_lines), models.recurrent_model(t.model_lines))


def rescoring_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word error rate of all lattices against the transcripts, before and after rescoring."""
    texts = repaired(spark, tables_dir).utterances.select("utt_id", "text")
    found = rescore_lattices(spark, tables_dir).join(texts, "utt_id")
    both = found.select("text", F.lit("before").alias("spk_id"), F.col("first_words").alias("hypothesis")).union(
        found.select("text", F.lit("after"), "words"))
    return scoring.error_rates(scoring.utterance_errors(both)).filter(F.col("spk_id") != "*").withColumnRenamed("spk_id", "stage")


def score_hypotheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word errors per speaker and in total, over recordings that have recognised words."""
    utterances = repaired(spark, tables_dir).utterances.select("utt_id", "reco_id", "spk_id", "text")
    found = scoring.hypotheses(Tables(spark, tables_dir).timed_words)
    recognised = utterances.join(found, "utt_id", "left_semi").select("reco_id").distinct()
    pairs = utterances.join(recognised, "reco_id", "left_semi").join(found, "utt_id", "left")
    return scoring.error_rates(scoring.utterance_errors(pairs.select("spk_id", "text", "hypothesis")))


def unknown_hypotheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utterances with recognised words that the repaired corpus lacks, and how many words."""
    words = Tables(spark, tables_dir).timed_words.distinct()
    return words.join(repaired(spark, tables_dir).utterances, "utt_id", "left_anti").groupBy("utt_id").agg(
        F.count(F.lit(1)).alias("n_words"))


def _positive_hits(spark: SparkSession, tables_dir: str, utterances: DataFrame) -> DataFrame:
    """(utt_id, kw_id) of every located hit above the threshold of its keyword."""
    hits = Tables(spark, tables_dir).keyword_hits
    limits = kws.thresholds(kws.locate(hits, utterances)).select("kw_id", "threshold")
    return (hits.join(utterances.select("utt_id"), "utt_id", "left_semi").join(limits, "kw_id")
            .filter(F.exp(-F.col("cost")) > F.col("threshold")).select("utt_id", "kw_id"))


def score_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, misses, false alarms and term-weighted value of every keyword, and of all."""
    utterances = repaired(spark, tables_dir).utterances
    listed = tokens_of(Tables(spark, tables_dir).resource_lines, KEYWORDS).filter(F.size("tokens") > 0).select(
        F.get("tokens", F.lit(0)).alias("kw_id"), F.slice("tokens", F.lit(2), F.size("tokens")).alias("words"))
    length = F.greatest(F.coalesce(F.round((F.col("end") - F.col("start")) * 100), F.lit(0.0)), F.lit(0.0))
    seconds = (utterances.agg(F.sum(length).alias("n")).first()["n"] or 0.0) / 100
    # The list has the size of a query set, not of the corpus.
    words = {row.kw_id: row.words for row in listed.collect()}
    return scoring.term_weighted_values(scoring.keyword_occurrences(utterances, words),
                                        _positive_hits(spark, tables_dir, utterances), listed, seconds)


def unlisted_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords that have hits but no entry in the list, and how many hits."""
    t = Tables(spark, tables_dir)
    listed = tokens_of(t.resource_lines, KEYWORDS).select(F.get("tokens", F.lit(0)).alias("kw_id"))
    return t.keyword_hits.join(listed, "kw_id", "left_anti").groupBy("kw_id").agg(F.count(F.lit(1)).alias("n_hits"))
