"""Corpora, feature matrices and alignments as keyed text.

A corpus folder holds one keyed file per attribute: ``wav.scp``, ``reco2dur`` and
``reco2file_and_channel`` by recording; ``segments``, ``utt2spk``, ``text``, ``utt2lang`` and
``utt2dur`` by utterance; ``spk2gender``, ``spk2warp`` and ``spk2utt`` by speaker. Each may be
one file or a folder of part files, plain or compressed, and each is read as a whole table,
however many folders are named.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.functions.keys import whitespace_tokens
from speechprep.functions.rank import global_rank
from speechprep.operators.corpus import Corpus, group_by_speaker
from speechprep.sources import storage


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """(corpus_dir, audio_path), the last two fields of each line."""
    fields = spark.read.text(path).select(whitespace_tokens("value").alias("f")).filter(F.size("f") >= 2)
    return fields.select(F.element_at("f", -2).alias("corpus_dir"), F.element_at("f", -1).alias("audio_path"))


def _keyed(spark: SparkSession, dirs: list[str], name: str, key: str) -> DataFrame:
    """(corpus_dir, key, value) of one file of every folder that has it; value is null if empty."""
    paths = [p for p in (os.path.join(d, name) for d in dirs) if storage.exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], f"corpus_dir string, {key} string, value string")
    folder = F.regexp_extract(F.col("_metadata.file_path"), rf"^(.*)/{name}(/[^/]*)?$", 1)
    line = F.split(F.trim("value"), r"\s+", 2)
    return (spark.read.text(paths).filter(F.trim("value") != "")
            .select(folder.alias("corpus_dir"), F.get(line, F.lit(0)).alias(key), F.get(line, F.lit(1)).alias("value")))


def read_corpus(spark: SparkSession, dirs: list[str]) -> Corpus:
    """The tables of all given folders, each row with the folder it came from.

    Rows of one utterance are matched within a folder; what a file lacks is null. An
    utterance without a segment is its own recording from 0 to the end. Repeated lines
    stay, for the checks and repairs that follow.
    """
    parts = F.split("value", r"\s+")
    segments = _keyed(spark, dirs, "segments", "utt_id").select(
        "corpus_dir", "utt_id", F.get(parts, F.lit(0)).alias("reco_id"),
        F.get(parts, F.lit(1)).try_cast("double").alias("start"), F.get(parts, F.lit(2)).try_cast("double").alias("end"))
    speakers = _keyed(spark, dirs, "utt2spk", "utt_id").withColumnRenamed("value", "spk_id")
    texts = _keyed(spark, dirs, "text", "utt_id").withColumnRenamed("value", "text")
    both = ["corpus_dir", "utt_id"]
    langs = _keyed(spark, dirs, "utt2lang", "utt_id").withColumnRenamed("value", "lang")
    seconds = _keyed(spark, dirs, "utt2dur", "utt_id").select(*both, F.col("value").try_cast("double").alias("duration"))
    whole = F.col("reco_id").isNull()
    utterances = speakers.join(segments, both, "full").join(texts, both, "full").select(
        "corpus_dir", "utt_id", "spk_id", F.coalesce("reco_id", "utt_id").alias("reco_id"),
        F.when(whole, 0.0).otherwise(F.col("start")).alias("start"),
        F.when(F.col("end") >= 0, F.col("end")).alias("end"), "text")
    by_reco, by_speaker = ["corpus_dir", "reco_id"], ["corpus_dir", "spk_id"]
    recordings = _keyed(spark, dirs, "wav.scp", "reco_id").withColumnRenamed("value", "audio_path").join(
        _keyed(spark, dirs, "reco2dur", "reco_id").select(*by_reco, F.col("value").try_cast("double").alias("duration")),
        by_reco, "full").join(_keyed(spark, dirs, "reco2file_and_channel", "reco_id").select(
            *by_reco, F.get(parts, F.lit(0)).alias("file"), F.get(parts, F.lit(1)).alias("channel")), by_reco, "full")
    speaker_rows = _keyed(spark, dirs, "spk2gender", "spk_id").withColumnRenamed("value", "gender").join(
        _keyed(spark, dirs, "spk2warp", "spk_id").select(*by_speaker, F.col("value").try_cast("double").alias("warp")),
        by_speaker, "full")
    return Corpus(recordings, speaker_rows, utterances.join(langs, both, "left").join(seconds, both, "left"))


def corpus_lines(corpus: Corpus) -> DataFrame:
    """(file, line_no, line) of all eleven files, keys in byte order and numbered from 1.

    Fields are joined by one space and numbers have two decimals; an unknown end is -1. White
    space in a text becomes single spaces. A line that lacks another value is left out.
    """
    def number(name: str) -> Column:
        return F.format_string("%.2f", F.col(name))
    text = F.array_join(whitespace_tokens("text"), " ")
    end = F.when(F.col("end").isNull(), "-1").otherwise(number("end"))
    files = {
        "wav.scp": (corpus.recordings, "reco_id", ["audio_path"]),
        "reco2dur": (corpus.recordings, "reco_id", [F.when(F.col("duration").isNotNull(), number("duration"))]),
        "reco2file_and_channel": (corpus.recordings, "reco_id", ["file", "channel"]),
        "segments": (corpus.utterances, "utt_id", ["reco_id", F.when(F.col("start").isNotNull(), number("start")), end]),
        "text": (corpus.utterances, "utt_id", [text]),
        "utt2spk": (corpus.utterances, "utt_id", ["spk_id"]),
        "utt2lang": (corpus.utterances, "utt_id", ["lang"]),
        "utt2dur": (corpus.utterances, "utt_id", [F.when(F.col("duration").isNotNull(), number("duration"))]),
        "spk2gender": (corpus.speakers, "spk_id", ["gender"]),
        "spk2warp": (corpus.speakers, "spk_id", [F.when(F.col("warp").isNotNull(), number("warp"))]),
        "spk2utt": (group_by_speaker(corpus.utterances), "spk_id", [F.array_join("utt_ids", " ")]),
    }
    # concat gives null if any value is null.
    lines = [rows.select(F.lit(name).alias("file"), F.col(key).alias("key"), F.concat(
        key, *[x for v in values for x in (F.lit(" "), F.col(v) if isinstance(v, str) else v)]).alias("line"))
        for name, (rows, key, values) in files.items()]
    ranked = global_rank(reduce(DataFrame.union, lines).filter(F.col("line").isNotNull()), ["file", "key", "line"], "place")
    first = ranked.groupBy("file").agg(F.min("place").alias("first"))
    return ranked.join(F.broadcast(first), "file").select(
        "file", (F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Each file of ``lines`` (file, line_no, line) as a folder of part files, in line order."""
    for row in lines.select("file").distinct().collect():
        lines.filter(F.col("file") == row.file).orderBy("line_no").select("line").write.text(os.path.join(path, row.file))


def unlike_lines(lines: DataFrame, path: str) -> DataFrame:
    """Lines that the written files lack or have in excess, with how many more were meant (n)."""
    back = lines.sparkSession.read.text(os.path.join(path, "*")).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1).alias("file"), F.col("value").alias("line"),
        F.lit(-1).alias("n"))
    return lines.select("file", "line", F.lit(1).alias("n")).union(back).groupBy("file", "line").agg(
        F.sum("n").alias("n")).filter(F.col("n") != 0)


def write_corpus(corpus: Corpus, path: str) -> None:
    """Write the five tables in key order; a row that lacks the value of a table is left out there.

    Any run of white space parts a key from its value, so the format cannot keep white
    space at the start of a value, nor spaces at its end.
    """
    span = F.concat_ws(" ", "reco_id", "start", F.coalesce("end", F.lit(-1.0)))
    tables = [("wav.scp", corpus.recordings, "reco_id", F.col("audio_path")),
              ("spk2gender", corpus.speakers, "spk_id", F.col("gender")),
              ("utt2spk", corpus.utterances, "utt_id", F.col("spk_id")),
              ("text", corpus.utterances, "utt_id", F.col("text")),
              ("segments", corpus.utterances.filter(F.col("reco_id").isNotNull() & F.col("start").isNotNull()),
               "utt_id", span)]
    for name, rows, key, value in tables:
        rows = rows.select(key, value.alias("_value")).filter(F.col("_value").isNotNull()).orderBy(key)
        rows.select(F.concat_ws(" ", key, "_value")).write.text(os.path.join(path, name))


def feature_entry(feats: Column) -> Column:
    """A matrix as text behind its key: a line per frame between brackets; values read back exactly."""
    lines = F.array_join(F.transform(feats, lambda f: F.concat(F.lit("\n"), F.array_join(f.cast("array<string>"), " "))), "")
    return F.concat(F.lit(" ["), F.when(F.size(feats) > 0, lines).otherwise(""), F.lit(" ]"))


def archive_entries(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """(kind, shard_dir, utt_id, n_frames, entry): every matrix and alignment as archive text.

    Repeated rows count once; of rows that differ the element-wise smallest does. Null
    matrices have no entry.
    """
    at = ["shard_dir", "utt_id"]
    mats = features.filter(F.col("feats").isNotNull()).groupBy(*at).agg(F.min("feats").alias("feats"))
    labels = alignments.filter(F.col("labels").isNotNull()).groupBy(*at).agg(F.min("labels").alias("labels"))
    return mats.select(F.lit("feats").alias("kind"), *at, F.size("feats").alias("n_frames"),
                       F.concat("utt_id", feature_entry(F.col("feats"))).alias("entry")).union(
        labels.select(F.lit("ali"), *at, F.size("labels"), F.concat_ws(" ", "utt_id", F.col("labels").cast("array<string>"))))


def write_archives(entries: DataFrame, path: str) -> None:
    """One folder per kind and shard, dealt so that a shard is one file, in key order."""
    (entries.repartition("kind", "shard_dir").sortWithinPartitions("kind", "shard_dir", "utt_id")
     .select("kind", "shard_dir", "entry").write.partitionBy("kind", "shard_dir").text(path))


def read_archives(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(shard_dir, utt_id, feats) and (shard_dir, utt_id, labels) of archives written by shard."""
    shard = F.col("shard_dir")
    return (read_features(spark, os.path.join(path, "kind=feats"), shard),
            read_alignments(spark, os.path.join(path, "kind=ali"), shard))


def read_alignments(spark: SparkSession, path: str, *extra: Column) -> DataFrame:
    """(utt_id, labels) from lines of a key and whole numbers; ``extra`` columns, as of the file, come first."""
    fields = spark.read.text(path).select(*extra, whitespace_tokens("value").alias("f")).filter(F.size("f") >= 1)
    return fields.select(*fields.columns[:-1], F.get("f", F.lit(0)).alias("utt_id"),
                         F.slice("f", F.lit(2), F.size("f")).cast("array<int>").alias("labels"))


def write_alignments(alignments: DataFrame, path: str) -> None:
    """Compressed lines of a key and its labels; keys without labels are left out."""
    (alignments.filter(F.col("labels").isNotNull())
     .select(F.concat_ws(" ", "utt_id", F.col("labels").cast("array<string>")))
     .write.option("compression", "gzip").text(path))


def read_features(spark: SparkSession, path: str, *extra: Column) -> DataFrame:
    """(utt_id, feats) from matrices written as ``key [``, a line per frame, and ``]``; ``extra`` as above."""
    part = F.split("value", r"\[", 2)
    frames = F.filter(F.transform(F.split(F.get(part, F.lit(1)), "\n"), whitespace_tokens), lambda f: F.size(f) > 0)
    return (spark.read.option("lineSep", "]").text(path).filter(F.col("value").contains("["))
            .select(*extra, F.get(whitespace_tokens(F.get(part, F.lit(0))), F.lit(0)).alias("utt_id"),
                    frames.cast("array<array<float>>").alias("feats")))


def write_features(features: DataFrame, path: str) -> None:
    """Matrices as text, which keeps every value exactly; keys without a matrix are left out."""
    def line(frame: Column) -> Column:
        return F.concat(F.lit("\n  "), F.array_join(frame.cast("array<string>"), " "))
    body = F.array_join(F.transform("feats", line), "")
    (features.filter(F.col("feats").isNotNull()).select(F.concat("utt_id", F.lit("  ["), body, F.lit(" ]")))
     .write.text(path))
