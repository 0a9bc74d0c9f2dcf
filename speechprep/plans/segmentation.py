"""Segmentation jobs: voice-activity tracks to named utterance segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.operators import segments as S
from speechprep.sources.tables import Tables


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).activity_tracks


def activity_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of non-silent frames per recording, with their speech frames."""
    return S.segment(_tracks(spark, tables_dir), "runs")


def pad_segments(spark: SparkSession, tables_dir: str, silence: float = 0.2) -> DataFrame:
    """Runs grown with silence until it makes up the target share."""
    return S.segment(_tracks(spark, tables_dir), "padded", silence=silence)


def merge_segments(spark: SparkSession, tables_dir: str, max_len: int = 1500) -> DataFrame:
    """Touching padded segments merged left to right up to max_len frames."""
    return S.segment(_tracks(spark, tables_dir), "merged", max_len=max_len)


def split_long_segments(spark: SparkSession, tables_dir: str, hard_max: int = 3000) -> DataFrame:
    """Merged segments over hard_max frames cut into equal pieces."""
    return S.segment(_tracks(spark, tables_dir), "split", hard_max=hard_max)


def finish_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments with speech, named by recording and centisecond times."""
    return S.segment(_tracks(spark, tables_dir), "named")


def segment_recordings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole segmentation job; with ``out_dir`` writes the key-sorted segments
    table and a per-recording report (no segments, or split segments)."""
    tracks = _tracks(spark, tables_dir)
    named = S.segment(tracks, "named")
    if out_dir:
        named.orderBy("utt_id").write.parquet(f"{out_dir}/segments")
        counts = named.groupBy("reco_id").agg(F.count(F.lit(1)).alias("n_segments"))
        merged = S.segment(tracks, "merged").groupBy("reco_id").agg(F.count(F.lit(1)).alias("_m"))
        split = S.segment(tracks, "split").groupBy("reco_id").agg(F.count(F.lit(1)).alias("_s"))
        report = (tracks.select("reco_id").join(counts, "reco_id", "left").join(merged, "reco_id", "left")
                  .join(split, "reco_id", "left")
                  .select("reco_id", F.coalesce("n_segments", F.lit(0)).alias("n_segments"),
                          (F.coalesce("_s", F.lit(0)) > F.coalesce("_m", F.lit(0))).alias("was_split"))
                  .filter((F.col("n_segments") == 0) | F.col("was_split")))
        report.write.parquet(f"{out_dir}/warnings")
    return named
