"""Typed readers for the corpus tables.

Every table is read with an explicit schema (no inference), so a job fails
early on a drifted file instead of silently casting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "recordings": T.StructType([
        T.StructField("reco_id", T.StringType()),
        T.StructField("corpus_dir", T.StringType()),
        T.StructField("audio_path", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("far_field", T.BooleanType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]),
    "speakers": T.StructType([
        T.StructField("spk_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("warp", T.DoubleType()),
        T.StructField("angle", T.DoubleType()),
    ]),
    "utterances": T.StructType([
        T.StructField("utt_id", T.StringType()),
        T.StructField("spk_id", T.StringType()),
        T.StructField("reco_id", T.StringType()),
        T.StructField("start", T.DoubleType()),
        T.StructField("end", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("duration", T.DoubleType()),
    ]),
    "features": T.StructType([
        T.StructField("utt_id", T.StringType()),
        T.StructField("shard_dir", T.StringType()),
        T.StructField("feats", T.ArrayType(T.ArrayType(T.FloatType()))),
    ]),
    "alignments": T.StructType([
        T.StructField("utt_id", T.StringType()),
        T.StructField("shard_dir", T.StringType()),
        T.StructField("labels", T.ArrayType(T.IntegerType())),
    ]),
    "activity_tracks": T.StructType([
        T.StructField("reco_id", T.StringType()),
        T.StructField("classes", T.ArrayType(T.ByteType())),
    ]),
    "keyword_hits": T.StructType([
        T.StructField("kw_id", T.StringType()),
        T.StructField("utt_id", T.StringType()),
        T.StructField("start_frame", T.IntegerType()),
        T.StructField("end_frame", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
    ]),
    "timed_words": T.StructType([
        T.StructField("utt_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("start", T.DoubleType()),
        T.StructField("dur", T.DoubleType()),
        T.StructField("word", T.StringType()),
        T.StructField("conf", T.DoubleType()),
    ]),
    "job_logs": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "predictions": T.StructType([
        T.StructField("example_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("scores", T.ArrayType(T.FloatType())),
        T.StructField("target", T.DoubleType()),
    ]),
    "catalog_lines": T.StructType([
        T.StructField("set_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "resource_lines": LINES,
    "model_lines": LINES,
    "lattice_lines": LINES,
    "audio": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("channels", T.ArrayType(T.ArrayType(T.ShortType()))),
    ]),
    "call_features": T.StructType([
        T.StructField("reco_id", T.StringType()),
        T.StructField("feats", T.ArrayType(T.ArrayType(T.FloatType()))),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one corpus table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).utterances`` reads that table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
