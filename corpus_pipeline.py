"""From raw documents to packed training rows, in five stages.

Each stage works on all documents that the one before it kept. Its result is written as
Parquet in the cluster's checkpoint folder and read back, so a lost executor never
sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechprep.functions.rank import scratch_path
from speechprep.llm.decontaminate import drop_leaks
from speechprep.llm.jaccard_forest import drop_similar
from speechprep.llm.language import drop_unidentified
from speechprep.llm.mixing import sample_mixture
from speechprep.llm.packing import pack_documents
from speechprep.llm.shingles import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language."""
    return drop_unidentified(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return drop_similar(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target shares."""
    return sample_mixture(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed rows of token ids."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("n-gram Jaccard join", join_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("mixing to target weights", mix_to_targets),
    ("packed token ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
