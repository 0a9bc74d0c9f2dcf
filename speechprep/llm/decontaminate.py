"""Find test items inside training documents by MinHash containment search.

Items are partitioned by size, and each partition has as many hash functions as its
items need. For every function an item keeps the shingle with the smallest hash. The
share of these shingles that a document holds, however long it is, estimates which
share of the item it contains. Pairs above a low mark are then verified: all shingles
of the item are counted in the document. The mark is so low that a leak falls below it
with a chance of about one in four million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.functions.rank import materialize
from speechprep.llm.bloom import bloom_test
from speechprep.llm.shingles import read_table, shingle_hashes

CONTAINED = 0.8                  # share of an item's shingles that makes a leak
SEARCHED = 0.25                  # estimated share from which a pair is verified
MIN_FUNCTIONS, MAX_FUNCTIONS = 16, 64


def item_shingles(items: DataFrame) -> DataFrame:
    """item_id, its number of different shingles and the list of them."""
    return (items.select("item_id", F.array_distinct(shingle_hashes(F.col("text"))).alias("shingles"))
            .filter(F.size("shingles") > 0).dropDuplicates(["item_id"])
            .withColumn("n_shingles", F.size("shingles")))


def item_sketches(items: DataFrame) -> DataFrame:
    """item_id, n_functions of its size partition, and a (function, shingle) per row.

    A partition holds the items between two powers of two.
    """
    doubled = F.pow(F.lit(2), F.ceil(F.log2("n_shingles"))).cast("int")
    functions = F.least(F.greatest(doubled, F.lit(MIN_FUNCTIONS)), F.lit(MAX_FUNCTIONS))
    return (items.withColumn("n_functions", functions)
            .select("*", F.explode(F.sequence(F.lit(1), "n_functions")).alias("function"))
            .select("item_id", "n_functions", "function", F.array_min(F.transform(
                "shingles", lambda s: F.struct(F.xxhash64(s, F.col("function")).alias("rank"),
                                               s.alias("shingle"))))["shingle"].alias("shingle")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Pairs of doc_id and item_id where the document holds the item.

    ``docs``: doc_id, text; ``benchmark``: item_id, text. Null and blank texts match
    nothing. An item of fewer than five words is found only in a document of exactly
    these words. Rows that repeat a doc_id count as one document; of a repeated item_id
    one row counts. Also returns shared and n_shingles, the item's shingles found and in all.
    """
    items = materialize(item_shingles(benchmark))
    listed = items.select("item_id", "n_shingles", F.explode("shingles").alias("shingle"))
    known = bloom_test(listed.select("shingle").distinct(), "shingle")
    held = materialize(docs.select("doc_id", F.explode(shingle_hashes(F.col("text"))).alias("shingle"))
                       .filter(F.col("doc_id").isNotNull() & known(F.col("shingle"))).distinct())
    candidates = (held.join(item_sketches(items), "shingle").groupBy("doc_id", "item_id")
                  .agg((F.count("*") / F.first("n_functions")).alias("estimate"))
                  .filter(F.col("estimate") >= SEARCHED).select("doc_id", "item_id"))
    return (held.join(listed, "shingle").join(candidates, ["doc_id", "item_id"])
            .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("shared"))
            .filter(F.col("shared") >= contained * F.col("n_shingles"))
            .select("doc_id", "item_id", "shared", "n_shingles"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item; rows without doc_id stay."""
    leaked = materialize(find_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(leaked, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
