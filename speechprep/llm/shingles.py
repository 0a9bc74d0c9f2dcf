"""Word shingles of texts as 64-bit hashes, in built-in column functions.

Words are runs of letters and digits, lower-cased. A text of fewer words than a
shingle has one shingle of all its words; a text without words but with other
characters has one, its trimmed text; null and blank texts have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """array<bigint>: one hash per shingle, in text order, repeats included."""
    def of_words(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1)))
        hashes = F.transform(
            starts, lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, size)]))
        whole = F.trim(text)
        return (F.when(F.size(w) > 0, hashes)
                .when(F.length(whole) > 0, F.array(F.xxhash64(whole)))
                .otherwise(F.array().cast("array<bigint>")))
    return F.coalesce(bind(words(text), of_words), F.array().cast("array<bigint>"))
