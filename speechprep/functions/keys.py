"""Column expressions over keys: seeded hashes, lineage prefixes, dedup rules.

All randomness in the library goes through :func:`unit_hash`: a value in
[0, 1) computed from ``seed|key|tag``. It does not depend on partitioning,
input order or retries, and any SQL engine with MD5 can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 13 hex digits = 52 bits, exact in a double.
_HASH_SCALE = float(2**52)

# A reverberated or noised copy: rvb<seed>-<replica>_<layout>_<parent key>.
RVB_PREFIX = r"^(rvb[0-9]+-[0-9]+_[^_]+_)+"
# A pitch-shifted copy keeps the timing of the unperturbed (origin) copy.
PITCH_PREFIX = r"^pitch-?[0-9.]+_"
# Every variant prefix a feature key may carry, in any nesting.
VARIANT_PREFIXES = r"^((origin|speed[0-9.]+|pitch-?[0-9.]+)_|rvb[0-9]+-[0-9]+_[^_]+_)+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(seed, key: str | Column, tag: str | Column = "") -> Column:
    """Keyed uniform draw u(seed, key, tag) in [0, 1).

    First 13 hex digits of md5("seed|key|tag") divided by 2^52.
    """
    tag_col = tag if isinstance(tag, Column) else F.lit(str(tag))
    text = F.concat(F.lit(f"{seed}|"), col(key).cast("string"), F.lit("|"), tag_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / F.lit(_HASH_SCALE)


def smallest_row_per_key(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the smallest row, columns compared in table order.

    Strings compare by bytes, numbers by value, nulls first, so repeated
    identical rows collapse and the choice among differing rows is fixed.
    The aggregate is partial per partition, so only one row per key and
    partition crosses the shuffle.
    """
    columns = columns or df.columns
    packed = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(key).agg(F.min(packed).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in columns]))


def label_key(utt_id: str | Column = "utt_id") -> Column:
    """Key whose alignment a feature key uses.

    Reverberated and noised copies keep their parent's timing, so they use
    the parent's labels (nested copies are unwrapped); a pitch copy keeps the
    length of the origin copy and uses its labels; any other key its own.
    """
    stripped = F.regexp_replace(col(utt_id), RVB_PREFIX, "")
    return (F.when(stripped.rlike(PITCH_PREFIX),
                   F.concat(F.lit("origin_"), F.regexp_replace(stripped, PITCH_PREFIX, "")))
            .otherwise(stripped))


def variant_prefix(utt_id: str | Column = "utt_id") -> Column:
    """All leading variant prefixes of a feature key ('' when none)."""
    return F.regexp_extract(col(utt_id), VARIANT_PREFIXES, 0)


def base_utterance(utt_id: str | Column = "utt_id") -> Column:
    """The corpus utterance a feature key was made from."""
    return F.regexp_replace(col(utt_id), VARIANT_PREFIXES, "")


def shard_fields(shard_dir: str | Column = "shard_dir") -> tuple[Column, Column]:
    """(variant, shard number) from the last two '_' fields of a shard folder."""
    last = F.regexp_extract(col(shard_dir), r"([^/]*)/*$", 1)
    variant = F.regexp_extract(last, r"([^_]*)_[^_]*$", 1)
    shard = F.regexp_extract(last, r"_([0-9]+)$", 1).cast("int")
    return variant, shard


def whitespace_tokens(text: str | Column) -> Column:
    """Split on runs of white space, dropping empty tokens (null stays null)."""
    return F.filter(F.split(col(text), r"\s+"), lambda t: t != F.lit(""))
