"""Global row numbers without a single-partition window.

A window with no partition key runs in one task. Instead rows are cut into
buckets that follow the sort order, each bucket is numbered by a partitioned
window, and each bucket's offset (the count of all earlier buckets) comes from
a table with one row per bucket. Only that table, whose size is the bucket
count, is broadcast.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def default_buckets(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """Shared folder the cluster names for lineage cuts, or None when unset."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for this run's outputs."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is required")
    return os.path.join(base, "speechprep", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Freeze a DataFrame whose rows depend on its physical plan.

    With a checkpoint folder the rows are written there (lineage is cut and the
    result survives executor loss). Without one the plan is persisted: a lost
    block is recomputed from the same plan, whose range partitioner is fixed
    once, so every reader still sees the same rows.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def global_rank(df: DataFrame, order: list[str | Column], rank_col: str = "rank",
                bucket: Column | None = None, n_buckets: int | None = None) -> DataFrame:
    """Add a 0-based row number following ``order``, which must be a total order.

    ``bucket``: an optional integer column that is monotone in ``order``
    (for example floor(u * n) when ordering by a uniform hash u). Without it,
    rows are range-partitioned on ``order`` and the partition ids become the
    buckets; that assignment is checkpointed so every use sees the same ids.
    """
    spark = df.sparkSession
    nb = n_buckets or default_buckets(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if bucket is None:
        keyed = materialize(df.repartitionByRange(nb, *order_cols)
                            .withColumn("_bucket", F.spark_partition_id()))
    else:
        keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*order_cols)) - 1)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def hash_rank(df: DataFrame, u: str, tie: str, rank_col: str = "rank",
              n_buckets: int | None = None) -> DataFrame:
    """Global rank by (u, tie) where u is uniform in [0, 1)."""
    nb = n_buckets or default_buckets(df.sparkSession)
    return global_rank(df, [u, tie], rank_col,
                       bucket=F.least(F.floor(F.col(u) * nb), F.lit(nb - 1)).cast("int"),
                       n_buckets=nb)
