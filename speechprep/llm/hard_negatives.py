"""Hard negatives: rows of another label that come close to an anchor, but not too close.

Anchors meet all rows in blocks, as products of two small matrices. A first pass finds each
anchor's positives. With their scores known, a second pass keeps only what can be among the
best negatives of its block. Scores, packed into keys of anchor, falling score and id, are
then dealt by anchor and sorted in the shuffle. One walk along the sorted keys opens a
window at each positive and gives out the negatives that fall into it, so no task ever
holds the rows of an anchor.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechprep.functions.keys import smallest_row_per_key
from speechprep.functions.rank import default_buckets, materialize

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
EXACT = 2.0 ** 53                # whole numbers below this have exact products and sums as doubles
TOP = 2 ** 63 - 1
#: anchor, complement of the score, 0 for a positive and 1 for a negative, id; all order-preserving
KEY = struct.Struct(">QQBQ")
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack(anchor: int, score: int, is_negative: bool, row: int) -> bytes:
    """A key whose byte order is by anchor, falling score, positives first, then id."""
    return KEY.pack(anchor + TOP + 1, TOP - score, is_negative, row + TOP + 1)


def unpack(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, is_negative, row = KEY.unpack(key)
    return anchor - TOP - 1, TOP - score, bool(is_negative), row - TOP - 1


def _matrix(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """The scaled components, rounded down; short vectors end in zeros."""
    rows = [np.asarray(v, np.float64) for v in vectors.combine_chunks().to_numpy(zero_copy_only=False)]
    found = np.zeros((len(rows), max(map(len, rows), default=0)))
    for row, values in zip(found, rows, strict=True):
        row[:len(values)] = np.floor(scale * values)
    return found


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, cut to 64 bits; Python's integers where doubles could round."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * width < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(anchors) @ whole(rows).T, -TOP, TOP).astype(np.int64)


def _scored(rows: DataFrame, anchors: DataFrame, scale: int,
            choose: Callable[[np.ndarray, np.ndarray, dict], np.ndarray]) -> DataFrame:
    """anchor_id, score, id: what ``choose`` takes of each block for each anchor.

    ``choose`` gets the scores, falling, whether each row has the anchor's label, and the
    anchor's row; it returns places among them. Every pair of a block of rows and a block
    of anchors is a group of its own.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    row_blocks, anchor_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ANCHORS) or 1

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("*", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    right = anchors.select("*", every(row_blocks).alias("row_block"), block(anchor_blocks).alias("anchor_block"))
    right = right.toDF(*right.columns)      # columns of its own: both sides come from one table

    def meet(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and others.num_rows:
            own = own.sort_by("id")
            ids, labels = own.column("id").to_numpy(), own.column("label").to_numpy()
            scores = _products(_matrix(others.column("vector"), scale), _matrix(own.column("vector"), scale))
            for anchor, line in zip(others.drop_columns(["vector"]).to_pylist(), scores, strict=True):
                order = np.argsort(-line, kind="stable")
                order = order[ids[order] != anchor["id"]]
                taken = order[choose(line[order], labels[order] == anchor["label"], anchor)]
                found.append((np.full(len(taken), anchor["id"]), line[taken], ids[taken]))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found, strict=True)] or [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "score", "id"])
    blocks = ["row_block", "anchor_block"]
    return left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(
        meet, "anchor_id long, score long, id long")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The best negatives of every anchor and positive whose score is close to the positive's.

    ``rows``: id, label and vector; ``is_anchor`` picks the anchors among them. Scores are
    inner products of the vectors' components, times ``scale`` and rounded down. An anchor's
    positives are its best ``positives`` other rows of the same label. For each, the best
    ``negatives`` rows of other labels follow that reach ``low`` to ``high`` percent of the
    positive's score; rank counts them from 1. Ties go to the smaller id. Rows with a null
    or a component that is null or not finite take no part; of rows with one id the smallest
    counts; a shorter vector counts as if it ended in zeros; a score beyond 64 bits counts as the largest. Anchors without positives or
    without such negatives give no rows.
    """
    known = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", is_anchor.alias("is_anchor"))
    known = known.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    known = materialize(smallest_row_per_key(known, "id"))
    candidates, anchors = known.drop("is_anchor"), known.filter("is_anchor").drop("is_anchor")

    def best(scores: np.ndarray, same: np.ndarray, _: dict) -> np.ndarray:
        return np.flatnonzero(same)[:positives]
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = materialize(_scored(candidates, anchors, scale, best).withColumn("place", F.row_number().over(order))
                       .filter(F.col("place") <= positives).drop("place"))
    aims = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("aims"))

    def within(scores: np.ndarray, same: np.ndarray, anchor: dict) -> np.ndarray:
        others = np.flatnonzero(~same)
        parts = [others[:0]]
        for aim in anchor["aims"]:
            # Scores fall, so a window is a stretch of them.
            first = np.searchsorted(-scores[others], -(high * aim // 100), "left")
            last = np.searchsorted(-scores[others], low * aim // -100, "right")
            parts.append(others[first:min(last, first + negatives)])
        return np.unique(np.concatenate(parts))
    far = _scored(candidates, anchors.join(aims, "id"), scale, within)
    pairs = near.select("anchor_id", "score", F.lit(False), "id").union(
        far.select("anchor_id", "score", F.lit(True), "id"))

    def walk(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, ...]]:
        current, windows = None, []
        for key, _ in keys:
            anchor, score, is_negative, row = unpack(key)
            if anchor != current:
                current, windows = anchor, []
            if not is_negative:
                windows.append([row, score, 0])
                continue
            for window in windows:
                positive, aim, given = window
                if given < negatives and low * aim <= 100 * score <= high * aim:
                    window[2] += 1
                    yield anchor, positive, given + 1, row, aim, score
    dealt = pairs.rdd.map(lambda pair: (pack(*pair), None)).repartitionAndSortWithinPartitions(
        default_buckets(rows.sparkSession), lambda key: zlib.crc32(key[:8]))
    return rows.sparkSession.createDataFrame(dealt.mapPartitions(walk), FOUND, verifySchema=False)
