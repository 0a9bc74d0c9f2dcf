"""A linear classifier of feature frames: one mean per class, one covariance for all.

Training reduces each partition to sums per class, so the driver sees only the sums
of the class inventory, whatever the number of frames.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechprep.operators.features import MATRICES_AT_ONCE, matrices_of
from speechprep.operators.labels import FEATURE_DIM

FRAMES_AT_ONCE = 2048


class FrameModel(NamedTuple):
    """Score of class c for frame x: weights[c] @ x + offsets[c]."""

    classes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    most_frequent: int


def _frame_sums(examples: DataFrame, dim: int) -> DataFrame:
    """Frames and summed frame per class; the summed outer products have no class."""
    def reduced(batches):
        totals: dict[int, np.ndarray] = {}
        products = np.zeros((dim, dim))
        for batch in batches:
            for x, classes in zip(matrices_of(batch.column("feats")), batch.column("classes").to_pylist()):
                if x is None or x.shape[1] != dim:
                    continue
                labels = np.array([-1 if c is None else c for c in classes])
                known = (labels >= 0) & np.isfinite(x).all(axis=1)
                x, labels = x[known], labels[known]
                products += x.T @ x
                for c in np.unique(labels):
                    own = x[labels == c]
                    total = totals.setdefault(int(c), np.zeros(dim + 1))
                    total += np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays(
            [pa.array([*totals, None], pa.int32()),
             pa.array([*totals.values(), products.ravel()], pa.list_(pa.float64()))], names=["class_id", "sums"])
    return (examples.select("feats", "classes").mapInArrow(reduced, "class_id int, sums array<double>")
            .select("class_id", F.posexplode("sums").alias("at", "part"))
            .groupBy("class_id", "at").agg(F.sum("part").alias("total"))
            .groupBy("class_id").agg(F.array_sort(F.collect_list(F.struct("at", "total"))).alias("sums"))
            .select("class_id", F.col("sums.total").alias("sums")))


def fit_frames(examples: DataFrame, dim: int = FEATURE_DIM) -> FrameModel:
    """Fit on (feats, classes); frames without a class or with an infinite value are left out."""
    sums = {r["class_id"]: np.array(r["sums"]) for r in _frame_sums(examples, dim).collect()}
    products = sums.pop(None, np.zeros(dim * dim)).reshape(dim, dim)
    if not sums:
        raise ValueError("no training frame has a class")
    classes = np.array(sorted(sums))
    table = np.stack([sums[c] for c in classes])
    counts, means = table[:, -1], table[:, :-1] / table[:, -1:]
    within = (products - (means * counts[:, None]).T @ means) / counts.sum()
    within += np.eye(dim) * (1e-6 * np.trace(within) / dim + 1e-12)
    weights = np.linalg.solve(within, means.T).T
    offsets = np.log(counts / counts.sum()) - (weights * means).sum(axis=1) / 2
    return FrameModel(classes, weights, offsets, int(classes[counts.argmax()]))


def classify_frames(examples: DataFrame, model: FrameModel) -> DataFrame:
    """(utt_id, frame, predicted, class_id) of every frame of (utt_id, feats, classes).

    A matrix of another width than the model's gets the most frequent class.
    """
    def best(x: np.ndarray | None, n: int) -> np.ndarray:
        if x is None or x.shape[1] != model.weights.shape[1]:
            return np.full(n, model.most_frequent)
        parts = [np.nan_to_num(x[at:at + FRAMES_AT_ONCE] @ model.weights.T + model.offsets).argmax(axis=1)
                 for at in range(0, n, FRAMES_AT_ONCE)]
        return model.classes[np.concatenate(parts)]

    def predicted(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, MATRICES_AT_ONCE):
                part = batch.slice(start, MATRICES_AT_ONCE)
                classes = part.column("classes")
                found = [best(x, len(c)) for x, c in zip(matrices_of(part.column("feats")), classes)]
                lengths = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("utt_id").take(pa.array(np.repeat(np.arange(len(found)), lengths))),
                     pa.array(np.concatenate([np.arange(n) for n in lengths]), pa.int32()),
                     pa.array(np.concatenate(found), pa.int32()), classes.flatten()],
                    names=["utt_id", "frame", "predicted", "class_id"])
    return examples.select("utt_id", "feats", "classes").mapInArrow(
        predicted, "utt_id string, frame int, predicted int, class_id int")


def frame_report(predictions: DataFrame, most_frequent: int) -> DataFrame:
    """Frames, share predicted right, and the share that one constant class would get."""
    def share(predicted):
        return F.avg(F.when(predicted == F.col("class_id"), 1.0).otherwise(0.0))
    return predictions.agg(F.count(F.lit(1)).alias("frames"), share(F.col("predicted")).alias("accuracy"),
                           share(F.lit(most_frequent)).alias("majority_accuracy"))
