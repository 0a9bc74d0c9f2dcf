"""Feature-matrix operators: deltas, moments, normaliser, normalisation, context.

Matrices are ``array<array<float>>`` (frames x bins). Arithmetic on whole matrices runs
in NumPy on Arrow batches. Moments move only the sums of each matrix, never frames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechprep.operators.labels import FEATURE_DIM, feature_rows

# Second differences are a first-order regression applied twice; these are its weights
# over offsets -4..4.
DELTA2_TAPS = {-4: 0.04, -3: 0.04, -2: 0.01, -1: -0.04, 0: -0.1, 1: -0.04, 2: 0.01, 3: 0.04, 4: 0.04}
MATRICES_AT_ONCE = 64
PART_BYTES = 4 << 20             # of rows that are worked on at once, unless one row is larger
VARIANCE_FLOOR = 1e-10


def deltas_np(x: np.ndarray) -> np.ndarray:
    """Static, delta and second-order frames of one matrix, in float64."""
    t = x.shape[0]
    idx = np.arange(t)

    def at(k):
        return x[np.clip(idx + k, 0, t - 1)]
    d1 = ((at(1) - at(-1)) + 2.0 * (at(2) - at(-2))) / 10.0
    d2 = np.zeros_like(x)
    for k, c in sorted(DELTA2_TAPS.items()):
        if k != 0:
            d2 = d2 + c * (at(k) - x)
    return np.concatenate([x, d1, d2], axis=1)


def matrices_of(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The float64 matrix of each row; None for a null or one with frames of unequal width."""
    frames = column.flatten()
    values = frames.flatten().to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    widths = pc.fill_null(pc.list_value_length(frames), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    first = 0
    for n, known in zip(lengths, column.is_valid().to_pylist()):
        own = widths[first:first + n]
        if not known or (n and (own != own[0]).any()):
            yield None
        else:
            part = values[ends[first]:ends[first + n]]
            yield part.reshape(n, own[0] if n else 0).astype(np.float64)
        first += n


def column_of(found: list[np.ndarray | None]) -> pa.ListArray:
    """The float32 column that holds the given matrices; None becomes null."""
    kept = [x for x in found if x is not None]
    values = np.concatenate([np.empty(0, np.float32), *[x.ravel().astype(np.float32) for x in kept]])
    widths = np.concatenate([[0], *[np.full(len(x), x.shape[1]) for x in kept]])
    lengths = np.array([0] + [0 if x is None else len(x) for x in found])
    frames = pa.ListArray.from_arrays(pa.array(np.cumsum(widths), pa.int32()), pa.array(values))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), frames,
                                    mask=pa.array([x is None for x in found], pa.bool_()))


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch in small parts, so that what is made of one part needs little memory."""
    for batch in batches:
        fitting = batch.num_rows * PART_BYTES // max(1, batch.nbytes)
        step = max(1, min(MATRICES_AT_ONCE, fitting))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_matrices(df: DataFrame, change: Callable[[np.ndarray], np.ndarray], feats: str = "feats") -> DataFrame:
    """``df`` with every matrix replaced by ``change`` of it; nulls stay null."""
    def changed(batches):
        for part in parts_of(batches):
            found = list(matrices_of(part.column(feats)))
            if sum(x is None for x in found) > part.column(feats).null_count:
                raise ValueError("a matrix has frames of unequal width")
            new = column_of([x if x is None else change(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [new if name == feats else part.column(name) for name in part.schema.names],
                names=part.schema.names)
    return df.mapInArrow(changed, df.schema)


def add_deltas(matrices: DataFrame, feats: str = "feats") -> DataFrame:
    """Each frame followed by its first and second differences (3x width)."""
    return map_matrices(matrices, deltas_np, feats)


def matrix_sums(features: DataFrame, dim: int = FEATURE_DIM, with_deltas: bool = True) -> DataFrame:
    """Frame count, sums and sums of squares of every stored matrix, made where it is read.

    The sums are null for a null matrix and for one that is not ``dim`` wide.
    """
    def reduced(batches):
        for batch in batches:
            counts, sums, squares = [], [], []
            for x in matrices_of(batch.column("feats")):
                fits = x is not None and len(x) and x.shape[1] == dim
                full = (deltas_np(x) if with_deltas else x) if fits else None
                counts.append(len(full) if fits else None)
                sums.append(full.sum(axis=0) if fits else None)
                squares.append((full * full).sum(axis=0) if fits else None)
            doubles = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("utt_id"), batch.column("fp"), pa.array(counts, pa.int64()),
                 pa.array(sums, doubles), pa.array(squares, doubles)],
                names=["utt_id", "fp", "frames", "sums", "squares"])
    return features.select("utt_id", F.xxhash64("feats").alias("fp"), "feats").mapInArrow(
        reduced, "utt_id string, fp long, frames long, sums array<double>, squares array<double>")


def moments(features: DataFrame, keys: DataFrame, dim: int = FEATURE_DIM, with_deltas: bool = True,
            by: str | None = None) -> DataFrame:
    """Frame count, sum and sum of squares per (channel, bin), optionally per ``by``.

    ``keys`` names the matrices that count: (utt_id, fp, copies) and ``by``. Only the
    sums of a matrix are moved to meet its key, never its frames. Each of several
    identical copies counts for its share, so that a key counts once.
    """
    group = [by] if by else []
    met = matrix_sums(features, dim, with_deltas).join(keys.select("utt_id", "fp", "copies", *group), ["utt_id", "fp"])
    sums = F.when(F.col("sums").isNotNull(), F.col("sums")).otherwise(F.raise_error(F.concat(
        F.lit(f"matrix is not {dim} wide: "), F.col("utt_id"))))
    cells = met.select(*group, "copies", "frames", "squares", F.posexplode(sums).alias("_at", "_sum"))
    share = F.lit(1.0) / F.col("copies")
    return (cells.withColumn("_square", F.get("squares", F.col("_at")))
            .groupBy(*group, F.floor(F.col("_at") / dim).cast("int").alias("channel"),
                     (F.col("_at") % dim).cast("int").alias("bin"))
            .agg(F.round(F.sum(F.col("frames") * share)).cast("long").alias("n"),
                 F.sum(F.col("_sum") * share).alias("sum"), F.sum(F.col("_square") * share).alias("sumsq")))


def normalizer(moment_rows: DataFrame) -> DataFrame:
    """mean = -sum/n (negated) and var = 1/sqrt(max(sumsq/n - mean^2, floor))."""
    mu = F.col("sum") / F.col("n")
    variance = F.greatest(F.col("sumsq") / F.col("n") - mu * mu, F.lit(VARIANCE_FLOOR))
    return moment_rows.select("channel", "bin", (-mu).alias("mean"),
                              (F.lit(1.0) / F.sqrt(variance)).alias("var"))


def collect_normalizer(norm: DataFrame, width: int) -> tuple[list[float], list[float]]:
    """Bring the (channel, bin) normaliser to the driver; its size is the feature width."""
    rows = norm.orderBy("channel", "bin").collect()
    if len(rows) != width:
        raise ValueError(f"normaliser has {len(rows)} dimensions, expected {width}")
    return [r["mean"] for r in rows], [r["var"] for r in rows]


def apply_normalizer(matrices: DataFrame, mean: list[float], var: list[float],
                     feats: str = "feats") -> DataFrame:
    """(x + mean) * var per dimension."""
    shift, scale = np.array(mean), np.array(var)
    return map_matrices(matrices, lambda x: (x + shift) * scale if len(x) else x, feats)


def splice_context(matrices: DataFrame, left: int = 15, right: int = 5,
                   feats: str = "feats") -> DataFrame:
    """One row per frame with frames t-left..t+right concatenated (edges repeated).

    A matrix's windows are built together, so that no frame's row carries the matrix.
    """
    last = F.size(feats) - 1
    windows = F.transform(feats, lambda _, t: F.flatten(F.transform(
        F.sequence(t - left, t + right),
        lambda at: F.get(F.col(feats), F.least(F.greatest(at, F.lit(0)), last)))))
    return matrices.select("utt_id", F.posexplode(windows).alias("frame", "context"))


def quarantine(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Reason a distinct feature key is unusable, first that applies, else null."""
    rows = feature_rows(features, dim)
    per_key = rows.groupBy("utt_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("fp").isNull()).alias("n_null"),
        F.count_if(F.col("n_frames") == 0).alias("n_empty"),
        F.count_if(F.col("bad_width")).alias("n_width"),
        F.count_if(F.col("non_finite")).alias("n_nan"),
        F.min("fp").alias("fp_lo"), F.max("fp").alias("fp_hi"))
    conflict = ((F.col("fp_lo") != F.col("fp_hi"))
                | ((F.col("n_null") > 0) & (F.col("n_null") < F.col("n_rows"))))
    reason = (F.when(F.col("n_null") > 0, "null").when(F.col("n_empty") > 0, "empty")
              .when(F.col("n_width") > 0, "width").when(F.col("n_nan") > 0, "nan")
              .when(conflict, "conflict"))
    return per_key.select("utt_id", reason.alias("reason"), reason.isNotNull().alias("bad"))


def append_vectors(df: DataFrame, length: int) -> DataFrame:
    """``feats`` with ``vector`` appended to every frame; fails unless it has ``length`` values."""
    checked = F.when(F.size("vector") == length, F.col("vector")).otherwise(F.raise_error(F.concat(
        F.lit(f"expected {length} values to append, found "), F.size("vector").cast("string"))))
    return df.withColumn("vector", checked).withColumn(
        "feats", F.transform("feats", lambda frame: F.concat(frame, F.col("vector")))).drop("vector")


def louder_frames(calls: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Moments per recording and bin over the frames in which its side of a call is the louder one.

    ``calls``: reco_id, feats and other, the matrix of the opposite side (null: none). A
    frame is as loud as the mean of its log energies. Where the other side has ended or is
    missing, every frame counts; ties count for neither side.
    """
    def reduced(batches):
        for batch in batches:
            rows = []
            for reco_id, x, y in zip(batch.column("reco_id").to_pylist(), matrices_of(batch.column("feats")),
                                     matrices_of(batch.column("other")), strict=True):
                if x is None or not len(x):
                    continue
                if x.shape[1] != dim:
                    raise ValueError(f"matrix of {reco_id} is not {dim} wide")
                other = np.full(len(x), -np.inf)
                if y is not None and len(y):
                    other[:len(y)] = y.mean(axis=1)[:len(x)]
                kept = x[x.mean(axis=1) > other]
                rows += zip([reco_id] * dim, range(dim), [len(kept)] * dim, kept.sum(axis=0), (kept * kept).sum(axis=0))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.string(), pa.int32(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["reco_id", "bin", "n", "sum", "sumsq"])
    return calls.select("reco_id", "feats", "other").mapInArrow(
        reduced, "reco_id string, bin int, n long, sum double, sumsq double")
