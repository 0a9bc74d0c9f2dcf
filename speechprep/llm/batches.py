"""Texts of Arrow batches as flat byte buffers, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_SCALE = 1 << 30


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the checksum of its id, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def bounded_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``keys``, which tell rows apart."""
    share = min(1.0, rows / max(1, df.count()))
    return df.filter(F.pmod(F.xxhash64(*keys), F.lit(SAMPLE_SCALE)) < int(share * SAMPLE_SCALE))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the n + 1 offsets of its values (null: empty)."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def with_computed(df: DataFrame, inputs: list[Column], added: dict[str, str],
                  compute: Callable[..., list]) -> DataFrame:
    """``df`` with new columns that ``compute`` makes from the Arrow arrays of ``inputs``.

    ``added`` maps their names to types; a column of ``df`` with such a name is replaced.
    """
    n = len(inputs)
    kept = [c for c in df.columns if c not in added]
    names = [f"kept_{i}" for i in range(len(kept))]
    source = df.select(*[c.alias(f"input_{i}") for i, c in enumerate(inputs)],
                       *[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=True)])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(x) for x in compute(*batch.columns[:n])]
            yield pa.RecordBatch.from_arrays([*batch.columns[n:], *new], [*names, *added])

    schema = source.select(*names, *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).schema
    found = source.mapInArrow(extend, schema)
    return found.select(*[F.col(n).alias(c) for n, c in zip(names, kept, strict=True)], *added)
