"""Token ids packed into rows of equal length for training.

Texts are tokenised where they are read. Documents longer than a row are cut, without
loss, and the pieces are packed by best fit, longest first: a segment tree over the
free space of open rows finds the fullest row that still has room. No document data
is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.llm.shingles import read_table

ROW_TOKENS = 2048
POOL_TOKENS = 2_000_000          # tokens that one task holds and packs together
#: Splits a text before byte pairs are merged; belongs to the vocabulary files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


BLANKS_AT_ONCE = 50_000          # the tokeniser fails on much longer runs of white space
LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{BLANKS_AT_ONCE},}}")


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text. Runs of white space are cut every BLANKS_AT_ONCE characters, which loses nothing."""
    tokens, done = [], 0
    for run in LONG_BLANKS.finditer(text):
        for end in range(run.start() + BLANKS_AT_ONCE, run.end() + 1, BLANKS_AT_ONCE):
            tokens += encoding.encode_ordinary(text[done:end])
            done = end
    return tokens + encoding.encode_ordinary(text[done:])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def load_encoding(lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class FreeSpace:
    """Open rows by free space, in a segment tree that knows which sizes are taken."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.filled = bytearray(2 * self.leaves)

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = free + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free space, row) of the fullest row with ``size`` left."""
        node = size + self.leaves
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            while node and not (node < self.leaves and (self.filled[2 * node] or self.filled[2 * node + 1])):
                self.filled[node] = 0
                node //= 2
        return free, row


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the pieces in each row, by best fit in order of falling size."""
    rows: list[list[int]] = []
    space = FreeSpace(capacity)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        free, row = space.take(size) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > size:
            space.add(free - size, row)
    return rows


def pack_documents(docs: DataFrame, vocabulary: str | None = None,
                   row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Rows of ``row_tokens`` token ids with the documents that they hold.

    Each document (doc_id, text) ends with the id after the vocabulary's last; the same
    id fills up rows. A null or empty text is just that mark. Columns: row_id; token_ids
    and position_ids, little-endian unsigned integers of 2 bytes (4 for vocabularies from
    65,536 on and for longer rows); cu_seqlens, where segments start and the last ends; for each segment
    its doc_id and token_start, its place among the document's tokens. Positions restart
    at 0 with each segment and run on through the filling.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        lines = file.read()
    end_mark = 1 + max(int(line.split()[1]) for line in lines.splitlines())
    kind = np.dtype("<u2" if max(end_mark, row_tokens) < 1 << 16 else "<u4")
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def emit(id_kind: pa.DataType, ids: list, starts: list[int],
             pieces: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(p) for p in pieces])
        packed = best_fit(sizes, row_tokens)
        tokens = np.full((len(packed), row_tokens), end_mark, kind)
        positions = np.empty((len(packed), row_tokens), kind)
        bounds = []
        for r, members in enumerate(packed):
            ends = np.cumsum(sizes[members])
            bounds.append([0, *ends.tolist()])
            tokens[r, :ends[-1]] = np.concatenate([pieces[m] for m in members])
            begins = np.repeat(ends - sizes[members], np.append(sizes[members][:-1],
                                                                row_tokens - (ends[-1] - sizes[members[-1]])))
            positions[r] = np.arange(row_tokens) - begins
        return pa.RecordBatch.from_pydict({
            "token_ids": pa.array([t.tobytes() for t in tokens], pa.binary()),
            "position_ids": pa.array([p.tobytes() for p in positions], pa.binary()),
            "cu_seqlens": pa.array(bounds, pa.list_(pa.int32())),
            "doc_ids": pa.array([[ids[m] for m in members] for members in packed], pa.list_(id_kind)),
            "token_starts": pa.array([[starts[m] for m in members] for members in packed],
                                     pa.list_(pa.int64()))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(lines)
        ids, starts, pieces, held = [], [], [], 0
        for batch in batches:
            id_kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                tokens = np.array([*encode(encoding, text.as_py() or ""), end_mark], kind)
                for start in range(0, len(tokens), row_tokens):
                    ids.append(doc_id)
                    starts.append(start)
                    pieces.append(tokens[start:start + row_tokens])
                held += len(tokens)
                if held >= POOL_TOKENS:
                    yield emit(id_kind, ids, starts, pieces)
                    ids, starts, pieces, held = [], [], [], 0
        if pieces:
            yield emit(id_kind, ids, starts, pieces)

    packed = rows.mapInArrow(pack, f"token_ids binary, position_ids binary, cu_seqlens array<int>, "
                                   f"doc_ids array<{id_type}>, token_starts array<bigint>")
    return packed.select(F.monotonically_increasing_id().alias("row_id"), "*")


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
