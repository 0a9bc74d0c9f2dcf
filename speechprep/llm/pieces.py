"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

A text is normalised first: at each position the longest prefix that the model's compiled
character map knows is replaced, and each byte of the result records where its source
begins and ends. The pieces of the normalised text are then laid over that record, which
projects them back to the original bytes. Decoding turns ids into text again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from speechprep.llm.shingles import read_table

SPACE = "▁".encode()        # stands for a blank in normalised texts
BATCH_BYTES = 4_000_000          # text that is encoded before its rows are handed on
PIECES = "token_ids array<int>, byte_starts array<int>, byte_ends array<int>"


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class CharacterMap:
    """The compiled map: a double-array trie of UTF-8 prefixes, then their replacements.

    A trie unit holds a label in its low byte, a leaf mark in bit 8 and the distance to
    its children in the upper bits, which bit 9 scales by 256.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        self.begins: dict[str, bool] = {}

    def longest(self, data: bytes, start: int) -> tuple[int, bytes | None, int]:
        """(length, replacement) of the longest known prefix at ``start``, and how far the trie went."""
        found, at, value = 0, 0, None
        if not self.units:
            return 0, None, 0
        at ^= _children(self.units[0])
        for i in range(start, len(data)):
            at ^= data[i]
            unit = self.units[at] if at < len(self.units) else 0
            if unit & 0x800000FF != data[i]:
                return found, value, i - start
            at ^= _children(unit)
            if unit >> 8 & 1:
                begin = self.units[at] & 0x7FFFFFFF
                found, value = i - start + 1, self.replacements[begin:self.replacements.index(b"\0", begin)]
        return found, value, len(data) - start

    def first_characters(self, text: str) -> re.Pattern | None:
        """A pattern of the characters in ``text`` with which a known prefix can begin."""
        for c in set(text) - self.begins.keys():
            data = c.encode()
            self.begins[c] = self.longest(data, 0)[2] == len(data)
        starts = [c for c in set(text) if self.begins[c]]
        return re.compile("[" + re.escape("".join(starts)) + "]") if starts else None

    def rewrite(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The replaced text's bytes, and where the source of each begins and ends."""
        data = text.encode()
        source = np.frombuffer(data, np.uint8)
        own = np.arange(len(data), dtype=np.int32)
        starts = self.first_characters(text) if self.units else None
        if starts is None:
            return source, own, own + 1
        offsets = np.cumsum([0, *[len(c.encode()) for c in text]]) if len(data) > len(text) else None
        parts, done = [], 0
        for match in starts.finditer(text):
            at = match.start() if offsets is None else int(offsets[match.start()])
            length, new, _ = self.longest(data, at) if at >= done else (0, None, 0)
            if length:
                new = np.frombuffer(new, np.uint8)
                parts += [(source[done:at], own[done:at], own[done:at] + 1),
                          (new, np.full(len(new), at, np.int32), np.full(len(new), at + length, np.int32))]
                done = at + length
        parts.append((source[done:], own[done:], own[done:] + 1))
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _children(unit: int) -> int:
    return (unit >> 10) << ((unit & 512) >> 6)


class Encoder:
    """Encodes texts with one model; built in each task from the model's bytes."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = [piece.type for piece in proto.pieces]
        if not proto.trainer_spec.byte_fallback or proto.SentencePiece.USER_DEFINED in kinds:
            raise ValueError("the model must fall back to bytes and have no pieces defined by its user")
        if proto.trainer_spec.treat_whitespace_as_suffix or not proto.normalizer_spec.escape_whitespaces:
            raise ValueError("the model must mark blanks, in front of words")
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.sizes = np.array([1 if piece.type == proto.SentencePiece.BYTE else len(piece.piece.encode())
                               for piece in proto.pieces], np.int32)
        # Normalised texts go to the library, which must not change them once more.
        plain = sentencepiece_model_pb2.ModelProto.FromString(model)
        plain.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())

    def normalize(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The text as the model sees it, and where the source of each of its bytes begins and ends."""
        data, starts, ends = self.map.rewrite(text)
        blank = data == 32
        if self.rules.remove_extra_whitespaces:
            kept = ~(blank & np.concatenate([[True], blank[:-1]])) if len(data) else blank
            data, starts, ends, blank = data[kept], starts[kept], ends[kept], blank[kept]
        if not len(data):
            return "", starts, ends
        times = np.where(blank, len(SPACE), 1)
        normal = data.tobytes().replace(b" ", SPACE)
        starts, ends = np.repeat(starts, times), np.repeat(ends, times)
        if self.rules.add_dummy_prefix:
            normal = SPACE + normal
            starts = np.concatenate([np.full(len(SPACE), starts[0]), starts])
            ends = np.concatenate([np.full(len(SPACE), starts[0]), ends])
        while self.rules.remove_extra_whitespaces and normal.endswith(SPACE):
            normal = normal[:-len(SPACE)]
        return normal.decode(), starts[:len(normal)], ends[:len(normal)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the end mark, and the bytes [start, end) of ``text`` behind each."""
        normal, starts, ends = self.normalize(text)
        ids = self.pieces.encode_as_numpy(normal)
        last = np.cumsum(self.sizes[ids])
        size = np.int32(len(text.encode()))
        return (np.append(ids, np.int32(self.pieces.eos_id())),
                np.append(starts[last - self.sizes[ids]], size), np.append(ends[last - 1], size))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))


def _sliced(batches: Iterator[pa.RecordBatch], column: str,
            change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``change`` of a few rows at a time, so that what it makes stays small."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * BATCH_BYTES / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield change(batch.slice(start, rows))


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, token_ids, byte_starts and byte_ends of every document (doc_id, text).

    The ids are those of the sentencepiece library with an end mark. A piece stands for
    the UTF-8 bytes [start, end) of the text. A blank put in front of the text and the end
    mark stand for none; pieces that share one replaced prefix all stand for the whole of
    it. A null text is empty: it has just the end mark. Repeated rows stay, other columns
    are left out, and an empty table gives no rows. The model (default: the one in
    TOKENIZER_DIR) is read on the driver and must fall back to bytes.
    """
    with open(model or default_model(), "rb") as file:
        stored = file.read()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(stored)

        def change(part: pa.RecordBatch) -> pa.RecordBatch:
            found = [encoder.encode(text) for text in part.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays([part.column("doc_id"), *map(_lists, zip(*found, strict=True))],
                                              ["doc_id", "token_ids", "byte_starts", "byte_ends"])
        return _sliced(batches, "text", change)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, {PIECES}")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, token_ids and their text, for rows with ids of the same model (null ids: null text)."""
    with open(model or default_model(), "rb") as file:
        stored = file.read()
    rows = encoded.select("doc_id", "token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=stored)

        def change(part: pa.RecordBatch) -> pa.RecordBatch:
            # As arrays: Python lists of all ids would take most of the time.
            texts = [None if ids is None else pieces.decode(ids)
                     for ids in part.column("token_ids").to_numpy(zero_copy_only=False)]
            return pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                              ["doc_id", "token_ids", "text"])
        return _sliced(batches, "token_ids", change)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, text string")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of ids, and digests of its ids and of the text they decode to."""
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents")))
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
