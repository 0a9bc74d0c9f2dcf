"""Language identification with bit-sliced Bloom filters of character n-grams.

The frequent n-grams of every language go into one table of Bloom cells. A cell holds
a bit mask with one bit per language, so a few lookups return all languages that
contain an n-gram. The bits are counted per language over the whole text, the hits
expected from false positives are taken off, and the largest count decides.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechprep.llm.batches import SAMPLE_SCALE, flat_bytes, fold, with_computed
from speechprep.llm.shingles import read_table

GRAM_BYTES = 5
HASHES = 3
CELLS_PER_GRAM = 12
PROFILE_GRAMS = 20_000           # most frequent n-grams kept per language
SAMPLE_DOCS = 20_000             # labelled documents that the profiles are learned from
LANGUAGE_DOCS = 4_000            # of each language at least so many, or all it has
FEW_DOCS = 20                    # languages with fewer documents also keep n-grams used once
MASK_BITS = 64                   # languages per bit mask; more languages have several masks
PIECE = 1 << 20                  # bytes of text looked up at once
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
UNKNOWN = "und"
KNOWN_SHARE = 0.05               # of a text's n-grams, that its language must know
SHORT_TEXT = 16                  # n-grams; shorter texts are not held to that share


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte but the last GRAM_BYTES - 1, as an integer."""
    n = max(0, len(data) - GRAM_BYTES + 1)
    codes = np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        codes |= data[k:k + n].astype(np.uint64) << np.uint64(8 * k)
    return codes


def _cells(codes: np.ndarray, n_cells: int) -> list[np.ndarray]:
    return [((codes * m) >> np.uint64(24)) % np.uint64(n_cells) for m in MULTIPLIERS[:HASHES]]


@dataclass
class LanguageFilters:
    languages: list[str]         # most frequent first, which also breaks ties
    cells: np.ndarray            # per MASK_BITS languages, a bit mask for every Bloom cell

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owner: np.ndarray) -> LanguageFilters:
        kind = next((t for t, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32)) if len(languages) <= bits),
                    np.uint64)
        cells = np.zeros((max(1, -(-len(languages) // MASK_BITS)), max(64, CELLS_PER_GRAM * len(grams))), kind)
        bits = np.left_shift(np.ones(len(grams), kind), (owner % MASK_BITS).astype(kind))
        for at in _cells(grams, cells.shape[1]):
            np.bitwise_or.at(cells, (owner // MASK_BITS, at), bits)
        return cls(languages, cells)

    def _bit(self, masks: np.ndarray | list[np.ndarray], language: int) -> np.ndarray:
        kind = self.cells.dtype.type
        return (masks[language // MASK_BITS] >> kind(language % MASK_BITS)) & kind(1)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Corrected number of n-grams per text and language."""
        raw = np.zeros((len(offsets) - 1, len(self.languages)))
        for begin in range(0, len(data), PIECE):
            codes = _grams(data[begin:begin + PIECE + GRAM_BYTES - 1])
            places = _cells(codes, self.cells.shape[1])
            masks = [np.bitwise_and.reduce([cells[at] for at in places]) for cells in self.cells]
            ends = np.clip(offsets[1:] - GRAM_BYTES + 1 - begin, 0, len(codes))
            starts = np.minimum(np.clip(offsets[:-1] - begin, 0, len(codes)), ends)
            for i in range(len(self.languages)):
                total = np.concatenate(([0], np.cumsum(self._bit(masks, i), dtype=np.int64)))
                raw[:, i] += total[ends] - total[starts]
        n = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)[:, None]
        chance = np.array([np.mean(self._bit(self.cells, i)) ** HASHES
                           for i in range(len(self.languages))])
        return np.maximum(0, (raw - n * chance) / (1 - chance))


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Filters from ``docs`` (doc_id, text, lang); rows without text or lang are ignored.

    The profiles come from a sample of SAMPLE_DOCS documents, with more of the languages
    that would have fewer than LANGUAGE_DOCS in it. An n-gram belongs to each
    language that uses it at least half as often as the language that uses it most.
    """
    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    total = sum(sizes.values())
    shares = {lang: min(1.0, max(SAMPLE_DOCS / total, LANGUAGE_DOCS / n)) for lang, n in sizes.items()}
    below = F.element_at(F.from_json(F.lit(json.dumps({k: int(s * SAMPLE_SCALE) for k, s in shares.items()})),
                                     "map<string,int>"), F.col("lang"))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_SCALE)) < below).select(
        "lang", F.lower("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs.tolist()):
                data, offsets = flat_bytes(batch.column("text").filter(pa.array(langs == lang)))
                cuts = np.unique(np.searchsorted(offsets, [*range(0, len(data), PIECE), len(data)]))
                for a, b in zip(cuts, cuts[1:], strict=False):
                    grams = [_grams(data[i:j]) for i, j in zip(offsets[a:b], offsets[a + 1:b + 1], strict=True)]
                    found, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                         pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    used = (sample.mapInArrow(count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .filter((F.col("n") > 1) | F.col("lang").isin([x for x, n in sizes.items() if n < FEW_DOCS]))
            .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
            .withColumn("most", F.max(F.when(F.col("n") > 1, F.col("share"))).over(Window.partitionBy("gram")))
            .filter(F.col("most").isNull() | (F.col("share") * 2 >= F.col("most")))
            .withColumn("place", F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("share"), "gram")))
            .filter(F.col("place") <= PROFILE_GRAMS).select("lang", "gram").toPandas())
    place = {lang: i for i, lang in enumerate(sizes)}
    return LanguageFilters.build(list(sizes), used["gram"].to_numpy(np.int64).view(np.uint64),
                                 used["lang"].map(place).to_numpy(np.int64))


def detect_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Every column of ``docs`` plus lang_pred, score and supported.

    The score (0 to 1) is the language's share of the counts. Texts that are null or hold no
    letter get ``und`` and score 0; so do all texts where no language was learned. A text
    without any known n-gram gets the most frequent language, with score 0. ``supported``
    is false for ``und`` and for texts of SHORT_TEXT n-grams or more of which no language
    knows KNOWN_SHARE.
    """
    def detect(text: pa.Array, letters: pa.Array) -> list[np.ndarray]:
        lettered = letters.to_numpy(zero_copy_only=False).astype(bool)
        if not filters.languages:
            return [np.full(len(text), UNKNOWN, object), np.zeros(len(text)), np.zeros(len(text), bool)]
        data, offsets = flat_bytes(text)
        counts, n = filters.counts(data, offsets), np.diff(offsets) - GRAM_BYTES + 1
        best = np.array(filters.languages, object)[counts.argmax(1)]
        score = counts.max(1) / np.maximum(counts.sum(1), 1)
        return [np.where(lettered, best, UNKNOWN), np.where(lettered, score, 0.0),
                lettered & ((n < SHORT_TEXT) | (counts.max(1) >= KNOWN_SHARE * n))]

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return with_computed(docs, [F.lower("text"), letters],
                         {"lang_pred": "string", "score": "double", "supported": "boolean"}, detect)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    filters = learn_languages(docs.filter(~held_out))
    return detect_language(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text some learned language supports; a missing lang is filled in.

    The filters learn from the same documents' lang column. Where it is null throughout,
    every text with letters stays as it is.
    """
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    marks = detect_language(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text"), filters)
    return marks.filter("supported").select(*[
        F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])
