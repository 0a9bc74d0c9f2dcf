"""Compact document fingerprints by one-permutation MinHash.

Every shingle is hashed once. The top eight bits of a hash name its bin, and each
bin keeps its smallest hash. An empty bin borrows the minimum of the first
occupied bin in its own fixed pseudo-random probe order, which keeps the chance
that two documents agree in a bin equal to their Jaccard similarity. Only the low
eight bits of each minimum are stored; the share of accidental agreements that
this causes is taken out of the similarity estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechprep.llm.shingles import bind, read_table, shingle_hashes

BINS = 256
CODES = 256                      # stored values per bin: eight bits
PROBES = 16                      # probes before an empty bin searches all occupied ones
_REST = (1 << 56) - 1            # the bits of a hash below its bin number


def fingerprint_codes(text: Column) -> Column:
    """array<smallint> of BINS codes; an empty array for a null or blank text."""
    # One end mark per bin, the largest hash it can hold, keeps every bin in the sorted list.
    end_marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                            lambda b: F.shiftleft(b.cast("bigint"), 56).bitwiseOR(F.lit(_REST)))

    def bin_of(h: Column) -> Column:
        return F.shiftright(h, 56)

    def occupied(h: Column) -> Column:
        return h.bitwiseAND(F.lit(_REST)) != _REST

    def densified(minima: Column) -> Column:
        def borrowed(i: Column) -> Column:
            probes = [F.get(minima, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int"))
                      for t in range(PROBES)]
            nearest = F.array_min(F.transform(
                F.filter(minima, occupied),
                lambda h: F.struct(F.xxhash64(i, bin_of(h)).alias("rank"), h.alias("minimum"))))
            return F.coalesce(*[F.when(occupied(p), p) for p in probes], nearest["minimum"])
        return F.transform(minima, lambda h, i: F.pmod(
            F.when(occupied(h), h).otherwise(borrowed(i)), F.lit(CODES)).cast("smallint"))

    def of_shingles(hashes: Column) -> Column:
        minima = bind(F.sort_array(F.concat(hashes, end_marks)), lambda s: F.filter(
            s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))))
        return F.when(F.size(hashes) > 0, bind(minima, densified)).otherwise(
            F.array().cast("array<smallint>"))
    return bind(shingle_hashes(text), of_shingles)


def packed(codes: Column) -> Column:
    """The codes as a hexadecimal string, two digits per bin."""
    return F.array_join(F.transform(
        codes, lambda c: F.substring(F.lower(F.hex(c.cast("int") + CODES)), 2, 2)), "")


def similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their codes, 0 to 1.

    Two blank texts are equal (1); a blank and a filled one share nothing (0).
    """
    chance = 1.0 / CODES
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    estimate = F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
            .otherwise(estimate))


def with_next(df: DataFrame, order: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``columns`` of the following row by ``order``; the first row follows the last.

    Rows are cut at quantiles of ``order`` into buckets, each of which also gets the
    first row of the following one, so that no window spans the table. Rows with
    equal ``order`` follow each other by the given columns.
    """
    n = min(4096, max(16, 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    found = df.agg(F.min(order).alias("low"), F.percentile_approx(
        order, [i / n for i in range(1, n)], 20 * n).alias("cuts")).first()
    cuts = sorted({found["low"], *(found["cuts"] or [])} - {None}) or [0]
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    starts = F.array(*[F.lit(c) for c in cuts])
    bucket = F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: F.when(
        F.get(starts, at + step) <= F.col(order), at + step).otherwise(at))
    keyed = df.withColumn("_bucket", bucket)
    own = F.struct(F.col("_bucket").alias("bucket"), F.lit(False).alias("extra"))
    before = F.struct(F.pmod(F.col("_bucket") - 1, F.lit(len(cuts))).alias("bucket"),
                      F.lit(True).alias("extra"))
    dealt = keyed.withColumn("_at", F.explode(
        F.when(F.col(order).isin(cuts), F.array(own, before)).otherwise(F.array(own))))
    rows = Window.partitionBy("_at.bucket").orderBy("_at.extra", order, *columns)
    return (dealt.select("*", *[F.lead(c).over(rows).alias(prefix + c) for c in columns])
            .filter(~F.col("_at.extra")).drop("_at", "_bucket"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and the text with its second half overwritten.

    ``docs`` has doc_id and text (null counts as empty); other columns are ignored.
    The last half of the code points gives way to as many from the start of the next
    document by doc_id. Repeated doc_ids each give a row.
    """
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "codes", fingerprint_codes(F.col("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (with_next(marked, "doc_id", ["text", "codes"])
              .withColumn("n_chars", F.length("text").cast("bigint"))
              .withColumn("edited", F.concat(
                  F.left("text", (F.col("n_chars") - half).cast("int")), F.left("next_text", half)))
              .withColumn("edited_codes", fingerprint_codes(F.col("edited"))))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        packed(F.col("codes")).alias("fingerprint"),
        packed(F.col("edited_codes")).alias("edited_fingerprint"),
        similarity(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        similarity(F.col("codes"), F.col("next_codes")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit of half the text."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
