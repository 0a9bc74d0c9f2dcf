"""Transcript text operators: punctuation, character splitting, width, profiles,
token maps and word ids. All are built-in column expressions or joins; token
lists are exploded, joined and regrouped per utterance, never per corpus.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechprep.functions.gbk import (ASCII_DIGIT_CLASS, ASCII_LETTER_CLASS, ASCII_OTHER_CLASS,
                                      ASCII_PUNCT_CLASS, gbk_class)
from speechprep.functions.keys import whitespace_tokens

ASCII_ALNUM = string.ascii_uppercase + string.ascii_lowercase + string.digits
FULLWIDTH_ALNUM = "".join(chr(ord(c) + 0xFEE0) for c in ASCII_ALNUM)


def transcripts(utterances: DataFrame) -> DataFrame:
    """Distinct (utt_id, raw) pairs with non-null text."""
    return (utterances.filter(F.col("text").isNotNull())
            .select("utt_id", F.col("text").alias("raw")).distinct())


def strip_punctuation(text: Column) -> Column:
    """Remove ASCII punctuation and GBK symbols other than full-width letters and digits."""
    return F.regexp_replace(F.regexp_replace(text, ASCII_PUNCT_CLASS, ""), gbk_class("wide_punct"), "")


def split_characters(text: Column) -> Column:
    """Tokens: each non-ASCII character alone, ASCII words whole."""
    spaced = F.regexp_replace(text, "([^\\x00-\\x7F])", " $1 ")
    return whitespace_tokens(spaced)


def to_fullwidth(text: Column) -> Column:
    """ASCII letters and digits to full width; GBK symbols (not letters/digits) dropped."""
    return F.translate(F.regexp_replace(text, gbk_class("wide_punct"), ""), ASCII_ALNUM, FULLWIDTH_ALNUM)


PROFILE_CLASSES = [
    ("chinese", lambda: gbk_class("chinese")),
    ("wide_letter", lambda: gbk_class("wide_letter")),
    ("wide_digit", lambda: gbk_class("wide_digit")),
    ("wide_punct", lambda: gbk_class("wide_punct")),
    ("ascii_letter", lambda: ASCII_LETTER_CLASS),
    ("ascii_digit", lambda: ASCII_DIGIT_CLASS),
    ("ascii_punct", lambda: ASCII_PUNCT_CLASS),
    ("ascii_other", lambda: ASCII_OTHER_CLASS),
]


def character_profile(pairs: DataFrame, text: str = "raw") -> DataFrame:
    """Characters per class over all texts, and texts containing the class (all nine classes)."""
    counts = [F.regexp_count(F.col(text), F.lit(rx())).alias(name) for name, rx in PROFILE_CLASSES]
    per_text = pairs.select(F.length(text).alias("_len"), *counts)
    other = F.col("_len") - sum(F.col(name) for name, _ in PROFILE_CLASSES)
    per_text = per_text.withColumn("other", other)
    names = [n for n, _ in PROFILE_CLASSES] + ["other"]
    agg = per_text.agg(*[F.sum(n).alias(f"c_{n}") for n in names],
                       *[F.count_if(F.col(n) > 0).alias(f"t_{n}") for n in names])
    return agg.select(F.explode(F.array(*[F.struct(
        F.lit(n).alias("class"), F.coalesce(F.col(f"c_{n}"), F.lit(0)).cast("long").alias("chars"),
        F.col(f"t_{n}").cast("long").alias("texts")) for n in names])).alias("s")).select("s.*")


def _tokens(pairs: DataFrame, text: str, name: str) -> DataFrame:
    """One row per token, keyed by utterance and a hash of the transcript instead of the transcript."""
    return pairs.select("utt_id", F.xxhash64(text).alias("_text"),
                        F.posexplode_outer(whitespace_tokens(text)).alias("_pos", name))


def _with_texts(grouped: DataFrame, pairs: DataFrame, text: str) -> DataFrame:
    """What was gathered per utterance, beside its transcript."""
    return pairs.select("utt_id", text, F.xxhash64(text).alias("_text")).distinct().join(grouped, ["utt_id", "_text"])


def apply_map(pairs: DataFrame, mapping: DataFrame, permissive: bool = True,
              text: str = "raw", out: str = "mapped") -> DataFrame:
    """Replace each token by its mapped tokens (zero or more); unmapped tokens stay
    with ``permissive``, else the row fails. ``mapping`` is (token, tokens)."""
    toks = _tokens(pairs, text, "token")
    joined = toks.join(mapping.select("token", F.col("tokens").alias("_to")), "token", "left")
    if permissive:
        repl = F.when(F.col("_to").isNotNull(), F.col("_to")).otherwise(F.array(F.col("token")))
    else:
        repl = F.when(F.col("_to").isNotNull(), F.col("_to")).otherwise(F.raise_error(
            F.concat(F.lit("unmapped token "), F.col("token"))))
    joined = joined.withColumn("_rep", F.when(F.col("token").isNull(), F.array().cast("array<string>"))
                               .otherwise(repl))
    grouped = joined.groupBy("utt_id", "_text").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("_pos", F.lit(-1)).alias("p"),
                                             F.col("_rep").alias("r")))).alias("_parts"))
    return _with_texts(grouped, pairs, text).select("utt_id", text, F.flatten(F.transform("_parts", lambda s: s["r"])).alias(out))


def encode_tokens(pairs: DataFrame, symbols: DataFrame, oov_id: Column | int | None,
                  text: str = "raw") -> DataFrame:
    """Word ids per transcript; unknown words take ``oov_id`` (counted in n_oov)."""
    toks = _tokens(pairs, text, "symbol")
    joined = toks.join(symbols.select("symbol", "id"), "symbol", "left")
    oov = oov_id if isinstance(oov_id, Column) else F.lit(oov_id)
    joined = joined.withColumn("_oov", F.col("symbol").isNotNull() & F.col("id").isNull()).withColumn(
        "_id", F.when(F.col("_oov"), oov.cast("int")).otherwise(F.col("id")))
    grouped = joined.groupBy("utt_id", "_text").agg(
        F.array_sort(F.collect_list(F.when(F.col("symbol").isNotNull(),
                                           F.struct(F.col("_pos").alias("p"), F.col("_id").alias("i"))))).alias("_p"),
        F.count_if("_oov").cast("int").alias("n_oov"))
    return _with_texts(grouped, pairs, text).select("utt_id", text, F.transform("_p", lambda s: s["i"]).alias("ids"), "n_oov")


def decode_ids(encoded: DataFrame, symbols: DataFrame, text: str = "raw") -> DataFrame:
    """Ids back to words; a row with an id missing from the table gets no output."""
    ids = encoded.select("utt_id", F.xxhash64(text).alias("_text"), F.posexplode_outer("ids").alias("_pos", "id"))
    joined = ids.join(symbols.select("symbol", "id"), "id", "left")
    grouped = joined.groupBy("utt_id", "_text").agg(
        F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(),
                                           F.struct(F.col("_pos").alias("p"), F.col("symbol").alias("w"))))).alias("_p"),
        F.count_if(F.col("id").isNotNull() & F.col("symbol").isNull()).alias("_missing"))
    return _with_texts(grouped.filter(F.col("_missing") == 0), encoded, text).select(
        "utt_id", text, F.transform("_p", lambda s: s["w"]).alias("words"))


def mask_oov(pairs: DataFrame, vocab: DataFrame, text: str = "raw", unk: str = "<UNK>") -> DataFrame:
    """Words outside ``vocab`` (one column 'word') become ``unk``; rejoined with single spaces."""
    toks = _tokens(pairs, text, "word")
    v = vocab.select("word", F.lit(True).alias("_known")).distinct()
    joined = toks.join(v, "word", "left").withColumn(
        "_w", F.when(F.col("_known"), F.col("word")).otherwise(F.lit(unk)))
    grouped = joined.groupBy("utt_id", "_text").agg(F.array_sort(F.collect_list(F.when(
        F.col("word").isNotNull(), F.struct(F.col("_pos").alias("p"), F.col("_w").alias("w"))))).alias("_p"))
    return _with_texts(grouped, pairs, text).select("utt_id", text, F.array_join(F.transform("_p", lambda s: s["w"]), " ").alias("text"))


INITIALS = ["CH", "SH", "ZH"] + list("BCDFGHJKLMNPQRSTWXYZ")


def syllables_to_phones(lexicon: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mandarin syllable lexicon (line_no, word, syllables) to phones.

    Initial: the first of CH, SH, ZH, then single consonants that prefixes the
    syllable with at least one more character; the final is the rest, its tone
    the digit after its letters. Phones: the initial's, then the final's each
    suffixed with the tone; without an initial the toneless syllable is mapped.
    ``units`` is (unit, phones). Returns (rows, lines with an unmapped part).
    """
    pattern = "^(" + "|".join(INITIALS) + ")(?=.)"
    syl = lexicon.select("line_no", "word", F.posexplode("syllables").alias("pos", "syl"))
    ini = F.regexp_extract("syl", pattern, 1)
    rest = F.substring(F.col("syl"), F.length(ini) + 1, F.length("syl"))
    syl = syl.select("line_no", "word", "pos", ini.alias("ini"),
                     F.regexp_extract(rest, r"^([^0-9]*)", 1).alias("fin"),
                     F.regexp_extract(rest, r"^[^0-9]*([0-9]?)", 1).alias("tone"))
    parts = syl.select("line_no", "word", "pos", F.explode(F.array(
        F.when(F.col("ini") != "", F.struct(F.lit(0).alias("k"), F.col("ini").alias("unit"), F.lit("").alias("tone"))),
        F.struct(F.lit(1).alias("k"), F.col("fin").alias("unit"), F.col("tone").alias("tone")))).alias("x")).filter(
        F.col("x").isNotNull()).select("line_no", "word", "pos", "x.*")
    mapped = parts.join(units, "unit", "left")
    phones = F.when(F.col("phones").isNotNull(),
                    F.transform("phones", lambda ph: F.concat(ph, F.col("tone"))))
    grouped = mapped.groupBy("line_no", "word").agg(
        F.array_sort(F.collect_list(F.struct("pos", "k", phones.alias("ph")))).alias("_p"),
        F.count_if(F.col("phones").isNull()).alias("_missing"))
    rows = grouped.filter(F.col("_missing") == 0).select(
        "line_no", "word", F.flatten(F.transform("_p", lambda s: s["ph"])).alias("phones"))
    bad = grouped.filter(F.col("_missing") > 0).select("line_no", "word")
    return rows, bad
