"""Resource files (dictionary, lookup and model text) held as (file, line_no, line).

Each function selects one file's lines and parses them with built-in string
functions; nothing is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechprep.functions.keys import whitespace_tokens

LEXICON = "dict/lexicon.txt"
LEXICONP = "dict/lexiconp.txt"
SILENCE_PHONES = "dict/silence_phones.txt"
NONSILENCE_PHONES = "dict/nonsilence_phones.txt"
OPTIONAL_SILENCE = "dict/optional_silence.txt"
EXTRA_QUESTIONS = "dict/extra_questions.txt"
OOV = "lang/oov.txt"
PRON_COUNTS = "exp/pron_counts_nowb.txt"
SIL_COUNTS = "exp/sil_counts_nowb.txt"
PRON_BIGRAMS = "exp/pron_bigram_counts_nowb.txt"
ALI_TO_PDF = "exp/ali_to_pdf.txt"
KEYWORDS = "kws/keywords.txt"
ARPA = "lm/trigram.arpa"
PINYIN_LEXICON = "dict/pinyin_lexicon.txt"
PINYIN_MAP = "dict/pinyin_map.txt"


def resource_file(resource_lines: DataFrame, name: str) -> DataFrame:
    """(line_no, line) of one file; repeated copies of a line collapse."""
    return (resource_lines.filter(F.col("file") == name)
            .select("line_no", "line").dropDuplicates(["line_no"]))


def tokens_of(resource_lines: DataFrame, name: str) -> DataFrame:
    """(line_no, tokens) of one file split on white space."""
    return resource_file(resource_lines, name).select(
        "line_no", whitespace_tokens("line").alias("tokens"))


def transition_map(resource_lines: DataFrame) -> DataFrame:
    """(transition_id, class_id) from 'transition class' lines."""
    t = tokens_of(resource_lines, ALI_TO_PDF)
    return (t.filter(F.size("tokens") == 2)
            .select(F.get(F.col("tokens"), 0).try_cast("int").alias("transition_id"),
                    F.get(F.col("tokens"), 1).try_cast("int").alias("class_id"))
            .filter(F.col("transition_id").isNotNull() & F.col("class_id").isNotNull()))


def lexiconp(resource_lines: DataFrame) -> DataFrame:
    """(line_no, word, prob_text, prob, phones) of the probability lexicon.

    A missing probability counts as 1; a non-numeric one stays null in ``prob``
    with its text in ``prob_text``.
    """
    t = tokens_of(resource_lines, LEXICONP)
    return t.filter(F.size("tokens") >= 1).select(
        "line_no",
        F.get(F.col("tokens"), 0).alias("word"),
        F.try_element_at("tokens", F.lit(2)).alias("prob_text"),
        F.coalesce(F.try_element_at("tokens", F.lit(2)).try_cast("double"),
                   F.when(F.size("tokens") < 2, F.lit(1.0))).alias("prob"),
        F.slice("tokens", F.lit(3), F.size("tokens")).alias("phones"))


def lexicon(resource_lines: DataFrame) -> DataFrame:
    """(line_no, word, phones) of the plain lexicon."""
    t = tokens_of(resource_lines, LEXICON)
    return t.filter(F.size("tokens") >= 1).select(
        "line_no", F.get(F.col("tokens"), 0).alias("word"),
        F.slice("tokens", F.lit(2), F.size("tokens")).alias("phones"))


def phone_list(resource_lines: DataFrame, name: str) -> DataFrame:
    """(line_no, pos, phone) of a phone file, every token of every line."""
    return tokens_of(resource_lines, name).select(
        "line_no", F.posexplode("tokens").alias("pos", "phone"))


def silence_counts(resource_lines: DataFrame) -> DataFrame:
    """(line_no, pron, counts of silence and none before it, and after it) per pronunciation."""
    t = tokens_of(resource_lines, SIL_COUNTS).filter(F.size("tokens") >= 5)
    names = ["sil_before", "nonsil_before", "sil_after", "nonsil_after"]
    return t.select("line_no", F.array_join(F.slice("tokens", F.lit(5), F.size("tokens")), " ").alias("pron"),
                    *[F.get("tokens", F.lit(i)).cast("double").alias(name) for i, name in enumerate(names)])


def pronunciation_pairs(resource_lines: DataFrame) -> DataFrame:
    """(line_no, count, left, right) of pronunciations that follow each other."""
    fields = resource_file(resource_lines, PRON_BIGRAMS).select("line_no", F.split("line", "\t").alias("f"))
    return fields.filter(F.size("f") == 3).select(
        "line_no", F.get("f", F.lit(0)).cast("double").alias("count"),
        *[F.trim(F.get("f", F.lit(i))).alias(name) for i, name in ((1, "left"), (2, "right"))])
