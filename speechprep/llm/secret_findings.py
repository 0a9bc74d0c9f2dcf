"""Find possible secrets in documents and drop false positives with a random forest.

A candidate is a long run of key characters, or any value assigned to a name such as
password or token, however short. The forest looks at its length, the changes between kinds of characters, how much of it is dictionary words, the
path of the document and the neighbouring words. It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechprep.functions.rank import materialize
from speechprep.llm.batches import bounded_sample
from speechprep.llm.shingles import words

#: A run of 16 or more key characters with a letter or digit among them.
LONG_RUN = r"(?<![A-Za-z0-9+/_\-])(?=[+/_\-]*[A-Za-z0-9])[A-Za-z0-9+/_\-]{16,}"
#: A telling name with a colon or equals sign, and the value behind it.
NAMED = r"(?i)(?:password|passwd|passphrase|pwd|secret|token|key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
ASSIGNED = NAMED + r"[^\s\"',;]{4,}"
KIND_CHANGES = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
NEAR_CHARS = 40                  # text on either side that neighbouring words come from
DICTIONARY_WORDS = 1_000         # most frequent words of four letters or more
SAMPLE_FINDINGS = 20_000         # labelled findings that the forest learns from
CONTEXT_SIZE = 128               # hashed path parts and neighbouring words
TREES, DEPTH = 30, 6


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id, path, value, start, occurrences, before and after of every candidate.

    ``docs``: doc_id, source (the path) and text. Equal values in a document make one row,
    placed at the first; ``start`` counts from 0. Null and empty texts have none.
    """
    found = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("path"), "text",
                        F.regexp_extract_all("text", F.lit(LONG_RUN), F.lit(0)).alias("runs"),
                        F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0)).alias("assignments")
                        ).filter((F.size("runs") > 0) | (F.size("assignments") > 0))
    found = found.withColumn("assigned", F.transform(
        "assignments", lambda whole: F.regexp_replace(whole, "^" + NAMED, "")))
    each = found.select("*", F.explode(F.array_union("runs", "assigned")).alias("value"))
    is_run = F.array_contains("runs", F.col("value"))
    whole = F.when(is_run, F.col("value")).otherwise(
        F.get("assignments", (F.array_position("assigned", F.col("value")) - 1).cast("int")))
    each = each.select("doc_id", "path", "text", "value", F.when(is_run, F.col("runs")).otherwise(
        F.col("assigned")).alias("all"), whole.alias("whole"))
    each = each.withColumn("start", F.call_function("locate", F.col("whole"), F.col("text")) - 1
                           + F.length("whole") - F.length("value"))
    end = F.col("start") + F.length("value")
    begin = F.greatest(F.col("start") - NEAR_CHARS, F.lit(0))
    return each.select(
        "doc_id", "path", "value", "start",
        (F.size("all") - F.size(F.array_remove(F.col("all"), F.col("value")))).alias("occurrences"),
        F.substring("text", begin + 1, F.col("start") - begin).alias("before"),
        F.substring("text", end + 1, F.lit(NEAR_CHARS)).alias("after"))


def frequent_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> list[str]:
    """The ``n`` most frequent words of four letters or more over all documents."""
    rows = (docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").count()
            .filter(F.col("word").rlike(r"^\p{L}{4,}$")).orderBy(F.desc("count"), "word").limit(n))
    return [r["word"] for r in rows.collect()]


def _features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    value, length = F.col("value"), F.length("value")
    covered = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"

    def named(kind: str, tokens: Column) -> Column:
        return F.transform(tokens, lambda w: F.concat(F.lit(kind), w))
    return findings.select(
        "*", length.cast("double").alias("f_length"),
        (F.regexp_count(value, F.lit(KIND_CHANGES)) / length).alias("f_changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("f_distinct"),
        (F.regexp_count(value, F.lit("[0-9]")) / length).alias("f_digits"),
        (1 - F.length(F.regexp_replace(F.lower(value), covered, "")) / length).alias("f_words"),
        F.concat(named("path ", words(F.col("path"))), named("before ", F.slice(F.reverse(
            words(F.col("before"))), 1, 2)), named("after ", F.slice(words(F.col("after")), 1, 2)))
        .alias("f_context"))


def learn_secrets(labelled: DataFrame, dictionary: list[str]) -> PipelineModel:
    """A forest from ``labelled`` candidates with ``label`` 1 (a secret) or 0; both must occur."""
    rows = bounded_sample(labelled.filter("label in (0, 1)"), SAMPLE_FINDINGS, "doc_id", "value")
    inputs = ["f_length", "f_changes", "f_distinct", "f_digits", "f_words"]
    stages = [HashingTF(inputCol="f_context", outputCol="f_hashed", numFeatures=CONTEXT_SIZE, binary=True),
              VectorAssembler(inputCols=[*inputs, "f_hashed"], outputCol="features"),
              RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=7,
                                     featureSubsetStrategy="onethird", probabilityCol="p_class")]
    return Pipeline(stages=stages).fit(_features(rows, dictionary).withColumn("label", F.col("label").cast("double")))


def judge_candidates(candidates: DataFrame, forest: PipelineModel, dictionary: list[str]) -> DataFrame:
    """``candidates`` with probability and is_secret (from 0.5 on)."""
    judged = forest.transform(_features(candidates, dictionary))
    chance = F.get(vector_to_array("p_class"), F.lit(1))
    return judged.select(*candidates.columns, chance.alias("probability"), (chance >= 0.5).alias("is_secret"))


def scan_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` with the forest's judgement.

    ``labelled`` has doc_id, value and label of known findings in the same documents; of
    conflicting labels 1 counts. Where all labels are equal, there is nothing to learn and
    every candidate gets that label; without labels the probability is null and every
    candidate stays a possible secret.
    """
    candidates = materialize(find_candidates(docs))
    known = materialize(candidates.join(labelled.filter("label in (0, 1)").groupBy("doc_id", "value").agg(
        F.max("label").alias("label")), ["doc_id", "value"]))
    least, most = known.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return candidates.withColumns({"probability": F.lit(least).cast("double"),
                                       "is_secret": F.lit(least is None or least == 1)})
    dictionary = frequent_words(docs)
    return judge_candidates(candidates, learn_secrets(known, dictionary), dictionary)
