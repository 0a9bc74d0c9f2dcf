"""Feature/label bookkeeping of the training export.

Feature matrices are the bulk of the data, so every decision (which key is
usable, which labels it takes, how it is numbered) is made on a per-key
summary first; matrices are joined back once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechprep.functions.keys import label_key, shard_fields

FEATURE_DIM = 40


def _has_nan(feats: Column) -> Column:
    return F.exists(feats, lambda r: F.exists(r, lambda x: F.isnan(x)))


def _has_non_finite(feats: Column) -> Column:
    return F.exists(feats, lambda r: F.exists(
        r, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))))


def feature_rows(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Per input row: key, frame count, fingerprint and content checks."""
    feats = F.col("feats")
    return features.select(
        "utt_id",
        F.when(feats.isNotNull(), F.size(feats)).alias("n_frames"),
        F.when(feats.isNotNull(), F.xxhash64(feats)).alias("fp"),
        _has_nan(feats).alias("has_nan"),
        _has_non_finite(feats).alias("non_finite"),
        F.exists(feats, lambda r: F.size(r) != F.lit(dim)).alias("bad_width"),
    )


def feature_summary(features: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """One row per distinct feature key, without moving any matrix.

    ``n_frames`` is the largest frame count among the key's non-null matrices.
    The chosen matrix (``fp``) is the one with most frames, ties broken by
    fingerprint; ``copies`` counts the input rows holding exactly that matrix;
    ``conflict`` marks keys whose rows differ.
    """
    rows = feature_rows(features, dim)
    per_matrix = rows.groupBy("utt_id", "fp").agg(
        F.count(F.lit(1)).alias("copies"), F.max("n_frames").alias("n_frames"),
        F.max("has_nan").alias("has_nan"), F.max("non_finite").alias("non_finite"),
        F.max("bad_width").alias("bad_width"))
    chosen = F.max(F.struct(F.coalesce("n_frames", F.lit(-1)).alias("n"), F.col("fp"),
                            F.col("has_nan"), F.col("non_finite"), F.col("bad_width"),
                            F.col("copies")))
    return per_matrix.groupBy("utt_id").agg(
        F.sum("copies").alias("n_rows"),
        F.max("n_frames").alias("n_frames"),
        chosen.alias("_c"),
        F.sum(F.when(F.col("fp").isNull(), F.col("copies")).otherwise(0)).alias("n_null"),
        F.count(F.lit(1)).alias("n_variants"),
    ).select(
        "utt_id", "n_rows", "n_frames",
        F.col("_c.fp").alias("fp"),
        F.col("_c.copies").alias("copies"),
        F.col("_c.has_nan").alias("has_nan"),
        F.col("_c.non_finite").alias("non_finite"),
        F.col("_c.bad_width").alias("bad_width"),
        (F.col("n_null") == F.col("n_rows")).alias("all_null"),
        (F.col("n_variants") > 1).alias("conflict"),
    )


def dedup_alignments(alignments: DataFrame) -> DataFrame:
    """One label list per key: identical repeats once, the element-wise smallest wins."""
    return alignments.groupBy("utt_id").agg(F.min("labels").alias("labels"))


def attach_labels(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """Each distinct feature key with its frame count and its own alignment (left join)."""
    summary = feature_summary(features).select("utt_id", "n_frames")
    return summary.join(dedup_alignments(alignments), "utt_id", "left").select(
        "utt_id", F.col("n_frames").cast("int").alias("n_frames"), "labels")


def inherit_labels(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """Each distinct feature key with the key whose labels apply and those labels."""
    keys = features.select("utt_id").distinct().withColumn("label_key", label_key("utt_id"))
    ali = dedup_alignments(alignments).withColumnRenamed("utt_id", "label_key")
    return keys.join(ali, "label_key", "left").select("utt_id", "label_key", "labels")


def labelled_summary(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """Feature summary joined with inherited labels (both per key, no matrices)."""
    summary = feature_summary(features)
    ali = dedup_alignments(alignments).withColumnRenamed("utt_id", "label_key")
    return (summary.withColumn("label_key", label_key("utt_id"))
            .join(ali, "label_key", "left"))


def usable_condition() -> Column:
    n = F.col("n_frames")
    return ((~F.col("all_null")) & n.isNotNull() & (n >= 1) & (~F.col("has_nan"))
            & F.col("labels").isNotNull() & (F.size("labels") > 0)
            & (F.size("labels") == n))


def rejected_examples(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """Feature keys that cannot be used, with the first reason that applies."""
    n = F.col("n_frames")
    reason = (F.when(F.col("all_null") | n.isNull(), "no matrix").when(n < 1, "no frames")
              .when(F.col("has_nan"), "nan").when(F.col("labels").isNull(), "no labels")
              .when(F.size("labels") == 0, "empty labels").when(F.size("labels") != n, "label count"))
    return (labelled_summary(features, alignments).select("utt_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def usable_examples(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """(utt_id, label_key, n_frames, fp, labels) of every usable example.

    Usable: a non-null, NaN-free matrix with at least one frame, and a non-empty
    inherited label list with exactly one label per frame.
    """
    return (labelled_summary(features, alignments).filter(usable_condition())
            .select("utt_id", "label_key", F.col("n_frames").cast("int").alias("n_frames"),
                    "fp", "copies", "labels"))


def chosen_matrices(features: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per key of ``keys`` (utt_id, fp, ...) with its chosen matrix; identical copies collapse."""
    picked = (features.select("utt_id", "feats", F.xxhash64("feats").alias("_fp"))
              .join(keys.withColumnRenamed("fp", "_want"), "utt_id")
              .filter(F.col("_fp") == F.col("_want")).drop("_fp", "_want"))
    others = [c for c in picked.columns if c not in ("utt_id", "feats")]
    return picked.groupBy("utt_id").agg(
        F.any_value("feats").alias("feats"), *[F.any_value(c).alias(c) for c in others])


def drop_unaligned(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """Distinct feature keys whose inherited labels exist and are non-empty."""
    return (inherit_labels(features, alignments)
            .filter(F.col("labels").isNotNull() & (F.size("labels") > 0))
            .select("utt_id", F.size("labels").cast("int").alias("n_labels")))


def check_frame_counts(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """Aligned keys with frame and label counts; ``kept`` when they agree."""
    frames = feature_summary(features).select("utt_id", "n_frames")
    n = F.col("n_frames")
    return (drop_unaligned(features, alignments).join(frames, "utt_id", "left")
            .select("utt_id", n.cast("int").alias("n_frames"), "n_labels",
                    (n.isNotNull() & (n >= 1) & (n == F.col("n_labels"))).alias("kept")))


def export_funnel(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """Utterance counts at each export stage: raw, unique, joined, non_empty, final."""
    raw = features.select(F.count(F.lit(1)).alias("raw"))
    per_key = labelled_summary(features, alignments).agg(
        F.count(F.lit(1)).alias("unique"),
        F.count_if(F.col("labels").isNotNull()).alias("joined"),
        F.count_if(F.col("labels").isNotNull() & (F.size("labels") > 0)).alias("non_empty"),
        F.count_if(usable_condition()).alias("final"))
    counts = raw.unionByName(per_key, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["raw", "unique", "joined", "non_empty", "final"]])
    stages = counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("utterances"))
        for s in ["raw", "unique", "joined", "non_empty", "final"]])).alias("s")).select("s.*")
    return stages.withColumn("utterances", F.when(
        (F.col("stage") == "raw") & (F.col("utterances") == 0),
        F.raise_error(F.lit("no feature rows were read"))).otherwise(F.col("utterances")))


def _lookup_table(class_map: DataFrame, n_slots: int) -> DataFrame:
    """One row with the map as an array of slots, each a list of (id, class) entries."""
    slot = F.pmod(F.col("transition_id"), F.lit(n_slots)).cast("int")
    one_each = (class_map.filter(F.col("transition_id").isNotNull() & F.col("class_id").isNotNull())
                .groupBy("transition_id").agg(F.min("class_id").cast("int").alias("class_id")))
    filled = one_each.groupBy(slot.alias("slot")).agg(
        F.collect_list(F.struct("transition_id", "class_id")).alias("entries"))
    every = class_map.sparkSession.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    return (every.join(filled, "slot", "left")
            .agg(F.sort_array(F.collect_list(F.struct("slot", "entries"))).alias("slots"))
            .select(F.col("slots.entries").alias("entries")))


def map_labels(df: DataFrame, class_map: DataFrame, src: str = "labels",
               dst: str = "classes") -> DataFrame:
    """Replace each transition id in ``src`` by its class (null when unmapped).

    The map, one entry per transition id of the model, is shipped as a single
    value and looked up in the task; of repeated ids the smallest class counts.
    """
    n_slots = max(1, class_map.count())

    def class_of(t: Column) -> Column:
        same = F.filter(F.get("_table", F.pmod(t, F.lit(n_slots)).cast("int")), lambda e: e["transition_id"] == t)
        return F.get(same, F.lit(0))["class_id"]
    return (df.withColumn("_table", _lookup_table(class_map, n_slots).scalar())
            .withColumn(dst, F.transform(F.col(src), class_of)).drop("_table"))


def map_transition_labels(alignments: DataFrame, class_map: DataFrame) -> DataFrame:
    """Per distinct alignment key, its transition ids as class ids; unmapped keys dropped."""
    mapped = map_labels(dedup_alignments(alignments), class_map)
    return (mapped.filter(~F.exists("classes", lambda c: c.isNull()))
            .select("utt_id", "classes"))


def unmapped_label_keys(alignments: DataFrame, class_map: DataFrame) -> DataFrame:
    """Alignment keys holding a transition id that the class map lacks."""
    mapped = map_labels(dedup_alignments(alignments), class_map)
    return mapped.filter(F.exists("classes", lambda c: c.isNull())).select("utt_id")


def usable_with_classes(features: DataFrame, alignments: DataFrame,
                        class_map: DataFrame) -> DataFrame:
    return map_labels(usable_examples(features, alignments), class_map)


def label_class_counts(examples: DataFrame, col_name: str = "classes") -> DataFrame:
    """Frames per class over the given examples; additive across any split.

    Frames without a class are not counted.
    """
    return (examples.select(F.explode(col_name).alias("class_id")).filter(F.col("class_id").isNotNull())
            .groupBy("class_id").agg(F.count(F.lit(1)).alias("frames"))
            .select(F.col("class_id").cast("int"), F.col("frames").cast("long")))


def label_priors(counts: DataFrame, n_classes: int, drop_singletons: bool = False) -> DataFrame:
    """Prior per class over the whole inventory 0..n_classes-1.

    ``drop_singletons`` zeroes counts of exactly 1 before normalising.
    """
    spark = counts.sparkSession
    checked = counts.withColumn("class_id", F.when(
        (F.col("class_id") < 0) | (F.col("class_id") >= n_classes),
        F.raise_error(F.concat(F.lit("class id outside the inventory: "),
                               F.col("class_id").cast("string")))).otherwise(F.col("class_id")))
    if drop_singletons:
        checked = checked.withColumn("frames", F.when(F.col("frames") == 1, F.lit(0))
                                     .otherwise(F.col("frames")))
    classes = spark.range(n_classes).select(F.col("id").cast("int").alias("class_id"))
    full = classes.join(checked, "class_id", "left").select(
        "class_id", F.coalesce("frames", F.lit(0)).cast("long").alias("frames"))
    # The inventory is a fixed model size, so one small window over it is cheap.
    total = F.sum("frames").over(Window.partitionBy())
    return full.select("class_id", "frames",
                       F.try_divide(F.col("frames").cast("double"), total).alias("prior"))


def pair_shards(features: DataFrame, alignments: DataFrame) -> DataFrame:
    """Feature shard folders with the alignment shard folders whose labels they need.

    origin and speed shards pair with the same variant and number, pitch with
    origin of the same number, reverberated shards with every alignment shard
    of that number.
    """
    fdirs = features.select(F.col("shard_dir").alias("feature_dir")).distinct().select(
        "feature_dir", *[c.alias(n) for c, n in zip(shard_fields("feature_dir"), ["variant", "shard"])])
    adirs = alignments.select(F.col("shard_dir").alias("label_dir")).distinct().select(
        "label_dir", *[c.alias(n) for c, n in zip(shard_fields("label_dir"), ["label_variant", "label_shard"])])
    wanted = fdirs.withColumn("need", F.when(F.col("variant").startswith("pitch"), F.lit("origin"))
                              .when(F.col("variant").startswith("rvb"), F.lit(None))
                              .otherwise(F.col("variant")))
    cond = (F.col("shard") == F.col("label_shard")) & (
        (F.col("need").isNull() & F.col("variant").startswith("rvb"))
        | (F.col("need") == F.col("label_variant")))
    return (wanted.join(adirs, F.col("shard") == F.col("label_shard"), "inner").filter(cond)
            .select("feature_dir", "label_dir", "variant", F.col("shard").cast("int")))
