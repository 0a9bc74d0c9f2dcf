"""Training export: features and alignments to numbered, blocked training examples.

Each public function takes (spark, tables_dir) and returns a DataFrame; the
whole job, :func:`run_training_export`, also writes records, priors,
normaliser, funnel and quarantine to an output folder and resumes after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.functions.keys import base_utterance, smallest_row_per_key
from speechprep.functions.rank import checkpoint_dir, scratch_path
from speechprep.operators import features as feat_ops
from speechprep.operators import labels as lab
from speechprep.operators import ordering
from speechprep.operators.classifier import classify_frames, fit_frames, frame_report
from speechprep.operators.splits import holdout_by_speaker
from speechprep.sources import archives, records, storage
from speechprep.sources.resources import transition_map
from speechprep.sources.tables import Tables

N_CLASSES = 2831
BLOCK_SIZE = 5000
EXPORT_SEED = 0

# Shared SQL building blocks (DuckDB): usable examples with their class labels.
USABLE_SQL = r"""
WITH fk AS (
  SELECT utt_id,
         max(len(feats)) AS n_frames,
         bool_and(feats IS NULL) AS all_null,
         max(CASE WHEN feats IS NULL THEN NULL
                  ELSE list_bool_or(list_transform(feats, lambda r: list_bool_or(list_transform(r, lambda x: isnan(x))))) END) AS any_nan
  FROM features GROUP BY utt_id),
ali AS (SELECT utt_id, min(labels) AS labels FROM alignments GROUP BY utt_id),
lk AS (SELECT utt_id, n_frames, all_null, any_nan,
              regexp_replace(utt_id, '^(rvb[0-9]+-[0-9]+_[^_]+_)+', '') AS label_key FROM fk),
usable AS (
  SELECT lk.utt_id, lk.n_frames, a.labels FROM lk JOIN ali a ON a.utt_id = lk.label_key
  WHERE NOT lk.all_null AND lk.n_frames >= 1 AND NOT coalesce(lk.any_nan, false)
    AND len(a.labels) > 0 AND len(a.labels) = lk.n_frames),
tmap AS (
  SELECT DISTINCT line_no, line FROM resource_lines WHERE file = 'exp/ali_to_pdf.txt'),
tm AS (
  SELECT min(CAST(split_part(trim(line), ' ', 2) AS INTEGER)) AS class_id,
         CAST(split_part(trim(line), ' ', 1) AS INTEGER) AS transition_id
  FROM tmap GROUP BY 2)
"""

LABEL_CLASS_COUNTS_SQL = USABLE_SQL + r"""
SELECT CAST(tm.class_id AS INTEGER) AS class_id, CAST(count(*) AS BIGINT) AS frames
FROM (SELECT unnest(labels) AS t FROM usable) f JOIN tm ON tm.transition_id = f.t
GROUP BY tm.class_id
"""

LABEL_PRIORS_SQL = USABLE_SQL + r""",
counts AS (
  SELECT tm.class_id, count(*) AS frames
  FROM (SELECT unnest(labels) AS t FROM usable) f JOIN tm ON tm.transition_id = f.t
  GROUP BY tm.class_id)
SELECT CAST(c.i AS INTEGER) AS class_id, CAST(coalesce(counts.frames, 0) AS BIGINT) AS frames,
       coalesce(counts.frames, 0) / (SELECT sum(frames) FROM counts)::DOUBLE AS prior
FROM range(2831) c(i) LEFT JOIN counts ON counts.class_id = c.i
"""

ATTACH_LABELS_SQL = r"""
WITH fk AS (SELECT utt_id, max(len(feats)) AS n_frames FROM features GROUP BY utt_id),
ali AS (SELECT utt_id, min(labels) AS labels FROM alignments GROUP BY utt_id)
SELECT fk.utt_id, CAST(fk.n_frames AS INTEGER) AS n_frames, ali.labels
FROM fk LEFT JOIN ali ON ali.utt_id = fk.utt_id
"""

INHERIT_VARIANT_LABELS_SQL = r"""
WITH k AS (
  SELECT utt_id, regexp_replace(utt_id, '^(rvb[0-9]+-[0-9]+_[^_]+_)+', '') AS s
  FROM (SELECT DISTINCT utt_id FROM features)),
k2 AS (SELECT utt_id, CASE WHEN regexp_matches(s, '^pitch-?[0-9.]+_')
                          THEN 'origin_' || regexp_replace(s, '^pitch-?[0-9.]+_', '') ELSE s END AS label_key
       FROM k),
ali AS (SELECT utt_id, min(labels) AS labels FROM alignments GROUP BY utt_id)
SELECT k2.utt_id, k2.label_key, ali.labels FROM k2 LEFT JOIN ali ON ali.utt_id = k2.label_key
"""

DROP_UNALIGNED_SQL = r"""
WITH k AS (
  SELECT utt_id, regexp_replace(utt_id, '^(rvb[0-9]+-[0-9]+_[^_]+_)+', '') AS label_key
  FROM (SELECT DISTINCT utt_id FROM features)),
ali AS (SELECT utt_id, min(labels) AS labels FROM alignments GROUP BY utt_id)
SELECT k.utt_id, CAST(len(ali.labels) AS INTEGER) AS n_labels
FROM k JOIN ali ON ali.utt_id = k.label_key WHERE len(ali.labels) > 0
"""

CHECK_FRAME_COUNTS_SQL = r"""
WITH fk AS (SELECT utt_id, max(len(feats)) AS n_frames FROM features GROUP BY utt_id),
k AS (SELECT utt_id, n_frames, regexp_replace(utt_id, '^(rvb[0-9]+-[0-9]+_[^_]+_)+', '') AS label_key FROM fk),
ali AS (SELECT utt_id, min(labels) AS labels FROM alignments GROUP BY utt_id)
SELECT k.utt_id, CAST(k.n_frames AS INTEGER) AS n_frames, CAST(len(ali.labels) AS INTEGER) AS n_labels,
       coalesce(k.n_frames IS NOT NULL AND k.n_frames >= 1 AND k.n_frames = len(ali.labels), false) AS kept
FROM k JOIN ali ON ali.utt_id = k.label_key WHERE len(ali.labels) > 0
"""

EXPORT_FUNNEL_SQL = USABLE_SQL + r""",
keys AS (SELECT lk.utt_id, a.labels FROM lk LEFT JOIN ali a ON a.utt_id = lk.label_key)
SELECT * FROM (VALUES
  ('raw', (SELECT count(*) FROM features)),
  ('unique', (SELECT count(*) FROM keys)),
  ('joined', (SELECT count(*) FROM keys WHERE labels IS NOT NULL)),
  ('non_empty', (SELECT count(*) FROM keys WHERE len(labels) > 0)),
  ('final', (SELECT count(*) FROM usable))) t(stage, utterances)
"""

MAP_TRANSITION_LABELS_SQL = r"""
WITH ali AS (SELECT utt_id, min(labels) AS labels FROM alignments GROUP BY utt_id),
tm AS (SELECT CAST(split_part(trim(line), ' ', 1) AS INTEGER) AS transition_id,
              min(CAST(split_part(trim(line), ' ', 2) AS INTEGER)) AS class_id
       FROM (SELECT DISTINCT line_no, line FROM resource_lines WHERE file = 'exp/ali_to_pdf.txt') GROUP BY 1),
ex AS (SELECT utt_id, labels, unnest(range(len(labels))) AS i FROM ali),
m AS (SELECT ex.utt_id, ex.i, tm.class_id FROM ex LEFT JOIN tm ON tm.transition_id = ex.labels[ex.i + 1])
SELECT a.utt_id,
       coalesce((SELECT list(class_id ORDER BY i) FROM m WHERE m.utt_id = a.utt_id), []::INTEGER[]) AS classes
FROM ali a
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.utt_id = a.utt_id AND m.class_id IS NULL)
"""

PAIR_FEATURE_LABEL_SHARDS_SQL = r"""
WITH f AS (SELECT DISTINCT shard_dir AS feature_dir FROM features),
a AS (SELECT DISTINCT shard_dir AS label_dir FROM alignments),
fs AS (SELECT feature_dir,
              regexp_extract(regexp_extract(feature_dir, '([^/]*)/*$', 1), '([^_]*)_[^_]*$', 1) AS variant,
              CAST(regexp_extract(regexp_extract(feature_dir, '([^/]*)/*$', 1), '_([0-9]+)$', 1) AS INTEGER) AS shard
       FROM f),
als AS (SELECT label_dir,
               regexp_extract(regexp_extract(label_dir, '([^/]*)/*$', 1), '([^_]*)_[^_]*$', 1) AS lvariant,
               CAST(regexp_extract(regexp_extract(label_dir, '([^/]*)/*$', 1), '_([0-9]+)$', 1) AS INTEGER) AS lshard
        FROM a)
SELECT feature_dir, label_dir, variant, shard FROM fs JOIN als ON als.lshard = fs.shard
WHERE (variant LIKE 'rvb%') OR (variant LIKE 'pitch%' AND lvariant = 'origin')
   OR (variant NOT LIKE 'rvb%' AND variant NOT LIKE 'pitch%' AND lvariant = variant)
"""


def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.features, t.alignments, t.resource_lines


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct feature key with its frame count and its own alignment, if any."""
    f, a, _ = _inputs(spark, tables_dir)
    return lab.attach_labels(f, a)


def inherit_variant_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct feature key with the key whose labels it uses and those labels."""
    f, a, _ = _inputs(spark, tables_dir)
    return lab.inherit_labels(f, a)


def pair_feature_label_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature shard folders paired with the alignment shard folders they need."""
    f, a, _ = _inputs(spark, tables_dir)
    return lab.pair_shards(f, a)


def drop_unaligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature keys that have at least one inherited frame label."""
    f, a, _ = _inputs(spark, tables_dir)
    return lab.drop_unaligned(f, a)


def check_frame_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned keys split into kept and rejected by label count versus frame count."""
    f, a, _ = _inputs(spark, tables_dir)
    return lab.check_frame_counts(f, a)


def map_transition_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignments with transition ids replaced by class ids; unmapped keys left out."""
    _, a, r = _inputs(spark, tables_dir)
    return lab.map_transition_labels(a, transition_map(r))


def unmapped_transition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment keys holding a transition id the class map lacks (the error report)."""
    _, a, r = _inputs(spark, tables_dir)
    return lab.unmapped_label_keys(a, transition_map(r))


def _usable_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    f, a, r = _inputs(spark, tables_dir)
    return lab.usable_with_classes(f, a, transition_map(r))


def label_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames per class over all usable examples."""
    return lab.label_class_counts(_usable_classes(spark, tables_dir))


def label_priors(spark: SparkSession, tables_dir: str, n_classes: int = N_CLASSES,
                 drop_singletons: bool = False) -> DataFrame:
    """Class priors of the usable training frames over the whole class inventory."""
    counts = lab.label_class_counts(_usable_classes(spark, tables_dir))
    return lab.label_priors(counts, n_classes, drop_singletons)


def _usable_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    f, a, _ = _inputs(spark, tables_dir)
    return lab.chosen_matrices(f, lab.usable_examples(f, a).select("utt_id", "fp"))


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame count, sums and sums of squares per (channel, bin) of delta features."""
    f, a, _ = _inputs(spark, tables_dir)
    return feat_ops.moments(f, lab.usable_examples(f, a))


def feature_normalizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negated mean and inverse standard deviation per (channel, bin)."""
    return feat_ops.normalizer(feature_moments(spark, tables_dir))


def export_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utterances surviving each export stage."""
    f, a, _ = _inputs(spark, tables_dir)
    return lab.export_funnel(f, a)


def _usable_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    f, a, _ = _inputs(spark, tables_dir)
    return lab.usable_examples(f, a)


def number_examples(spark: SparkSession, tables_dir: str, seed=EXPORT_SEED) -> DataFrame:
    """Seeded dense example numbers of the usable examples."""
    return ordering.number_examples(_usable_keys(spark, tables_dir), seed).select(
        "utt_id", "example_id", "example_key")


def assign_blocks(spark: SparkSession, tables_dir: str, size: int = BLOCK_SIZE) -> DataFrame:
    """Blocks of exactly ``size`` examples numbered in byte order of key."""
    numbered = ordering.key_positions(_usable_keys(spark, tables_dir), "utt_id", "example_id")
    return ordering.assign_blocks(numbered, size).select("utt_id", "example_id", "block_id", "block_pos")


def chunk_sequences(spark: SparkSession, tables_dir: str, lo: int = 150, hi: int = 150,
                    seed=EXPORT_SEED) -> DataFrame:
    """Pieces of usable examples with lengths drawn in [lo, hi], labels cut alongside."""
    pieces = ordering.chunk_sequences(_usable_keys(spark, tables_dir), lo, hi, seed)
    return pieces.select("utt_id", "piece", "start_frame", F.col("_len").alias("n_frames"),
                         F.slice("labels", F.col("start_frame") + 1, F.col("_len")).alias("labels"))


def _examples_in_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    f, a, r = _inputs(spark, tables_dir)
    usable = lab.usable_examples(f, a)
    numbered = ordering.key_positions(usable, "utt_id", "example_id")
    keyed = lab.map_labels(usable.join(numbered, "utt_id"), transition_map(r))
    mats = lab.chosen_matrices(f, keyed.select("utt_id", "fp", "copies", "example_id", "classes"))
    return ordering.assign_blocks(mats, BLOCK_SIZE).withColumnRenamed("classes", "labels")


def write_training_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary training records of usable examples numbered in key order."""
    return records.pack_records(_examples_in_key_order(spark, tables_dir))


def fetch_records_by_index(spark: SparkSession, tables_dir: str, ids: list[int] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Write the records, read them back (all, or the given ids) and decode them.

    Records go to ``out_dir``, else to a fresh folder under the session's
    checkpoint directory; with neither, the packed records are decoded as they
    are produced.
    """
    packed = write_training_records(spark, tables_dir)
    base = out_dir or (scratch_path(spark, "records") if checkpoint_dir(spark) else None)
    if base is None:
        if ids is not None:
            packed = packed.filter(F.col("example_id").isin(ids))
        return records.unpack_records(packed)
    path = storage.finished(spark, base)
    if path is None:
        path = storage.attempt(base)
        records.write_records(packed, path)
    return records.read_records(spark, path, ids)


def export_text_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every matrix and alignment as its entry in the text archive of its shard.

    The archives are written to ``out_dir``, else to a new folder under the session's
    checkpoint folder if it has one, and read back; a difference stops the job.
    """
    t = Tables(spark, tables_dir)
    entries = archives.archive_entries(t.features, t.alignments)
    path = out_dir or (scratch_path(spark, "archives") if checkpoint_dir(spark) else None)
    if path is None:
        return entries
    archives.write_archives(entries, path)
    # Entries made again from what was read; only their hashes meet.
    again = archives.archive_entries(*archives.read_archives(spark, path))
    key = ["kind", "shard_dir", "utt_id", F.xxhash64("entry").alias("hash")]
    both = entries.select(*key, F.lit(1).alias("n")).union(again.select(*key, F.lit(-1)))
    if not both.groupBy("kind", "shard_dir", "utt_id", "hash").agg(F.sum("n").alias("n")).filter("n <> 0").isEmpty():
        raise RuntimeError(f"the archives in {path} differ from the tables")
    return entries


def null_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows that archives leave out because they have no matrix."""
    return Tables(spark, tables_dir).features.filter(F.col("feats").isNull()).select("shard_dir", "utt_id").distinct()


def two_channel_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments of every call side over the frames in which it is louder than the other side."""
    t = Tables(spark, tables_dir)
    # Of repeated sides the one with most frames counts; a side written 1 is side A.
    feats = t.call_features.groupBy("reco_id").agg(F.max_by("feats", F.struct(F.size("feats"), F.xxhash64("feats"))).alias("feats"))
    side = F.when(F.col("channel") == "1", "A").otherwise(F.col("channel"))
    sides = feats.join(smallest_row_per_key(t.recordings, "reco_id").select("reco_id", "file", side.alias("side")),
                       "reco_id", "left")
    others = sides.filter(F.col("side").isin("A", "B")).groupBy("file", F.when(
        F.col("side") == "A", "B").otherwise("A").alias("side")).agg(F.min_by("feats", "reco_id").alias("other"))
    return feat_ops.louder_frames(sides.join(others, ["file", "side"], "left"))


def add_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-empty feature matrix with first and second differences appended."""
    f = Tables(spark, tables_dir).features
    summary = lab.feature_summary(f).filter(F.col("n_frames") >= 1).select("utt_id", "fp", "copies")
    return feat_ops.add_deltas(lab.chosen_matrices(f, summary).select("utt_id", "feats"))


def _normalizer_lists(spark: SparkSession, tables_dir: str):
    return feat_ops.collect_normalizer(feature_normalizer(spark, tables_dir), 3 * lab.FEATURE_DIM)


def normalize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta features of usable examples under the global normaliser."""
    mean, var = _normalizer_lists(spark, tables_dir)
    m = _usable_matrices(spark, tables_dir).select("utt_id", "feats")
    return feat_ops.apply_normalizer(feat_ops.add_deltas(m), mean, var)


def splice_context(spark: SparkSession, tables_dir: str, left: int = 15, right: int = 5) -> DataFrame:
    """Per frame of every usable example, its normalised context window.

    The result has 63 times the values of the features. Neighbouring windows share all but one
    frame, so it is best stored with zstd, which takes about a twelfth of the space of snappy.
    """
    return feat_ops.splice_context(normalize_features(spark, tables_dir), left, right)


def quarantine_bad_features(spark: SparkSession, tables_dir: str, max_fraction: float = 0.05,
                            out_dir: str | None = None) -> DataFrame:
    """Reason each distinct feature key is unusable; fails when too many are.

    The rows of good and of bad keys go to two folders, ``good`` and ``bad``, of ``out_dir``,
    else of a new folder under the session's checkpoint folder if it has one.
    """
    features = Tables(spark, tables_dir).features
    q = check_bad_fraction(feat_ops.quarantine(features), max_fraction)
    base = out_dir or (scratch_path(spark, "quarantine") if checkpoint_dir(spark) else None)
    if base:
        bad = q.filter("bad").select("utt_id", "reason")
        features.join(bad, "utt_id", "left_anti").write.parquet(os.path.join(base, "good"))
        features.join(bad, "utt_id").write.parquet(os.path.join(base, "bad"))
    return q


def check_bad_fraction(q: DataFrame, max_fraction: float) -> DataFrame:
    stats = q.agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("bad")).first()
    if stats["n"] and stats["bad"] > max_fraction * stats["n"]:
        raise RuntimeError(f"{stats['bad']} of {stats['n']} feature keys are unusable, "
                           f"over the budget of {max_fraction:.0%}")
    return q


def training_examples(spark: SparkSession, tables_dir: str, seed=EXPORT_SEED,
                      block_size: int = BLOCK_SIZE) -> DataFrame:
    """Usable examples with seeded ids, blocks, class labels and matrices."""
    f, a, r = _inputs(spark, tables_dir)
    usable = lab.usable_examples(f, a)
    numbered = ordering.number_examples(usable, seed).select("utt_id", "example_id")
    keyed = lab.map_labels(usable.join(numbered, "utt_id"), transition_map(r))
    mats = lab.chosen_matrices(f, keyed.select("utt_id", "fp", "copies", "example_id", "n_frames", "classes"))
    blocked = ordering.assign_blocks(mats, block_size)
    return blocked.select("utt_id", "example_id", "block_id", F.col("n_frames").cast("int"),
                          F.col("classes").alias("labels"), "feats")


def priors_row(priors: DataFrame) -> DataFrame:
    return priors.agg(F.transform(F.array_sort(F.collect_list(F.struct("class_id", "prior"))),
                                  lambda s: s["prior"]).alias("priors")).coalesce(1)


def normalizer_row(norm: DataFrame) -> DataFrame:
    """Means and variances as one list of bins per channel."""
    def as_matrix(name):
        flat = F.transform("_o", lambda s: s[name])
        return F.transform(F.sequence(F.lit(0), F.lit(2)),
                           lambda c: F.slice(flat, c * lab.FEATURE_DIM + 1, lab.FEATURE_DIM)).alias(name)
    ordered = F.array_sort(F.collect_list(F.struct("channel", "bin", "mean", "var")))
    return norm.agg(ordered.alias("_o")).select(as_matrix("mean"), as_matrix("var")).coalesce(1)


def run_training_export(spark: SparkSession, tables_dir: str, out_dir: str, seed=EXPORT_SEED,
                        n_classes: int = N_CLASSES, max_bad: float = 0.05) -> dict[str, str]:
    """The whole export job; returns the folder of each part.

    A part that an earlier run finished is kept, and ids are fixed by the seed, so a
    restarted job neither repeats nor loses examples. Rejected keys go to
    ``quarantine`` with a reason; more than ``max_bad`` unusable matrices stop the job.
    """
    f, a, r = _inputs(spark, tables_dir)

    def quarantine(path: str) -> None:
        check_bad_fraction(feat_ops.quarantine(f), max_bad)
        lab.rejected_examples(f, a).write.parquet(path)
    parts = {
        "quarantine": quarantine,
        "examples": lambda path: training_examples(spark, tables_dir, seed).drop("feats").write.parquet(path),
        "records": lambda path: records.write_records(
            records.pack_records(training_examples(spark, tables_dir, seed)), path),
        "priors": lambda path: priors_row(label_priors(spark, tables_dir, n_classes)).write.json(path),
        "normalizer": lambda path: normalizer_row(feature_normalizer(spark, tables_dir)).write.json(path),
        "funnel": lambda path: export_funnel(spark, tables_dir).coalesce(1).write.parquet(path),
    }
    paths = {}
    for name, write in parts.items():
        folder = os.path.join(out_dir, name)
        paths[name] = storage.finished(spark, folder)
        if paths[name] is None:
            paths[name] = storage.attempt(folder)
            write(paths[name])
    return paths


def training_export(spark: SparkSession, tables_dir: str, seed=EXPORT_SEED) -> DataFrame:
    """Numbered, blocked training examples of the export (the job's main table)."""
    return training_examples(spark, tables_dir, seed)


def train_frame_classifier(spark: SparkSession, tables_dir: str, seed=777, percent: float = 20,
                           out_dir: str | None = None) -> DataFrame:
    """Predicted class of every frame of the held-out speakers, learned from the others.

    The held-out speakers, the predictions and a report of the accuracy are stored in
    ``out_dir``, else in a fresh folder under the session's checkpoint directory if there
    is one. With fewer speakers than one held-out speaker needs, there are no rows.
    """
    f, a, r = _inputs(spark, tables_dir)
    usable = lab.usable_with_classes(f, a, transition_map(r))
    speaker = F.regexp_extract(base_utterance("utt_id"), r"^(.*)-[^-]*-[^-]*$", 1)
    split = holdout_by_speaker(usable.select("utt_id", speaker.alias("spk_id")), percent, seed)
    heldout = split.filter(F.col("split") == "heldout")
    if heldout.isEmpty():
        return spark.createDataFrame([], "utt_id string, frame int, predicted int")

    def examples(name: str) -> DataFrame:
        keys = usable.join(split.filter(F.col("split") == name).select("utt_id"), "utt_id", "left_semi")
        return lab.chosen_matrices(f, keys.select("utt_id", "fp", "classes"))
    model = fit_frames(examples("train"))
    predictions = classify_frames(examples("heldout"), model)
    base = out_dir or (scratch_path(spark, "frame-classifier") if checkpoint_dir(spark) else None)
    if base:
        heldout.select("spk_id").distinct().write.parquet(os.path.join(base, "heldout_speakers"))
        predictions.write.parquet(os.path.join(base, "predictions"))
        predictions = spark.read.parquet(os.path.join(base, "predictions"))
        frame_report(predictions, model.most_frequent).write.parquet(os.path.join(base, "report"))
    return predictions.select("utt_id", "frame", "predicted")
