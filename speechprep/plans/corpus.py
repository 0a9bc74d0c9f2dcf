"""Corpus jobs: ingest, validate, repair, combine, rekey, variants, subsets and splits.

Every public query takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.functions.keys import base_utterance, shard_fields, variant_prefix, whitespace_tokens
from speechprep.functions.rank import checkpoint_dir, global_rank, materialize, scratch_path
from speechprep.operators import corpus as C
from speechprep.operators import features as feat_ops
from speechprep.operators import labels as lab
from speechprep.operators import ordering
from speechprep.operators import splits
from speechprep.sources import archives
from speechprep.sources.tables import Tables


def _smallest(table: str, key: str, cols: list[str]) -> str:
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in cols)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY \"{key}\" ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1)")


_RECO_COLS = ["reco_id", "corpus_dir", "audio_path", "file", "channel", "far_field", "sample_rate",
              "n_channels", "duration"]
_SPK_COLS = ["spk_id", "gender", "warp", "angle"]
_UTT_COLS = ["utt_id", "spk_id", "reco_id", "start", "end", "text", "lang", "duration"]

# Reference SQL (DuckDB) of the repaired corpus, shared by the corpus queries.
REPAIRED_SQL = f"""
WITH rd AS {_smallest('recordings', 'reco_id', _RECO_COLS)},
sd AS {_smallest('speakers', 'spk_id', _SPK_COLS)},
ud AS {_smallest('utterances', 'utt_id', _UTT_COLS)},
ru AS (SELECT utt_id, spk_id, reco_id, start, CASE WHEN "end" = -1 THEN NULL ELSE "end" END AS "end",
              text, lang, duration
       FROM ud WHERE text IS NOT NULL AND reco_id IN (SELECT reco_id FROM rd)),
rr AS (SELECT * FROM rd WHERE reco_id IN (SELECT reco_id FROM ru)),
rs AS (SELECT * FROM sd WHERE spk_id IN (SELECT spk_id FROM ru))
"""

REPAIR_CORPUS_SQL = REPAIRED_SQL + "SELECT * FROM ru"

DEDUP_BY_KEY_SQL = f"""
WITH d AS {_smallest('utterances', 'utt_id', _UTT_COLS)},
c AS (SELECT utt_id, count(*) AS n_rows, count(DISTINCT (spk_id, reco_id, start, "end", text, lang, duration)) AS nd
      FROM utterances GROUP BY utt_id)
SELECT d.*, CAST(c.n_rows AS BIGINT) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM utterances u WHERE u.utt_id = d.utt_id)) > 1 AS conflict
FROM d JOIN c USING (utt_id)
"""

CORPUS_KEY_DIFF_SQL = """
SELECT 'recording' AS grain, reco_id AS key, 'utterances' AS side FROM
  (SELECT reco_id FROM utterances EXCEPT SELECT reco_id FROM recordings)
UNION ALL SELECT 'recording', reco_id, 'recordings' FROM
  (SELECT reco_id FROM recordings EXCEPT SELECT reco_id FROM utterances)
UNION ALL SELECT 'speaker', spk_id, 'utterances' FROM
  (SELECT spk_id FROM utterances EXCEPT SELECT spk_id FROM speakers)
UNION ALL SELECT 'speaker', spk_id, 'speakers' FROM
  (SELECT spk_id FROM speakers EXCEPT SELECT spk_id FROM utterances)
"""

COMMON_KEYS_SQL = """
SELECT reco_id FROM recordings INTERSECT SELECT reco_id FROM utterances
INTERSECT SELECT reco_id FROM activity_tracks
"""

SPEAKER_UTTERANCE_LISTS_SQL = """
SELECT spk_id, list(utt_id ORDER BY utt_id) AS utt_ids, CAST(count(*) AS BIGINT) AS n_utts
FROM (SELECT DISTINCT spk_id, utt_id FROM utterances) GROUP BY spk_id
"""

UNGROUP_SPEAKER_LISTS_SQL = "SELECT DISTINCT utt_id, spk_id FROM utterances"

SEGMENT_STATS_SQL = f"""
WITH d AS {_smallest('utterances', 'utt_id', _UTT_COLS)},
s AS (SELECT utt_id, (round("end" * 100) - round(start * 100)) / 100.0 AS len FROM d
      WHERE "end" <> -1 AND "end" > start)
SELECT CAST(count(*) AS BIGINT) AS n_segments, sum(len) / 3600.0 AS total_hours, avg(len) AS mean_seconds,
       (SELECT len FROM s ORDER BY len DESC, utt_id LIMIT 1) AS max_seconds,
       (SELECT utt_id FROM s ORDER BY len DESC, utt_id LIMIT 1) AS max_utt_id,
       (SELECT len FROM s ORDER BY len, utt_id LIMIT 1) AS min_seconds,
       (SELECT utt_id FROM s ORDER BY len, utt_id LIMIT 1) AS min_utt_id
FROM s
"""

REBASE_PATHS_SQL = """
SELECT reco_id, CASE WHEN starts_with(audio_path, 'audio/')
                     THEN 'store/v2/audio/' || substr(audio_path, 7) ELSE audio_path END AS audio_path
FROM (SELECT DISTINCT * FROM recordings)
"""

FILTER_BY_KEY_LIST_SQL = """
SELECT utt_id, spk_id, reco_id, start, "end", text FROM utterances
WHERE reco_id IN (SELECT reco_id FROM activity_tracks)
"""

ROUTE_BY_KEY_LISTS_SQL = """
SELECT l.kw_id AS job, u.utt_id, u.text FROM utterances u
JOIN (SELECT DISTINCT kw_id, utt_id FROM keyword_hits) l ON l.utt_id = u.utt_id
"""

RESTRICT_BY_KEY_PREFIX_SQL = """
SELECT utt_id, spk_id, reco_id, text FROM utterances u
WHERE EXISTS (SELECT 1 FROM speakers s WHERE s.gender = 'm' AND starts_with(u.utt_id, s.spk_id))
"""

REKEY_CORPUS_SQL = REPAIRED_SQL + """
SELECT 'sp1.1-' || utt_id AS utt_id, 'sp1.1-' || spk_id AS spk_id, 'sp1.1-' || reco_id AS reco_id,
       utt_id AS source_utt_id FROM ru
"""

EXPAND_VARIANTS_SQL = REPAIRED_SQL + """
SELECT v.variant, v.p || utt_id AS utt_id, v.p || spk_id AS spk_id, v.p || reco_id AS reco_id,
       utt_id AS source_utt_id, v.f AS factor
FROM ru, (VALUES ('origin', 'origin_', 1.0::DOUBLE), ('speed 1.1', 'speed1.1_', 1.1::DOUBLE)) v(variant, p, f)
"""

REPLICATE_CORPUS_SQL = REPAIRED_SQL + """
SELECT CAST(i AS INTEGER) AS replica, 'rvb' || i || '_' || utt_id AS utt_id, 'rvb' || i || '_' || spk_id AS spk_id,
       'rvb' || i || '_' || reco_id AS reco_id, utt_id AS source_utt_id
FROM ru, range(1, 3) t(i)
"""

SPEED_PERTURB_CORPUS_SQL = REPAIRED_SQL + """
SELECT 'sp1.1-' || utt_id AS utt_id, 'sp1.1-' || spk_id AS spk_id, 'sp1.1-' || reco_id AS reco_id,
       CAST(round(CAST(round(start * 100) AS DECIMAL(20,0)) / 1.1) AS BIGINT) / 100.0 AS start,
       CAST(round(CAST(round("end" * 100) AS DECIMAL(20,0)) / 1.1) AS BIGINT) / 100.0 AS "end",
       CAST(round(CAST(round(duration * 100) AS DECIMAL(20,0)) / 1.1) AS BIGINT) / 100.0 AS duration,
       utt_id AS source_utt_id
FROM ru
"""

RETIME_SEGMENTS_SQL = REPAIRED_SQL + """,
l AS (SELECT utt_id, reco_id,
             CAST(round(CAST(round("end" * 100) - round(start * 100) AS DECIMAL(20,0)) / 1.1) AS BIGINT) AS len
      FROM ru WHERE "end" IS NOT NULL),
c AS (SELECT utt_id, reco_id, len,
             coalesce(sum(len) OVER (PARTITION BY reco_id ORDER BY utt_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s FROM l)
SELECT utt_id, reco_id, s / 100.0 AS start, (s + len) / 100.0 AS "end" FROM c
"""

RESTRICT_CORPUS_SQL = REPAIRED_SQL + """
SELECT utt_id, spk_id, reco_id, start, "end", text FROM ru
WHERE spk_id IN (SELECT spk_id FROM speakers WHERE gender = 'f')
"""

COMBINE_CORPORA_SQL = REPAIRED_SQL + """
SELECT ru.utt_id, ru.spk_id, ru.reco_id, ru.start, ru."end", ru.text, rr.corpus_dir
FROM ru JOIN rr USING (reco_id)
"""

SPLIT_EVEN_SQL = REPAIRED_SQL + """,
p AS (SELECT utt_id, row_number() OVER (ORDER BY utt_id) - 1 AS pos, count(*) OVER () AS n FROM ru),
q AS (SELECT utt_id, pos, n, n // 16 AS sm, n % 16 AS ex FROM p)
SELECT utt_id, CAST(CASE WHEN pos < ex * (sm + 1) THEN pos // (sm + 1)
                         ELSE ex + (pos - ex * (sm + 1)) // sm END AS INTEGER) AS shard FROM q
"""

TAKE_HEAD_TAIL_SQL = REPAIRED_SQL + """
SELECT 'head' AS side, utt_id FROM (SELECT utt_id FROM ru ORDER BY utt_id LIMIT 1000)
UNION ALL SELECT 'tail', utt_id FROM (SELECT utt_id FROM ru ORDER BY utt_id DESC LIMIT 1000)
"""

TAKE_PER_SPEAKER_SQL = REPAIRED_SQL + """,
p AS (SELECT spk_id, utt_id, row_number() OVER (PARTITION BY spk_id ORDER BY utt_id) - 1 AS pos,
             count(*) OVER (PARTITION BY spk_id) AS m FROM ru)
SELECT spk_id, utt_id, CAST(pos AS INTEGER) AS position FROM p
WHERE pos % greatest(m // 3, 1) = 0 AND pos // greatest(m // 3, 1) < least(3, m)
"""

HOLDOUT_BY_UTTERANCE_SQL = REPAIRED_SQL + """,
p AS (SELECT utt_id, spk_id, row_number() OVER (ORDER BY utt_id) - 1 AS pos, count(*) OVER () AS n FROM ru),
s AS (SELECT *, CASE WHEN lag(spk_id) OVER (ORDER BY pos) IS DISTINCT FROM spk_id THEN 1 ELSE 0 END AS st FROM p),
r AS (SELECT *, sum(st) OVER (ORDER BY pos) AS run FROM s),
e AS (SELECT run, max(pos) AS last FROM r GROUP BY run)
SELECT r.utt_id, CASE WHEN e.last < r.n - (r.n * 10) // 100 THEN 'train' ELSE 'heldout' END AS split
FROM r JOIN e USING (run)
"""

def corpus_of(spark: SparkSession, tables_dir: str) -> C.Corpus:
    t = Tables(spark, tables_dir)
    return C.Corpus(t.recordings, t.speakers, t.utterances)


def repaired(spark: SparkSession, tables_dir: str) -> C.Corpus:
    return C.repair(corpus_of(spark, tables_dir))


def repair_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, consistent utterances (end -1 as null); fails when empty."""
    return C.require_rows(repaired(spark, tables_dir).utterances, "repaired utterance table")


def validate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus rule violation by rule, severity, table and key."""
    return C.validate(corpus_of(spark, tables_dir))


def _store(c: C.Corpus, out_dir: str) -> None:
    """Write the three tables of a corpus, each in key order."""
    for name, df, key in [("recordings", c.recordings, "reco_id"), ("speakers", c.speakers, "spk_id"),
                          ("utterances", c.utterances, "utt_id")]:
        df.orderBy(key).write.parquet(os.path.join(out_dir, name))


def ingest_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows read and written per table by the repair; with ``out_dir`` the
    repaired tables (key-sorted), speaker lists and violations are written too."""
    raw = corpus_of(spark, tables_dir)
    fixed = C.repair(raw)
    C.require_rows(fixed.utterances, "repaired utterance table")
    if out_dir:
        _store(fixed, out_dir)
        C.group_by_speaker(fixed.utterances).orderBy("spk_id").write.parquet(
            os.path.join(out_dir, "spk2utt"))
        C.validate(raw).write.parquet(os.path.join(out_dir, "violations"))
    parts = []
    for name, before, after in [("recordings", raw.recordings, fixed.recordings),
                                ("speakers", raw.speakers, fixed.speakers),
                                ("utterances", raw.utterances, fixed.utterances)]:
        parts.append(before.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table"), "rows_read", F.lit(None).cast("long").alias("rows_written")))
        parts.append(after.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table"), F.lit(None).cast("long").alias("rows_read"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table").agg(F.max("rows_read").cast("long").alias("rows_read"),
                                    F.max("rows_written").cast("long").alias("rows_written"))


def _white_keys() -> Column:
    return F.concat_ws("|", "utt_id", "spk_id", "reco_id").rlike(r"\s")


def keys_with_white_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utterances that keyed text cannot hold, because one of their keys has white space."""
    return repaired(spark, tables_dir).utterances.filter(_white_keys()).select("utt_id", "spk_id", "reco_id")


def export_text_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The repaired corpus as the lines of its keyed text files.

    The files are written to ``out_dir``, else to a new folder under the session's checkpoint
    folder if it has one, and read back; a difference stops the job.
    """
    # Eleven files read the same three tables.
    fixed = repaired(spark, tables_dir)
    c = C.Corpus(materialize(fixed.recordings), materialize(fixed.speakers), materialize(fixed.utterances))
    plain = C.Corpus(c.recordings.filter(~F.col("reco_id").rlike(r"\s")), c.speakers.filter(~F.col("spk_id").rlike(r"\s")),
                     c.utterances.filter(~_white_keys()))
    lines = materialize(archives.corpus_lines(plain))
    path = out_dir or (scratch_path(spark, "text-corpus") if checkpoint_dir(spark) else None)
    if path:
        archives.write_lines(lines, path)
        if not archives.unlike_lines(lines, path).isEmpty():
            raise RuntimeError(f"the files in {path} differ from the corpus")
    return lines


def corpus_key_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on one side only of the utterance-recording and utterance-speaker relations."""
    return C.key_diff(corpus_of(spark, tables_dir))


def common_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording keys present in recordings, utterances and activity tracks."""
    t = Tables(spark, tables_dir)
    return C.common_keys(t.recordings.select("reco_id"), t.utterances.select("reco_id"),
                         t.activity_tracks.select("reco_id"))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One utterance row per key, with row counts and conflicts, sorted by key."""
    return C.dedup_by_key(Tables(spark, tables_dir).utterances).orderBy("utt_id")


def speaker_utterance_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speaker to sorted utterance keys."""
    return C.group_by_speaker(Tables(spark, tables_dir).utterances)


def ungroup_speaker_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speaker lists turned back into (utt_id, spk_id) rows."""
    return C.ungroup_speakers(speaker_utterance_lists(spark, tables_dir))


def segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total hours, mean, longest and shortest segment."""
    return C.segment_stats(Tables(spark, tables_dir).utterances)


def combine_corpora(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Union of the source corpora (one per corpus_dir), repaired, with each utterance's corpus.

    With ``out_dir`` the combined recordings, speakers and utterances are written too.
    """
    fixed = repaired(spark, tables_dir)
    if out_dir:
        _store(fixed, out_dir)
    return fixed.utterances.join(fixed.recordings.select("reco_id", "corpus_dir"), "reco_id").select(
        "utt_id", "spk_id", "reco_id", "start", "end", "text", "corpus_dir")


def upsert_corpus(stored: C.Corpus, incoming: C.Corpus) -> C.Corpus:
    """Merge a later corpus into a stored combined one: union, then the same repair."""
    return C.repair(C.Corpus(stored.recordings.unionByName(incoming.recordings, allowMissingColumns=True),
                             stored.speakers.unionByName(incoming.speakers, allowMissingColumns=True),
                             stored.utterances.unionByName(incoming.utterances, allowMissingColumns=True)))


def rekey_corpus(spark: SparkSession, tables_dir: str, utt_prefix: str = "sp1.1-",
                 spk_prefix: str = "sp1.1-", utt_suffix: str = "", spk_suffix: str = "") -> DataFrame:
    """Repaired utterances under new keys with lineage to the original id."""
    u = C.rekey(repaired(spark, tables_dir).utterances, utt_prefix, spk_prefix, utt_suffix, spk_suffix)
    return u.select("utt_id", "spk_id", "reco_id", "source_utt_id")


def expand_variants(spark: SparkSession, tables_dir: str,
                    variants: tuple[str, ...] = ("origin", "speed 1.1")) -> DataFrame:
    """One keyed copy of the repaired corpus per perturbation variant."""
    return C.expand_variants(repaired(spark, tables_dir).utterances, list(variants))


def speed_perturb_corpus(spark: SparkSession, tables_dir: str, factor: float = 1.1) -> DataFrame:
    """Speed-perturbed copy: times and durations divided by the factor, prefixed keys."""
    return C.speed_perturb(repaired(spark, tables_dir).utterances, factor)


def retime_segments(spark: SparkSession, tables_dir: str, factor: float = 1.1) -> DataFrame:
    """Segments laid end to end from zero per recording after a speed change."""
    return C.retime(repaired(spark, tables_dir).utterances, factor)


def rebase_paths(spark: SparkSession, tables_dir: str, old: str = "audio/",
                 new: str = "store/v2/audio/") -> DataFrame:
    """Recording paths moved from one storage prefix to another."""
    r = Tables(spark, tables_dir).recordings.distinct()
    return C.rebase(r, "audio_path", old, new).select("reco_id", "audio_path")


def restrict_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repaired utterances of the listed (female) speakers.

    With ``out_dir`` they are written too, with their speakers and recordings.
    """
    listed = Tables(spark, tables_dir).speakers.filter(F.col("gender") == "f").select("spk_id")
    kept = restrict_corpus_tables(repaired(spark, tables_dir), listed)
    if out_dir:
        _store(kept, out_dir)
    return kept.utterances.select(
        "utt_id", "spk_id", "reco_id", "start", "end", "text")


def restrict_corpus_tables(c: C.Corpus, speakers: DataFrame) -> C.Corpus:
    """Keep listed speakers and cascade to their utterances and the recordings still used."""
    utts = C.keep_keys(c.utterances, speakers, "spk_id")
    return C.Corpus(C.keep_keys(c.recordings, utts.select("reco_id"), "reco_id"),
                    C.keep_keys(c.speakers, utts.select("spk_id"), "spk_id"), utts)


def restrict_by_key_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utterance rows whose key starts with a listed (male speaker) prefix."""
    t = Tables(spark, tables_dir)
    prefixes = t.speakers.filter(F.col("gender") == "m").select("spk_id")
    return C.restrict_by_prefix(t.utterances, prefixes).select("utt_id", "spk_id", "reco_id", "text")


def filter_by_key_list(spark: SparkSession, tables_dir: str, exclude: bool = False) -> DataFrame:
    """Utterance rows whose recording is (or with exclude, is not) in the activity tracks."""
    t = Tables(spark, tables_dir)
    return C.keep_keys(t.utterances, t.activity_tracks.select("reco_id"), "reco_id", exclude).select(
        "utt_id", "spk_id", "reco_id", "start", "end", "text")


def route_by_key_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Utterance rows sent to one output per keyword that hit them."""
    t = Tables(spark, tables_dir)
    lists = t.keyword_hits.select(F.col("kw_id").alias("job"), "utt_id")
    routed = C.route_by_lists(t.utterances, lists, "utt_id").select("job", "utt_id", "text")
    if out_dir:
        routed.write.partitionBy("job").parquet(out_dir)
    return routed


def replicate_corpus(spark: SparkSession, tables_dir: str, n: int = 2, prefix: str = "rvb",
                     include_original: bool = False) -> DataFrame:
    """Numbered copies of the repaired corpus under prefixed keys."""
    return C.replicate(repaired(spark, tables_dir).utterances, n, prefix, include_original)


# ---- orders, subsets and splits -------------------------------------------------

def _repaired_utts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repaired(spark, tables_dir).utterances


def shuffle_rows(spark: SparkSession, tables_dir: str, seed=0) -> DataFrame:
    """Seeded permutation of the repaired utterances."""
    return ordering.seeded_positions(_repaired_utts(spark, tables_dir), "utt_id", seed)


def sample_shards(spark: SparkSession, tables_dir: str, ratio: float = 0.5, seed=777) -> DataFrame:
    """Exactly floor(N x ratio) seeded feature shards among origin and speed shards."""
    variant, shard = shard_fields("shard_dir")
    units = (Tables(spark, tables_dir).features.select(variant.alias("v"), shard.alias("shard"))
             .filter((F.col("v") == "origin") | F.col("v").rlike(r"^speed[0-9.]+$"))
             .select("shard").filter(F.col("shard").isNotNull()).distinct())
    return splits.sample_units(units, "shard", ratio, seed)


def take_head_tail(spark: SparkSession, tables_dir: str, n: int = 1000, quiet: bool = False) -> DataFrame:
    """The first and last n repaired utterances in key order."""
    return splits.head_tail(_repaired_utts(spark, tables_dir), "utt_id", n, quiet)


def take_spread(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """n utterances spread over the key order by deterministic halving."""
    keys = _repaired_utts(spark, tables_dir).select("utt_id")
    ranked = global_rank(keys, ["utt_id"], "position")
    total = ranked.count()
    return ordering.take_spread(ranked, "position", total, n).select("utt_id", "position")


def take_shortest(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n feature keys with fewest frames (top-k)."""
    f = Tables(spark, tables_dir).features.filter(F.col("feats").isNotNull())
    cand = f.groupBy("utt_id").agg(F.max(F.size("feats")).cast("int").alias("n_frames"))
    return cand.orderBy("n_frames", "utt_id").limit(n)


def take_per_speaker(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Up to n evenly spaced utterances per speaker."""
    return splits.per_speaker(_repaired_utts(spark, tables_dir), n)


def take_speakers(spark: SparkSession, tables_dir: str, n: int = 5000, seed=0) -> DataFrame:
    """Whole seeded speakers until the utterance total reaches n."""
    return splits.take_speakers(_repaired_utts(spark, tables_dir), n, seed)


def holdout_by_utterance(spark: SparkSession, tables_dir: str, percent: float = 10) -> DataFrame:
    """Train / held-out split at the speaker boundary below the utterance cut."""
    return splits.holdout_by_utterance(_repaired_utts(spark, tables_dir), percent)


def holdout_by_speaker(spark: SparkSession, tables_dir: str, percent: float = 10, seed=777) -> DataFrame:
    """floor(S x percent / 100) seeded speakers held out with all their utterances."""
    return splits.holdout_by_speaker(_repaired_utts(spark, tables_dir), percent, seed)


def split_even(spark: SparkSession, tables_dir: str, k: int = 16) -> DataFrame:
    """k contiguous shards of the key order; the first N mod k one larger."""
    keys = _repaired_utts(spark, tables_dir).select("utt_id")
    ranked = global_rank(keys, ["utt_id"], "_pos")
    n = ranked.count()
    return ordering.split_even(ranked, "_pos", n, k).select("utt_id", "shard")


def split_by_speaker(spark: SparkSession, tables_dir: str, k: int = 16,
                     out_dir: str | None = None) -> DataFrame:
    """k shards of whole speakers, boundaries moved while that evens neighbouring sizes.

    With ``out_dir`` the corpus of each shard is written: its utterances, speakers and
    recordings, each in a folder with one sub-folder per shard.
    """
    c = repaired(spark, tables_dir)
    out = splits.split_by_speaker(c.utterances, k)
    if out_dir:
        shards = materialize(c.utterances.join(out.select("utt_id", "shard"), "utt_id"))
        parts = {"utterances": shards,
                 "speakers": c.speakers.join(shards.select("spk_id", "shard").distinct(), "spk_id"),
                 "recordings": c.recordings.join(shards.select("reco_id", "shard").distinct(), "reco_id")}
        for name, rows in parts.items():
            rows.write.partitionBy("shard").parquet(os.path.join(out_dir, name))
    return out


def assign_batches(spark: SparkSession, tables_dir: str, size: int = 128, last: str = "pad") -> DataFrame:
    """Mini-batches over distinct feature keys in byte order."""
    keys = Tables(spark, tables_dir).features.select("utt_id").distinct()
    return splits.assign_batches(keys, "utt_id", size, last)


def approx_segment_length_quantiles(spark: SparkSession, tables_dir: str,
                                    qs: tuple[float, ...] = (0.01, 0.1, 0.5, 0.9, 0.99)) -> DataFrame:
    """One-pass approximate quantiles of segment length (rank error well under 1%)."""
    seg = _repaired_utts(spark, tables_dir).filter(
        F.col("end").isNotNull() & (F.col("end") > F.col("start"))).select(
        ((C.centiseconds("end") - C.centiseconds("start")) / 100.0).alias("len"))
    agg = seg.agg(F.percentile_approx("len", list(qs), 10000).alias("v"),
                  F.count(F.lit(1)).alias("n"))
    rows = agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("v").alias("length"))).alias("z"), "n")
    return rows.filter(F.col("n") > 0).select(F.col("z.q").alias("q"), F.col("z.length").alias("length"),
                                              F.col("n").cast("long").alias("n_segments"))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct transcript tokens per language and overall (HyperLogLog++)."""
    u = Tables(spark, tables_dir).utterances.filter(F.col("text").isNotNull())
    toks = u.select("lang", F.explode(whitespace_tokens("text")).alias("tok"))
    per_lang = toks.groupBy("lang").agg(F.approx_count_distinct("tok", rsd).alias("distinct_tokens"))
    overall = toks.agg(F.approx_count_distinct("tok", rsd).alias("distinct_tokens"))
    return per_lang.select(F.col("lang").alias("grp"), F.col("distinct_tokens").cast("long")).unionByName(
        overall.select(F.lit("all").alias("grp"), F.col("distinct_tokens").cast("long")))


def _matrices_by_speaker(t: Tables) -> DataFrame:
    """Key, frame count, fingerprint and speaker of every usable matrix whose speaker is known."""
    summary = lab.feature_summary(t.features).filter(
        (~F.col("all_null")) & (~F.col("has_nan")) & F.col("n_frames").isNotNull())
    spk = t.utterances.groupBy("utt_id").agg(F.min("spk_id").alias("spk_id")).withColumnRenamed(
        "utt_id", "_base")
    return (summary.withColumn("_base", base_utterance("utt_id")).join(spk, "_base")
            .withColumn("spk_key", F.concat(variant_prefix("utt_id"), F.col("spk_id")))
            .select("utt_id", "n_frames", "fp", "copies", "spk_key"))


def speaker_cmvn_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per speaker-variant frame counts and per-bin sums and squares of static features."""
    t = Tables(spark, tables_dir)
    keys = _matrices_by_speaker(t).filter(F.col("n_frames") > 0)
    m = feat_ops.moments(t.features, keys, with_deltas=False, by="spk_key")
    return m.select("spk_key", "bin", "n", "sum", "sumsq")


def append_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable matrix with its speaker's mean frame appended to each frame."""
    t = Tables(spark, tables_dir)
    means = speaker_cmvn_stats(spark, tables_dir).groupBy("spk_key").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("bin", (F.col("sum") / F.col("n")).cast("float").alias("mean")))),
        lambda b: b["mean"]).alias("vector"))
    mats = lab.chosen_matrices(t.features, _matrices_by_speaker(t)).select("utt_id", "feats", "spk_key")
    # A matrix without frames needs no vector, and its speaker may have none.
    framed = feat_ops.append_vectors(mats.filter(F.size("feats") > 0).join(means, "spk_key"), lab.FEATURE_DIM)
    return framed.select("utt_id", "feats").union(mats.filter(F.size("feats") == 0).select("utt_id", "feats"))
