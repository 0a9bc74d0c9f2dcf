"""Evaluation jobs: job-log summaries, model metrics, keyword search and word times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.operators import keywords as kws
from speechprep.operators import logs
from speechprep.operators import metrics as M
from speechprep.plans.corpus import REPAIRED_SQL, repaired
from speechprep.sources.resources import KEYWORDS, tokens_of
from speechprep.sources.tables import Tables

LOG_FAMILY_SQL = r"""regexp_replace(regexp_replace(file, '^(.*?)\.[0-9]+\.', '\1.*.'), '^(.*?)\.[0-9]+\.', '\1.*.')"""

LOG_ISSUE_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT file, line, logged_at FROM job_logs),
f AS (SELECT {LOG_FAMILY_SQL} AS family,
             regexp_matches(line, '(^|[^A-Za-z0-9_])WARNING([^A-Za-z0-9_]|$)') AS w,
             regexp_matches(line, '(^|[^A-Za-z0-9_])ERROR([^A-Za-z0-9_]|$)') AS e FROM d)
SELECT family, CAST(count(*) FILTER (WHERE w) AS BIGINT) AS warnings,
       CAST(count(*) FILTER (WHERE e) AS BIGINT) AS errors
FROM f GROUP BY family HAVING count(*) FILTER (WHERE w OR e) > 0
"""

FRAME_ACCURACY_SQL = """
WITH p AS (SELECT run_id, label, list_position(scores, list_max(scores)) - 1 AS am FROM predictions WHERE task = 'phone')
SELECT run_id, CAST(count(*) FILTER (WHERE label >= 0 AND am = label) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE label >= 0) AS BIGINT) AS n,
       CASE WHEN count(*) FILTER (WHERE label >= 0) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label >= 0 AND am = label)) / (count(*) FILTER (WHERE label >= 0))::DOUBLE END AS accuracy
FROM p GROUP BY run_id
"""

CROSS_ENTROPY_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN scores[label + 1] <= 0 THEN 'inf'::DOUBLE ELSE -ln(scores[label + 1]) END) AS value
FROM predictions WHERE task = 'phone' AND label >= 0 GROUP BY run_id
"""

BINARY_F1_SQL = """
WITH b AS (
  SELECT run_id, batch_id,
         count(*) FILTER (WHERE scores[2] > scores[1] AND label = 1) AS tp,
         count(*) FILTER (WHERE scores[2] > scores[1] AND label = 0) AS fp,
         count(*) FILTER (WHERE NOT (scores[2] > scores[1]) AND label = 1) AS fn
  FROM predictions WHERE task = 'vad' GROUP BY run_id, batch_id),
pr AS (SELECT run_id, CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS p,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0 END AS r FROM b)
SELECT run_id, CAST(count(*) AS BIGINT) AS n_batches,
       avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) AS f1
FROM pr GROUP BY run_id
"""

REGRESSION_ERRORS_SQL = """
WITH b AS (
  SELECT run_id, batch_id, avg(abs(target - scores[1])) AS mae, avg((target - scores[1]) ^ 2) AS mse,
         sqrt(avg((target - scores[1]) ^ 2)) AS rmse, avg(scores[1]) AS mo
  FROM predictions WHERE task = 'dur' AND target IS NOT NULL GROUP BY run_id, batch_id)
SELECT run_id, CAST(count(*) AS BIGINT) AS n_batches, avg(mae) AS mae, avg(mse) AS mse, avg(rmse) AS rmse,
       avg(mo) AS mean_output
FROM b GROUP BY run_id
"""

LOCATED_SQL = REPAIRED_SQL + """,
located AS (
  SELECT h.kw_id, ru.reco_id AS file, '1' AS channel,
         (round(ru.start * 100) + h.start_frame) / 100.0 AS tbeg,
         (h.end_frame - h.start_frame) / 100.0 AS dur, exp(-h.cost) AS score
  FROM keyword_hits h JOIN ru ON ru.utt_id = h.utt_id)
"""

LOCATE_KEYWORD_HITS_SQL = LOCATED_SQL + "SELECT * FROM located"

KEYWORD_THRESHOLDS_SQL = LOCATED_SQL + """
SELECT kw_id, sum(score) AS n_true,
       sum(score) / (36000 / 999.9 + sum(score) * (999.9 - 1) / 999.9) AS threshold
FROM located GROUP BY kw_id
"""

DECIDE_KEYWORD_HITS_SQL = LOCATED_SQL + """,
t AS (SELECT kw_id, sum(score) / (36000 / 999.9 + sum(score) * (999.9 - 1) / 999.9) AS th
      FROM located GROUP BY kw_id)
SELECT l.kw_id, file, tbeg, dur, score, CASE WHEN score > th THEN 'YES' ELSE 'NO' END AS decision,
       CASE WHEN (1 - th) * score + (1 - score) * th = 0 THEN score
            ELSE (1 - th) * score / ((1 - th) * score + (1 - score) * th) END AS norm_score,
       th AS threshold
FROM located l JOIN t USING (kw_id)
"""

CTM_TO_RECORDING_TIME_SQL = REPAIRED_SQL + """
SELECT coalesce(rr.file, ru.reco_id) AS file, coalesce(rr.channel, '1') AS channel,
       (round(w.start * 100) + round(ru.start * 100)) / 100.0 AS start, round(w.dur * 100) / 100.0 AS dur,
       w.word, w.conf,
       coalesce((round(w.start * 100) + round(ru.start * 100) + round(w.dur * 100)) > round(ru."end" * 100) + 1, false) AS past_end
FROM timed_words w JOIN ru ON ru.utt_id = w.utt_id LEFT JOIN rr ON rr.reco_id = ru.reco_id
"""

FILL_MISSING_HYPOTHESES_SQL = """
WITH refs AS (SELECT DISTINCT utt_id FROM utterances
              WHERE reco_id IN (SELECT u.reco_id FROM utterances u JOIN timed_words w ON w.utt_id = u.utt_id))
SELECT utt_id, channel, start, dur, word, conf, false AS is_fill FROM timed_words
UNION ALL
SELECT utt_id, '1', 0.0, 0.0, 'EMPTY_RECOGNIZED_PHRASE', NULL::DOUBLE, true FROM refs
WHERE utt_id NOT IN (SELECT utt_id FROM timed_words)
"""


# ---- logs ------------------------------------------------------------------------

def log_issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning and error lines per log family."""
    return logs.issue_counts(Tables(spark, tables_dir).job_logs)


def log_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU time, longest wall time and threads per log family, plus the total row."""
    return logs.accounting(Tables(spark, tables_dir).job_logs)


def best_wer_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest reported error rate per scoring folder with its report line."""
    return logs.best_error_rate(Tables(spark, tables_dir).job_logs)


# ---- metrics -----------------------------------------------------------------------

def _runs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return M.run_metrics(M.batch_partials(Tables(spark, tables_dir).predictions, k))


def frame_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled phone frames whose best class is the label, per run."""
    return M.frame_accuracy(_runs(spark, tables_dir))


def top_k_accuracy(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Share of phone rows whose label is among the k best classes, per run."""
    return M.top_k_accuracy(_runs(spark, tables_dir, k))


def binary_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-batch F1 of voice-activity predictions, per run."""
    return M.binary_f1(_runs(spark, tables_dir))


def regression_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-averaged MAE, MSE, RMSE and mean output of duration estimates, per run."""
    return M.regression_errors(_runs(spark, tables_dir))


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean negative log probability of the true phone class, per run."""
    return M.cross_entropy(_runs(spark, tables_dir))


def evaluate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric of every run from one scan, as (run_id, metric, value)."""
    return M.long_table(_runs(spark, tables_dir, 5), 5)


# ---- keyword search ------------------------------------------------------------

def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kws.locate(t.keyword_hits, repaired(spark, tables_dir).utterances)


def locate_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hits moved to recording time with scores."""
    return _located(spark, tables_dir)


def unknown_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of hits on utterances missing from the repaired corpus (the report)."""
    t = Tables(spark, tables_dir)
    return kws.unknown_hits(t.keyword_hits, repaired(spark, tables_dir).utterances).agg(
        F.count(F.lit(1)).alias("unknown_hits"))


def keyword_thresholds(spark: SparkSession, tables_dir: str, duration: float = 36000.0) -> DataFrame:
    """Per-keyword decision thresholds from the expected number of true hits."""
    return kws.thresholds(_located(spark, tables_dir), duration)


def dedup_keyword_hits(spark: SparkSession, tables_dir: str, tolerance: float = 0.5) -> DataFrame:
    """Located hits without near duplicates (best of each cluster)."""
    return kws.dedup(_located(spark, tables_dir), tolerance)


def _decided(spark: SparkSession, tables_dir: str, normalize: bool = True) -> DataFrame:
    loc = _located(spark, tables_dir)
    return kws.decide(loc, kws.thresholds(loc), normalize)


def decide_keyword_hits(spark: SparkSession, tables_dir: str, normalize: bool = True) -> DataFrame:
    """YES/NO per located hit against its keyword threshold, with normalised score."""
    return _decided(spark, tables_dir, normalize).select(
        "kw_id", "file", "tbeg", "dur", "score", "decision", "norm_score", "threshold")


def rank_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided hits in keyword order, ranked within keyword by normalised score."""
    r = kws.rank(_decided(spark, tables_dir)).orderBy(*kws.keyword_order(), "rank")
    return r.select("kw_id", "rank", "file", "tbeg", F.col("norm_score").alias("score"), "decision")


def cap_keyword_hits(spark: SparkSession, tables_dir: str, cutoff: int = 10) -> DataFrame:
    """Ranked hits with YES decisions beyond the cap turned into NO (score 0)."""
    r = kws.rank(_decided(spark, tables_dir)).withColumn("score", F.col("norm_score"))
    return kws.cap(r, cutoff).select("kw_id", "rank", "decision", "score")


def keyword_hit_list(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole keyword-search job: located, thresholded, decided (raw scores), ranked;
    written as one XML detection list when ``out_path`` is given."""
    ranked = kws.rank(_decided(spark, tables_dir, normalize=False))
    if out_path:
        keywords = tokens_of(Tables(spark, tables_dir).resource_lines, KEYWORDS).select(
            F.get(F.col("tokens"), 0).alias("kw_id")).filter(F.col("kw_id").isNotNull())
        kws.write_hit_list(ranked, keywords, out_path)
    return ranked.select("kw_id", "file", "channel", "tbeg", "dur", "score", "decision")


# ---- recognised words ------------------------------------------------------------

def ctm_to_recording_time(spark: SparkSession, tables_dir: str, skip_unknown: bool = False) -> DataFrame:
    """Recognised words in recording time with file and side."""
    c = repaired(spark, tables_dir)
    words = Tables(spark, tables_dir).timed_words
    if words.limit(1).count() == 0:
        raise RuntimeError("no recognised words")
    return kws.to_recording_time(words, c.utterances, c.recordings, skip_unknown)


def fill_missing_hypotheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hypotheses plus an empty-phrase row for each reference utterance without words."""
    t = Tables(spark, tables_dir)
    words = t.timed_words
    recos = t.utterances.join(words.select("utt_id").distinct(), "utt_id", "left_semi").select("reco_id")
    refs = t.utterances.join(recos.distinct(), "reco_id", "left_semi").select("utt_id")
    return kws.fill_missing(words, refs)
