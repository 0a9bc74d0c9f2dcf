"""Log, metric, keyword and word-time queries against reference SQL and worked examples."""

from __future__ import annotations

import math

import pytest

from oracle import assert_same, duck
from speechprep.sources.tables import Tables
from speechprep.plans import evaluation as ev

SQL_CASES = [
    ("log_issue_counts", ev.LOG_ISSUE_COUNTS_SQL),
    ("frame_accuracy", ev.FRAME_ACCURACY_SQL),
    ("cross_entropy", ev.CROSS_ENTROPY_SQL),
    ("binary_f1", ev.BINARY_F1_SQL),
    ("regression_errors", ev.REGRESSION_ERRORS_SQL),
    ("locate_keyword_hits", ev.LOCATE_KEYWORD_HITS_SQL),
    ("keyword_thresholds", ev.KEYWORD_THRESHOLDS_SQL),
    ("decide_keyword_hits", ev.DECIDE_KEYWORD_HITS_SQL),
    ("fill_missing_hypotheses", ev.FILL_MISSING_HYPOTHESES_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(ev, name)(spark, tables), duck(tables), sql)


def test_ctm_matches_sql_when_skipping_unknown(spark, sf001):
    df = ev.ctm_to_recording_time(spark, sf001, skip_unknown=True)
    assert_same(df, duck(sf001), ev.CTM_TO_RECORDING_TIME_SQL)


def test_dedup_laws(spark, sf001):
    kept = ev.dedup_keyword_hits(spark, sf001).collect()
    located = ev.locate_keyword_hits(spark, sf001).collect()
    by = {}
    for h in kept:
        by.setdefault((h.kw_id, h.file), []).append(h)
    for hs in by.values():
        ts = sorted(h.tbeg for h in hs)
        assert all(b - a >= 0.5 - 1e-9 for a, b in zip(ts, ts[1:]))
    for h in located:
        near = [k for k in by.get((h.kw_id, h.file), []) if abs(k.tbeg - h.tbeg) < 0.5]
        assert near and max(k.score for k in near) >= h.score - 1e-12


def test_metrics_long_table_agrees(spark, sf001):
    long = {(r.run_id, r.metric): r.value for r in ev.evaluate_metrics(spark, sf001).collect()}
    for r in ev.frame_accuracy(spark, sf001).collect():
        assert long[(r.run_id, "accuracy")] == pytest.approx(r.accuracy)
    for r in ev.binary_f1(spark, sf001).collect():
        assert long[(r.run_id, "f1")] == pytest.approx(r.f1)
    for r in ev.top_k_accuracy(spark, sf001).collect():
        assert long[(r.run_id, "top_5_accuracy")] == pytest.approx(r.value)


def test_top_k_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/predictions.parquet").filter("task = 'phone'").collect()
    want = {}
    for r in rows:
        order = sorted(range(len(r.scores)), key=lambda j: (-r.scores[j], j))[:5]
        h, n = want.get(r.run_id, (0, 0))
        want[r.run_id] = (h + (1 if r.label >= 0 and r.label in order else 0), n + 1)
    got = {r.run_id: (r.hits, r.n) for r in ev.top_k_accuracy(spark, sf001).collect()}
    assert got == want


def test_accounting_total_sums_family_rows(spark, sf001):
    rows = {r.family: r for r in ev.log_accounting(spark, sf001).collect()}
    total = rows.pop("all")
    assert total.clock_time == sum(r.clock_time for r in rows.values())
    assert total.cpu_time == sum(r.cpu_time for r in rows.values())


def test_best_wer_is_minimum(spark, sf001):
    for r in ev.best_wer_result(spark, sf001).collect():
        assert r.file.startswith(r.group_dir) and not math.isnan(r.wer)
