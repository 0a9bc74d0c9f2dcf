"""Streaming jobs end equal to their batch counterparts, also after a restart."""

from __future__ import annotations

import os
import tempfile

from speechprep.plans import corpus
from speechprep.streaming import ingest


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_corpus_stream_equals_repair(spark, odd):
    state = tempfile.mkdtemp(prefix="ingest-state-")
    got = ingest.corpus_ingest_stream(spark, odd, state)
    cols = ["utt_id", "spk_id", "reco_id", "start", "end", "text"]
    want = corpus.repair_corpus(spark, odd).select(*cols)
    assert _rows(got, cols) == _rows(want, cols)
    again = ingest.corpus_ingest_stream(spark, odd, state)
    assert _rows(again, cols) == _rows(want, cols)


def test_batches_store_only_changed_rows(spark, tmp_path):
    # An invented corpus that arrives in two files; the second corrects one utterance.
    columns = "utt_id string, spk_id string, reco_id string, start double, end double, text string, lang string, " \
              "duration double"
    first = [(f"u{i}", "s", "r1" if i else "r2", 0.0, 1.0, "b", "en", 1.0) for i in range(5)]
    spark.createDataFrame([("r1",)], "reco_id string").write.parquet(str(tmp_path / "recordings.parquet"))
    table, state = str(tmp_path / "utterances.parquet"), str(tmp_path / "state")
    for rows in (first, [("u3", "s", "r1", 0.0, 1.0, "a", "en", 1.0), first[4]]):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(table)
        store = ingest.run_corpus_ingest(spark, str(tmp_path), state)
    assert spark.read.parquet(f"{store}/v1/*").count() <= 2
    assert {r.utt_id: r.text for r in ingest.stored_utterances(spark, store).collect()} == {
        "u0": "b", "u1": "b", "u2": "b", "u3": "a", "u4": "b"}
    assert [r.utt_id for r in ingest.quarantined_utterances(spark, str(tmp_path), store).collect()] == ["u0"]
    spark.createDataFrame([("r2",)], "reco_id string").write.mode("append").parquet(str(tmp_path / "recordings.parquet"))
    assert ingest.quarantined_utterances(spark, str(tmp_path), store).isEmpty()


def test_log_stream_equals_batch_after_restart(spark, odd):
    from pyspark.sql import functions as F
    from speechprep.operators import logs
    from speechprep.sources.tables import Tables
    state = tempfile.mkdtemp(prefix="log-state-")
    first = ingest.log_issues_stream(spark, odd, state)
    cols = ["family", "hour", "warnings", "errors"]
    d = logs.dedup_lines(Tables(spark, odd).job_logs)
    want = (d.select(logs.issue_family().alias("family"), F.date_trunc("hour", "logged_at").alias("hour"),
                     logs.has_word(F.col("line"), "WARNING").alias("w"), logs.has_word(F.col("line"), "ERROR").alias("e"))
            .groupBy("family", "hour").agg(F.count_if("w").alias("warnings"), F.count_if("e").alias("errors"))
            .filter("warnings > 0 OR errors > 0"))
    assert _rows(first, cols) == _rows(want, cols)
    # A rerun with the same progress folder reads nothing new and keeps the counts.
    second = ingest.log_issues_stream(spark, odd, state)
    assert _rows(second, cols) == _rows(want, cols)
    assert os.path.isdir(os.path.join(state, "progress"))


def test_tables_stored_as_folders(spark, odd, tmp_path):
    for name in ("utterances", "recordings", "job_logs"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    cols = ["utt_id", "spk_id", "text"]
    got = ingest.corpus_ingest_stream(spark, str(tmp_path), tempfile.mkdtemp(prefix="ingest-state-"))
    assert _rows(got, cols) == _rows(corpus.repair_corpus(spark, odd), cols)
    counts = ["family", "hour", "warnings", "errors"]
    assert _rows(ingest.log_issues_stream(spark, str(tmp_path), tempfile.mkdtemp(prefix="log-state-")), counts) == _rows(
        ingest.log_issues_stream(spark, odd, tempfile.mkdtemp(prefix="log-state-")), counts)


def test_many_small_files_arrive_in_one_batch(spark, odd, tmp_path):
    for name in ("utterances", "job_logs"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(6).write.parquet(str(tmp_path / f"{name}.parquet"))
    store = ingest.run_corpus_ingest(spark, str(tmp_path), str(tmp_path / "ingest-state"))
    counts = ingest.run_log_issues(spark, str(tmp_path), str(tmp_path / "log-state"))
    assert os.listdir(store) == os.listdir(counts) == ["v0"]
