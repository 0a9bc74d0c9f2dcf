"""Small invented inputs at the edges of the rules for labels, keyword hits and catalogues."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from speechprep.operators import  labels
from speechprep.plans import corpus, evaluation, export
from speechprep.streaming import ingest

HITS = "kw_id string, file string, channel string, tbeg double, dur double, score double"


def test_repeated_and_unmapped_transition_ids(spark):
    classes = spark.createDataFrame([(5, 2), (5, 1), (900_000_000, 3), (-4, 7)], "transition_id int, class_id int")
    rows = spark.createDataFrame([("a", [5, 5, 6, 900_000_000, -4]), ("b", []), ("c", None)],
                                 "utt_id string, labels array<int>")
    mapped = labels.map_labels(rows, classes)
    assert {r.utt_id: r.classes for r in mapped.collect()} == {"a": [1, 1, None, 3, 7], "b": [], "c": None}
    counts = {r.class_id: r.frames for r in labels.label_class_counts(mapped).collect()}
    assert counts == {1: 2, 3: 1, 7: 1}


def test_ranked_hits_follow_the_keyword_numbers(spark, sf001):
    rows = evaluation.rank_keyword_hits(spark, sf001).collect()
    order = [(int(re.search(r"\d+$", r.kw_id)[0]), r["rank"]) for r in rows]
    assert order == sorted(order)


def test_replayed_batch_reads_older_versions_only(spark, odd, tmp_path):
    state = str(tmp_path)
    want = sorted(map(tuple, corpus.repair_corpus(spark, odd).select("utt_id", "text").collect()))
    ingest.corpus_ingest_stream(spark, odd, state)
    # A stop after the table was written and before the batch was noted as done.
    for name in os.listdir(f"{state}/progress/commits"):
        os.remove(f"{state}/progress/commits/{name}")
    again = ingest.corpus_ingest_stream(spark, odd, state)
    assert sorted(map(tuple, again.select("utt_id", "text").collect())) == want


def test_export_writes_reasons_and_resumes(spark, sf001, tmp_path):
    with pytest.raises(RuntimeError, match="over the budget"):
        export.run_training_export(spark, sf001, str(tmp_path / "strict"), max_bad=0.0)
    paths = export.run_training_export(spark, sf001, str(tmp_path / "out"), max_bad=0.5)
    examples, rejected = (spark.read.parquet(paths[p]) for p in ("examples", "quarantine"))
    stages = {r.stage: r.utterances for r in spark.read.parquet(paths["funnel"]).collect()}
    assert examples.count() == stages["final"]
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert examples.count() + rejected.count() == stages["unique"]
    before = sorted(os.listdir(paths["examples"]))
    assert export.run_training_export(spark, sf001, str(tmp_path / "out"), max_bad=0.5) == paths
    assert sorted(os.listdir(paths["examples"])) == before


def test_appended_vector_is_the_speakers_mean(spark, sf001):
    row = corpus.append_vector(spark, sf001).filter(F.size("feats") > 0).first()
    assert {len(frame) for frame in row.feats} == {80}
    assert len({tuple(frame[40:]) for frame in row.feats}) == 1
    tables = corpus.Tables(spark, sf001)
    keys = {r.utt_id: r.spk_key for r in corpus._matrices_by_speaker(tables).collect()}
    means = {r.bin: r["sum"] / r.n for r in corpus.speaker_cmvn_stats(spark, sf001).collect()
             if r.spk_key == keys[row.utt_id]}
    assert row.feats[0][40:] == pytest.approx([means[b] for b in range(40)], rel=1e-5)
