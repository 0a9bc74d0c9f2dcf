"""Training export queries against reference SQL and brute-force checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from speechprep.sources.tables import SCHEMAS, Tables
from speechprep.plans import corpus
from speechprep.operators import features as feat_ops
from speechprep.plans import export

SQL_CASES = [
    ("attach_labels", export.ATTACH_LABELS_SQL),
    ("inherit_variant_labels", export.INHERIT_VARIANT_LABELS_SQL),
    ("drop_unaligned", export.DROP_UNALIGNED_SQL),
    ("check_frame_counts", export.CHECK_FRAME_COUNTS_SQL),
    ("label_class_counts", export.LABEL_CLASS_COUNTS_SQL),
    ("label_priors", export.LABEL_PRIORS_SQL),
    ("export_funnel", export.EXPORT_FUNNEL_SQL),
    ("map_transition_labels", export.MAP_TRANSITION_LABELS_SQL),
    ("pair_feature_label_shards", export.PAIR_FEATURE_LABEL_SHARDS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(export, name)(spark, tables), duck(tables), sql)


def test_priors_sum_to_one(spark, sf001):
    p = export.label_priors(spark, sf001).agg(F.sum("prior"), F.count("*")).first()
    assert abs(p[0] - 1.0) < 1e-9 and p[1] == export.N_CLASSES


def test_drop_singletons(spark):
    counts = spark.createDataFrame([(0, 6), (1, 3), (2, 3)], "class_id int, frames long")
    from speechprep.operators.labels import label_priors
    got = {r.class_id: r.prior for r in label_priors(counts, 4).collect()}
    assert got == pytest.approx({0: 0.5, 1: 0.25, 2: 0.25, 3: 0.0})
    ones = spark.createDataFrame([(0, 6), (1, 1), (2, 3)], "class_id int, frames long")
    got = {r.class_id: r.frames for r in label_priors(ones, 4, drop_singletons=True).collect()}
    assert got == {0: 6, 1: 0, 2: 3, 3: 0}


def _brute_moments(spark, tables):
    keys = {r.utt_id for r in export.number_examples(spark, tables).collect()}
    mats = {}
    for r in spark.read.parquet(f"{tables}/features.parquet").collect():
        if r.utt_id in keys and r.feats is not None:
            mats[r.utt_id] = np.asarray(r.feats, dtype=np.float64)
    full = np.concatenate([feat_ops.deltas_np(m) for m in mats.values()])
    return full


def test_moments_and_normalizer(spark, sf001):
    full = _brute_moments(spark, sf001)
    got = export.feature_moments(spark, sf001).orderBy("channel", "bin").collect()
    assert len(got) == 120
    for r in got:
        j = r.channel * 40 + r.bin
        assert r.n == full.shape[0]
        assert r.sum == pytest.approx(full[:, j].sum(), rel=1e-9, abs=1e-6)
        assert r.sumsq == pytest.approx((full[:, j] ** 2).sum(), rel=1e-9)
    normed = export.normalize_features(spark, sf001).collect()
    allf = np.concatenate([np.asarray(r.feats, dtype=np.float64) for r in normed])
    assert np.allclose(allf.mean(axis=0), 0, atol=1e-4)
    assert np.allclose(allf.var(axis=0), 1, atol=1e-3)


def test_deltas_match_numpy(spark, sf001):
    rows = export.add_deltas(spark, sf001).collect()
    raw = {r.utt_id: r.feats for r in spark.read.parquet(f"{sf001}/features.parquet").collect()
           if r.feats}
    for r in rows:
        want = feat_ops.deltas_np(np.asarray(raw[r.utt_id], dtype=np.float64))
        assert np.allclose(np.asarray(r.feats, dtype=np.float64), want, atol=1e-4, equal_nan=True)


def test_one_frame_has_zero_deltas():
    x = np.arange(40, dtype=np.float64).reshape(1, 40)
    d = feat_ops.deltas_np(x)
    assert d.shape == (1, 120) and np.all(d[:, 40:] == 0)


def test_numbering_is_a_permutation_and_partition_free(spark, sf001):
    a = {r.utt_id: r.example_id for r in export.number_examples(spark, sf001).collect()}
    assert sorted(a.values()) == list(range(len(a)))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = {r.utt_id: r.example_id for r in export.number_examples(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    c = {r.utt_id: r.example_id for r in export.number_examples(spark, sf001, seed=5).collect()}
    assert c != a


def test_records_round_trip(spark, sf001, tmp_path):
    packed = export.write_training_records(spark, sf001)
    sizes = packed.select(F.length("payload").alias("n")).collect()
    assert all((s.n - 8) % (4 * 41) == 0 for s in sizes)
    back = export.fetch_records_by_index(spark, sf001, out_dir=str(tmp_path / "rec"))
    src = {r.example_id: r for r in export._examples_in_key_order(spark, sf001).collect()}
    got = back.collect()
    assert len(got) == len(src)
    for r in got:
        s = src[r.example_id]
        assert r.labels == s.labels, r.example_id
        assert r["index"] == r.example_id + 1
        assert np.allclose(np.asarray(r.feats), np.asarray(s.feats))
    one = export.fetch_records_by_index(spark, sf001, ids=[0], out_dir=str(tmp_path / "rec"))
    assert [r.example_id for r in one.collect()] == [0]


def test_chunks_tile_examples(spark, sf001):
    pieces = export.chunk_sequences(spark, sf001, lo=7, hi=13, seed=3).collect()
    by = {}
    for p in pieces:
        by.setdefault(p.utt_id, []).append(p)
    usable = {r.utt_id: r.n_frames for r in
              export._usable_keys(spark, sf001).select("utt_id", "n_frames").collect()}
    assert set(by) == set(usable)
    for k, ps in by.items():
        ps.sort(key=lambda p: p.piece)
        start = 0
        for i, p in enumerate(ps):
            assert p.start_frame == start and len(p.labels) == p.n_frames
            if i < len(ps) - 1:
                assert 7 <= p.n_frames <= 13
            start += p.n_frames
        assert start == usable[k]


def test_blocks_are_exact(spark, sf001):
    rows = export.assign_blocks(spark, sf001, size=7).collect()
    ids = sorted(r.example_id for r in rows)
    assert ids == list(range(len(ids)))
    for r in rows:
        assert r.block_id == r.example_id // 7 and r.block_pos == r.example_id % 7
    order = [r.utt_id for r in sorted(rows, key=lambda r: r.example_id)]
    assert order == sorted(order, key=lambda s: s.encode())


def test_frame_classifier_beats_the_majority(spark, sf001, tmp_path):
    got = export.train_frame_classifier(spark, sf001, out_dir=str(tmp_path / "model")).collect()
    held = {r.spk_id for r in spark.read.parquet(str(tmp_path / "model" / "heldout_speakers")).collect()}
    usable = {r.utt_id: r for r in export._usable_classes(spark, sf001).collect()}
    speakers = {k: k.split("_")[-1].rsplit("-", 2)[0] for k in usable}
    assert len(held) == len(set(speakers.values())) // 5
    truth = {(k, i): c for k, r in usable.items() if speakers[k] in held for i, c in enumerate(r.classes)}
    assert truth.keys() == {(r.utt_id, r.frame) for r in got} and len(got) == len(truth)
    right = sum(truth[r.utt_id, r.frame] == r.predicted for r in got) / len(got)
    report = spark.read.parquet(str(tmp_path / "model" / "report")).first()
    assert report.accuracy == pytest.approx(right) and right >= max(0.4, 1.5 * report.majority_accuracy)


def test_matrix_operators_on_odd_matrices(spark):
    rows = [("a", [[1.0, 2.0], [3.0, 5.0], [4.0, 9.0]]), ("b", None), ("c", []), ("d", [[7.0, 8.0]])]
    df = spark.createDataFrame(rows, "utt_id string, feats array<array<float>>").coalesce(1)
    deltas = {r.utt_id: r.feats for r in feat_ops.add_deltas(df).collect()}
    assert deltas["b"] is None and deltas["c"] == [] and deltas["d"] == [[7.0, 8.0, 0.0, 0.0, 0.0, 0.0]]
    assert [len(f) for f in deltas["a"]] == [6, 6, 6]
    assert deltas["a"][0][2] == pytest.approx((3 - 1 + 2 * (4 - 1)) / 10)
    spliced = {(r.utt_id, r.frame): r.context for r in feat_ops.splice_context(df, 1, 2).collect()}
    assert len(spliced) == 4 and spliced["d", 0] == [7.0, 8.0] * 4
    assert spliced["a", 1] == [1.0, 2.0, 3.0, 5.0, 4.0, 9.0, 4.0, 9.0]


def test_good_and_bad_features_are_stored_apart(spark, odd, tmp_path):
    q = export.quarantine_bad_features(spark, odd, max_fraction=1.0, out_dir=str(tmp_path / "q"))
    good, bad = (spark.read.parquet(str(tmp_path / "q" / name)) for name in ("good", "bad"))
    assert good.count() + bad.count() == Tables(spark, odd).features.count()
    assert {r.utt_id for r in bad.collect()} == {r.utt_id for r in q.filter("bad").collect()}


def test_matrices_without_frames_in_speaker_jobs(spark, tmp_path):
    feats = [("origin_s1-r1-0001", "d", [[1.0] * 40] * 2), ("origin_s1-r1-0002", "d", []), ("origin_s2-r1-0001", "d", [])]
    spark.createDataFrame(feats, "utt_id string, shard_dir string, feats array<array<float>>").write.parquet(
        str(tmp_path / "features.parquet"))
    utts = [(k[7:], k[7:9], "r1", 0.0, 1.0, "x", "en", 1.0) for k, *_ in feats]
    spark.createDataFrame(utts, SCHEMAS["utterances"]).write.parquet(str(tmp_path / "utterances.parquet"))
    stats = corpus.speaker_cmvn_stats(spark, str(tmp_path)).collect()
    assert {(r.spk_key, r.n, r["sum"]) for r in stats} == {("origin_s1", 2, 2.0)} and len(stats) == 40
    rows = {r.utt_id: r.feats for r in corpus.append_vector(spark, str(tmp_path)).collect()}
    assert [len(rows[k]) for k, *_ in feats] == [2, 0, 0] and len(rows[feats[0][0]][0]) == 80


def test_matrices_are_worked_on_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"i": range(1000)})
    parts = list(feat_ops.parts_of(iter([batch, batch.slice(0, 0)])))
    assert max(p.num_rows for p in parts) <= feat_ops.MATRICES_AT_ONCE
    assert [i for p in parts for i in p.column("i").to_pylist()] == list(range(1000))


def test_long_matrices_are_worked_on_one_at_a_time():
    batch = pa.RecordBatch.from_pydict({"payload": [bytes(3 << 20)] * 8})
    parts = list(feat_ops.parts_of(iter([batch])))
    assert [p.num_rows for p in parts] == [1] * 8
