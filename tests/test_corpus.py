"""Corpus queries against reference SQL, plus laws of the seeded and sequential ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from speechprep.operators import corpus as C
from speechprep.plans import corpus

SQL_CASES = [
    ("repair_corpus", corpus.REPAIR_CORPUS_SQL),
    ("dedup_by_key", corpus.DEDUP_BY_KEY_SQL),
    ("corpus_key_diff", corpus.CORPUS_KEY_DIFF_SQL),
    ("common_keys", corpus.COMMON_KEYS_SQL),
    ("speaker_utterance_lists", corpus.SPEAKER_UTTERANCE_LISTS_SQL),
    ("ungroup_speaker_lists", corpus.UNGROUP_SPEAKER_LISTS_SQL),
    ("segment_stats", corpus.SEGMENT_STATS_SQL),
    ("rebase_paths", corpus.REBASE_PATHS_SQL),
    ("filter_by_key_list", corpus.FILTER_BY_KEY_LIST_SQL),
    ("route_by_key_lists", corpus.ROUTE_BY_KEY_LISTS_SQL),
    ("restrict_by_key_prefix", corpus.RESTRICT_BY_KEY_PREFIX_SQL),
    ("rekey_corpus", corpus.REKEY_CORPUS_SQL),
    ("expand_variants", corpus.EXPAND_VARIANTS_SQL),
    ("replicate_corpus", corpus.REPLICATE_CORPUS_SQL),
    ("speed_perturb_corpus", corpus.SPEED_PERTURB_CORPUS_SQL),
    ("retime_segments", corpus.RETIME_SEGMENTS_SQL),
    ("restrict_corpus", corpus.RESTRICT_CORPUS_SQL),
    ("combine_corpora", corpus.COMBINE_CORPORA_SQL),
    ("split_even", corpus.SPLIT_EVEN_SQL),
    ("take_head_tail", corpus.TAKE_HEAD_TAIL_SQL),
    ("take_per_speaker", corpus.TAKE_PER_SPEAKER_SQL),
    ("holdout_by_utterance", corpus.HOLDOUT_BY_UTTERANCE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(corpus, name)(spark, tables), duck(tables), sql)


def test_repair_is_idempotent(spark, odd):
    once = corpus.repaired(spark, odd)
    twice = C.repair(once)
    a = sorted(map(tuple, once.utterances.collect()))
    b = sorted(map(tuple, twice.utterances.collect()))
    assert a == b


def test_validate_finds_planted_rules(spark, odd):
    rules = {r.rule for r in corpus.validate_corpus(spark, odd).collect()}
    for rule in ["dup_key", "unknown_recording", "missing_text",
                 "forbidden_token", "bad_segment", "bad_warp"]:
        assert rule in rules


def test_validate_rules_on_built_rows(spark):
    reco = spark.createDataFrame(
        [("r1", "c", "a.wav", "f1", "1", False, 16000, 1, 3.0),
         ("r2", "c", "b.wav", None, "C", False, 16000, 1, 0.0)],
        "reco_id string, corpus_dir string, audio_path string, file string, channel string, "
        "far_field boolean, sample_rate int, n_channels int, duration double")
    spk = spark.createDataFrame([("s1", "x", 1.0, -1.0), ("s9", None, 2.0, -1.0)],
                                "spk_id string, gender string, warp double, angle double")
    utt = spark.createDataFrame(
        [("s1-r1-1", "s1", "r1", 0.0, -1.0, "a <s> b", None, None),
         ("s2-r1-2", "s2", "r1", 2.0, 1.0, "c", None, None)],
        "utt_id string, spk_id string, reco_id string, start double, end double, text string, "
        "lang string, duration double")
    got = {(r.rule, r.table, r.key) for r in C.validate(C.Corpus(reco, spk, utt)).collect()}
    assert ("bad_gender", "speakers", "s1") in got and ("bad_gender", "speakers", "s9") in got
    assert ("bad_warp", "speakers", "s9") in got and ("unused_speaker", "speakers", "s9") in got
    assert ("unknown_speaker", "utterances", "s2-r1-2") in got
    assert ("bad_segment", "utterances", "s2-r1-2") in got
    assert ("forbidden_token", "utterances", "s1-r1-1") in got
    assert ("side_one", "recordings", "r1") in got and ("bad_side", "recordings", "r2") in got
    assert ("bad_duration", "recordings", "r2") in got and ("unused_recording", "recordings", "r2") in got


def test_holdout_by_speaker_laws(spark, sf001):
    rows = corpus.holdout_by_speaker(spark, sf001).collect()
    spk = {}
    for r in rows:
        spk.setdefault(r.spk_id, set()).add(r.split)
    assert all(len(v) == 1 for v in spk.values())
    held = sum(1 for v in spk.values() if "heldout" in v)
    assert held == len(spk) * 10 // 100


def test_take_speakers_laws(spark, sf001):
    rows = corpus.take_speakers(spark, sf001, n=500).collect()
    counts = {r.spk_id: r.n for r in corpus.repair_corpus(spark, sf001).groupBy("spk_id")
              .agg(F.count("*").alias("n")).collect()}
    taken = {r.spk_id for r in rows}
    assert len(rows) == sum(counts[s] for s in taken)
    assert len(rows) >= min(500, sum(counts.values()))
    assert len(rows) < 500 + max(counts.values())


def test_split_by_speaker_laws(spark, sf001):
    rows = corpus.split_by_speaker(spark, sf001, k=4).collect()
    shard_of = {}
    sizes = {}
    for r in rows:
        shard_of.setdefault(r.spk_id, set()).add(r.shard)
        sizes[r.shard] = sizes.get(r.shard, 0) + 1
    assert all(len(v) == 1 for v in shard_of.values())
    order = sorted(shard_of, key=lambda s: s.encode())
    shards = [next(iter(shard_of[s])) for s in order]
    assert shards == sorted(shards) and set(shards) == set(range(4))


def test_batches_pad(spark, sf001):
    rows = corpus.assign_batches(spark, sf001, size=5).collect()
    n_keys = spark.read.parquet(f"{sf001}/features.parquet").select("utt_id").distinct().count()
    batches = {}
    for r in rows:
        batches.setdefault(r.batch_id, []).append(r)
    assert all(len(v) == 5 for v in batches.values())
    assert sum(1 for r in rows if not r.is_pad) == n_keys


def test_quantiles_and_distinct(spark, sf001):
    q = corpus.approx_segment_length_quantiles(spark, sf001).collect()
    assert [r.q for r in sorted(q, key=lambda r: r.q)] == [0.01, 0.1, 0.5, 0.9, 0.99]
    d = {r.grp: r.distinct_tokens for r in corpus.approx_distinct_words(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute("SELECT count(DISTINCT t) FROM (SELECT unnest(regexp_split_to_array(trim(text), '\\s+')) t "
                        "FROM utterances WHERE text IS NOT NULL) WHERE t <> ''").fetchone()[0]
    assert abs(d["all"] - exact) <= 0.05 * exact


def test_restricted_corpus_is_stored_whole(spark, sf001, tmp_path):
    kept = corpus.restrict_corpus(spark, sf001, str(tmp_path / "c")).collect()
    for name, key in [("recordings", "reco_id"), ("speakers", "spk_id"), ("utterances", "utt_id")]:
        stored = [r[key] for r in spark.read.parquet(str(tmp_path / "c" / name)).collect()]
        assert len(stored) == len(set(stored)) and set(stored) == {r[key] for r in kept}
