"""Lattices, sentence costs, word errors and keyword scores on small made-up input and the given tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from speechprep.operators import features, lattices, scoring
from speechprep.plans import export, recognition
from speechprep.sources.tables import Tables

# A made-up archive: a good lattice, one with a node at two times, one out of order, one unreadable.
ARCHIVE = """utt-1
0 1 hello 1.5,20,7_7_7
0 1 <eps> 0.5,30,8_8_8
1 2 world 2,10,9_9
1 3 there
2 1,5,4_4
3

utt-2
0 1 a 1,1,5
0 1 b 1,1,5_5
1

utt-3
4 5 a 1,1,5

utt-4
0 1 a x,1,5
1
"""


@pytest.fixture
def archive(spark):
    lines = [("lat.1", i, line) for i, line in enumerate(ARCHIVE.split("\n"), 1)]
    return lattices.read_lattices(spark.createDataFrame(lines * 2, "file string, line_no int, line string"))


@pytest.mark.parametrize("chunk", [3, 4096])
def test_lattice_parts(spark, monkeypatch, chunk):
    monkeypatch.setattr(lattices, "LINES_PER_CHUNK", chunk)
    lines = [("lat.1", i, line) for i, line in enumerate(ARCHIVE.split("\n"), 1)]
    table = spark.createDataFrame(lines, "file string, line_no int, line string")
    rows = {r.utt_id: r for r in lattices.lattice_parts(lattices.read_lattices(table)).collect()}
    assert [rows[f"utt-{i}"].error for i in range(1, 5)] == [
        None, "node 1 is reached at different times", "node 4 is used before it is reached", "unreadable line 18"]
    good = rows["utt-1"]
    assert good.line_no == 1
    assert [(n.node, round(n.time, 2)) for n in good.nodes] == [(0, 0.0), (1, 0.03), (2, 0.05), (3, 0.03), (4, 0.07)]
    assert [tuple(x) for x in good.links] == [
        (0, 1, "hello", -20.0, -1.5), (0, 1, "!NULL", -30.0, -0.5), (1, 2, "world", -10.0, -2.0), (1, 3, "there", -0.0, -0.0),
        (2, 4, "!NULL", -5.0, -1.0), (3, 4, "!NULL", -0.0, -0.0)]


def test_words_in_nodes(archive):
    good = lattices.lattice_parts(archive, word_to_node=True).filter("utt_id = 'utt-1'").first()
    assert len(good.nodes) == 5 + 4 and len(good.links) == 2 * 4 + 2


def test_times_of_given_lattices(spark, sf001):
    parts = recognition.lattice_tables(spark, sf001).collect()
    times = {(r.file, r.line_no, r.node): r.time for r in parts if r.part == "node"}
    assert all(times[r.file, r.line_no, r.target] >= times[r.file, r.line_no, r.source] for r in parts if r.part == "link")


def test_best_paths_equal_all_paths():
    rng = random.Random(7)
    rows = [{"source": a, "target": b, "word": rng.choice(["x", "y", "<eps>"]), "graph": rng.random(), "acoustic": rng.random()}
            for a, b in itertools.combinations(range(6), 2) for _ in range(rng.randint(0, 2))]
    rows = [r for r in rows if r["source"] == 0 or any(q["target"] == r["source"] for q in rows)]
    rows.append({"source": 5, "target": None, "word": None, "graph": 0.5, "acoustic": 0.1})

    def walk(node, cost, words):
        for r in rows:
            if r["source"] == node:
                total = cost + r["graph"] + 0.1 * r["acoustic"]
                said = words + [r["word"]] * (r["word"] not in (None, "<eps>"))
                if r["target"] is None:
                    yield total, said
                else:
                    yield from walk(r["target"], total, said)
    every = sorted(walk(0, 0.0, []))
    found = lattices.best_paths(rows, 10, 0.1)
    assert np.allclose([c for c, _ in found], [c for c, _ in every[:10]])
    assert [w for _, w in found] == [w for _, w in every[:10]]
    assert len(lattices.best_paths(rows, 10**6, 0.1)) == len(every)


def test_word_errors_equal_edit_distance(spark):
    rng = random.Random(3)
    pairs = [("".join(rng.choices("abc", k=rng.randint(0, 9))), "".join(rng.choices("abc", k=rng.randint(0, 9)))) for _ in range(200)]
    distance = spark.createDataFrame(pairs, "a string, b string").select(F.levenshtein("a", "b")).collect()
    assert [scoring.word_errors(list(a), list(b)) for a, b in pairs] == [r[0] for r in distance]


def test_errors_add_up(spark, sf001):
    rows = {r.spk_id: r for r in recognition.score_hypotheses(spark, sf001).collect()}
    for name in ("n_utts", "n_wrong_utts", "n_words", "errors"):
        assert rows["*"][name] == sum(r[name] for k, r in rows.items() if k != "*")
    made = spark.createDataFrame([("s", "Été x", ["été", "x"]), ("s", "a b", None), ("t", "", ["a"])],
                                 "spk_id string, text string, hypothesis array<string>")
    got = {r.spk_id: tuple(r)[1:] for r in scoring.error_rates(scoring.utterance_errors(made)).collect()}
    assert got == {"s": (2, 1, 4, 2, 50.0), "t": (1, 1, 0, 1, None), "*": (3, 2, 4, 3, 75.0)}


def test_keyword_scores(spark, sf001):
    texts = spark.createDataFrame([("u1", "a A a b"), ("u2", "b"), ("u3", None)], "utt_id string, text string")
    places = scoring.keyword_occurrences(texts, {"k1": ["a", "a"], "k2": ["b"], "k3": ["c"]})
    assert {tuple(r) for r in places.collect()} == {("u1", "k1", 2), ("u1", "k2", 1), ("u2", "k2", 1)}
    hits = spark.createDataFrame([("u1", "k1"), ("u2", "k1"), ("u2", "k2"), ("u2", "k2")], "utt_id string, kw_id string")
    listed = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "kw_id string")
    rows = {r.kw_id: r for r in scoring.term_weighted_values(places, hits, listed, 102.0, beta=10).collect()}
    assert tuple(rows["k1"])[1:5] == (2, 1, 1, 1) and rows["k1"].twv == pytest.approx(1 - 0.5 - 0.1)
    assert tuple(rows["k2"])[1:5] == (2, 1, 1, 1) and tuple(rows["k3"])[1:] == (0, 0, 0, 0, None)
    assert tuple(rows["*"])[1:5] == (4, 2, 2, 2) and rows["*"].twv == pytest.approx(0.4)
    assert recognition.score_keyword_search(spark, sf001).filter("kw_id = '*'").count() == 1


def test_only_louder_frames_count(spark, sf001):
    loud, low = [3.0, 3.0], [1.0, 1.0]
    calls = spark.createDataFrame([("a", [loud, low, low, loud], [low, loud, low]), ("b", [low], None), ("c", None, None), ("d", [], None)],
                                  "reco_id string, feats array<array<float>>, other array<array<float>>")
    got = {(r.reco_id, r.bin): tuple(r)[2:] for r in features.louder_frames(calls, dim=2).collect()}
    assert got == {("a", 0): (2, 6.0, 18.0), ("a", 1): (2, 6.0, 18.0), ("b", 0): (1, 1.0, 1.0), ("b", 1): (1, 1.0, 1.0)}
    given = Tables(spark, sf001).call_features.filter("size(feats) > 0").select("reco_id").distinct().count()
    assert export.two_channel_moments(spark, sf001).select("reco_id").distinct().count() == given
