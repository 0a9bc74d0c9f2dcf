"""Segmentation rules on worked examples and on the activity tracks."""

from __future__ import annotations

import math
import random
import numpy as np

from speechprep.operators import segments as S
from speechprep.plans import segmentation as seg

EXAMPLE = np.array([0] * 5 + [2] * 8 + [0] * 5 + [1] * 8 + [0] * 4, dtype=np.int8)


def test_worked_example_stages():
    assert S.runs(EXAMPLE) == [[5, 13], [18, 26]]
    assert S.pad([[5, 13], [18, 26]], 30, 16) == [[4, 14], [17, 27]]
    assert S.segment_track("r", EXAMPLE, "named") == [("r-004-014", 0.04, 0.14)]


def test_merge_and_split_rules():
    assert S.merge([[0, 10], [10, 20], [25, 30]], max_len=15) == [[0, 10], [10, 20], [25, 30]]
    assert S.merge([[0, 10], [10, 20], [20, 25]], max_len=25) == [[0, 25]]
    assert S.split([[0, 7000]], hard_max=3000) == [[0, 2333], [2333, 4666], [4666, 7000]]


def test_all_silence_gives_nothing():
    assert S.segment_track("r", np.zeros(50, dtype=np.int8), "named") == []


def test_spark_job_on_tracks(spark, sf001):
    named = seg.segment_recordings(spark, sf001).collect()
    runs = seg.activity_runs(spark, sf001).collect()
    tracks = {r.reco_id: np.asarray(r.classes, dtype=np.int8)
              for r in spark.read.parquet(f"{sf001}/activity_tracks.parquet").collect()}
    for r in runs:
        assert r.speech_frames == int(np.sum(tracks[r.reco_id][r.start_frame:r.end_frame] == 2))
    by = {}
    for r in named:
        by.setdefault(r.reco_id, []).append((r.start, r.end))
    for reco, segs in by.items():
        segs.sort()
        assert all(a[1] <= b[0] for a, b in zip(segs, segs[1:]))
        assert all(0 <= a < b <= len(tracks[reco]) / 100 for a, b in segs)
    assert sorted(named) == sorted(seg.finish_segments(spark, sf001).collect())


def test_padding_in_rounds_equals_single_frames():
    def slow(segs, n_frames, active, silence=0.2):
        segs, total = [list(s) for s in segs], sum(b - a for a, b in segs)
        target = math.floor(active / (1 - silence))
        while total < target:
            before = total
            for i, s in enumerate(segs):
                if total < target and s[0] > (segs[i - 1][1] if i else 0):
                    s[0], total = s[0] - 1, total + 1
                if total < target and s[1] < (segs[i + 1][0] if i + 1 < len(segs) else n_frames):
                    s[1], total = s[1] + 1, total + 1
            if total == before:
                break
        return segs
    rng = random.Random(4)
    for _ in range(300):
        cuts = sorted(rng.sample(range(400), 2 * rng.randint(1, 6)))
        segs = [[a, b] for a, b in zip(cuts[::2], cuts[1::2])]
        active, silence = sum(b - a for a, b in segs), rng.choice([0.1, 0.5, 0.9])
        assert S.pad(segs, 400, active, silence) == slow(segs, 400, active, silence)
