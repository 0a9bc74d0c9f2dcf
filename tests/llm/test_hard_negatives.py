"""Hard negatives against a full ranking of all rows for every anchor."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from speechprep.llm import hard_negatives

ROWS = "label int, id bigint, vector array<float>, is_anchor string, score string"

LARGEST = 2**63 - 1


def ranked(rows):
    known = [(i, label, [math.floor(256 * x) for x in v]) for label, i, v, *_ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in [r for r in known if r[0] % 10 == 0]:
        scored = sorted((-max(-LARGEST, min(LARGEST, sum(a * b for a, b in zip(vector, v, strict=False)))), i, other)
                        for i, other, v in known if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(close[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = random.Random(block)
    rows = [(rng.randint(0, 2), i, [round(rng.gauss(25, 40)) / 128 for _ in range(4)], "a", "b") for i in range(-40, 160)]
    rows += [(1, i, [0.5, 0.5, 0.5, 0.5], "a", "b") for i in range(200, 230)]        # many ties
    rows += [(2, i, [0.0, 0.0, 0.0, 0.0], "a", "b") for i in range(230, 250)]        # scores of zero
    rows += [(None, 300, [1.0] * 4, "a", "b"), (1, 310, None, "a", "b"), (1, 320, [1.0, None, 1.0, 1.0], "a", "b"),
             (1, 330, [math.nan] * 4, "a", "b"), (1, None, [1.0] * 4, "a", "b"), (0, 340, [1.0], "a", "b"),
             (0, 350, [2.0**40] * 4, "a", "b")]                                         # beyond 64 bits
    table = spark.createDataFrame(rows + rows[:20], ROWS)
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()))
    assert len(got) > 100 and got == ranked(rows)
    assert hard_negatives.mine_hard_negatives(table.filter("false"), F.col("id") % 10 == 0).count() == 0
