"""The conversation trie against a version that walks every prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from speechprep.llm.prefix_trie import conversation_trie, number_turns

TURNS = "turn bigint, role string, extra string, conv_id bigint, text string, node string"


def walked(rows, ids):
    """Every node by brute force, from rows in any order."""
    turns = defaultdict(list)
    for turn, role, _, conv, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple((r, t) for *_, r, t in sorted(turns[c])) for c in ids}
    members = defaultdict(list)
    for c in sorted(ids):
        for depth in range(len(whole[c]) + 1):
            members[whole[c][:depth]].append(c)
    found = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[:-1] == n for m in under)]
        ends = ",".join(str(c) for c in convs if whole[c] == node)
        found.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                      sum(len(m) == len(node) + 1 for m in under), len(leaves),
                      sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("task_turns", [1, 20, 1 << 16])
def test_equals_walked_prefixes(spark, task_turns):
    # Made-up dialogues: few different turns, so that openings are shared; some fields missing.
    rng = random.Random(task_turns)
    rows = [(t if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), "x", c,
             rng.choice(["yes", "no", "", None]), "y") for c in range(25) for t in range(rng.randint(0, 6))]
    rows += [(t, "user", "x", c, "same", "y") for c in (100, 101, 9000) for t in range(30)]      # a long chain
    rows += rows[:5]
    turns = number_turns(spark.createDataFrame(rows, TURNS))
    ids = spark.createDataFrame([(c,) for c in [*range(25), 100, 101, 9000]], "conv_id bigint")
    got = sorted(map(tuple, conversation_trie(turns, ids, task_turns).collect()), key=str)
    assert got == walked(rows, [r.conv_id for r in ids.collect()])


def test_empty_and_unnamed_conversations(spark):
    none = spark.createDataFrame([(1, "user", "x", None, "hello", "y")], TURNS)
    turns = number_turns(none)
    assert turns.count() == 0
    assert conversation_trie(turns, turns.select("conv_id")).count() == 0
