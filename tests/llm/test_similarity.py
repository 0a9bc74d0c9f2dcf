"""Near-duplicate join, fingerprints and benchmark search against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from corpus_rows import documents, odd_texts, prose
from pyspark.sql import functions as F

from speechprep.llm import components, decontaminate, fingerprints, jaccard_forest

WORD = re.compile(r"[^\W_]+")


def shingles(text: str | None) -> frozenset:
    w = WORD.findall((text or "").lower())
    if not w:
        return frozenset([text.strip()] if (text or "").strip() else [])
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))


def variants() -> list[str]:
    """Invented near copies with one to twelve words changed."""
    rng, texts = random.Random(4), []
    for base in range(12):
        words = prose(base + 50, 120).split()
        for changes in range(6):
            copy = words.copy()
            for _ in range(2 * changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [512, 5])
def test_links_and_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_forest, "BLOCK_DOCS", block)
    texts = odd_texts() + variants()
    sets = [shingles(t) for t in texts]
    links, first = [0] * len(texts), list(range(1, len(texts) + 1))
    pairs = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
             if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in texts:
        for i, j in pairs:
            first[i] = first[j] = min(first[i], first[j])
    docs = documents(spark, texts)
    found = {r.doc_id: (r.class_id, r.links) for r in jaccard_forest.similar_documents(docs).collect()}
    assert found == {i + 1: (first[i], links[i]) for i in range(len(texts))}
    kept = jaccard_forest.drop_similar(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first)) and kept.columns == docs.columns


def test_one_row_of_repeated_documents_stays(spark):
    texts = [prose(1), prose(1), prose(2), prose(3), prose(3), None, None]
    kept = jaccard_forest.drop_similar(documents(spark, texts, [1, 1, 2, 3, 4, None, None]))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, ""), (0, ""), (1, prose(1)), (2, prose(2)), (3, prose(3))]


def test_prefix_is_shortened_until_the_recall_is_met():
    lengths = [jaccard_forest.prefix_length(0.8, r) for r in (0.9, 0.99, 0.999)]
    assert lengths == sorted(lengths, reverse=True)
    assert 1 - (1 - 0.8 ** lengths[1]) ** jaccard_forest.TREES >= 0.99


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7)],
                                  "node bigint, other bigint")
    found = {r.node: r.component for r in components.components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_fingerprints_of_edited_texts(spark):
    texts = odd_texts() + [prose(9, 400), prose(10, 400)]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        half, following = len(text) // 2, plain[(i + 1) % len(plain)]
        edited = text[:len(text) - half] + following[:half]
        r = rows[i + 1]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        want = len(a & b) / len(a | b) if a | b else 1.0
        assert r.near_edited == pytest.approx(want, abs=0.15)
    assert rows[6].fingerprint == rows[7].fingerprint != rows[8].fingerprint
    assert rows[6].near_next == 1.0 and rows[7].near_next < 0.05


def test_next_rows_over_many_buckets(spark):
    rows = spark.range(0, 5000, 7).select((F.col("id") * F.col("id")).alias("k"), F.col("id").alias("v"))
    ids = [r.k for r in rows.collect()]
    following = {r.k: r.next_v for r in fingerprints.with_next(rows, "k", ["v"]).collect()}
    assert following == {k: v for k, v in zip(ids, [*range(7, 5000, 7), 0], strict=True)}


def test_benchmark_items_inside_long_documents(spark):
    items = [prose(100 + i, 15 + 12 * i) for i in range(9)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "one two")],
                                      "item_id bigint, text string")
    worn = items[5].split()
    worn[40] = "changed"
    texts = odd_texts() + [f"{prose(7, 3000)} {t.upper()}! {prose(8, 500)}" for t in items]
    texts += [prose(7) + " " + " ".join(worn), " ".join(items[5].split()[:30]), "one two", "one two three"]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(10 + i, i) for i in range(9)} | {(19, 5), (21, 92)}
    assert decontaminate.drop_leaks(docs, benchmark).count() == len(texts) - 11


def test_worn_benchmark_items_equal_brute_force(spark):
    rng, texts = random.Random(6), []
    items = [prose(200 + i, rng.randint(5, 200)) for i in range(60)]
    for item in items:
        for changes in range(5):
            worn = item.split()
            for at in rng.sample(range(len(worn)), min(changes, len(worn))):
                worn[at] = "changed"
            texts.append(f"{prose(len(texts) + 900, 300)} {' '.join(worn)} {prose(len(texts) + 5000, 100)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    parts, wholes = [shingles(t) for t in items], [shingles(t) for t in texts]
    want = {(d + 1, i) for d, whole in enumerate(wholes) for i, part in enumerate(parts)
            if len(whole & part) >= 0.8 * len(part)}
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == want and len(want) > 100


@pytest.mark.parametrize("operator", [jaccard_forest.similar_documents, fingerprints.fingerprint_edits])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, ["x"]).filter("false")).count() == 0
