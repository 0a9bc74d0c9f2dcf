"""Jaccard join of texts on word shingles with a MinHash LSH forest.

Documents with equal shingle sets are copies; one of each is joined. A signature is cut
into trees, each a prefix trie over a few minima. Starting from whole signatures, the
matched prefix is shortened until pairs at the similarity bound are found with the target
recall. That length is the same for all documents: to stop earlier for those that already
have candidates would lose links. Documents that meet in a trie node at that depth are
candidates. They form
groups, in which all pairs are verified exactly, block by block; only sums and links to
a smallest member leave a block, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.functions.rank import materialize
from speechprep.llm.batches import with_computed
from speechprep.llm.components import components
from speechprep.llm.shingles import read_table, shingle_hashes

SIMILAR = 0.8
TREES, DEPTH = 32, 12
TARGET_RECALL = 0.995
BLOCK_DOCS = 512                 # documents on either side of a verified block
SLICE = 1 << 15                  # shingles hashed at once
COLUMNS = 4096                   # shingles compared at once


def prefix_length(similar: float = SIMILAR, recall: float = TARGET_RECALL) -> int:
    """The longest prefix with which pairs at the bound are found often enough."""
    length = DEPTH
    while length > 1 and 1 - (1 - similar ** length) ** TREES < recall:
        length -= 1
    return length


def _node_keys(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A key per document and tree for its trie node at depth ``length``."""
    random = np.random.default_rng(20)
    factors = random.integers(1, 1 << 63, (TREES, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, (TREES, DEPTH), np.uint64)
    keys = np.empty((len(starts), TREES), np.uint64)
    hashed = np.empty_like(values)
    for tree in range(TREES):
        key = np.full(len(starts), tree + 1, np.uint64)
        for level in range(length):
            np.multiply(values, factors[tree, level], out=hashed)
            np.add(hashed, shifts[tree, level], out=hashed)
            key = (key ^ np.minimum.reduceat(hashed, starts)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys[:, tree] = key
    return keys


def _sketch(hashes: pa.Array, length: int) -> list[pa.Array]:
    """For each document: a digest of its shingle set, null if empty, and its trie nodes."""
    values = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(pa.compute.list_value_length(hashes).to_numpy())
    sets = [np.unique(values[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=False)]
    digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
    nodes: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sets)
    filled = [i for i, s in enumerate(sets) if len(s)]
    at = 0
    while at < len(filled):
        chosen, size = [], 0
        while at < len(filled) and (not chosen or size + len(sets[filled[at]]) <= SLICE):
            chosen.append(filled[at])
            size += len(sets[filled[at]])
            at += 1
        parts = [sets[i] for i in chosen]
        starts = np.cumsum([0, *map(len, parts[:-1])])
        for i, row in zip(chosen, _node_keys(np.concatenate(parts), starts, length), strict=True):
            nodes[i] = row.view(np.int64)
    return [pa.array(digests, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))]


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two documents."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n[column] > 1
    owner, column = owner[common], (np.cumsum(n > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    return shared


def _links(sets: list[np.ndarray], sides: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Which documents are similar, and for each the first one it is connected with.

    With documents of two ``sides``, only pairs across them count.
    """
    shared, sizes = _shared(sets), np.array([len(s) for s in sets], np.float32)
    linked = shared >= similar * (sizes[:, None] + sizes - shared) - 1e-4
    np.fill_diagonal(linked, False)
    if len(set(sides.tolist())) > 1:
        linked &= sides[:, None] != sides
    first = np.arange(len(sets))
    while True:
        reached = np.minimum(first, np.where(linked, first, len(sets)).min(1))
        reached = reached[reached]
        if (reached == first).all():
            return linked, first
        first = reached


def _verify(members: DataFrame, similar: float) -> DataFrame:
    """doc_id, links (copies counted) and leader per document and block.

    ``members``: cell, group, side, doc_id, copies, shingles.
    """
    id_type = members.schema["doc_id"].dataType.simpleString()

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        group, side, copies = (table.column(c).to_numpy() for c in ("group", "side", "copies"))
        shingles = table.column("shingles").combine_chunks()
        bounds = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
        links, leader = np.zeros(len(group), np.int64), np.arange(len(group))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            sets = [np.unique(shingles[i].values.to_numpy()) for i in range(a, b)]
            linked, first = _links(sets, side[a:b], similar)
            links[a:b] = linked @ copies[a:b]
            leader[a:b] = a + first
        ids = table.column("doc_id")
        return pa.table({"doc_id": ids, "links": links, "leader": ids.take(pa.array(leader))})

    return members.groupBy("cell").applyInArrow(verify, f"doc_id {id_type}, links bigint, leader {id_type}")


def similar_documents(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """doc_id, class_id, copy_of and links of every row of ``docs`` (doc_id, text).

    links: how many other documents have a Jaccard similarity of ``similar`` or more.
    class_id: the smallest doc_id that such links lead to. copy_of: the smallest doc_id
    with the same shingles. Null and blank texts have no links and are classes of
    their own. Rows that repeat a doc_id count as copies or similar documents of it.
    """
    length = prefix_length(similar)
    sketches = materialize(with_computed(
        docs.select("doc_id", "text"), [shingle_hashes(F.col("text"))],
        {"digest": "binary", "nodes": "array<bigint>"}, lambda h: _sketch(h, length)).drop("text"))
    sets = materialize(sketches.filter("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("copy_of"), F.count("*").alias("copies")))
    firsts = sketches.join(sets.select("digest", F.col("copy_of").alias("doc_id")), ["digest", "doc_id"],
                           "left_semi")
    at = firsts.select("doc_id", F.explode("nodes").alias("trie_node"))
    shared = at.groupBy("trie_node").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last")
                                         ).filter("other < last").drop("last")
    groups = materialize(components(at.join(shared, "trie_node").select(
        F.col("doc_id").alias("node"), "other")))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    dealt = (groups.join(sizes, "component")
             .join(sets.groupBy(F.col("copy_of").alias("node")).agg(F.sum("copies").alias("copies")), "node")
             .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    cells = max(16, groups.count() // BLOCK_DOCS)
    blocks = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1), lambda b: F.struct(
        F.least("side", b).alias("i"), F.greatest("side", b).alias("j"))))
    small = F.pmod(F.xxhash64("component"), F.lit(cells))
    texts = docs.select("doc_id", "text").join(
        dealt.select(F.col("node").alias("doc_id"), "component", "blocks", "side", "copies"), "doc_id")
    members = (texts.withColumn("shingles", shingle_hashes(F.col("text"))).drop("text")
               .filter(F.size("shingles") > 0).withColumn("block", blocks)
               .select(F.when(F.col("blocks") == 1, F.struct(small.alias("a"), F.lit(-1).alias("i"),
                                                             F.lit(-1).alias("j")))
                       .otherwise(F.struct(F.xxhash64("component").alias("a"), "block.i", "block.j"))
                       .alias("cell"), F.col("component").alias("group"), "side", "doc_id", "copies", "shingles"))
    found = materialize(_verify(members, similar))
    classes = components(found.select(F.col("doc_id").alias("node"), F.col("leader").alias("other")))
    linked = (found.groupBy("doc_id").agg(F.sum("links").alias("n"))
              .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left"))
    known = sets.join(linked.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left").select(
        "digest", "copy_of", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("links"),
        F.coalesce("component", "copy_of").alias("class_id"))
    return sketches.select("doc_id", "digest").join(known, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"), F.coalesce("links", F.lit(0)).alias("links"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class, that with the smallest doc_id.

    Where several rows have this doc_id, the one with the smallest text stays. Rows
    without doc_id belong to no class and stay.
    """
    names = [f"`{c}`" for c in docs.columns]
    dropped = materialize(similar_documents(docs).filter("doc_id <> class_id").select("doc_id").distinct())
    kept = docs.join(dropped, "doc_id", "left_anti").select(*names)
    repeated = materialize(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return kept
    one = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*names), F.coalesce("text", F.lit(""))).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(*names).union(one.select("row.*"))


def similar_corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of similar documents of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
