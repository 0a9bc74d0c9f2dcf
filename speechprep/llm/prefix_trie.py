"""The trie of conversation openings, with totals of every subtree.

Each distinct sequence of first turns is a node. Which node a turn belongs to follows from
a running sum of turn hashes, which is made in ranges, so that no task needs a whole
conversation. Subtree totals come from a centroid decomposition: a node that no half of its
component lies below is taken out, the total under it is added to every node on the way to
the component's top, and what remains falls apart into components of at most half the size.
So a chain of a million turns takes twenty steps, not a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechprep.functions.rank import default_buckets, materialize

TASK_TURNS = 1 << 16             # a component of so many turns is finished within one task
IDS_PER_CHUNK = 4096
TOTALS = ["leaves", "saved"]
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def running_sums(rows: DataFrame, key: str, order: list[Column], values: list[str]) -> DataFrame:
    """``rows`` with ``values`` summed up to each row in ``order`` within its ``key``.

    Rows are dealt by range and summed per range; a key that spans several ranges then adds
    the sums of its earlier ones, of which there are fewer than partitions.
    """
    placed = materialize(rows.repartitionByRange(default_buckets(rows.sparkSession), key, *order)
                         .withColumn("_range", F.spark_partition_id()))
    own = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy(key, "_range").agg(*[F.sum(v).alias(v) for v in values])
              .select(key, "_range", *[F.sum(v).over(earlier).alias(f"_{v}") for v in values])
              .filter(F.col(f"_{values[0]}").isNotNull()))
    summed = placed.withColumns({v: F.sum(v).over(own) for v in values}).join(
        F.broadcast(before), [key, "_range"], "left")
    return summed.withColumns({v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values}).select(rows.columns)


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role and text, in the order of ``turn``, null first.

    Turns of equal number go by role and text. Missing roles and texts are empty, repeated
    rows stay, and rows without conv_id are left out.
    """
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(1).cast("bigint").alias("position"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text"), F.xxhash64(F.reverse("text"))]
    return running_sums(rows, "conv_id", order, ["position"]).drop("turn")


def _node(depth: Column, *sums: Column) -> Column:
    return F.md5(F.concat_ws(":", depth, *sums))


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's nodes from the root on: node, parent, size of the last text, turns from here on."""
    def number(*columns: Column) -> Column:
        return F.xxhash64(*columns).cast("decimal(38,0)")
    content = [F.col("position"), F.col("role"), F.col("text")]
    hashed = turns.select("conv_id", F.col("position").alias("depth"), F.length("text").cast("bigint").alias("size"),
                          number(*content).alias("a"), number(F.lit("second"), *content).alias("b"))
    summed = running_sums(hashed.withColumns({"to_a": F.col("a"), "to_b": F.col("b")}), "conv_id",
                          [F.col("depth")], ["to_a", "to_b"])
    zero = F.lit(0).cast("decimal(38,0)")
    before = [F.col("to_a") - F.col("a"), F.col("to_b") - F.col("b")]
    below = summed.select("conv_id", "depth", _node(F.col("depth"), F.col("to_a"), F.col("to_b")).alias("node"),
                          _node(F.col("depth") - 1, *[c.cast("decimal(38,0)") for c in before]).alias("parent"), "size")
    roots = conversations.select("conv_id", F.lit(0).cast("bigint").alias("depth"),
                                 _node(F.lit(0), zero, zero).alias("node"), F.lit(None).cast("string").alias("parent"),
                                 F.lit(0).cast("bigint").alias("size"))
    lengths = below.groupBy("conv_id").agg(F.max("depth").alias("length"))
    return roots.union(below).join(lengths, "conv_id", "left").withColumn(
        "left", F.coalesce("length", F.lit(0)) - F.col("depth") + 1).drop("length")


def _finish(parents: list[int], weights: list[int], values: list[list[int]]) -> list[list[int]]:
    """Subtree totals of a forest that fits into a task, by the same decomposition."""
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    totals = [[0] * len(parents) for _ in values]
    closed = bytearray(len(parents))
    tops = [node for node, parent in enumerate(parents) if parent < 0]
    while tops:
        top = tops.pop()
        path, half = [top], weights[top]
        while (heavy := next((k for k in children[path[-1]] if not closed[k] and 2 * weights[k] >= half), None)) is not None:
            path.append(heavy)
        centre = path[-1]
        under = [centre]
        for node in under:
            under += [k for k in children[node] if not closed[k]]
        for own, total in zip(values, totals, strict=True):
            found = sum(own[node] for node in under)
            for node in path:
                total[node] += found
        cut = weights[centre]
        for node in path:
            weights[node] -= cut
        closed[centre] = 1
        tops += [k for k in children[centre] if not closed[k]]
        if centre != top:
            tops.append(top)
    return totals


def _finish_components(rows: DataFrame) -> DataFrame:
    """Totals of all nodes in small components, several components at a time in one task."""
    kept = ["component", "node", "parent", "weight", *TOTALS]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(table: pa.Table) -> pa.RecordBatch:
            nodes = table.column("node").to_pylist()
            places = {node: i for i, node in enumerate(nodes)}
            totals = _finish([places.get(p, -1) for p in table.column("parent").to_pylist()],
                             table.column("weight").to_pylist(), [table.column(v).to_pylist() for v in TOTALS])
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), *[pa.array(t, pa.int64()) for t in totals]],
                                              ["node", *TOTALS])
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < TASK_TURNS:
                continue
            table = pa.Table.from_batches(held)
            # The last component may go on in the next batch.
            whole = pa.compute.index(table.column("component"), table.column("component")[-1]).as_py()
            if whole:
                yield solve(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))
    return rows.select(kept).repartition("component").sortWithinPartitions("component").mapInArrow(
        finish, "node string, leaves bigint, saved bigint")


def subtree_totals(nodes: DataFrame, steps: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """node and the sums of ``leaves`` and ``saved`` over its subtree, itself included.

    ``nodes``: node, parent, conv_id (of one member), depth, weight (turns of all members
    from here on) and the values; ``steps``: the node of every conversation at every depth.
    In a component, the nodes with half of its weight below them form the way from its top
    to its centroid, so both are found without a walk. Components of at most
    ``task_turns`` are finished within a task.
    """
    at_depth = steps.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"),
                            F.col("node").alias("branch"), F.col("parent").alias("_above"))
    rows = nodes.withColumn("component", F.lit("root"))
    columns, found, small = rows.columns, [], []
    while True:
        sizes = rows.groupBy("component").agg(F.max("weight").alias("total"))
        sized = materialize(rows.join(sizes, "component"))
        small.append(sized.filter(F.col("total") <= task_turns))
        large = sized.filter(F.col("total") > task_turns)
        if large.isEmpty():
            break
        on_path = 2 * F.col("weight") >= F.col("total")
        centres = large.filter(on_path).groupBy("component").agg(
            F.min(F.struct("weight", "node", "depth")).alias("centre"))
        deeper = F.col("depth") > F.col("centre.depth")
        placed = large.join(centres, "component").join(
            at_depth, (F.col("conv_id") == F.col("_conv")) & (F.col("_depth") == F.col("centre.depth") + 1), "left")
        is_centre = F.col("node") == F.col("centre.node")
        below = deeper & F.coalesce(F.col("_above") == F.col("centre.node"), F.lit(False))
        placed = materialize(placed.select(*columns, "centre", on_path.alias("on_path"), is_centre.alias("is_centre"),
                                           below.alias("below"), "branch"))
        sums = placed.filter(F.col("is_centre") | F.col("below")).groupBy("component").agg(
            *[F.sum(v).alias(v) for v in TOTALS])
        found.append(placed.filter("on_path").select("component", "node").join(sums, "component")
                     .select("node", *TOTALS))
        rows = placed.filter(~F.col("is_centre")).withColumns({
            "component": F.when(F.col("below"), F.col("branch")).otherwise(F.col("component")),
            "weight": F.when(F.col("on_path"), F.col("weight") - F.col("centre.weight")).otherwise(F.col("weight")),
        }).select(columns)
    rest = small[0]
    for more in small[1:]:
        rest = rest.union(more)
    totals = _finish_components(rest)
    for more in found:
        totals = totals.union(more)
    return totals.groupBy("node").agg(*[F.sum(v).alias(v) for v in TOTALS])


def member_digests(members: DataFrame) -> DataFrame:
    """node and the SHA-256 of its members' ids (node, conv_id), ascending and joined by commas.

    Ids are joined in chunks of a fixed range, and a node's chunks are read in order, so a
    node with very many members needs no more memory than others.
    """
    chunks = members.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.string()),
                                              "digest": pa.array([d[1] for d in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "digest": [state.hexdigest()]})
    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(
        digest, "node string, digest string")


def conversation_trie(turns: DataFrame, conversations: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per node: a distinct sequence of first turns, from the root (depth 0, no text) on.

    ``turns``: conv_id, position (from 1, each once), role and text, as from
    :func:`number_turns`; ``conversations``: every distinct conv_id, those without turns
    included. Columns: conv_id, the smallest member's; depth; parent_conv_id (root: null);
    n_convs, the members, which are the conversations that begin like this; n_children;
    n_leaves, the childless nodes of the subtree; saved_tokens, the characters that storing
    each opening of the subtree once saves; ends_sha256, of the ids of the members that end
    here. Without conversations there are no nodes.
    """
    steps = materialize(_steps(turns, conversations))
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("left").alias("weight"), F.any_value("size").alias("size"))
    # Where every member ends, nothing follows.
    nodes = materialize(nodes.withColumns({
        "leaves": (F.col("weight") == F.col("n_convs")).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("size")}))
    totals = subtree_totals(nodes.select("node", "parent", "conv_id", "depth", "weight", *TOTALS), steps, task_turns)
    children = nodes.filter(F.col("parent").isNotNull()).groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop(*TOTALS).join(totals, "node").join(parents, "parent", "left")
            .join(children.withColumnRenamed("parent", "node"), "node", "left")
            .join(member_digests(steps.filter(F.col("left") == 1).select("node", "conv_id")), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("digest", F.lit(EMPTY_DIGEST)).alias("ends_sha256")))
