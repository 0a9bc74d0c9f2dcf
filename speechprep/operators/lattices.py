"""Word lattices written as text lines: tables of nodes and links, and the best paths.

A lattice is a key line, arc lines (from, to, word, costs and frames), lines of final states
and a blank line. Lines are split inside Spark, where the long lists of transition ids
shrink to frame counts; each lattice then is one small row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechprep.sources.models import RecurrentModel

FRAME_SECONDS = 0.01
ACOUSTIC_SCALE = 0.1
LINES_PER_CHUNK = 4096
NO_WORD, NULL_WORD = "<eps>", "!NULL"
PARTS = ("file string, line_no int, utt_id string, error string, nodes array<struct<node:int,time:double>>, "
         "links array<struct<source:int,target:int,word:string,acoustic:double,graph:double>>")


def read_lattices(lines: DataFrame) -> DataFrame:
    """(file, line_no, utt_id, rows): each lattice with its lines behind the key, in order.

    A row has the line's fields: source, target and word (null on final states), graph and
    acoustic cost, frames, and ok, whether it could be read. Where a lattice begins follows from the last
    blank line before it, which is looked up per chunk of lines, so files may be of any length.
    """
    chunk = F.floor(F.col("line_no") / LINES_PER_CHUNK)
    rows = lines.dropDuplicates(["file", "line_no"]).select("file", "line_no", F.trim("line").alias("line"), chunk.alias("chunk"))
    blank = F.when(F.col("line") == "", F.col("line_no"))
    last = rows.groupBy("file", "chunk").agg(F.max(blank).alias("blank"))
    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("file", "chunk", F.max("blank").over(earlier).alias("carried"))
    within = Window.partitionBy("file", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    begun = rows.withColumn("own", F.max(blank).over(within)).join(carried, ["file", "chunk"]).filter(F.col("line") != "")
    field = F.split("line", r"\s+")
    n = F.size(field)
    costs = F.split(F.when(n == 4, F.get(field, F.lit(3))).when(n == 2, F.get(field, F.lit(1))), ",")

    def number(i: int, kind: str) -> Column:
        return F.get(field, F.lit(i)).try_cast(kind)

    def cost(i: int) -> Column:
        return F.when(n.isin(2, 4), F.get(costs, F.lit(i)).try_cast("double")).otherwise(0.0)
    frames = F.when(F.coalesce(F.get(costs, F.lit(2)), F.lit("")) == "", 0).otherwise(F.size(F.split(F.get(costs, F.lit(2)), "_")))
    source, target, graph, acoustic = number(0, "int"), F.when(n > 2, number(1, "int")), cost(0), cost(1)
    ok = (n <= 4) & source.isNotNull() & ((n <= 2) | target.isNotNull()) & graph.isNotNull() & acoustic.isNotNull()
    parsed = begun.select(
        "file", F.coalesce("own", "carried", F.lit(0)).alias("after"), "line_no", F.struct(
            "line_no", source.alias("source"), target.alias("target"), F.when(n > 2, F.get(field, F.lit(2))).alias("word"),
            graph.alias("graph"), acoustic.alias("acoustic"), frames.alias("frames"), ok.alias("ok")).alias("row"), "line")
    lattices = parsed.groupBy("file", "after").agg(
        F.min(F.struct("line_no", "line")).alias("key"), F.sort_array(F.collect_list("row")).alias("rows"))
    return lattices.select("file", F.col("key.line_no").cast("int").alias("line_no"), F.col("key.line").alias("utt_id"),
                           F.slice("rows", F.lit(2), F.size("rows")).alias("rows"))


def node_frames(rows: list[dict], key: str) -> tuple[dict[int, int], str | None]:
    """The frame at which each node lies, and what is wrong with the lattice, if anything."""
    at = {0: 0}
    if len(key.split()) != 1:
        return at, "no key line"
    for row in rows:
        if not row["ok"]:
            return at, f"unreadable line {row['line_no']}"
        if row["source"] not in at:
            return at, f"node {row['source']} is used before it is reached"
        if row["target"] is not None:
            time = at[row["source"]] + row["frames"]
            if at.setdefault(row["target"], time) != time:
                return at, f"node {row['target']} is reached at different times"
    return at, None if rows else "no arcs"


def lattice_parts(lattices: DataFrame, frame_seconds: float = FRAME_SECONDS, word_to_node: bool = False) -> DataFrame:
    """Nodes with times and links with log scores (negated costs) of every lattice.

    One more node, at the end, is linked from all final states and from nodes without a way
    on. Arcs without a word carry ``!NULL``. With ``word_to_node`` each arc passes through a
    node of its own, so that every word has one node. A malformed lattice has an error
    instead.
    """
    def take_apart(rows: list[dict], key: str) -> tuple[str | None, list[dict], list[dict]]:
        at, error = node_frames(rows, key)
        if error:
            return error, [], []
        arcs, ends = [r for r in rows if r["target"] is not None], [r for r in rows if r["target"] is None]
        last = max(at) + 1
        latest = max([*at.values(), *[at[r["source"]] + r["frames"] for r in ends]])
        stuck = at.keys() - {r["source"] for r in rows}
        ends += [{"source": node, "graph": 0.0, "acoustic": 0.0} for node in sorted(stuck)]
        nodes = [{"node": n, "time": t * frame_seconds} for n, t in sorted((at | {last: latest}).items())]
        links = []
        for i, arc in enumerate(arcs):
            word = NULL_WORD if arc["word"] == NO_WORD else arc["word"]
            link = {"source": arc["source"], "target": arc["target"], "word": word, "acoustic": -arc["acoustic"],
                    "graph": -arc["graph"]}
            if word_to_node:
                middle = last + 1 + i
                nodes.append({"node": middle, "time": at[arc["target"]] * frame_seconds})
                links += [link | {"target": middle}, link | {"source": middle, "acoustic": 0.0, "graph": 0.0}]
            else:
                links.append(link)
        links += [{"source": e["source"], "target": last, "word": NULL_WORD, "acoustic": -e["acoustic"],
                   "graph": -e["graph"]} for e in ends]
        return None, nodes, links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [take_apart(r, k) for r, k in zip(batch.column("rows").to_pylist(), batch.column("utt_id").to_pylist(),
                                                      strict=True)]
            link = pa.struct([("source", pa.int32()), ("target", pa.int32()), ("word", pa.string()),
                              ("acoustic", pa.float64()), ("graph", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("line_no"), batch.column("utt_id"),
                 pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.list_(pa.struct([("node", pa.int32()), ("time", pa.float64())]))),
                 pa.array([f[2] for f in found], pa.list_(link))],
                ["file", "line_no", "utt_id", "error", "nodes", "links"])
    return lattices.mapInArrow(run, PARTS)


def best_paths(rows: list[dict], n: int, acoustic_scale: float) -> list[tuple[float, list[str]]]:
    """Cost and words of the ``n`` cheapest ways from node 0 to a final state, cheapest first.

    Nodes are taken once all arcs into them are done, and each keeps its ``n`` cheapest ways.
    """
    after: dict[int, list[dict]] = {}
    missing: dict[int | None, int] = {}
    for row in rows:
        after.setdefault(row["source"], []).append(row)
        missing[row["target"]] = missing.get(row["target"], 0) + 1
    # A way is its cost, a number that settles ties, and its last word with those before it.
    ways: dict[int | None, list] = {0: [(0.0, 0, None)]}
    ready, number = [0], 0
    while ready:
        node = ready.pop()
        known = ways[node] = heapq.nsmallest(n, ways[node])
        for row in after.get(node, []):
            cost, target = row["graph"] + acoustic_scale * row["acoustic"], row["target"]
            for way in known:
                number += 1
                words = way[2] if row["word"] in (None, NO_WORD) else (row["word"], way[2])
                ways.setdefault(target, []).append((way[0] + cost, number, words))
            missing[target] -= 1
            if not missing[target] and target is not None:
                ready.append(target)
    found = []
    for cost, _, step in heapq.nsmallest(n, ways.get(None, [])):
        words = []
        while step:
            words.append(step[0])
            step = step[1]
        found.append((cost, words[::-1]))
    return found


def sentence_costs(model: RecurrentModel, sentences: list[list[str]], missing: float = 1e-7) -> np.ndarray:
    """-(log probability + penalties) of each sentence, all sentences one word further at a time.

    The state is tanh(input values of the last word + state before), and its products with the
    output values, plus bias, give the next word's chances. A word that the model lacks is
    ``<RNN_UNK>`` and adds the log of its own probability, or of ``missing`` if it has none;
    an empty sentence is one such word.
    """
    unknown, first, last = (model.ids[w] for w in ("<RNN_UNK>", "<s>", "</s>"))
    ids = [[model.ids.get(w, unknown) for w in s] or [unknown] for s in sentences]
    penalty = np.array([sum(np.log(model.unknown.get(w) or missing) for w in s if w not in model.ids) if s
                        else np.log(missing) for s in sentences])
    order = np.argsort([-len(s) for s in ids], kind="stable")
    sizes = np.array([len(ids[i]) + 1 for i in order])
    state = np.zeros((len(ids), model.inputs.shape[1]))
    before, total = np.full(len(ids), first), np.zeros(len(ids))
    for step in range(sizes[0] if len(sizes) else 0):
        going = int(np.searchsorted(-sizes, -step, "left"))       # longer sentences stand first
        state = np.tanh(model.inputs[before[:going]] + state[:going])
        raw = state @ model.outputs.T + model.bias
        top = raw.max(axis=1)
        now = np.array([ids[i][step] if step < len(ids[i]) else last for i in order[:going]])
        total[order[:going]] += raw[np.arange(going), now] - top - np.log(np.exp(raw - top[:, None]).sum(axis=1))
        before = now
    return -(total + penalty)


def rescore(lattices: DataFrame, model: RecurrentModel, n: int = 100, acoustic_scale: float = ACOUSTIC_SCALE) -> DataFrame:
    """file, line_no, utt_id, first_words, words and cost of every well-formed lattice with a path.

    The ``n`` cheapest paths compete; ``words`` has the lowest sum of path cost and the
    language model's cost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                paths = [] if node_frames(row["rows"], row["utt_id"])[1] else best_paths(row["rows"], n, acoustic_scale)
                if paths:
                    costs = np.array([c for c, _ in paths]) + sentence_costs(model, [words for _, words in paths])
                    best = int(costs.argmin())
                    found.append({"file": row["file"], "line_no": row["line_no"], "utt_id": row["utt_id"],
                                  "first_words": paths[0][1], "words": paths[best][1], "cost": costs[best]})
            words = pa.list_(pa.string())
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("file", pa.string()), ("line_no", pa.int32()), ("utt_id", pa.string()), ("first_words", words),
                ("words", words), ("cost", pa.float64())]))
    return lattices.mapInArrow(run, "file string, line_no int, utt_id string, first_words array<string>, "
                                    "words array<string>, cost double")
