"""Voice-activity segmentation of recordings.

A track holds one class per 10 ms frame (0 silence, 1 noise, 2 speech) of one
recording. The rules (runs, padding, merging, splitting, naming) are
sequential within a recording, so each track is processed whole by a small
NumPy helper inside ``mapInArrow``; Spark spreads the tracks over tasks.
Ranges are half-open frame ranges [start, end).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

STAGES = ["runs", "padded", "merged", "split", "named"]


def runs(classes: np.ndarray) -> list[list[int]]:
    """Maximal runs of non-silent frames (noise and speech join)."""
    active = np.concatenate([[0], (classes != 0).astype(np.int8), [0]])
    edges = np.flatnonzero(np.diff(active))
    return [[int(a), int(b)] for a, b in zip(edges[0::2], edges[1::2])]


def pad(segs: list[list[int]], n_frames: int, active: int, silence: float = 0.2) -> list[list[int]]:
    """Grow edges one frame at a time, left to right in rounds, until the total
    reaches floor(active / (1 - silence)); edges stop at file ends and neighbours."""
    segs = [list(s) for s in segs]
    target = math.floor(active / (1 - silence))
    total = sum(b - a for a, b in segs)
    while total < target:
        # As long as no edge meets a neighbour or the end, many rounds are made at once.
        gaps = [b - a for a, b in zip([0, *[s[1] for s in segs]], [*[s[0] for s in segs], n_frames])]
        sides = [1] + [2] * (len(gaps) - 2) + [1]
        wide = [(gap // n, n) for gap, n in zip(gaps, sides) if gap]
        edges = sum(n for _, n in wide)
        rounds = min([r for r, _ in wide] + [(target - total) // edges]) if wide else 0
        if rounds:
            for i, s in enumerate(segs):
                s[0] -= rounds if gaps[i] else 0
                s[1] += rounds if gaps[i + 1] else 0
            total += rounds * edges
            continue
        moved = False
        for i, s in enumerate(segs):
            if total >= target:
                break
            left_limit = segs[i - 1][1] if i > 0 else 0
            if s[0] > left_limit:
                s[0] -= 1
                total += 1
                moved = True
                if total >= target:
                    break
            right_limit = segs[i + 1][0] if i + 1 < len(segs) else n_frames
            if s[1] < right_limit:
                s[1] += 1
                total += 1
                moved = True
        if not moved:
            break
    return segs


def merge(segs: list[list[int]], max_len: int = 1500) -> list[list[int]]:
    """Join touching segments left to right while the result is at most max_len frames."""
    out: list[list[int]] = []
    for s in segs:
        if out and out[-1][1] == s[0] and s[1] - out[-1][0] <= max_len:
            out[-1][1] = s[1]
        else:
            out.append(list(s))
    return out


def split(segs: list[list[int]], hard_max: int = 3000) -> list[list[int]]:
    """Cut segments over hard_max into k = floor(L/hard_max + 0.99999) pieces of
    floor(L/k) frames, the last taking the rest."""
    out = []
    for a, b in segs:
        n = b - a
        if n <= hard_max:
            out.append([a, b])
            continue
        k = int(n / hard_max + 0.99999)
        step = n // k
        for j in range(k - 1):
            out.append([a + j * step, a + (j + 1) * step])
        out.append([a + (k - 1) * step, b])
    return out


def name(reco_id: str, segs: list[list[int]], classes: np.ndarray) -> list[tuple[str, float, float]]:
    """Drop segments without speech; name the rest reco-start-end in padded centiseconds."""
    kept = [s for s in segs if np.any(classes[s[0]:s[1]] == 2)]
    if not kept:
        return []
    last = kept[-1][1]
    digits = 1
    while 10 ** (digits - 1) < last:
        digits += 1
    return [(f"{reco_id}-{a:0{digits}d}-{b:0{digits}d}", a / 100.0, b / 100.0) for a, b in kept]


def segment_track(reco_id: str, classes: np.ndarray, stage: str, silence: float = 0.2,
                  max_len: int = 1500, hard_max: int = 3000):
    r = runs(classes)
    if stage == "runs":
        return [(a, b, int(np.sum(classes[a:b] == 2))) for a, b in r]
    p = pad(r, len(classes), int(np.sum(classes != 0)), silence)
    if stage == "padded":
        return p
    m = merge(p, max_len)
    if stage == "merged":
        return m
    s = split(m, hard_max)
    if stage == "split":
        return s
    return name(reco_id, s, classes)


_SCHEMAS = {
    "runs": "reco_id string, start_frame int, end_frame int, speech_frames int",
    "padded": "reco_id string, start_frame int, end_frame int",
    "merged": "reco_id string, start_frame int, end_frame int",
    "split": "reco_id string, start_frame int, end_frame int",
    "named": "utt_id string, reco_id string, start double, end double",
}


_ARROW = {
    "runs": pa.schema([("reco_id", pa.string()), ("start_frame", pa.int32()), ("end_frame", pa.int32()),
                       ("speech_frames", pa.int32())]),
    "padded": pa.schema([("reco_id", pa.string()), ("start_frame", pa.int32()), ("end_frame", pa.int32())]),
    "named": pa.schema([("utt_id", pa.string()), ("reco_id", pa.string()), ("start", pa.float64()),
                        ("end", pa.float64())]),
}
_ARROW["merged"] = _ARROW["split"] = _ARROW["padded"]


def segment(tracks: DataFrame, stage: str = "named", silence: float = 0.2, max_len: int = 1500,
            hard_max: int = 3000) -> DataFrame:
    """Apply the segmentation rules up to ``stage`` to every track."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}")

    def run(batches):
        for batch in batches:
            ids = batch.column("reco_id").to_pylist()
            tracks_ = batch.column("classes").to_pylist()
            cols: dict[str, list] = {}
            for reco, cls in zip(ids, tracks_):
                arr = np.asarray(cls if cls is not None else [], dtype=np.int8)
                for row in segment_track(reco, arr, stage, silence, max_len, hard_max):
                    if stage == "named":
                        vals = row[0], reco, row[1], row[2]
                        names = ["utt_id", "reco_id", "start", "end"]
                    else:
                        vals = (reco, *row)
                        names = ["reco_id", "start_frame", "end_frame", "speech_frames"][:len(vals)]
                    for n, v in zip(names, vals):
                        cols.setdefault(n, []).append(v)
            if cols:
                yield pa.RecordBatch.from_pydict(cols, schema=_ARROW[stage])

    return tracks.select("reco_id", "classes").mapInArrow(run, _SCHEMAS[stage])
