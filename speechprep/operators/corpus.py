"""Corpus tables: repair, validation, rekeying, variants, subsets.

A corpus is three DataFrames (recordings, speakers, utterances) keyed by
reco_id, spk_id and utt_id. Keys compare as exact bytes (Spark's binary
collation). Rows that repeat a key are resolved by :func:`smallest_row_per_key`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechprep.functions.keys import smallest_row_per_key, whitespace_tokens

FORBIDDEN_TOKENS = ["<s>", "</s>", "#0"]
UTTERANCE_COLUMNS = ["utt_id", "spk_id", "reco_id", "start", "end", "text", "lang", "duration"]


@dataclass
class Corpus:
    recordings: DataFrame
    speakers: DataFrame
    utterances: DataFrame


def end_as_null(utts: DataFrame) -> DataFrame:
    """Segment end -1 means 'to the end of the recording'; store it as null."""
    return utts.withColumn("end", F.when(F.col("end") == -1, F.lit(None)).otherwise(F.col("end")))


def dedup_tables(c: Corpus) -> Corpus:
    return Corpus(smallest_row_per_key(c.recordings, "reco_id"),
                  smallest_row_per_key(c.speakers, "spk_id"),
                  smallest_row_per_key(c.utterances, "utt_id"))


def repair(c: Corpus) -> Corpus:
    """Deduplicate each table, then keep utterances with text and a known
    recording, and the speakers and recordings those utterances use.

    Idempotent: repairing a repaired corpus changes nothing.
    """
    d = dedup_tables(c)
    reco_keys = d.recordings.select("reco_id")
    utts = (end_as_null(d.utterances).filter(F.col("text").isNotNull())
            .join(reco_keys, "reco_id", "left_semi"))
    used_spk = utts.select("spk_id").distinct()
    used_reco = utts.select("reco_id").distinct()
    return Corpus(d.recordings.join(used_reco, "reco_id", "left_semi"),
                  d.speakers.join(used_spk, "spk_id", "left_semi"),
                  utts.select(*d.utterances.columns))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail the job when ``df`` is empty (checked with a one-row probe)."""
    if df.limit(1).count() == 0:
        raise RuntimeError(f"{what} is empty")
    return df


def _rule(df: DataFrame, rule: str, severity: str, table: str, key: Column) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(severity).alias("severity"),
                     F.lit(table).alias("table"), key.cast("string").alias("key"))


def _broken(df: DataFrame, table: str, key: str, rules: dict[str, tuple[str, Column]]) -> DataFrame:
    """Every rule (severity, condition that breaks it) that a row breaks, from one pass over the table."""
    found = F.array_compact(F.array(*[F.when(broken, F.struct(F.lit(name).alias("rule"), F.lit(severity).alias("severity")))
                                      for name, (severity, broken) in rules.items()]))
    return df.select(F.inline(found), F.lit(table).alias("table"), F.col(key).cast("string").alias("key"))


def validate(c: Corpus) -> DataFrame:
    """Every violation of the corpus rules as (rule, severity, table, key)."""
    r, s, u = c.recordings, c.speakers, c.utterances
    out = []
    for table, df, key in [("recordings", r, "reco_id"), ("speakers", s, "spk_id"),
                           ("utterances", u, "utt_id")]:
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        out.append(_rule(dup, "dup_key", "error", table, F.col(key)))
        empty = df.agg(F.count(F.lit(1)).alias("n")).filter("n = 0")
        out.append(_rule(empty, "empty_table", "error", table, F.lit("*")))
    reco_keys = r.select("reco_id").distinct()
    spk_keys = s.select("spk_id").distinct()
    out.append(_rule(u.join(reco_keys, "reco_id", "left_anti"), "unknown_recording", "error",
                     "utterances", F.col("utt_id")))
    out.append(_rule(reco_keys.join(u.select("reco_id"), "reco_id", "left_anti"), "unused_recording",
                     "error", "recordings", F.col("reco_id")))
    out.append(_rule(u.join(spk_keys, "spk_id", "left_anti"), "unknown_speaker", "error",
                     "utterances", F.col("utt_id")))
    out.append(_rule(spk_keys.join(u.select("spk_id"), "spk_id", "left_anti"), "unused_speaker",
                     "error", "speakers", F.col("spk_id")))
    start, end, warp, side = F.col("start"), F.col("end"), F.col("warp"), F.col("channel")
    out.append(_broken(u, "utterances", "utt_id", {
        "missing_text": ("error", F.col("text").isNull()),
        "forbidden_token": ("error", F.exists(whitespace_tokens("text"), lambda t: t.isin(FORBIDDEN_TOKENS))),
        "bad_segment": ("error", (start < 0) | ((end != -1) & (end <= start))),
        "bad_duration": ("error", F.col("duration") <= 0)}))
    out.append(_broken(s, "speakers", "spk_id", {
        "bad_gender": ("error", ~F.coalesce(F.col("gender").isin("m", "f"), F.lit(False))),
        "bad_warp": ("error", (warp <= 0.5) | (warp >= 1.5))}))
    out.append(_broken(r, "recordings", "reco_id", {
        "bad_duration": ("error", F.col("duration") <= 0),
        "bad_side": ("error", ~side.isin("A", "B", "1")),
        "side_one": ("warning", side == "1")}))
    out.append(_rule(speaker_order_violations(u), "speaker_order", "error", "utterances",
                     F.col("utt_id")))
    one = u.agg(F.count_distinct("spk_id").alias("n")).filter("n = 1")
    out.append(_rule(one, "one_speaker", "warning", "utterances", F.lit("*")))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()


def speaker_order_violations(utts: DataFrame) -> DataFrame:
    """Utterances whose rank by key differs from their rank by (speaker, key).

    Both orders are total over distinct (utt_id, spk_id) pairs; ranks come from
    bucketed global numbering, never from a single-partition window.
    """
    from speechprep.functions.rank import global_rank
    pairs = utts.select("utt_id", "spk_id").distinct()
    by_key = global_rank(pairs, ["utt_id", "spk_id"], "_r1")
    by_spk = global_rank(pairs, ["spk_id", "utt_id"], "_r2")
    return by_key.join(by_spk, ["utt_id", "spk_id"]).filter(F.col("_r1") != F.col("_r2"))


def key_diff(c: Corpus) -> DataFrame:
    """Keys one side of a relation has and the other lacks: (grain, key, side)."""
    parts = []
    for grain, key, other_name, other in [("recording", "reco_id", "recordings", c.recordings),
                                          ("speaker", "spk_id", "speakers", c.speakers)]:
        left = c.utterances.select(key).distinct()
        right = other.select(key).distinct()
        parts.append(left.subtract(right).select(F.lit(grain).alias("grain"), F.col(key).alias("key"),
                                                 F.lit("utterances").alias("side")))
        parts.append(right.subtract(left).select(F.lit(grain).alias("grain"), F.col(key).alias("key"),
                                                 F.lit(other_name).alias("side")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def common_keys(*columns: DataFrame) -> DataFrame:
    """Values present in every single-column DataFrame (distinct)."""
    out = columns[0].distinct()
    for other in columns[1:]:
        out = out.intersect(other)
    return out


def dedup_by_key(utts: DataFrame, key: str = "utt_id") -> DataFrame:
    """Smallest row per key with its row count and whether the rows conflict."""
    cols = utts.columns
    packed = F.struct(*[F.col(c) for c in cols])
    agg = utts.groupBy(key).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"),
                                F.count(F.lit(1)).alias("n_rows"))
    return agg.select(*[F.col("_lo")[c].alias(c) for c in cols],
                      F.col("n_rows").cast("long"),
                      (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict"))


def group_by_speaker(utts: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Speaker -> sorted distinct utterance keys.

    Pairs are first reduced per (speaker, salt) so a speaker holding a large
    share of the corpus is pre-sorted by many tasks before its final list is
    assembled.
    """
    pairs = utts.select("spk_id", "utt_id").distinct()
    salted = pairs.withColumn("_salt", F.pmod(F.xxhash64("utt_id"), F.lit(salt_buckets)))
    partial = salted.groupBy("spk_id", "_salt").agg(F.collect_list("utt_id").alias("_part"))
    merged = partial.groupBy("spk_id").agg(F.flatten(F.collect_list("_part")).alias("_all"))
    return merged.select("spk_id", F.array_sort("_all").alias("utt_ids"),
                         F.size("_all").cast("long").alias("n_utts"))


def ungroup_speakers(lists: DataFrame) -> DataFrame:
    """Inverse of :func:`group_by_speaker`; an empty list is an error."""
    checked = lists.withColumn("utt_ids", F.when(
        F.size("utt_ids") == 0, F.raise_error(F.concat(F.lit("empty utterance list for speaker "),
                                                       F.col("spk_id")))).otherwise(F.col("utt_ids")))
    return checked.select(F.explode("utt_ids").alias("utt_id"), "spk_id")


def centiseconds(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col * 100).cast("long")


def segment_stats(utts: DataFrame) -> DataFrame:
    """Count, total hours, mean, longest and shortest segment (ties: smallest key)."""
    d = smallest_row_per_key(utts, "utt_id")
    seg = d.filter((F.col("end") != -1) & (F.col("end") > F.col("start"))).select(
        "utt_id", ((centiseconds("end") - centiseconds("start")) / 100.0).alias("len"))
    return seg.agg(
        F.count(F.lit(1)).cast("long").alias("n_segments"),
        (F.sum("len") / 3600.0).alias("total_hours"),
        F.avg("len").alias("mean_seconds"),
        F.min(F.struct((-F.col("len")).alias("l"), F.col("utt_id"))).alias("_max"),
        F.min(F.struct(F.col("len").alias("l"), F.col("utt_id"))).alias("_min"),
    ).select("n_segments", "total_hours", "mean_seconds",
             (-F.col("_max.l")).alias("max_seconds"), F.col("_max.utt_id").alias("max_utt_id"),
             F.col("_min.l").alias("min_seconds"), F.col("_min.utt_id").alias("min_utt_id"))


def rekey(utts: DataFrame, utt_prefix: str = "", spk_prefix: str = "", utt_suffix: str = "",
          spk_suffix: str = "") -> DataFrame:
    """Rename keys; recordings take the speaker affixes; lineage keeps the oldest id."""
    lineage = F.col("source_utt_id") if "source_utt_id" in utts.columns else F.lit(None).cast("string")
    return utts.withColumns({
        "source_utt_id": F.coalesce(lineage, F.col("utt_id")),
        "utt_id": F.concat(F.lit(utt_prefix), F.col("utt_id"), F.lit(utt_suffix)),
        "spk_id": F.concat(F.lit(spk_prefix), F.col("spk_id"), F.lit(spk_suffix)),
        "reco_id": F.concat(F.lit(spk_prefix), F.col("reco_id"), F.lit(spk_suffix)),
    })


def parse_variant(v: str) -> tuple[str, float]:
    """('origin' | 'speed f' | 'pitch c') -> (key prefix, speed factor)."""
    parts = v.split()
    if parts == ["origin"]:
        return "origin_", 1.0
    if len(parts) == 2 and parts[0] in ("speed", "pitch"):
        float(parts[1])
        return parts[0] + parts[1] + "_", float(parts[1]) if parts[0] == "speed" else 1.0
    raise ValueError(f"unknown variant {v!r}")


def expand_variants(utts: DataFrame, variants: list[str]) -> DataFrame:
    """One prefixed copy of every utterance per variant (a literal explode, no join)."""
    specs = [F.struct(F.lit(v).alias("variant"), F.lit(p).alias("prefix"), F.lit(f).alias("factor"))
             for v, (p, f) in ((v, parse_variant(v)) for v in variants)]
    x = utts.withColumn("_v", F.explode(F.array(*specs)))
    p = F.col("_v.prefix")
    lineage = F.col("source_utt_id") if "source_utt_id" in utts.columns else F.col("utt_id")
    return x.select(F.col("_v.variant").alias("variant"),
                    F.concat(p, F.col("utt_id")).alias("utt_id"),
                    F.concat(p, F.col("spk_id")).alias("spk_id"),
                    F.concat(p, F.col("reco_id")).alias("reco_id"),
                    F.coalesce(lineage, F.col("utt_id")).alias("source_utt_id"),
                    F.col("_v.factor").cast("double").alias("factor"))


def scale_seconds(c: str, factor: float) -> Column:
    """Seconds / factor in whole centiseconds, rounded half up (exact decimals)."""
    cs = F.round(F.col(c).cast("decimal(20,4)") * 100).cast("decimal(20,0)")
    scaled = F.round(cs / F.lit(str(factor)).cast("decimal(12,6)"), 0)
    return (scaled.cast("long") / 100.0).cast("double")


def speed_perturb(utts: DataFrame, factor: float) -> DataFrame:
    """Segment times and durations divided by ``factor`` under 'sp{factor}-' keys."""
    prefix = f"sp{factor:g}-"
    keyed = rekey(utts, prefix, prefix)
    return keyed.select("utt_id", "spk_id", "reco_id",
                        scale_seconds("start", factor).alias("start"),
                        scale_seconds("end", factor).alias("end"),
                        scale_seconds("duration", factor).alias("duration"), "source_utt_id")


def retime(utts: DataFrame, factor: float) -> DataFrame:
    """Lay each recording's segments end to end from 0 in key order after a speed change."""
    from pyspark.sql import Window
    seg = utts.filter(F.col("end").isNotNull()).select(
        "utt_id", "reco_id",
        F.round((centiseconds("end") - centiseconds("start")).cast("decimal(20,0)")
                / F.lit(str(factor)).cast("decimal(12,6)"), 0).cast("long").alias("_len"))
    w = Window.partitionBy("reco_id").orderBy("utt_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_len").over(w), F.lit(0))
    return seg.select("utt_id", "reco_id", (start / 100.0).alias("start"),
                      ((start + F.col("_len")) / 100.0).alias("end"))


def rebase(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Replace a leading storage prefix (bytes, case-sensitive); other values unchanged."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.startswith(old),
                                        F.concat(F.lit(new), F.substring(c, F.lit(len(old) + 1), F.length(c))))
                         .otherwise(c))


def keep_keys(df: DataFrame, keys: DataFrame, on: str, exclude: bool = False) -> DataFrame:
    """Semi join (or anti join with ``exclude``) on one column; left repeats survive."""
    k = keys.select(F.col(keys.columns[0]).alias(on)).filter(F.col(on).isNotNull()).distinct()
    return df.join(k, on, "left_anti" if exclude else "left_semi")


def restrict_by_prefix(df: DataFrame, prefixes: DataFrame, key: str = "utt_id") -> DataFrame:
    """Rows whose ``key`` starts with any listed prefix (each row once, repeats kept).

    The distinct prefix lengths are few; each distinct key is cut at each of
    them and equi-joined to the prefix set, so no theta join is needed.
    """
    p = prefixes.select(F.col(prefixes.columns[0]).alias("_prefix")).filter(
        F.col("_prefix").isNotNull()).distinct()
    lengths = sorted({r[0] for r in p.select(F.length("_prefix")).distinct().collect()})
    if not lengths:
        return df.limit(0)
    keys = df.select(key).distinct()
    cut = keys.withColumn("_prefix", F.explode(F.array(*[
        F.when(F.length(key) >= n, F.substring(key, 1, n)) for n in lengths])))
    matched = cut.join(p, "_prefix", "left_semi").select(key).distinct()
    return df.join(matched, key, "left_semi")


def route_by_lists(df: DataFrame, lists: DataFrame, on: str, job: str = "job") -> DataFrame:
    """Rows of ``df`` once per list (job) that holds their key; repeats in lists don't multiply."""
    return df.join(lists.select(job, on).distinct(), on, "inner")


def replicate(utts: DataFrame, n: int = 1, prefix: str = "rvb",
              include_original: bool = False) -> DataFrame:
    """Copies 1..n keyed '{prefix}{i}_{key}'; copy 0 keeps the original keys."""
    first = 0 if include_original else 1
    x = utts.withColumn("replica", F.explode(F.sequence(F.lit(first), F.lit(n)))).withColumn(
        "replica", F.col("replica").cast("int"))
    pre = F.when(F.col("replica") == 0, F.lit("")).otherwise(
        F.concat(F.lit(prefix), F.col("replica").cast("string"), F.lit("_")))
    lineage = F.col("source_utt_id") if "source_utt_id" in utts.columns else F.col("utt_id")
    return x.select("replica", F.concat(pre, F.col("utt_id")).alias("utt_id"),
                    F.concat(pre, F.col("spk_id")).alias("spk_id"),
                    F.concat(pre, F.col("reco_id")).alias("reco_id"),
                    F.coalesce(lineage, F.col("utt_id")).alias("source_utt_id"))
