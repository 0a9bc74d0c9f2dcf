"""N-gram tables: ARPA text to rows and back, word ids, OOV handling, and
count-based unigram and bigram models from transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechprep.functions.keys import whitespace_tokens
from speechprep.functions.rank import global_rank

SECTION = r"^\\([0-9]+)-grams:$"
DECLARED = r"^ngram\s+([0-9]+)\s*=\s*([0-9]+)$"

CLOSED = -100000.0               # back-off weight of a history that must not be left


def parse_arpa(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """ARPA lines (line_no, line) to (line_no, n, words, logp, backoff).

    Section headers are few, so their positions are brought to the driver and
    each line's order becomes a CASE over them. Returns (entries, error lines,
    declared counts that disagree with the entries read).
    """
    trimmed = lines.select("line_no", F.trim("line").alias("line"))
    headers = (trimmed.filter(F.col("line").rlike(SECTION))
               .select("line_no", F.regexp_extract("line", SECTION, 1).cast("int").alias("n"))
               .orderBy("line_no").collect())
    ends = [r["line_no"] for r in trimmed.filter(F.col("line") == "\\end\\").select("line_no").collect()]
    order = F.lit(None).cast("int")
    for h in headers:
        order = F.when(F.col("line_no") > h["line_no"], F.lit(h["n"])).otherwise(order)
    if ends:
        order = F.when(F.col("line_no") >= min(ends), F.lit(None).cast("int")).otherwise(order)
    body = trimmed.withColumn("n", order).filter(
        F.col("n").isNotNull() & (F.col("line") != "") & ~F.col("line").rlike(SECTION))
    toks = body.withColumn("_t", whitespace_tokens("line")).withColumn("_k", F.size("_t"))
    shaped = (F.col("_k") == F.col("n") + 1) | (F.col("_k") == F.col("n") + 2)
    logp = F.get(F.col("_t"), 0).try_cast("double")
    back = F.when(F.col("_k") == F.col("n") + 2, F.element_at("_t", -1).try_cast("double")).otherwise(F.lit(0.0))
    parsed = toks.select("line_no", "n", F.slice("_t", 2, F.col("n")).alias("words"), logp.alias("logp"),
                         back.alias("backoff"), shaped.alias("_ok"), "line")
    ok = F.col("_ok") & F.col("logp").isNotNull() & F.col("backoff").isNotNull()
    entries = parsed.filter(ok).select(F.col("line_no").cast("int"), F.col("n").cast("int"), "words",
                                       "logp", "backoff")
    errors = parsed.filter(~ok).select("line_no", "line")
    declared = (trimmed.filter(F.col("line").rlike(DECLARED))
                .select(F.regexp_extract("line", DECLARED, 1).cast("int").alias("n"),
                        F.regexp_extract("line", DECLARED, 2).cast("long").alias("declared")))
    found = entries.groupBy("n").agg(F.count(F.lit(1)).alias("found"))
    mismatch = declared.join(found, "n", "full").filter(
        ~F.coalesce(F.col("declared"), F.lit(-1)).eqNullSafe(F.coalesce(F.col("found"), F.lit(0))))
    return entries, errors, mismatch


def _fmt(c) -> F.Column:
    return F.format_string("%.6f", c)


def write_arpa(entries: DataFrame) -> DataFrame:
    """ARPA text as (line_no, line): header counts, one section per order, \\end\\.

    Entries keep their order within a section (by line_no); positions come from
    a bucketed global rank, section offsets from the per-order counts.
    """
    counts = {r["n"]: r["c"] for r in entries.groupBy("n").agg(F.count(F.lit(1)).alias("c")).collect()}
    orders = sorted(counts)
    top = max(orders) if orders else 0
    spark = entries.sparkSession
    head = ["\\data\\"] + [f"ngram {n}={counts[n]}" for n in orders]
    fixed: list[tuple[int, str]] = [(i + 1, t) for i, t in enumerate(head)]
    offsets = {}
    pos = len(head)
    for n in orders:
        fixed.append((pos + 1, ""))
        fixed.append((pos + 2, f"\\{n}-grams:"))
        offsets[n] = pos + 2
        pos += 2 + counts[n]
    fixed.append((pos + 1, ""))
    fixed.append((pos + 2, "\\end\\"))
    ranked = global_rank(entries.select("n", "line_no", "words", "logp", "backoff"), ["n", "line_no"], "_r")
    first = {n: sum(counts[m] for m in orders if m < n) for n in orders}
    off = F.lit(0)
    for n in orders:
        off = F.when(F.col("n") == n, F.lit(offsets[n] - first[n])).otherwise(off)
    text = F.when(F.col("n") < top, F.concat_ws("\t", _fmt(F.col("logp")), F.array_join("words", " "),
                                                 _fmt(F.col("backoff")))
                  ).otherwise(F.concat_ws("\t", _fmt(F.col("logp")), F.array_join("words", " ")))
    body = ranked.select((off + F.col("_r") + 1).cast("int").alias("line_no"), text.alias("line"))
    return body.unionByName(spark.createDataFrame(fixed, "line_no int, line string"))


def encode_ngrams(entries: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words to ids; n-grams with an unknown word are dropped and counted per order."""
    ex = entries.select("line_no", "n", "logp", "backoff", F.posexplode("words").alias("_pos", "symbol"))
    joined = ex.join(symbols.select("symbol", "id"), "symbol", "left")
    grouped = joined.groupBy("line_no", "n", "logp", "backoff").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "id"))).alias("_p"),
        F.count_if(F.col("id").isNull()).alias("_missing"))
    kept = grouped.filter(F.col("_missing") == 0).select(
        "line_no", "n", F.transform("_p", lambda s: s["id"]).alias("ids"), "logp", "backoff")
    dropped = grouped.filter(F.col("_missing") > 0).groupBy("n").agg(
        F.count(F.lit(1)).cast("long").alias("dropped"))
    return kept, dropped


def oov_unigrams(entries: DataFrame, symbols: DataFrame) -> DataFrame:
    """Unigram words (other than <s>, </s>) missing from the symbol table."""
    uni = entries.filter(F.col("n") == 1).select(F.get(F.col("words"), 0).alias("word")).distinct()
    return (uni.filter(~F.col("word").isin("<s>", "</s>"))
            .join(symbols.select(F.col("symbol").alias("word")), "word", "left_anti"))


def drop_oov(entries: DataFrame, oovs: DataFrame) -> DataFrame:
    """N-grams none of whose words is listed."""
    hit = (entries.select("line_no", F.explode("words").alias("word"))
           .join(oovs.select("word").distinct(), "word", "left_semi").select("line_no").distinct())
    return entries.join(hit, "line_no", "left_anti")


def reverse_ngrams(entries: DataFrame) -> DataFrame:
    """The model that reads sentences from right to left and scores them alike.

    Words are reversed and the sentence marks change places. The value of an n-gram is
    its probability and back-off, plus the probabilities of its shorter beginnings, less
    those of the same lengths from its second word on. Runs of words that the model lacks
    are added with probability 0 (in logarithms) and a back-off that closes them. Lines
    are numbered by order and words, as :func:`write_arpa` takes them.
    """
    order = entries.agg(F.max("n")).first()[0] or 0
    given = (entries.groupBy("n", "words").agg(F.max_by(F.struct("logp", "backoff"), "line_no").alias("_e"))
             .select("n", "words", F.col("_e.logp").alias("logp"), F.col("_e.backoff").alias("backoff")))
    marks = given.filter((F.col("n") == 1) & F.array_join("words", " ").isin("<s>", "</s>")).collect()
    edges = {r["words"][0]: r for r in marks}
    start = edges["<s>"]["logp"] if "<s>" in edges else 0.0
    end = edges["</s>"]["logp"] + edges["</s>"]["backoff"] if "</s>" in edges else 0.0
    # The start mark is never predicted, so its own probability has no part in the sums.
    given = given.withColumn("logp", F.when(F.array_join("words", " ") == "<s>", 0.0).otherwise(F.col("logp")))
    spans = [given.filter(F.col("n") > size).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.col("n") - size + 1), lambda at: F.slice("words", at, size))).alias("words"))
        for size in range(1, order)]
    every = given
    for span in spans:
        every = every.unionByName(span.withColumn("n", F.size("words")), allowMissingColumns=True)
    full = every.groupBy("n", "words").agg(F.max("logp").alias("logp"), F.max("backoff").alias("backoff"))
    parts = full.filter(F.col("n") > 1).select("words", F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("size"))
    signed = parts.select("words", F.explode(F.array(
        F.struct(F.slice("words", 1, F.col("size")).alias("part"), F.lit(1).alias("sign")),
        F.struct(F.slice("words", 2, F.col("size")).alias("part"), F.lit(-1).alias("sign")))).alias("p"))
    sums = (signed.select("words", "p.part", "p.sign")
            .join(full.select(F.col("words").alias("part"), F.coalesce("logp", F.lit(0.0)).alias("_p")), "part")
            .groupBy("words").agg(F.sum(F.col("sign") * F.col("_p")).alias("_parts")))
    mark = F.map_from_arrays(F.array(F.lit("<s>"), F.lit("</s>")), F.array(F.lit("</s>"), F.lit("<s>")))
    flipped = F.transform(F.reverse("words"), lambda w: F.coalesce(F.try_element_at(mark, w), w))
    value = sum((F.coalesce(c, F.lit(0.0)) for c in (F.col("logp"), F.col("backoff"), F.col("_parts"))), F.lit(0.0))
    first = F.get("words", F.lit(0)) == "<s>"
    turned = full.join(sums, "words", "left").select(
        "n", flipped.alias("words"), value.alias("logp"), F.col("logp").isNull().alias("_added"))
    alone = first & (F.col("n") == 1)
    valued = turned.select(
        "n", "words",
        F.when(alone, F.lit(start)).when(first & (F.col("n") == 2), F.col("logp") + end)
        .otherwise(F.col("logp")).alias("logp"),
        F.when(F.col("n") == order, 0.0).when(F.col("_added"), CLOSED).when(alone, F.lit(end))
        .otherwise(0.0).alias("backoff"))
    return global_rank(valued, ["n", "words"], "_r").select(
        (F.col("_r") + 1).cast("int").alias("line_no"), "n", "words", "logp", "backoff")


def unigram_model(texts: DataFrame, text: str = "text") -> DataFrame:
    """cost(w) = -ln(count / (tokens + lines)); ``</s>`` counts once per line, also where texts hold it as a token."""
    lines = texts.select(whitespace_tokens(F.coalesce(F.col(text), F.lit(""))).alias("_t"))
    words = lines.select(F.explode("_t").alias("word")).filter(F.col("word") != "</s>").groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    totals = lines.agg(F.count(F.lit(1)).alias("_l"), F.sum(F.size("_t")).alias("_n"))
    end = totals.select(F.lit("</s>").alias("word"), F.col("_l").alias("count"))
    allw = words.unionByName(end)
    total = totals.select((F.col("_l") + F.coalesce(F.col("_n"), F.lit(0))).alias("_tot"))
    denom = total.first()["_tot"]
    return allw.select("word", F.col("count").cast("long"),
                       (-F.log(F.col("count") / F.lit(float(denom)))).alias("cost"))


def bigram_model(texts: DataFrame, text: str = "text") -> DataFrame:
    """Unsmoothed bigram costs over '<s> tokens </s>' sequences."""
    seq = texts.select(F.concat(F.array(F.lit("<s>")), whitespace_tokens(F.coalesce(F.col(text), F.lit(""))),
                                F.array(F.lit("</s>"))).alias("s"))
    pairs = seq.select(F.explode(F.arrays_zip(F.slice("s", 1, F.size("s") - 1).alias("left"),
                                              F.slice("s", 2, F.size("s")).alias("right"))).alias("p"))
    counts = pairs.groupBy(F.col("p.left").alias("left"), F.col("p.right").alias("right")).agg(
        F.count(F.lit(1)).alias("count"))
    left_tot = counts.groupBy("left").agg(F.sum("count").alias("_c"))
    return counts.join(left_tot, "left").select(
        "left", "right", F.col("count").cast("long"), (-F.log(F.col("count") / F.col("_c"))).alias("cost"))
