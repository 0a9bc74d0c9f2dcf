"""Job-log summaries: issue counts, CPU accounting and best error rates per log family."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = "A-Za-z0-9_"


def dedup_lines(logs: DataFrame) -> DataFrame:
    """Identical (file, line, logged_at) rows count once."""
    return logs.dropDuplicates(["file", "line", "logged_at"])


def issue_family(file: str | Column = "file") -> Column:
    """Replace the first '.<digits>.' by '.*.', twice (align.7.log -> align.*.log)."""
    c = F.col(file) if isinstance(file, str) else file
    once = F.regexp_replace(c, r"^(.*?)\.[0-9]+\.", "$1.*.")
    return F.regexp_replace(once, r"^(.*?)\.[0-9]+\.", "$1.*.")


def job_family(file: str | Column = "file") -> Column:
    """Replace the first '.<digits>.' not followed by a digit (score.11.5.log -> score.11.*.log)."""
    c = F.col(file) if isinstance(file, str) else file
    return F.regexp_replace(c, r"^(.*?)\.[0-9]+\.(?![0-9])", "$1.*.")


def has_word(line: Column, word: str) -> Column:
    return line.rlike(f"(^|[^{_WORD}]){word}([^{_WORD}]|$)")


def issue_counts(logs: DataFrame) -> DataFrame:
    """Warning and error lines (whole words WARNING / ERROR) per family."""
    d = dedup_lines(logs).select(issue_family().alias("family"),
                                 has_word(F.col("line"), "WARNING").alias("w"),
                                 has_word(F.col("line"), "ERROR").alias("e"))
    return (d.groupBy("family").agg(F.count_if("w").cast("long").alias("warnings"),
                                    F.count_if("e").cast("long").alias("errors"))
            .filter((F.col("warnings") > 0) | (F.col("errors") > 0)))


ACCOUNTING = r"# Accounting: time=([0-9]+) threads=([0-9]+)"


def accounting(logs: DataFrame) -> DataFrame:
    """Per family: CPU time (sum of time x threads), longest time, total threads;
    plus a family 'all' that sums the family rows (so it sums the maxima)."""
    acc = dedup_lines(logs).filter(F.col("line").contains("# Accounting: "))
    parsed = acc.select(
        job_family().alias("family"),
        F.when(F.col("line").rlike(ACCOUNTING), F.regexp_extract("line", ACCOUNTING, 1))
        .otherwise(F.raise_error(F.concat(F.lit("malformed accounting line: "), F.col("line"))))
        .cast("long").alias("t"),
        F.regexp_extract("line", ACCOUNTING, 2).cast("long").alias("n"))
    fam = parsed.groupBy("family").agg(F.sum(F.col("t") * F.col("n")).alias("cpu_time"),
                                       F.max("t").alias("clock_time"), F.sum("n").alias("threads"))
    total = fam.agg(F.sum("cpu_time").alias("cpu_time"), F.sum("clock_time").alias("clock_time"),
                    F.sum("threads").alias("threads")).filter(F.col("cpu_time").isNotNull())
    return fam.unionByName(total.select(F.lit("all").alias("family"), "cpu_time", "clock_time", "threads"))


WER_LINE = r"%WER\s+([0-9.]+)"
SUM_AVG_LINE = r"^\|\s*Sum/Avg\s*\|[^|]*\|\s*(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+([0-9.]+)"


def best_error_rate(logs: DataFrame) -> DataFrame:
    """Lowest reported error rate per log folder, with the line that reports it."""
    d = dedup_lines(logs)
    rate = (F.when(F.col("line").rlike(WER_LINE), F.regexp_extract("line", WER_LINE, 1))
            .when(F.col("line").rlike(SUM_AVG_LINE), F.regexp_extract("line", SUM_AVG_LINE, 5)))
    reports = d.select(F.regexp_extract("file", r"^(.*)/[^/]*$", 1).alias("group_dir"),
                       rate.try_cast("double").alias("wer"), "line", "file", "logged_at").filter(
        F.col("wer").isNotNull())
    best = reports.groupBy("group_dir").agg(
        F.min(F.struct("wer", "logged_at", "line", "file")).alias("b"))
    return best.select("group_dir", F.col("b.wer").alias("wer"), F.col("b.line").alias("line"),
                       F.col("b.file").alias("file"), F.col("b.logged_at").alias("logged_at"))
