"""Streaming ingestion: keep a repaired utterance table and log issue counts current.

Both jobs read their table as a stream of files and keep progress in a
checkpoint folder, so a restart neither loses nor repeats rows. Every
micro-batch writes a version of its own, named by its batch id; a replayed batch
adds an equal copy to it. A version of the utterance table holds only the rows of
its batch, and readers take the smallest row per key; one of the issue counts
holds all counts. A batch takes as many waiting files as fit ``BATCH_BYTES``, since
each batch has a fixed cost that many small files would multiply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechprep.functions.rank import scratch_path
from speechprep.operators import logs
from speechprep.operators.corpus import end_as_null
from speechprep.sources import storage
from speechprep.sources.tables import SCHEMAS, table_path

UTT_COLUMNS = ["utt_id", "spk_id", "reco_id", "start", "end", "text", "lang", "duration"]
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The files of a table as they arrive, whether it is one file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(tables_dir, name)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The committed version folders under ``path``, newest first."""
    versions = sorted((int(d[1:]) for d in storage.list_dirs(spark, path) if d.startswith("v") and d[1:].isdigit()),
                      reverse=True)
    found = (storage.finished(spark, os.path.join(path, f"v{v}")) for v in versions)
    return [path for path in found if path]


def _write_version(df: DataFrame, path: str, batch_id: int) -> None:
    # A replayed batch is computed again, for the sake of the stream's own state.
    df.write.parquet(storage.attempt(os.path.join(path, f"v{batch_id}")))


def _smallest_rows(utterances: DataFrame) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in UTT_COLUMNS])
    return (utterances.groupBy("utt_id").agg(F.min(packed).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in UTT_COLUMNS]))


def _recording_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["recordings"]).parquet(table_path(tables_dir, "recordings")).select(
        "reco_id").distinct()


def stored_utterances(spark: SparkSession, store: str) -> DataFrame:
    """The current row of every utterance key that has been streamed."""
    versions = _versions(spark, store)
    if not versions:
        raise RuntimeError("no utterance rows were streamed")
    return _smallest_rows(spark.read.schema(SCHEMAS["utterances"]).parquet(*versions))


def quarantined_utterances(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Stored utterances whose recording is unknown; they leave this list once it is known."""
    return stored_utterances(spark, store).join(_recording_keys(spark, tables_dir), "reco_id", "left_anti")


def run_corpus_ingest(spark: SparkSession, tables_dir: str, state_dir: str) -> str:
    """Stream utterances into a stored table of the smallest row per key.

    A batch adds only its own smallest rows and the stream keeps no rows in memory, so
    the cost of a batch does not grow with the stored table. Returns the folder of that
    table, for ``stored_utterances``.
    """
    store = os.path.join(state_dir, "utterances")
    q = (_stream(spark, tables_dir, "utterances").writeStream
         .foreachBatch(lambda batch, batch_id: _write_version(_smallest_rows(batch), store, batch_id))
         .option("checkpointLocation", os.path.join(state_dir, "progress"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store


def corpus_ingest_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored corpus after the whole utterance table has streamed: kept
    utterances (text present, recording known), end -1 as null."""
    state = state_dir or scratch_path(spark, "corpus-stream")
    stored = stored_utterances(spark, run_corpus_ingest(spark, tables_dir, state))
    kept = end_as_null(stored).filter(F.col("text").isNotNull()).join(
        _recording_keys(spark, tables_dir), "reco_id", "left_semi")
    return kept.select("utt_id", "spk_id", "reco_id", "start", "end", "text")


def run_log_issues(spark: SparkSession, tables_dir: str, state_dir: str) -> str:
    """Stream job logs into per (family, hour) warning and error counts.

    Identical lines are dropped once seen; counts are a streaming aggregation
    in complete mode, so a late line updates the count of its own hour. Only lines
    with a warning or an error are remembered.
    """
    out = os.path.join(state_dir, "counts")
    warning, error = (logs.has_word(F.col("line"), word) for word in ("WARNING", "ERROR"))
    lines = _stream(spark, tables_dir, "job_logs").filter(warning | error).dropDuplicates(["file", "line", "logged_at"])
    flagged = lines.select(logs.issue_family().alias("family"), F.date_trunc("hour", "logged_at").alias("hour"),
                           warning.alias("w"), error.alias("e"))
    counts = flagged.groupBy("family", "hour").agg(F.count_if("w").cast("long").alias("warnings"),
                                                   F.count_if("e").cast("long").alias("errors"))

    q = (counts.writeStream.outputMode("complete")
         .foreachBatch(lambda batch, batch_id: _write_version(batch, out, batch_id))
         .option("checkpointLocation", os.path.join(state_dir, "progress"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def log_issues_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Warning and error counts per log family and hour after the whole log has streamed."""
    state = state_dir or scratch_path(spark, "log-stream")
    versions = _versions(spark, run_log_issues(spark, tables_dir, state))
    if not versions:
        schema = "family string, hour timestamp, warnings long, errors long"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(versions[0])
