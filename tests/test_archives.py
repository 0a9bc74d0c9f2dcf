"""Text archives keep what was written, and read what other tools write."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from speechprep.operators.corpus import Corpus
from speechprep.plans import corpus, export
from speechprep.sources import archives
from speechprep.sources.tables import Tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_features_and_alignments_round_trip(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    feats = t.features.select("utt_id", "feats").filter("feats IS NOT NULL")
    archives.write_features(t.features, str(tmp_path / "feats"))
    assert _rows(archives.read_features(spark, str(tmp_path / "feats"))) == _rows(feats)
    labels = t.alignments.select("utt_id", "labels").filter("labels IS NOT NULL")
    archives.write_alignments(t.alignments, str(tmp_path / "ali"))
    assert _rows(archives.read_alignments(spark, str(tmp_path / "ali"))) == _rows(labels)


def test_corpus_round_trip(spark, sf001, tmp_path):
    c = corpus.repaired(spark, sf001)
    archives.write_corpus(c, str(tmp_path / "c"))
    back = archives.read_corpus(spark, [str(tmp_path / "c")])
    # The format keeps neither white space before a value nor spaces after it.
    text = F.regexp_replace(F.trim("text"), r"^\s+", "").alias("text")
    cols = ["utt_id", "spk_id", "reco_id", "start", "end"]
    assert _rows(back.utterances.select(*cols)) == _rows(c.utterances.select(*cols))
    said = c.utterances.select("utt_id", text).filter("text <> ''")
    assert _rows(back.utterances.select("utt_id", text).filter("text <> ''")) == _rows(said)
    paths = c.recordings.select("reco_id", "audio_path").filter("audio_path IS NOT NULL")
    assert _rows(back.recordings.select("reco_id", "audio_path")) == _rows(paths)


def test_hand_written_files(spark, tmp_path):
    # Made-up files in the layout that other tools write.
    (tmp_path / "ark").write_text("a  [\n  1 2.5 \n  nan -4 ]\nb  [ ]\nc  [\n  7 8 ]\n")
    got = {r.utt_id: r.feats for r in archives.read_features(spark, str(tmp_path / "ark")).collect()}
    assert got["a"][0] == [1.0, 2.5] and math.isnan(got["a"][1][0]) and got["b"] == [] and got["c"] == [[7.0, 8.0]]
    for name, spk in (("one", "s1"), ("two", "s2")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "utt2spk").write_text(f"u1 {spk}\n")
    (tmp_path / "one" / "utt2lang").write_text("u1 en\n")
    (tmp_path / "one" / "utt2dur").write_text("u1 1.50\n")
    (tmp_path / "two" / "text").write_text("u1 hello  there\nu2\n\n")
    (tmp_path / "two" / "segments").write_text("u1 r1 0.5 -1\n")
    read = archives.read_corpus(spark, [str(tmp_path / "one"), str(tmp_path / "two")])
    assert isinstance(read, Corpus) and read.recordings.count() == 0
    rows = {(r.corpus_dir.rsplit("/", 1)[1], r.utt_id): tuple(r)[2:] for r in read.utterances.collect()}
    assert rows == {("one", "u1"): ("s1", "u1", 0.0, None, None, "en", 1.5),
                    ("two", "u1"): ("s2", "r1", 0.5, None, "hello  there", None, None),
                    ("two", "u2"): (None, "u2", 0.0, None, None, None, None)}
    (tmp_path / "list").write_text("0 corpora/a audio/a\ncorpora/b audio/b\n")
    assert _rows(archives.read_manifest(spark, str(tmp_path / "list")).select("audio_path")) == [
        "Row(audio_path='audio/a')", "Row(audio_path='audio/b')"]


def test_all_corpus_files(spark, odd):
    lines = corpus.export_text_corpus(spark, odd)
    by_file = {}
    for r in lines.orderBy("file", "line_no").collect():
        by_file.setdefault(r.file, []).append((r.line_no, r.line))
    assert len(by_file) == 11
    for name, found in by_file.items():
        assert [n for n, _ in found] == list(range(1, len(found) + 1)), name
        keys = [line.split(" ")[0].encode() for _, line in found]
        assert keys == sorted(keys)
    assert corpus.keys_with_white_space(spark, odd).filter("utt_id rlike '^[^ ]+$' and spk_id rlike '^[^ ]+$'").filter(
        "reco_id rlike '^[^ ]+$'").isEmpty()


def test_archives_by_shard(spark, sf001, tmp_path):
    entries = export.export_text_archives(spark, sf001, str(tmp_path / "a"))
    t = Tables(spark, sf001)
    keys = t.features.filter("feats is not null").select("shard_dir", "utt_id").distinct().count()
    assert entries.filter("kind = 'feats'").count() == keys
    feats, labels = archives.read_archives(spark, str(tmp_path / "a"))
    meant = t.features.filter("feats is not null").groupBy("shard_dir", "utt_id").agg(F.min("feats").alias("feats"))
    assert _rows(feats) == _rows(meant)
    assert _rows(labels) == _rows(t.alignments.groupBy("shard_dir", "utt_id").agg(F.min("labels").alias("labels")))
