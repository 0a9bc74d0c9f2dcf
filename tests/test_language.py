"""Text, lexicon and n-gram queries: reference SQL, worked examples and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from speechprep.operators import ngram as ng
from speechprep.operators import text as tx
from speechprep.plans import language as lang
from speechprep.sources import resources as rs

SQL_CASES = [
    ("build_vocabulary", lang.BUILD_VOCABULARY_SQL),
    ("unigram_grammar", lang.UNIGRAM_GRAMMAR_SQL),
    ("mark_word_positions", lang.MARK_WORD_POSITIONS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(lang, name)(spark, sf001), duck(sf001), sql)


def test_split_characters_example(spark):
    df = spark.createDataFrame([("u", "ab中文 cd")], "utt_id string, raw string")
    assert df.select(tx.split_characters(F.col("raw")).alias("t")).first().t == ["ab", "中", "文", "cd"]


def test_fullwidth_and_strip_are_idempotent(spark):
    # Made-up mixed-script text for the test.
    df = spark.createDataFrame([("u", "Hi, 你好！ＡＢ１２ 3。")], "utt_id string, raw string")
    r = df.select(tx.to_fullwidth(F.col("raw")).alias("w"), tx.strip_punctuation(F.col("raw")).alias("s")).first()
    assert r.w == "Ｈｉ, 你好ＡＢ１２ ３"
    assert r.s == "Hi 你好ＡＢ１２ 3"
    again = spark.createDataFrame([(r.w, r.s)], "w string, s string").select(
        tx.to_fullwidth(F.col("w")).alias("w"), tx.strip_punctuation(F.col("s")).alias("s")).first()
    assert (again.w, again.s) == (r.w, r.s)


def test_character_profile_counts_every_char(spark):
    df = spark.createDataFrame([("u", "ab 1,中ＡＢ１。é")], "utt_id string, raw string")
    got = {r["class"]: r.chars for r in tx.character_profile(df).collect()}
    assert got["ascii_letter"] == 2 and got["ascii_digit"] == 1 and got["ascii_punct"] == 1
    assert got["ascii_other"] == 1 and got["chinese"] == 1 and got["wide_letter"] == 2, got
    assert got["wide_digit"] == 1 and got["wide_punct"] == 2 and got["other"] == 0, got
    assert sum(got.values()) == len("ab 1,中ＡＢ１。é")


def test_apply_map_example(spark):
    pairs = spark.createDataFrame([("u", "A B")], "utt_id string, raw string")
    m = spark.createDataFrame([("A", ["a1", "a2"]), ("B", ["b"])], "token string, tokens array<string>")
    assert tx.apply_map(pairs, m).first().mapped == ["a1", "a2", "b"]


def test_unigram_example(spark):
    t = spark.createDataFrame([("a b a",), ("b",)], "text string")
    got = {r.word: r.cost for r in ng.unigram_model(t).collect()}
    assert set(got) == {"a", "b", "</s>"}
    assert all(v == pytest.approx(math.log(3)) for v in got.values())


def test_bigram_probabilities_sum_to_one(spark, sf001):
    rows = lang.bigram_model(spark, sf001).collect()
    by = {}
    for r in rows:
        by[r.left] = by.get(r.left, 0.0) + math.exp(-r.cost)
    assert all(v == pytest.approx(1.0) for v in by.values())


def test_arpa_round_trip(spark, sf001):
    entries = lang.parse_arpa(spark, sf001)
    lines = lang.write_arpa(spark, sf001)
    back, errors, mismatch = ng.parse_arpa(lines)
    a = {(r.n, tuple(r.words)): (r.logp, r.backoff) for r in entries.collect()}
    b = {(r.n, tuple(r.words)): (r.logp, r.backoff) for r in back.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][0] - b[k][0]) < 1e-6 and abs(a[k][1] - b[k][1]) < 1e-6 for k in a)
    assert errors.count() == 0 and mismatch.count() == 0


def test_encode_decode_round_trip(spark, sf001):
    dec = {(r.utt_id, r.raw): r.words for r in lang.decode_token_ids(spark, sf001).collect()}
    vocab = {r.symbol for r in lang.build_vocabulary(spark, sf001).collect()}
    for (u, raw), words in list(dec.items())[:200]:
        toks = raw.split()
        assert words == [t if t in vocab else "<unk>" for t in toks]


def test_drop_oov_is_idempotent(spark, sf001):
    once = lang.drop_oov_ngrams(spark, sf001)
    oov = ng.oov_unigrams(lang.parse_arpa(spark, sf001), lang.build_vocabulary(spark, sf001))
    twice = ng.drop_oov(once, oov)
    assert once.count() == twice.count()


def test_lexicon_tables(spark, sf001):
    enc = lang.encode_lexicon(spark, sf001).collect()
    assert enc and all(r.phone_ids for r in enc)
    phones = lang.prepare_lang_tables(spark, sf001).collect()
    ids = sorted(r.id for r in phones)
    assert ids == list(range(len(ids)))
    rules = {r.rule for r in lang.validate_lexicon(spark, sf001).collect()}
    assert {"repeated_entry", "sentence_marker", "bad_prob", "empty_pron"} <= rules
    lang.validate_phone_sets(spark, sf001).collect()


def _dictionary(spark, folder, **changed):
    """A small invented dictionary without faults, but for the files in ``changed``."""
    files = {"lexicon": ["hi h e", "low e"], "lexiconp": ["hi 1.0 h e", "low 0.5 e"], "silence_phones": ["sil"],
             "nonsilence_phones": ["h e"], "optional_silence": ["sil"], "extra_questions": ["sil", "h e"]} | changed
    rows = [(f"dict/{name}.txt", i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file string, line_no int, line string").write.parquet(
        str(folder / "resource_lines.parquet"))
    return str(folder)


def _added(lines_p, lines=()):
    """Both versions of the dictionary with more lines."""
    return {"lexiconp": ["hi 1.0 h e", "low 0.5 e", *lines_p], "lexicon": ["hi h e", "low e", *lines]}


@pytest.mark.parametrize("changed, want", [
    ({}, set()),
    (_added(["hi 0.2 h e"]), {("repeated_entry", "lexiconp", 3, "hi")}),
    (_added(["<s> 1.0 h"], ["<s> h"]), {("sentence_marker", "lexiconp", 3, "<s>")}),
    (_added(["a 0 h", "b 1.5 h", "c x h", "d 1 h"], ["a h", "b h", "c h", "d h"]),
     {("bad_prob", "lexiconp", 3, "a"), ("bad_prob", "lexiconp", 4, "b"), ("bad_prob", "lexiconp", 5, "c")}),
    (_added(["mute 1.0"], ["mute"]), {("empty_pron", "lexiconp", 3, "mute")}),
    (_added(["odd 1.0 h zz"], ["odd h zz"]), {("undeclared_phone", "lexiconp", 3, "zz")}),
    ({"silence_phones": ["sil", "#1"], "nonsilence_phones": ["h e", "x_B"]},
     {("reserved_phone", "silence_phones", 2, "#1"), ("reserved_phone", "nonsilence_phones", 2, "x_B")}),
    ({"silence_phones": ["sil", "sil"], "nonsilence_phones": ["h e", "o", "h"]},
     {("repeated_phone", "silence_phones", 2, "sil"), ("repeated_phone", "nonsilence_phones", 3, "h")}),
    ({"silence_phones": ["sil", "spn"], "nonsilence_phones": ["h e", "spn"]}, {("overlap", "nonsilence_phones", 2, "spn")}),
    ({"optional_silence": ["h"]}, {("optional_not_silence", "optional_silence", 1, "h")}),
    (_added(["new 1.0 h"], ["old e", "low h"]), {("version_mismatch", "lexiconp", 3, "new"),
     ("version_mismatch", "lexicon", 3, "old"), ("version_mismatch", "lexicon", 4, "low")}),
])
def test_every_dictionary_rule(spark, tmp_path, changed, want):
    rows = lang.validate_lexicon(spark, _dictionary(spark, tmp_path, **changed)).collect()
    assert {(r.rule, r.file.removeprefix("dict/").removesuffix(".txt"), r.line_no, r.item) for r in rows} == want


def test_phone_set_rules(spark, tmp_path):
    for name in ("right", "wrong"):
        (tmp_path / name).mkdir()
    assert lang.validate_phone_sets(spark, _dictionary(spark, tmp_path / "right")).count() == 0
    wrong = _dictionary(spark, tmp_path / "wrong", silence_phones=["sil", "spn"], nonsilence_phones=["h e", "spn"],
                        extra_questions=["sil qq"], **_added(["odd 1.0 zz"]))
    found = {(r.rule, r.item) for r in lang.validate_phone_sets(spark, wrong).collect()}
    forms = [f"spn_{f}" for f in "BEIS"]
    assert found == {("extra_question_phone", "qq"), ("lexicon_phone", "zz_S"),
                     *[(rule, f) for rule in ("class_overlap", "duplicate_symbol") for f in forms]}


def test_pronunciation_probs(spark, sf001):
    rows = lang.pronunciation_probs(spark, sf001, max_normalize=False).collect()
    per = {}
    for r in rows:
        per[r.word] = per.get(r.word, 0.0) + r.prob
    assert all(v == pytest.approx(1.0) for v in per.values())


def test_pinyin(spark, sf001):
    rows = lang.pinyin_to_phones(spark, sf001).collect()
    assert rows and all(r.phones for r in rows)


def test_mask_and_encode(spark, sf001):
    enc = lang.encode_transcripts(spark, sf001).collect()
    masked = {(r.utt_id, r.raw): r.text for r in lang.mask_oov_words(spark, sf001).collect()}
    for r in enc[:100]:
        assert r.n_oov == masked[(r.utt_id, r.raw)].split().count("<UNK>")


def test_silence_probs_cover_the_lexicon(spark, sf001):
    rows = lang.silence_probs(spark, sf001).collect()
    assert len({(r.word, tuple(r.phones or ())) for r in rows}) == len(rows) > 3000
    assert all(0.01 <= r.sil_after <= 0.99 for r in rows if r.word != "</s>")
    assert len({r.sil_after for r in rows}) > 20 and len({r.sil_factor for r in rows}) > 20


def test_reversed_model_scores_sentences_alike(spark):
    # A made-up trigram model; the bigram "b c" is missing under its trigram.
    rows = [(["<s>"], -99.0, -0.3), (["a"], -0.5, -0.2), (["b"], -0.7, -0.1), (["c"], -0.9, -0.4), (["</s>"], -0.6, 0.0),
            (["<s>", "a"], -0.2, -0.25), (["a", "b"], -0.3, -0.15), (["c", "</s>"], -0.35, 0.0),
            (["<s>", "a", "b"], -0.12, 0.0), (["a", "b", "c"], -0.22, 0.0)]
    entries = spark.createDataFrame([(i, len(w), w, p, b) for i, (w, p, b) in enumerate(rows)],
                                    "line_no int, n int, words array<string>, logp double, backoff double")
    turned = ng.reverse_ngrams(entries)
    got = {tuple(r.words): r for r in turned.collect()}
    assert len(got) == turned.count() == 11 and got[("c", "b")].backoff == ng.CLOSED
    p = {tuple(w): x for w, x, _ in rows} | {("<s>",): 0.0, ("b", "c"): 0.0}
    b = {tuple(w): x for w, _, x in rows}
    assert got[("<s>",)].logp == -99.0 and got[("<s>",)].backoff == pytest.approx(-0.6)
    assert got[("b", "a")].logp == pytest.approx(p["a", "b"] + b["a", "b"] + p["a",] - p["b",])
    assert got[("<s>", "c")].logp == pytest.approx(p["c", "</s>"] + p["c",])
    assert got[("c", "b", "a")].logp == pytest.approx(
        p["a", "b", "c"] + p["a", "b"] - p["b", "c"] + p["a",] - p["b",])
    bigrams = entries.filter("n < 3").withColumn("backoff", F.lit(0.0))
    back = {tuple(r.words): r.logp for r in ng.reverse_ngrams(bigrams.unionByName(spark.createDataFrame(
        [(20, 2, ["b", "</s>"], -0.8, 0.0)], entries.schema))).collect()}
    forward = p["<s>", "a"] + p["a", "b"] - 0.8
    assert back["<s>", "b"] + back["b", "a"] + back["a", "</s>"] == pytest.approx(forward)


def test_reversed_model_can_be_written(spark, sf001):
    turned = lang.reverse_ngrams(spark, sf001)
    again = ng.parse_arpa(ng.write_arpa(turned))[0]
    assert again.count() == turned.count() >= lang.parse_arpa(spark, sf001).count()


def test_reports_account_for_every_row_left_out(spark, sf001):
    lines = rs.tokens_of(spark.read.parquet(f"{sf001}/resource_lines.parquet"), rs.PINYIN_LEXICON)
    kept, left_out = lang.pinyin_to_phones(spark, sf001), lang.unmapped_pinyin_lines(spark, sf001)
    assert kept.count() + left_out.count() == lines.filter(F.size("tokens") > 1).count()
    dropped = sum(r.dropped for r in lang.dropped_ngrams(spark, sf001).collect())
    assert lang.encode_ngrams(spark, sf001).count() + dropped == lang.parse_arpa(spark, sf001).count()
    known = lang.pronunciation_probs(spark, sf001).select("word", "phones")
    unknown = lang.unknown_pronunciations(spark, sf001)
    assert unknown.join(known, ["word", "phones"], "left_semi").isEmpty()
