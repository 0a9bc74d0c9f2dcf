"""Language resources: transcript text, lexicon, symbol tables and n-gram models.

Every public query takes (spark, tables_dir); dictionary and model files come
from the resource_lines table, transcripts from utterances.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechprep.operators import lexicon as lx
from speechprep.operators import ngram as ng
from speechprep.operators import text as tx
from speechprep.plans.corpus import repaired
from speechprep.sources import resources as rs
from speechprep.sources.tables import Tables

BUILD_VOCABULARY_SQL = r"""
WITH w AS (SELECT DISTINCT split_part(trim(regexp_replace(line, '\s+', ' ', 'g')), ' ', 1) AS word
           FROM (SELECT DISTINCT line_no, line FROM resource_lines WHERE file = 'dict/lexiconp.txt')
           WHERE trim(line) <> ''),
p AS (SELECT word FROM w WHERE word NOT IN ('<s>', '</s>', '<eps>', '#0')),
r AS (SELECT word AS symbol, CAST(row_number() OVER (ORDER BY word) AS INTEGER) AS id FROM p)
SELECT * FROM r
UNION ALL SELECT '<eps>', 0
UNION ALL SELECT '#0', CAST((SELECT count(*) FROM p) + 1 AS INTEGER)
UNION ALL SELECT '<s>', CAST((SELECT count(*) FROM p) + 2 AS INTEGER)
UNION ALL SELECT '</s>', CAST((SELECT count(*) FROM p) + 3 AS INTEGER)
"""

UNIGRAM_GRAMMAR_SQL = r"""
WITH ud AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY utt_id ORDER BY
              spk_id NULLS FIRST, reco_id NULLS FIRST, start NULLS FIRST, "end" NULLS FIRST, text NULLS FIRST,
              lang NULLS FIRST, duration NULLS FIRST) AS _rn FROM utterances) WHERE _rn = 1),
rd AS (SELECT DISTINCT reco_id FROM recordings),
ru AS (SELECT text FROM ud WHERE text IS NOT NULL AND reco_id IN (SELECT reco_id FROM rd)),
t AS (SELECT list_filter(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+'), lambda x: x <> '') AS toks FROM ru),
c AS (SELECT unnest(toks) AS word FROM t),
n AS (SELECT (SELECT count(*) FROM t) AS l, (SELECT count(*) FROM c) AS k),
w AS (SELECT word, count(*) AS cnt FROM c WHERE word <> '</s>' GROUP BY word
      UNION ALL SELECT '</s>', (SELECT l FROM n))
SELECT word, CAST(sum(cnt) AS BIGINT) AS count, -ln(sum(cnt) / ((SELECT l + k FROM n))::DOUBLE) AS cost
FROM w GROUP BY word
"""

MARK_WORD_POSITIONS_SQL = r"""
WITH l AS (SELECT line_no, list_filter(regexp_split_to_array(line, '\s+'), lambda t: t <> '') AS t
           FROM (SELECT DISTINCT line_no, line FROM resource_lines WHERE file = 'dict/lexiconp.txt')),
e AS (SELECT line_no, t[1] AS word, coalesce(TRY_CAST(t[2] AS DOUBLE), CASE WHEN len(t) < 2 THEN 1.0 END) AS prob,
             t[3:] AS ph FROM l WHERE len(t) >= 1)
SELECT CAST(line_no AS INTEGER) AS line_no, word, prob,
       list_transform(ph, lambda p, i: p || CASE WHEN len(ph) = 1 THEN '_S' WHEN i = 1 THEN '_B'
                                             WHEN i = len(ph) THEN '_E' ELSE '_I' END) AS phones
FROM e WHERE len(ph) > 0
"""


def _resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).resource_lines


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.transcripts(Tables(spark, tables_dir).utterances)


# ---- transcript text -----------------------------------------------------------

def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts without ASCII or Chinese punctuation."""
    return _pairs(spark, tables_dir).withColumn("text", tx.strip_punctuation(F.col("raw")))


def split_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript tokens with each non-ASCII character on its own."""
    return _pairs(spark, tables_dir).withColumn("tokens", tx.split_characters(F.col("raw")))


def to_fullwidth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts with full-width ASCII letters and digits and no Chinese punctuation."""
    return _pairs(spark, tables_dir).withColumn("text", tx.to_fullwidth(F.col("raw")))


def character_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character counts by class over all transcripts."""
    return tx.character_profile(_pairs(spark, tables_dir))


def _pinyin(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    r = _resources(spark, tables_dir)
    lex = rs.tokens_of(r, rs.PINYIN_LEXICON).filter(F.size("tokens") >= 1).select(
        "line_no", F.get(F.col("tokens"), 0).alias("word"), F.slice("tokens", F.lit(2), F.size("tokens")).alias("syllables"))
    units = rs.tokens_of(r, rs.PINYIN_MAP).filter(F.size("tokens") >= 1).select(
        F.get(F.col("tokens"), 0).alias("unit"), F.slice("tokens", F.lit(2), F.size("tokens")).alias("phones"))
    units = units.groupBy("unit").agg(F.min("phones").alias("phones"))
    return tx.syllables_to_phones(lex, units)


def pinyin_to_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mandarin syllable lexicon expanded to initial and tone-marked final phones."""
    return _pinyin(spark, tables_dir)[0]


def unmapped_pinyin_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Syllable lexicon lines left out because a part has no phones (the error report)."""
    return _pinyin(spark, tables_dir)[1]


def _token_map(r: DataFrame) -> DataFrame:
    lex = rs.lexicon(r)
    w = Window.partitionBy("word").orderBy(F.col("line_no").desc())
    last = lex.withColumn("_k", F.row_number().over(w)).filter("_k = 1")
    return last.select(F.col("word").alias("token"), F.col("phones").alias("tokens"))


def apply_token_map(spark: SparkSession, tables_dir: str, permissive: bool = True) -> DataFrame:
    """Transcript tokens replaced by their lexicon pronunciations (last entry wins)."""
    return tx.apply_map(_pairs(spark, tables_dir), _token_map(_resources(spark, tables_dir)), permissive)


def _vocab(r: DataFrame) -> DataFrame:
    return lx.vocabulary(rs.lexiconp(r).select("word"))[0]


def _oov_id(r: DataFrame, symbols: DataFrame):
    oov = rs.tokens_of(r, rs.OOV).select(F.get(F.col("tokens"), 0).alias("symbol")).filter(F.col("symbol").isNotNull())
    row = oov.join(symbols, "symbol").select("id").first()
    if row is None:
        raise RuntimeError("the OOV word has no id in the symbol table")
    return row["id"]


def encode_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript word ids, unknown words replaced by the OOV word's id and counted."""
    r = _resources(spark, tables_dir)
    symbols = _vocab(r)
    return tx.encode_tokens(_pairs(spark, tables_dir), symbols, _oov_id(r, symbols))


def replaced_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many transcript tokens have no id of their own, of how many."""
    encoded = encode_transcripts(spark, tables_dir)
    return encoded.agg(F.coalesce(F.sum("n_oov"), F.lit(0)).cast("bigint").alias("replaced"),
                       F.coalesce(F.sum(F.size("ids")), F.lit(0)).cast("bigint").alias("tokens"))


def decode_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word ids of the encoded transcripts turned back into words."""
    r = _resources(spark, tables_dir)
    symbols = _vocab(r)
    enc = tx.encode_tokens(_pairs(spark, tables_dir), symbols, _oov_id(r, symbols))
    return tx.decode_ids(enc, symbols)


def mask_oov_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts with words outside the lexicon replaced by <UNK>."""
    vocab = rs.lexicon(_resources(spark, tables_dir)).select("word")
    return tx.mask_oov(_pairs(spark, tables_dir), vocab)


# ---- lexicon ----------------------------------------------------------------------

def mark_word_positions(spark: SparkSession, tables_dir: str, reverse: bool = False) -> DataFrame:
    """Lexicon entries with position-dependent phones."""
    e = rs.lexiconp(_resources(spark, tables_dir)).filter(F.size("phones") > 0)
    return lx.mark_positions(e, reverse).select("line_no", "word", "prob", "phones")


def lexicon_disambiguation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disambiguation symbols for repeated and prefix pronunciations."""
    e = rs.lexiconp(_resources(spark, tables_dir))
    return lx.disambiguate(e).select("line_no", "word", "disambig")


def max_disambiguation(spark: SparkSession, tables_dir: str) -> int:
    """The largest disambiguation index (0 when none is needed)."""
    e = rs.lexiconp(_resources(spark, tables_dir))
    return lx.disambiguate(e).agg(F.coalesce(F.max("index"), F.lit(0))).first()[0]


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word symbol table from the lexicon words."""
    return _vocab(_resources(spark, tables_dir))


def reserved_lexicon_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input words that are reserved symbols (the build_vocabulary report)."""
    return lx.vocabulary(rs.lexiconp(_resources(spark, tables_dir)).select("word"))[1]


def _phone_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _resources(spark, tables_dir)
    return lx.phone_table(rs.phone_list(r, rs.SILENCE_PHONES), rs.phone_list(r, rs.NONSILENCE_PHONES),
                          max_disambiguation(spark, tables_dir))


def encode_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer lexicon: word id and marked, disambiguated phone ids per entry."""
    r = _resources(spark, tables_dir)
    e = rs.lexiconp(r)
    dis = lx.disambiguate(e).select("line_no", "disambig")
    marked = lx.mark_positions(e.filter(F.size("phones") > 0)).join(dis, "line_no", "left")
    return lx.encode_entries(marked, _vocab(r), _phone_table(spark, tables_dir))


def _pronunciations(spark: SparkSession, tables_dir: str, max_normalize: bool) -> tuple[DataFrame, DataFrame]:
    r = _resources(spark, tables_dir)
    counts = rs.tokens_of(r, rs.PRON_COUNTS).filter(F.size("tokens") >= 2).select(
        F.get(F.col("tokens"), 0).try_cast("long").alias("count"), F.get(F.col("tokens"), 1).alias("word"),
        F.slice("tokens", F.lit(3), F.size("tokens")).alias("phones"))
    return lx.pronunciation_probs(rs.lexicon(r), counts, max_normalize)


def pronunciation_probs(spark: SparkSession, tables_dir: str, max_normalize: bool = True) -> DataFrame:
    """Add-one pronunciation probabilities from alignment counts."""
    return _pronunciations(spark, tables_dir, max_normalize)[0]


def unknown_pronunciations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted pronunciations that the lexicon lacks (the error report)."""
    return _pronunciations(spark, tables_dir, True)[1]


def _rule_rows(df: DataFrame, rule: str, file: str, item: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(file).alias("file"),
                     F.col("line_no").cast("int").alias("line_no"), F.col(item).cast("string").alias("item"))


RESERVED_PHONE = r"^(<eps>|#[0-9]+)$|_[BEIS]$"


def silence_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silence after each pronunciation and correction factors for what comes before it."""
    r = _resources(spark, tables_dir)
    return lx.silence_probs(rs.lexiconp(r).select("line_no", "word", "phones", "prob"), rs.silence_counts(r),
                            rs.pronunciation_pairs(r))


def validate_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the dictionary rules by (rule, file, line_no) with the offending item."""
    r = _resources(spark, tables_dir)
    lp = rs.lexiconp(r)
    plain = rs.lexicon(r)
    sil = rs.phone_list(r, rs.SILENCE_PHONES).withColumn("_f", F.lit(rs.SILENCE_PHONES))
    non = rs.phone_list(r, rs.NONSILENCE_PHONES).withColumn("_f", F.lit(rs.NONSILENCE_PHONES))
    opt = rs.phone_list(r, rs.OPTIONAL_SILENCE)
    declared = sil.unionByName(non)
    out = []
    first = Window.partitionBy("word", "phones").orderBy("line_no")
    out.append(_rule_rows(lp.withColumn("_k", F.row_number().over(first)).filter("_k > 1"),
                          "repeated_entry", rs.LEXICONP, "word"))
    out.append(_rule_rows(lp.filter(F.col("word").isin("<s>", "</s>")), "sentence_marker", rs.LEXICONP, "word"))
    bad_prob = F.col("prob").isNull() | (F.col("prob") <= 0) | (F.col("prob") > 1)
    out.append(_rule_rows(lp.filter(bad_prob), "bad_prob", rs.LEXICONP, "word"))
    out.append(_rule_rows(lp.filter(F.size("phones") == 0), "empty_pron", rs.LEXICONP, "word"))
    lex_phones = lp.select("line_no", F.explode("phones").alias("phone"))
    undeclared = lex_phones.join(declared.select("phone"), "phone", "left_anti").groupBy("line_no").agg(
        F.min("phone").alias("phone"))
    out.append(_rule_rows(undeclared, "undeclared_phone", rs.LEXICONP, "phone"))
    for f, df in [(rs.SILENCE_PHONES, sil), (rs.NONSILENCE_PHONES, non)]:
        res = df.filter(F.col("phone").rlike(RESERVED_PHONE)).groupBy("line_no").agg(F.min("phone").alias("phone"))
        out.append(_rule_rows(res, "reserved_phone", f, "phone"))
    order = Window.partitionBy("_f", "phone").orderBy("line_no", "pos")
    rep = declared.withColumn("_k", F.row_number().over(order)).filter("_k > 1")
    for f in (rs.SILENCE_PHONES, rs.NONSILENCE_PHONES):
        out.append(_rule_rows(rep.filter(F.col("_f") == f).groupBy("line_no").agg(F.min("phone").alias("phone")),
                              "repeated_phone", f, "phone"))
    both = non.join(sil.select("phone"), "phone", "left_semi").groupBy("line_no").agg(F.min("phone").alias("phone"))
    out.append(_rule_rows(both, "overlap", rs.NONSILENCE_PHONES, "phone"))
    out.append(_rule_rows(opt.join(sil.select("phone"), "phone", "left_anti"), "optional_not_silence",
                          rs.OPTIONAL_SILENCE, "phone"))
    a = plain.select("line_no", "word", "phones")
    b = lp.select("line_no", "word", "phones")
    out.append(_rule_rows(a.join(b.select("word", "phones"), ["word", "phones"], "left_anti"),
                          "version_mismatch", rs.LEXICON, "word"))
    out.append(_rule_rows(b.join(a.select("word", "phones"), ["word", "phones"], "left_anti"),
                          "version_mismatch", rs.LEXICONP, "word"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.groupBy("rule", "file", "line_no").agg(F.min("item").alias("item"))


def validate_phone_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency of phone classes and the phone symbol table as (rule, item) rows."""
    r = _resources(spark, tables_dir)
    table = _phone_table(spark, tables_dir)
    sil = rs.phone_list(r, rs.SILENCE_PHONES).select("phone")
    non = rs.phone_list(r, rs.NONSILENCE_PHONES).select("phone")
    forms = F.array(*[F.lit(f) for f in lx.POSITION_FORMS])
    sil_cls = sil.select(F.explode(F.concat(F.array("phone"), F.transform(
        forms, lambda f: F.concat(F.col("phone"), f)))).alias("symbol"), F.lit("silence").alias("cls"))
    non_cls = non.select(F.explode(F.transform(forms, lambda f: F.concat(F.col("phone"), f))).alias("symbol"),
                         F.lit("nonsilence").alias("cls"))
    dis_cls = table.filter(F.col("symbol").rlike("^#[0-9]+$")).select("symbol", F.lit("disambig").alias("cls"))
    classes = sil_cls.unionByName(non_cls).unionByName(dis_cls).distinct()
    out = [
        table.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("symbol").alias("item")).filter("n > 1")
        .select(F.lit("duplicate_id").alias("rule"), "item"),
        table.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select(F.lit("duplicate_symbol").alias("rule"), F.col("symbol").alias("item")),
        classes.groupBy("symbol").agg(F.count_distinct("cls").alias("n")).filter("n > 1")
        .select(F.lit("class_overlap").alias("rule"), F.col("symbol").alias("item")),
        table.filter(F.col("symbol") != "<eps>").join(classes, "symbol", "left_anti")
        .select(F.lit("uncovered").alias("rule"), F.col("symbol").alias("item")),
        rs.phone_list(r, rs.EXTRA_QUESTIONS).select("phone").join(sil.unionByName(non), "phone", "left_anti")
        .select(F.lit("extra_question_phone").alias("rule"), F.col("phone").alias("item")),
        lx.mark_positions(rs.lexiconp(r).filter(F.size("phones") > 0)).select(F.explode("phones").alias("symbol"))
        .join(table, "symbol", "left_anti").select(F.lit("lexicon_phone").alias("rule"), F.col("symbol").alias("item")),
    ]
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()


def prepare_lang_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole language preparation; returns the phone symbol table. With ``out_dir``
    it also writes findings, word table, integer lexicon, disambiguation symbols
    and the OOV id."""
    phones = _phone_table(spark, tables_dir)
    if out_dir:
        r = _resources(spark, tables_dir)
        words = _vocab(r)
        validate_lexicon(spark, tables_dir).write.parquet(os.path.join(out_dir, "findings"))
        words.write.parquet(os.path.join(out_dir, "words"))
        encode_lexicon(spark, tables_dir).write.parquet(os.path.join(out_dir, "lexicon_int"))
        phones.filter(F.col("symbol").rlike("^#[0-9]+$")).write.parquet(
            os.path.join(out_dir, "disambig"))
        spark.createDataFrame([(_oov_id(r, words),)], "oov_id int").write.parquet(
            os.path.join(out_dir, "oov"))
    return phones


# ---- n-gram models ------------------------------------------------------------

def _arpa(spark: SparkSession, tables_dir: str):
    return ng.parse_arpa(rs.resource_file(_resources(spark, tables_dir), rs.ARPA))


def parse_arpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARPA model lines as n-gram rows with probability and back-off."""
    return _arpa(spark, tables_dir)[0]


def arpa_count_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared n-gram counts that differ from the entries read (the parse report)."""
    return _arpa(spark, tables_dir)[2]


def write_arpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed model written back as ARPA text lines."""
    return ng.write_arpa(parse_arpa(spark, tables_dir))


def encode_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams as word ids; those with an unknown word dropped."""
    return ng.encode_ngrams(parse_arpa(spark, tables_dir), build_vocabulary(spark, tables_dir))[0]


def dropped_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams per order that have no ids because a word is unknown (the error report)."""
    return ng.encode_ngrams(parse_arpa(spark, tables_dir), build_vocabulary(spark, tables_dir))[1]


def arpa_oov_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram words of the model missing from the word symbol table."""
    return ng.oov_unigrams(parse_arpa(spark, tables_dir), build_vocabulary(spark, tables_dir))


def drop_oov_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams without any out-of-vocabulary word."""
    entries = parse_arpa(spark, tables_dir)
    return ng.drop_oov(entries, ng.oov_unigrams(entries, build_vocabulary(spark, tables_dir)))


def reverse_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model turned round, to read sentences from right to left."""
    return ng.reverse_ngrams(parse_arpa(spark, tables_dir))


def unigram_grammar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram costs of the repaired transcripts."""
    return ng.unigram_model(repaired(spark, tables_dir).utterances)


def bigram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsmoothed bigram costs of the padded repaired transcripts."""
    return ng.bigram_model(repaired(spark, tables_dir).utterances)
