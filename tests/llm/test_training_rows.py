"""Language, toxicity, mixture, packing, chat views, url rules and secrets on small tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, prose
from pyspark.sql import functions as F

from speechprep.llm import chat, language, mixing, packing, secret_findings, toxicity, url_filter
from speechprep.llm.shingles import read_table


def test_held_out_languages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = language.predict_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    right = [r.lang == r.lang_pred for r in rows.collect()]
    assert np.mean(right) > 0.97


def test_languages_of_odd_texts(spark):
    docs = documents(spark, odd_texts())
    filters = language.learn_languages(docs)
    rows = {r.doc_id: r for r in language.detect_language(docs, filters).collect()}
    assert [rows[i].lang_pred for i in range(1, 10)] == ["und"] * 4 + ["en"] * 5
    assert rows[3]["row"] == "y" and all(0 <= r.score <= 1 for r in rows.values())
    kept = language.drop_unidentified(docs)
    assert kept.count() == 5 and kept.columns == docs.columns
    assert language.drop_unidentified(docs.filter("false")).count() == 0


def test_predictions_decide_which_texts_stay(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang")
    clean = docs.filter("length(text) > 500").limit(200).select(
        F.col("doc_id") + 10**9, F.substring("text", 1, 25), F.lit(None).cast("string"))
    # Made-up keys and a sentence in a language without labels.
    rng = random.Random(4)
    strange = ["".join(rng.choices("bcdfghjklmnpqrstvwxz0123456789", k=300)) for _ in range(20)]
    strange.append("все люди рождаются свободными и равными в своем достоинстве и правах")
    added = spark.createDataFrame([(2 * 10**9 + i, t, "en" if i % 2 else None) for i, t in enumerate(strange)],
                                  docs.schema)
    kept = language.drop_unidentified(docs.union(clean).union(added)).filter(F.col("doc_id") >= 10**9).collect()
    assert len(kept) == 200 and max(r.doc_id for r in kept) < 2 * 10**9
    truth = {r.doc_id + 10**9: r.lang for r in docs.collect()}
    assert np.mean([r.lang == truth[r.doc_id] for r in kept]) > 0.9
    assert language.drop_unidentified(clean.toDF(*docs.columns)).count() == 200


def test_rare_languages_are_learned_from_all_their_documents(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCS", 20)
    monkeypatch.setattr(language, "LANGUAGE_DOCS", 10)
    rare = str.maketrans("abcdefghij", "qrstuvwxyz")
    rows = [(i, prose(i).translate(rare) if i < 5 else prose(i), "qq" if i < 5 else "en") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.detect_language(docs.filter("doc_id < 5"), language.learn_languages(docs)).collect()
    assert [r.lang_pred for r in found] == ["qq"] * 5


def test_false_positives_are_taken_off():
    grams = np.arange(1000, dtype=np.uint64) * np.uint64(7919)
    filters = language.LanguageFilters.build(["a", "b"], grams, np.zeros(1000, np.int64))
    data = np.random.default_rng(1).integers(0, 256, 50_000).astype(np.uint8)
    counts = filters.counts(data, np.array([0, 25_000, 25_000, 50_000]))
    assert counts.max() < 200 and counts[1].sum() == 0


def test_held_out_toxicity(spark, sf001):
    rows = toxicity.document_toxicity(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").collect()
    right = [r.predicted == r.toxic for r in rows if r.held_out]
    assert np.mean(right) > 0.93 and all(0 <= r.score <= 1 for r in rows)


def test_disguised_words_and_exceptions():
    # Invented words stand for insults.
    lexicon = toxicity.Lexicon({"snark": 4.0, "grumb": 4.0}, frozenset({"snarkhill", "grumb pie"}), (-3.0, 3.0, 0.1))
    for text in ("you snark", "you 5n4rk!", "you snаrks", "GRUMB, you", "you \uff33\uff4e\uff41\uff52\uff4b",
                 "you sn\u200bark", "you sna\u0301rk", "you sn\u00e4rk"):
        assert lexicon.score(text) > 0.5
    for text in (None, "", "a day in Snarkhill", "grumb pie", "asnark"):
        assert lexicon.score(text) < 0.1


def test_rare_toxic_labels_keep_their_words(spark):
    # An invented word stands for an insult: in 24 of 40 toxic and 30 of 2,000 clean documents.
    texts = [prose(i, 12) + (" snark" if i < 24 or 40 <= i < 70 else "") for i in range(2040)]
    labels = spark.createDataFrame([(i + 1, int(i < 40)) for i in range(2040)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels)
    assert "snark" not in lexicon.exceptions
    assert lexicon.features("you snark")[0] > 1 and lexicon.score("you snark") > lexicon.score("you") * 5


def test_toxicity_without_labels(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, none)).collect()
    assert len(rows) == 9 and {r.predicted for r in rows} == {0}


def test_packing_is_a_round_trip(spark):
    docs = documents(spark, odd_texts() + [prose(i, 5 * i) for i in range(40)])
    with open(packing.default_vocabulary(), "rb") as file:
        encoding = packing.load_encoding(file.read())
    pieces: dict = {}
    rows = packing.pack_documents(docs, row_tokens=128).collect()
    for r in rows:
        tokens, positions = (np.frombuffer(b, "<u2") for b in (r.token_ids, r.position_ids))
        assert len(tokens) == len(positions) == 128
        for doc, start, a, b in zip(r.doc_ids, r.token_starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            pieces.setdefault(doc, {})[start] = tokens[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    assert len({r.row_id for r in rows}) == len(rows)
    for r in docs.collect():
        tokens = np.concatenate([p for _, p in sorted(pieces[r.doc_id].items())])
        assert tokens[-1] == 50256 and encoding.decode(tokens[:-1].tolist()) == (r.text or "")
    assert packing.pack_documents(docs.filter("false")).count() == 0


def test_best_fit_takes_the_fullest_open_row():
    rng = random.Random(3)
    sizes = np.array([rng.randint(1, 100) for _ in range(500)])
    free: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [f for f in free if f >= size]
        free.remove(min(fitting)) if fitting else None
        free.append((min(fitting) if fitting else 100) - size)
    rows = packing.best_fit(sizes, 100)
    assert sorted(p for r in rows for p in r) == list(range(500))
    assert sorted(100 - sizes[r].sum() for r in rows) == sorted(free)


def test_mixture_meets_its_targets(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    marked = mixing.with_topics(docs.select("source", "lang", "text"), mixing.learn_topics(docs)).drop("text")
    cells = marked.groupBy("source", "lang").sum("tokens").collect()
    rows = mixing.mix_documents(docs).collect()
    total = sum(c["sum(tokens)"] for c in cells)
    langs: dict = {}
    for r in rows:
        own, want = langs.get(r.lang, (0, 0))
        langs[r.lang] = (own + r.tokens, want + r.tokens * r.ratio)
    power = sum(own ** mixing.TEMPERATURE for own, _ in langs.values())
    for own, want in langs.values():
        assert want / total == pytest.approx(own ** mixing.TEMPERATURE / power, rel=0.01)
    kept = sum(r.tokens for r in rows if r.kept)
    assert kept == pytest.approx(sum(r.tokens * r.probability for r in rows), rel=0.1)


def test_topics_come_from_all_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SAMPLE_DOCS", 20)
    rows = [(i, prose(i), "qq" if i == 7 else "en") for i in range(400)]
    topics = mixing.learn_topics(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert set(topics.averages) == {"en", "qq"}
    assert np.linalg.norm(topics.averages["qq"]) == pytest.approx(1, abs=1e-4)


def test_kept_tokens_meet_the_targets_of_scarce_values(spark):
    sources, langs = {"a": 60, "b": 30, "c": 2, "d": 1}, {"en": 80, "de": 15, "es": 1}
    cells = [(s, x, t, 1000 * n * m * (1 + t)) for s, n in sources.items() for x, m in langs.items() for t in (0, 1)]
    marked = spark.createDataFrame(cells, "source string, lang string, topic int, tokens bigint")
    plan = {(r.source, r.lang, r.topic): r.probability for r in mixing.mixing_plan(marked).collect()}
    assert len(plan) == len(cells) and 0 < min(plan.values()) and max(plan.values()) <= 1
    kept = sum(c[3] * plan[c[:3]] for c in cells)
    for d in range(3):
        own = {v: sum(c[3] for c in cells if c[d] == v) ** mixing.TEMPERATURE for v in {c[d] for c in cells}}
        for value, power in own.items():
            share = sum(c[3] * plan[c[:3]] for c in cells if c[d] == value) / kept
            assert share == pytest.approx(power / sum(own.values()), rel=0.01)


def test_mixture_of_odd_rows(spark):
    docs = documents(spark, odd_texts())
    assert mixing.mix_documents(docs).count() == 9
    kept = mixing.sample_mixture(docs)
    assert 0 < kept.count() <= 9 and kept.columns == docs.columns
    assert mixing.sample_mixture(docs.filter("false")).count() == 0


def test_views_of_a_dialogue(spark):
    # An invented dialogue of three speakers, with a repeated row.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yes?"), (1, 2, "bob", "Yes?"),
             (1, 3, "cid", None), (1, 70, "ann", "Bye"), (2, None, None, "lost")]
    rows = chat.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), 64)
    views = {(r.conv_id, r.part, r.speaker): r for r in rows.collect()}
    assert set(views) == {(1, 0, "ann"), (1, 0, "bob"), (1, 0, "cid"), (1, 1, "ann"), (2, None, "unknown")}
    bob = views[1, 0, "bob"]
    assert bob.text == ("<|system|>\nBe brief.<|end|>\n<|user:ann|>\nHi<|end|>\n<|assistant|>\nYes?<|end|>\n"
                        "<|user:cid|>\n<|end|>\n")
    assert [bob.text[a:b] for a, b in bob["mask"]] == ["Yes?<|end|>\n"] and bob.n_learned == 12


def test_later_stretches_repeat_their_context(spark):
    # An invented dialogue of 150 numbered turns.
    turns = [(1, 0, "system", "Be brief."), *[(1, i, ("ann", "bob")[i % 2], f"t{i}") for i in range(1, 150)]]
    turns = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    rows = chat.rotate_perspectives(turns, 64)
    views = {(r.part, r.speaker): r for r in rows.collect()}
    assert len(views) == 6
    for (part, speaker), r in views.items():
        own = range(max(1, 64 * part), min(150, 64 * part + 64))
        seen = range(max(1, 64 * part - chat.CONTEXT_TURNS), own.stop)
        assert r.text.startswith("<|system|>\nBe brief.<|end|>\n") and r.text.count("<|system|>") == 1
        assert [m.split("\n")[1] for m in r.text.split("<|end|>\n")[1:-1]] == [f"t{i}" for i in seen]
        assert [r.text[a:b] for a, b in r["mask"]] == [
            f"t{i}<|end|>\n" for i in own if ("ann", "bob")[i % 2] == speaker]
    whole = chat.rotate_perspectives(turns, None).collect()
    assert len(whole) == 2 and {r.text.count("<|end|>") for r in whole} == {150}


def test_repeated_system_turns_stay_bounded(spark):
    # An invented dialogue in which every second turn is a system turn.
    turns = [(1, i, ("system", "ann")[i % 2], f"t{i}") for i in range(400)]
    rows = chat.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), 20).collect()
    assert len(rows) == 20 and max(r.text.count("<|end|>") for r in rows) <= 20 + 10 + chat.CONTEXT_TURNS
    assert chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
                                    .filter("false")).count() == 0


def test_url_rules_and_list(spark):
    cases = {"http://a.net/x": ("a.net", "/x", "net/", "block"), "http://a.net": ("a.net", "", None, "allow"),
             "https://EXAMPLE.net/en/1?q#f": ("example.net", "/en/1", "example.net/en/", "allow"),
             "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
             "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
             "http://www.bad.com/x/?utm_source=a&p=1#t": ("www.bad.com", "/x/", None, "block"),
             "bad.com/x": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    listed = spark.createDataFrame([("https://bad.com/x?p=1",), ("https://bad.com/x?p=1",), (None,)], "url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert rows == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages, listed.filter("false")).filter("listed").count() == 0


def test_secrets_by_their_surroundings(spark):
    # Invented keys and numbers.
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(1, 121):
        key = "".join(rng.choices("0123456789abcdef", k=32))
        number = "".join(rng.choices("0123456789", k=16))
        texts.append(f"{prose(i, 9)} password = '{key}' {prose(i, 4)} order {number} {number}")
        labels += [(i, key, 1), (i, number, 0)]
    known = spark.createDataFrame(labels, "doc_id bigint, value string, label int")
    docs = documents(spark, texts + [None, ""])
    rows = secret_findings.scan_secrets(docs, known.filter("doc_id <= 80")).collect()
    truth = {(i, v): bool(y) for i, v, y in labels}
    assert len(rows) == 240 and {r.occurrences for r in rows} == {1, 2}
    assert all(texts[r.doc_id - 1][r.start:].startswith(r.value) for r in rows)
    assert np.mean([truth[r.doc_id, r.value] == r.is_secret for r in rows if r.doc_id > 80]) > 0.95


def test_short_and_digit_free_secrets_are_candidates(spark):
    # Invented passwords and keys.
    docs = documents(spark, ["the hunter said password: 'hunter' twice", "Token=abcDEFghiJKLmnoPQRst", "no secrets here",
                             "key = \"k9-1\"; key = \"k9-1\"", None])
    found = {(r.doc_id, r.value): (r.start, r.occurrences) for r in secret_findings.find_candidates(docs).collect()}
    assert found == {(1, "hunter"): (27, 1), (2, "abcDEFghiJKLmnoPQRst"): (6, 1), (4, "k9-1"): (7, 2)}


def test_secrets_with_one_kind_of_label_or_none(spark):
    # An invented password, with labels that contradict each other.
    docs = documents(spark, ["password = 'hunter2'"])
    labels = spark.createDataFrame([(1, "hunter2", 0), (1, "hunter2", 1)], "doc_id bigint, value string, label int")
    for known, want in ((labels, (1.0, True)), (labels.filter("label = 0"), (0.0, False)),
                        (labels.filter("false"), (None, True))):
        r, = secret_findings.scan_secrets(docs, known).collect()
        assert (r.probability, r.is_secret) == want
    assert secret_findings.scan_secrets(docs.filter("false"), labels).count() == 0


def test_pipeline_keeps_document_columns(spark, sf0001):
    import corpus_pipeline
    docs = read_table(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf0001).count() > 0
    assert os.environ["TOKENIZER_DIR"]


def test_a_stray_source_does_not_shrink_the_mixture(spark):
    cells = [(source, lang, topic, a * b * c * 10**6) for source, a in (("a", 7), ("b", 3))
             for lang, b in (("en", 8), ("de", 2)) for topic, c in ((0, 6), (1, 4))]
    columns = "source string, lang string, topic int, tokens bigint"

    def kept(rows):
        plan = mixing.mixing_plan(spark.createDataFrame(rows, columns)).collect()
        tokens = {tuple(r[:3]): r[3] for r in rows}
        return {(p.source, p.lang, p.topic): p.probability * tokens[p.source, p.lang, p.topic] for p in plan}
    before, after = kept(cells), kept([*cells, ("typo", "en", 0, 100), ("a", "eng", 1, 50)])
    assert abs(sum(after.values()) / sum(before.values()) - 1) < 0.01
    assert after["typo", "en", 0] > 95 and after["a", "eng", 1] > 47


def test_very_long_blanks_are_packed_whole(spark):
    text = "start" + " " * 1_000_000 + "end"
    docs = documents(spark, [text])
    rows = packing.pack_documents(docs).collect()
    with open(packing.default_vocabulary(), "rb") as file:
        encoding = packing.load_encoding(file.read())
    pieces = {start: np.frombuffer(r.token_ids, "<u2")[a:b] for r in rows
              for start, a, b in zip(r.token_starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False)}
    assert encoding.decode(np.concatenate([pieces[s] for s in sorted(pieces)])[:-1].tolist()) == text


def test_more_languages_than_bits(spark):
    # Made-up languages, each with letters of its own.
    def text(lang, seed):
        letters = [chr(0x4E00 + 8 * lang + i) for i in range(8)]
        return " ".join("".join(random.Random(seed * 1000 + w).choices(letters, k=4)) for w in range(40))
    rows = [(100 * lang + i, text(lang, i), f"x{lang:03}") for lang in range(150) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.detect_language(docs, language.learn_languages(docs.filter("doc_id % 100 < 3")))
    assert found.filter("lang_pred <> lang").count() <= 6


def test_every_text_with_letters_gets_a_learned_language(spark, sf001):
    filters = language.learn_languages(read_table(spark, sf001, "documents"))
    docs = documents(spark, ["все люди рождаются свободными и равными в своем достоинстве", "12 !"])
    rows = {r.doc_id: r for r in language.detect_language(docs, filters).collect()}
    assert rows[1].lang_pred in filters.languages and not rows[1].supported and rows[2].lang_pred == "und"
