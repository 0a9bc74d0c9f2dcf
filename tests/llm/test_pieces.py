"""Piece encoding against the sentencepiece library, with and without a character map."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from corpus_rows import documents, odd_texts
from sentencepiece import sentencepiece_model_pb2

from speechprep.llm import pieces

# Made-up strings with ligatures, wide and half-width letters, loose accents, blanks and control signs.
PARTS = [" ", "  ", "a", "Ａ", "ﬁ", "½", "é", "é", "▁", "\n", "\t", "㌀", "한", "ｶﾞ", "😀", "b", "1", "​", "\x00", "…"]


def model(compiled: bool, trimmed: bool) -> bytes:
    with open(pieces.default_model(), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if compiled:
        rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(
            rules).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = trimmed
    return proto.SerializeToString()


@pytest.mark.parametrize(("compiled", "trimmed"), [(False, False), (True, False), (True, True)])
def test_ids_equal_the_library(compiled, trimmed):
    stored = model(compiled, trimmed)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=stored), pieces.Encoder(stored)
    rng = random.Random(5)
    texts = ["", " ", "   ", "▁ ▁", " a  b "] + ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(800)]
    for text in texts:
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all()
        if not trimmed and not compiled:
            # Without a map, the pieces cover every byte of the text once.
            assert b"".join(text.encode()[a:b] for a, b in zip(starts, ends, strict=True)) == text.encode()


def test_pieces_point_to_the_unchanged_text():
    own = pieces.Encoder(model(True, False))
    text = "ﬁn ½ ガ"
    spans = {own.pieces.id_to_piece(int(i)): text.encode()[a:b].decode() for i, a, b in zip(*own.encode(text), strict=True)}
    assert spans["▁fin"] == "ﬁn" and spans["ガ"] == "ガ"


def test_documents_come_back(spark):
    texts = odd_texts() + [" \n" * 50_000]
    docs = documents(spark, texts, [None, *range(2, len(texts)), 2])
    encoded = pieces.encode_documents(docs)
    rows = pieces.decode_documents(encoded).collect()
    assert sorted(r.text for r in rows) == sorted(t or "" for t in texts)
    assert all(r.token_ids[-1] == 2 for r in rows)
    assert pieces.encode_documents(docs.filter("false")).count() == 0


def test_digests(spark, sf001):
    rows = pieces.piece_digests(spark, sf001)
    assert rows.count() == rows.select("doc_id").distinct().count() == 1000
    assert rows.filter("n_tokens < 1 or length(ids_sha256) != 64 or decoded_sha256 is null").isEmpty()
