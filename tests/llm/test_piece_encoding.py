"""Piece encoding against the SentencePiece library. All texts are made up for the tests."""

import random

import pytest
import sentencepiece

from rxsupply.llm import jobs, piece_encoding

POOL = "ab  \t\nﬁ①é é̀ｶﾞÅ한한　\U0001f600▁ ¨​ͅΩΩx.,½"


def with_rules(model: bytes, rules: str, stripped: bool) -> bytes:
    """``model`` with another compiled character map, which the library derives from ``rules``."""
    other = sentencepiece.SentencePieceNormalizer(rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=stripped)
    settings = next(value for number, value in piece_encoding.message(other.serialized_model_proto()) if number == 3) + b"\x20" + bytes([stripped])
    size, length = len(settings), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return model + b"\x1a" + length + bytes([size]) + settings


@pytest.mark.parametrize(("rules", "stripped"), [("identity", False), ("identity", True), ("nmt_nfkc", True), ("nfkc", False)])
def test_ids_and_offsets_equal_the_library(rules, stripped):
    encoder = piece_encoding.Encoder(with_rules(jobs.model_file(), rules, stripped))
    r = random.Random(1)
    texts = ["", " ", "▁", "one", *("".join(r.choice(POOL) for _ in range(r.randrange(14))) for _ in range(3000))]
    for text, (ids, offsets) in zip(texts, encoder.encode(texts), strict=True):
        want = encoder.whole.encode_as_offset_mapping(text)
        assert ids.tolist() == [*want["ids"], encoder.whole.eos_id()]
        places = [len(text[:i].encode()) for i in range(len(text) + 1)]
        assert list(zip(offsets[:-2].tolist(), offsets[1:-1].tolist(), strict=True)) == [(places[a], places[b]) for a, b in want["offsets"]]


def test_known_words_give_the_same_ids(monkeypatch):
    monkeypatch.setattr(piece_encoding, "KNOWN_WORDS", 50)
    encoder, r = piece_encoding.Encoder(jobs.model_file()), random.Random(2)
    for _ in range(30):
        texts = [" ".join(r.choice(["tea", "teapot", "  pot", "café", "中文", "x" * 300, "a\nb"]) + str(r.randrange(40)) for _ in range(r.randrange(30))) for _ in range(8)]
        assert [ids.tolist() for ids, _ in encoder.encode(texts)] == [encoder.whole.encode(t, add_eos=True) for t in texts]


def test_documents_round_trip(spark):
    texts = [None, "", "  two  words ", "same", "same", "long " * 100_000, "café \U0001f600\n"]
    rows = [(i if i != 4 else 3, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    model = jobs.model_file()
    got = piece_encoding.decode(piece_encoding.encode(documents, model), model).collect()
    assert sorted((r.id or -1, r.decoded) for r in got) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert all(r.offsets[-1] == len(r.decoded.encode()) and len(r.offsets) == len(r.ids) + 1 for r in got)
    at_once = piece_encoding.encode(documents, model, decoded=True).collect()
    assert sorted(map(str, at_once)) == sorted(map(str, got))
    assert piece_encoding.encode(documents.limit(0), model).count() == 0
