"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import random
import struct

import pytest
import sentencepiece

from feedpulse.llm import piece_encoding
from feedpulse.llm.piece_encoding import MARK, PieceEncoder, PieceModel

TEXTS = ["", " ", "a", " a", "a ", "a  b", "Hello world,\n\tagain", "é ñ ß", "漢字 🙂", "<s> </s> <unk> <0x41>", f"x{MARK}y", "\0",
         *[" " * n + "x" + " " * n for n in range(2, 40)], "the " * 500]


def field(number, value):
    """One protobuf field of a model made up for the test."""
    if isinstance(value, int):
        return bytes([number << 3]) + bytes([value]) if number < 16 else bytes([number << 3 & 0x7F | 0x80, number >> 4, value])
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    assert len(value) < 128
    return bytes([number << 3 | 2, len(value)]) + value


def unigram_model(byte_fallback):
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] if byte_fallback else []
    pieces += [(p, -1.0 - i / 7, 1) for i, p in enumerate([MARK + "the", MARK, "he", "t", "h", "e", "ab", "a", "b", MARK + "a", "lo", "l", "o", MARK * 2])]
    body = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    return body + field(2, field(3, 1) + field(35, int(byte_fallback))) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0))


def model(kind):
    if kind == "bpe":
        with open(piece_encoding.default_model_file(), "rb") as file:
            return file.read()
    return unigram_model(kind == "unigram with bytes")


@pytest.mark.parametrize("kind", ["bpe", "unigram", "unigram with bytes"])
def test_parity(kind, monkeypatch):
    monkeypatch.setattr(PieceEncoder, "MOST", 50)
    data = model(kind)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("theabloé  \n<", k=rng.randint(1, 60))) for _ in range(500)]
    reference = sentencepiece.SentencePieceProcessor(model_proto=data)
    encoder = PieceEncoder(data)
    assert [x.tolist() for x in encoder.encode(texts)] == reference.encode(texts)
    if kind == "unigram with bytes":  # the tokenizers library takes a byte piece's name in a text for the piece
        texts.remove(next(t for t in texts if "<0x41>" in t))
        encoder = PieceEncoder(data)
        encoder.encode(texts)
    assert encoder.differing == 0
    whole = PieceModel(data).tokenizer()
    assert [e.ids for e in whole.encode_batch(texts[1:], add_special_tokens=False)] == reference.encode(texts[1:])
    if kind != "unigram":
        assert [encoder.decode(ids) for ids in reference.encode(texts)] == [t.replace(MARK, " ") for t in texts]


def test_documents(spark):
    rows = [(i, t, 1) for i, t in enumerate([None, *TEXTS])] + [(1, "again", 1)]
    got = piece_encoding.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, pieces int"), piece_encoding.default_model_file())
    reference = sentencepiece.SentencePieceProcessor(model_file=piece_encoding.default_model_file())
    assert sorted((r.doc_id, r.pieces, r.n_pieces, r.restored) for r in got.collect()) == sorted(
        (i, p := reference.encode(t or ""), len(p), MARK not in (t or "")) for i, t, _ in rows)
    assert piece_encoding.encode_texts(spark.createDataFrame([], "doc_id long, text string"), piece_encoding.default_model_file()).count() == 0


def test_rows_tell_where_the_rebuilt_model_differs(spark, tmp_path):
    # the tokenizers library takes a byte piece's name in a text for the piece
    data, texts = unigram_model(True), ["the", "<0x41> the <0x41>"]
    (tmp_path / "made-up.model").write_bytes(data)
    got = piece_encoding.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "made-up.model"))
    reference = sentencepiece.SentencePieceProcessor(model_proto=data)
    found = sorted((r.doc_id, r.pieces, r.n_corrected) for r in got.collect())
    assert found == [(0, reference.encode(texts[0]), 0), (1, reference.encode(texts[1]), 2)]
