"""The stored codes against the ids they were made from."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedpulse.llm import token_store
from feedpulse.llm.word_ids import WordIds
from feedpulse.session import new_work_path

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, 7, 512, 513, 5000])
def test_any_token_is_read_on_its_own(size):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, 2**32, size, np.uint64) >> rng.integers(0, 32, size, np.uint64)).astype(np.uint32)
    segment = token_store.Segment(token_store.pack(ids))
    assert len(segment) == size and segment.ids().tolist() == ids.tolist()
    assert [segment[i] for i in range(size)] == ids.tolist()


def test_words_encoded_once_give_the_same_ids(monkeypatch):
    monkeypatch.setattr(WordIds, "MOST", 20)
    tokenizer = Tokenizer.from_file(FILE)
    texts = ["a\tb\xa0c", "<|endoftext|>x y<|startoftext|>", "  two  spaces ", "é ́x", "\x1c! a\x1cb", "İstanbul ǅ", "it's we'll 123 ١٢",
             "", "\n\n", "漢字 かな", "a a a b", " ".join(f"word{i}, again" for i in range(100))]
    got = WordIds(tokenizer).encode(texts * 2)
    assert [x.tolist() for x in got] == [e.ids for e in tokenizer.encode_batch(texts * 2, add_special_tokens=False)]


def test_words_that_begin_with_other_white_space():
    rng = random.Random(3)
    white = "\t\x0b\x0c\r\n \x1c\x1d\x1e\x1f\x85\xa0\u1680\u2003\u2028\u2029\u202f\u205f\u3000"
    texts = ["".join(rng.choice(white) + "".join(rng.choices("abcé1.", k=rng.randint(0, 5))) for _ in range(30)) for _ in range(2000)]
    tokenizer = Tokenizer.from_file(FILE)
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = WordIds(tokenizer)
    assert [encoder.encode([t])[0].tolist() for t in texts] == expected


def test_documents_in_order(spark, monkeypatch):
    rng = random.Random(1)
    texts = [None, "", "same", "same", "long text " * 40000] + ["".join(rng.choices("ab é.\n9", k=rng.randint(0, 200))) for _ in range(300)]
    rows = [(rng.randint(-50, 10**12), t, 1) for t in texts] + [(7, "b", 1), (7, "a", 1)]
    path = new_work_path(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, part int"), path, FILE)
    got = sorted(tuple(r) for r in token_store.read_documents(spark, path).collect())
    tokenizer, start, expected = Tokenizer.from_file(FILE), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == sorted(expected)


def test_empty_table(spark):
    path = new_work_path(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert token_store.read_documents(spark, path).collect() == []
