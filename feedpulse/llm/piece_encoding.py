"""SentencePiece models on the ``tokenizers`` library.

The model's protobuf is read here, and its parts are rebuilt: the normaliser, the
marker that stands for a space, the pieces with their scores (a unigram model, or
merges in the order of their scores) and the fallback to bytes.

No piece of a usual model goes on after a space, so a text's ids are those of its
words.  Each task keeps the ids of words it has met and encodes new ones in
multithreaded batches.  Every new word is also encoded by the ``sentencepiece``
library as a check; where the two differ, SentencePiece's ids replace ours, and each
text's row says how many of its words that concerns.  Parity therefore holds for every
text, not only for samples, and where the rebuilt model falls short is seen.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from feedpulse.session import ship_package

MARK = "▁"
#: Kinds of pieces in the protobuf.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
_UNIGRAM, _BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and raw values of a protobuf message's fields."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at:at + size]
            at += size


class PieceModel:
    """The parts of a SentencePiece model that encoding needs."""

    def __init__(self, data: bytes) -> None:
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict[int, int | bytes] = {}
        normaliser: dict[int, int | bytes] = {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, _NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normaliser = dict(_fields(value))
        self.kind = trainer.get(3, _UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == _UNKNOWN)
        self.character_map = normaliser.get(2, b"")
        self.leading_space = bool(normaliser.get(3, 1))
        self.single_spaces = bool(normaliser.get(4, 1))
        if self.kind not in (_UNIGRAM, _BPE) or not normaliser.get(5, 1) or trainer.get(24, 0):
            raise ValueError("only unigram and BPE models that mark the space before a word are supported")

    def _bpe(self) -> models.BPE:
        ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        usable = {p: s for p, s, kind in self.pieces if kind in (_NORMAL, _USER_DEFINED)}
        merges = [(-score, ids[piece], piece[:at], piece[at:]) for piece, score in usable.items()
                  for at in range(1, len(piece)) if piece[:at] in usable and piece[at:] in usable]
        return models.BPE(ids, [m[2:] for m in sorted(merges)], unk_token=self.pieces[self.unknown][0],
                          fuse_unk=True, byte_fallback=self.byte_fallback)

    def _unigram(self) -> models.Unigram:
        # pieces that no text may match get a name that no text holds
        named = [(p if kind in (_NORMAL, _USER_DEFINED, _BYTE, _UNKNOWN) else f"\0{i}", score)
                 for i, (p, score, kind) in enumerate(self.pieces)]
        return models.Unigram(named, self.unknown, self.byte_fallback)

    def normaliser(self) -> normalizers.Normalizer | None:
        """What changes a text before spaces are marked."""
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.single_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
        return normalizers.Sequence(steps) if steps else None

    def splits_at_spaces(self) -> bool:
        return not any(MARK in p.lstrip(MARK) for p, _, _ in self.pieces)

    def tokenizer(self, whole_texts: bool = True) -> Tokenizer:
        """The model as a tokenizer of whole texts, or of parts that are clean and have their spaces."""
        out = Tokenizer(self._bpe() if self.kind == _BPE else self._unigram())
        if whole_texts:
            own = self.normaliser()
            out.normalizer = normalizers.Sequence(
                ([own] if own else []) + [normalizers.Prepend(MARK)] * self.leading_space + [normalizers.Replace(" ", MARK)])
        else:
            out.pre_tokenizer = pre_tokenizers.Metaspace(MARK, prepend_scheme="never", split=False)
        if whole_texts and self.splits_at_spaces():
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
        out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                        + [decoders.Strip(" ", 1, 0)] * (self.leading_space and whole_texts))
        return out


#: Appended to a model, this turns its normaliser off: a later protobuf field overrides an earlier one.
_AS_IT_IS = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceEncoder:
    """Encodes and decodes texts with a SentencePiece model."""

    #: Words kept before starting anew, which bounds a task's memory.
    MOST = 500_000

    def __init__(self, data: bytes) -> None:
        self.model = PieceModel(data)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data + _AS_IT_IS)
        self.tokenizer = self.model.tokenizer(whole_texts=False)
        self.clean = self.model.normaliser()
        self.split = re.compile(" *[^ ]+| +" if self.model.splits_at_spaces() else "(?s:.+)").findall
        self.words: dict[str, bytes] = {}  # ids as bytes, which join faster than numbers
        self.differing = 0
        self.corrected: set[str] = set()  # the known words whose ids the check replaced
        self.spelled = [bytes([int(p[1:-1], 16)]) if kind == _BYTE else b"" if kind == _CONTROL else p.replace(MARK, " ").encode()
                        for p, _, kind in self.model.pieces]

    def _learn(self, new: list[str]) -> None:
        ours = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.words.update((word, array("i", ids).tobytes()) for word, ids in zip(new, ours))
        for word, own, right in zip(new, ours, self.reference.encode(new, num_threads=1)):
            if own != right:
                self.words[word] = array("i", right).tobytes()
                self.corrected.add(word)
                self.differing += 1

    def forget(self) -> None:
        """Free the memory of the words met so far."""
        self.words, self.corrected = {}, set()

    def encode_checked(self, texts: Iterable[str]) -> tuple[list[np.ndarray], list[int]]:
        """The ids of each text, without begin or end marks, and how many of its words the check corrected."""
        split = []
        for text in texts:
            if self.clean:
                text = self.clean.normalize_str(text)
            split.append(self.split(" " + text if text and self.model.leading_space else text))
        if len(self.words) > self.MOST:
            self.forget()
        if new := set(chain.from_iterable(split)).difference(self.words):
            self._learn(list(new))
        known, corrected = self.words.__getitem__, self.corrected
        return ([np.frombuffer(b"".join(map(known, parts)), np.int32) for parts in split],
                [sum(part in corrected for part in parts) if corrected else 0 for parts in split])

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text, without begin or end marks."""
        return self.encode_checked(texts)[0]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the pieces spell; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join([self.spelled[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.model.leading_space and text[:1] == " " else text


@lru_cache(maxsize=1)
def _worker_encoder(data: bytes) -> PieceEncoder:
    """The encoder of this Python worker, built once for all its tasks."""
    return PieceEncoder(data)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its piece ids, decoded again as a check.

    Null and empty texts have no pieces.  Repeated rows each return a row, and
    other columns are ignored, whatever their names.

    Returns ``<id_col>, n_pieces, pieces``, ``restored``: whether decoding gives the
    text back exactly (a model may normalise, or lack a character), and ``n_corrected``:
    how many words the rebuilt model encodes otherwise than SentencePiece, whose ids stand.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as file:
        data = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(data)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                texts = some.column(1).to_pylist()
                ids, corrected = encoder.encode_checked(texts)
                restored = [encoder.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                sizes = np.fromiter(map(len, ids), np.int32, len(ids))
                pieces = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes), pieces, pa.array(restored), pa.array(corrected, pa.int32())],
                                                 ["id", "n_pieces", "pieces", "restored", "n_corrected"])
        encoder.forget()  # the worker may idle on while other stages need the memory

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_pieces int, pieces array<int>, restored boolean, n_corrected int").withColumnRenamed("id", id_col)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file or default_model_file())
