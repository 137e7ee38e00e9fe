"""Token ids of whole texts, encoding each distinct word once per worker.

For byte-level tokenizers of the ``tokenizers`` library that cut words out of a text
with a pattern and drop white space: the ids of a text are then those of its words,
one after the other.  Most words of a corpus are repeats, so a worker keeps the ids of
the words it has met and gives the library's model only new ones.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel


class WordIds:
    """Encodes texts without special tokens added; strings of special tokens count as such."""

    #: Words, and parts of words, kept before starting anew, which bounds a worker's memory.
    MOST = 1_000_000

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        steps = (json.loads(tokenizer.to_str())["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed" or not steps[0]["invert"]:
            raise ValueError("the tokenizer must cut out words with one pattern and encode their bytes")
        self.cut = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        # ids as bytes, which join faster than numbers
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _learn(self, new: Iterable[str]) -> None:
        """Add the ids of words that hold no space or line feed."""
        plain = []
        for word in new:
            if word.split() == [word] and not any(s in word for s in self.special):
                plain.append(word)
            else:  # other white space, or a special token
                self.words[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if not plain:
            return
        cut = list(map(self.cut, self.tokenizer.normalizer.normalize_str(" ".join(plain)).split(" ")))
        parts, tokenize = self.parts, self.tokenizer.model.tokenize
        for part in set(chain.from_iterable(cut)).difference(parts):
            found = tokenize(part if part.isascii() and part.isprintable() else self.spell(part)[0][0])
            parts[part] = array("I", [t.id for t in found]).tobytes()
        self.words.update(zip(plain, [parts[p[0]] if len(p) == 1 else b"".join([parts[x] for x in p]) for p in cut]))

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > self.MOST:
            self.words = {}
        if len(self.parts) > self.MOST:
            self.parts = {}
        if new := set(chain.from_iterable(split)).difference(self.words):
            self._learn(new)
        known = self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.uint32) for words in split]


@lru_cache(maxsize=1)
def worker_word_ids(definition: str) -> WordIds:
    """The encoder of this Python worker, which serves one task after another.

    ``definition`` is the tokenizer's JSON text, so workers need no file.
    """
    return WordIds(Tokenizer.from_str(definition))
