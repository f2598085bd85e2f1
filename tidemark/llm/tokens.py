"""Token ids of whole texts, from the files of public tokenizers.

Texts repeat their words, so a task encodes each different word once and gathers
the known ids.  That gives the tokenizer's own ids because this tokenizer drops
white space and never merges across it, nor across the edges of its split pattern.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tidemark.llm.words import split_words

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECES_IN_MEMORY = 400_000
WORDS_AT_ONCE = 1000

_OTHER_SPACE = re.compile(r"[^\S ]")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


@cache
def loaded_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in ``path``, read once by each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    return Tokenizer.from_file(path)


class WordTokenizer:
    """Encodes texts word by word.  Ids fit 16 bits.  Make one in each task, so that its words go with the task."""

    def __init__(self, path: str):
        self.tokenizer = loaded_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        splits = [step["pattern"]["Regex"] for step in settings["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"]
        # To Python, some control characters are white space; to the tokenizer they are not.
        self.split = regex.compile(splits[0].replace(r"\s", r"\p{White_Space}")).findall
        self.marks = re.compile("|".join(re.escape(token["content"]) for token in settings["added_tokens"]))
        self.to_characters = dict(enumerate(byte_characters()))
        self.pieces: dict[str, bytes] = {}

    def _normal(self, words: list[str]) -> list[str]:
        """The words, none of plain ASCII, in the tokenizer's own normal form."""
        joined, normalize = " ".join(words), self.tokenizer.normalizer.normalize_str
        if not words or _OTHER_SPACE.search(joined):
            return [normalize(word) for word in words]
        return normalize(joined).split(" ")

    def _piece(self, piece: str) -> bytes:
        if len(self.pieces) >= PIECES_IN_MEMORY:
            self.pieces.clear()
        plain = piece.isascii() and piece.isprintable()
        letters = piece if plain else piece.encode().decode("latin-1").translate(self.to_characters)
        ids = array("H", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()
        self.pieces[piece] = ids
        return ids

    def _word_ids(self, words: list[str]) -> list[bytes]:
        known, found = self.pieces.get, []
        others = iter(self._normal([word for word in words if not word.isascii()]))
        for word in words:
            normal = word.lower() if word.isascii() else next(others)
            if normal.isalpha():
                found.append(known(normal) or self._piece(normal))
            elif "<" in word and self.marks.search(word):  # the string of a special token has the token's id
                found.append(array("H", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes())
            else:
                found.append(b"".join([known(piece) or self._piece(piece) for piece in self.split(normal)]))
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        words = split_words(texts)
        distinct = words.distinct.to_pylist()
        ids = []
        for start in range(0, len(distinct), WORDS_AT_ONCE):
            ids += self._word_ids(distinct[start : start + WORDS_AT_ONCE])
        joined = pa.array(ids, pa.large_binary()).take(pa.array(words.numbers))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1] // 2
        flat = np.frombuffer(joined.buffers()[2] or b"", "<u2")
        return np.split(flat[: ends[-1]], ends[words.ends[:-1]]) if len(texts) else []
