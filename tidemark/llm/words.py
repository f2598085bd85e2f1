"""Words of whole batches of texts as Arrow arrays, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.common import release_memory

BYTES_AT_ONCE = 16 << 20  # text whose words share a list; a longer text is taken alone
BYTES_SPLIT = 2 << 20  # text that is split at a time, as that takes several times its memory

# Space, and tab to carriage return, separate words.  They are single bytes of UTF-8 and part of no other character.
_SEPARATES = np.zeros(256, dtype=bool)
_SEPARATES[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """The words of some texts: ``distinct`` ones, and for each occurrence its number among them."""

    distinct: pa.Array
    numbers: np.ndarray
    ends: np.ndarray  # for each text, the occurrences up to its end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    @property
    def texts(self) -> np.ndarray:
        """For each occurrence, the number of its text."""
        return np.repeat(np.arange(len(self.ends)), self.counts)


def _cuts(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``size`` bytes each."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return ((start, end) for start, end in zip(starts, starts[1:], strict=False) if end > start)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: int = 1, size: int = BYTES_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into parts whose texts in ``column`` have about ``size`` bytes."""
    for batch in batches:
        for start, end in _cuts(batch.column(column), size):
            yield batch.slice(start, end - start)
            release_memory()


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (a null has none), and where each text starts and the last one ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split(texts: pa.Array, lower: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of ``texts``, and how many there are up to the end of each text."""
    data, offsets = flat_text(texts)
    inside = ~_SEPARATES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]  # a word never runs on into the next text
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    places = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(np.flatnonzero(last) - starts + 1, out=places[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[inside]))
    return (pc.ascii_lower(words) if lower else words).dictionary_encode(), np.searchsorted(starts, offsets[1:])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of ``texts``; ``lower`` turns A-Z, and no other letter, into lower case."""
    parts, ends, before = [], [np.zeros(0, np.int64)], 0
    for start, end in _cuts(texts, BYTES_SPLIT):
        words, own_ends = _split(texts.slice(start, end - start), lower)
        parts.append(words)
        ends.append(own_ends + before)
        before += len(words)
    if not parts:
        return Words(pa.array([], pa.string()), np.zeros(0, np.int32), ends[0])
    same = pa.chunked_array(parts).unify_dictionaries().chunks
    return Words(same[0].dictionary, np.concatenate([part.indices.to_numpy() for part in same]), np.concatenate(ends))
