"""License notices in texts, recognised by known wordings and how well these compress them.

The text around every mention of licensing is read as one sequence of words, so
line breaks and comment marks do not matter.  Blocks of it are compressed with
each known wording as the dictionary.  The wordings that save bytes are
candidates, those that save most come first, and one is confirmed where few words are
missing, changed or added.  Where several fit the same passage, the one that
saves most there explains it best; the words outside are then searched again.  Right after a notice, "or"
and "and" with the name of another license make a notice too.

Defined results: null and empty texts have no notices; a text with several
notices gives a row for each; repeated rows are reported as often as they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table
from tidemark.llm.notices import NOTICES

MENTION = r"(?i)licen[cs]e|copyright|public domain|permission is|permission to use|redistribution and use"
REACH = 4000  # characters around a mention that its notice lies in; longer than any known wording
MOST_DIFFERENCES = 0.15  # missing, changed and added words, as a share of a notice's words
# Words that tell licenses apart: never missing, changed or added.
TELLING = frozenset(
    "affero apache boost bsd cc cc0 commons eclipse gnu isc lesser mit mozilla new simplified unlicense zlib".split())
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_COMMENT_WORDS = {"dnl", "rem"}  # comment marks that look like words
SCHEMA = "doc_id bigint, start bigint, length bigint, license string, saved double, differences int"


@lru_cache(10_000)
def _saving(passage: str, wording: str) -> tuple[int, float]:
    """Bytes, and share of the compressed size, that ``wording`` saves as a dictionary for ``passage``."""
    known = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    plain, small = (
        len(zstandard.ZstdCompressor(level=3, write_content_size=False, **more).compress(passage.encode()))
        for more in ({}, {"dict_data": known}))
    return plain - small, 1 - small / plain


def _edits(wording: np.ndarray, words: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Fewest differences between ``wording`` and the words up to each place, given the ``costs`` to begin there."""
    places = np.arange(len(words) + 1)
    for word in wording:
        missing = costs + 1
        missing[1:] = np.minimum(missing[1:], costs[:-1] + (words != word))
        costs = np.minimum.accumulate(missing - places) + places
    return costs


def occurrences(wording: np.ndarray, words: np.ndarray, most: int) -> Iterator[tuple[int, int, int]]:
    """First word, end and differences of each passage that differs from ``wording`` in at most ``most`` words."""
    costs = _edits(wording, words, np.zeros(len(words) + 1, dtype=np.int64))
    ends = np.flatnonzero(costs <= most)
    for run in np.split(ends, np.flatnonzero(np.diff(ends) > 1) + 1):
        if len(run):
            end = int(run[costs[run].argmin()])
            before = words[max(end - len(wording) - most, 0) : end][::-1]
            length = int(_edits(wording[::-1], before, np.arange(len(before) + 1)).argmin())
            yield end - length, end, int(costs[end])


class NoticeFinder:
    def __init__(self, notices: dict[str, list[str]]):
        self.codes: dict[str, int] = {}
        self.notices: dict[frozenset[str], list] = {}  # by the words that must not differ
        for license_id, wordings in notices.items():
            for wording in wordings:
                words = _WORD.findall(wording.lower())
                codes = np.array([self.codes.setdefault(word, len(self.codes)) for word in words])
                needed = frozenset(word for word in words if word in TELLING or any(map(str.isdigit, word)))
                self.notices.setdefault(needed, []).append((license_id, words, codes))

    def _explained(self, words: list[str], after_notice: bool) -> list[tuple]:
        """Blocks of ``words`` that a wording makes smaller as a dictionary; those that save most bytes first.

        Blocks are twice as long as the wording with all differences that it may have, and overlap by half,
        so that one of them holds the whole notice.  Blocks that lack too many of the wording's words are left out.
        """
        spoken, ranked = set(words), []
        for needed in self.notices:
            if not needed <= spoken:
                continue
            for license_id, wording, codes in self.notices[needed]:
                joined = wording[0] in ("or", "and")
                if joined and not after_notice:
                    continue
                most, own = int(MOST_DIFFERENCES * len(wording)), set(wording)
                if len(own - spoken) > most:
                    continue
                reach = len(wording) + most
                for start in range(0, max(len(words) - reach, 1), reach):
                    block = words[start : start + 2 * reach]
                    if needed.issubset(block) and len(own.difference(block)) <= most:
                        saved, _ = _saving(" ".join(block), " ".join(wording))
                        if saved > 0 or joined:  # a name after "or" is too short to be compressed
                            ranked.append((saved, start, start + len(block), license_id, wording, codes, needed))
        return sorted(ranked, key=lambda x: (-x[0], *x[1:5]))

    def _fitting(self, words: list[str], after_notice: bool) -> Iterator[tuple[int, int, int, str, float, int]]:
        """Bytes saved, first word, end, license, share saved and differences of each passage that a wording fits."""
        codes = np.array([self.codes.get(word, -1) for word in words], dtype=np.int64)
        for _, start, stop, license_id, wording, own, needed in self._explained(words, after_notice):
            for first, end, differences in occurrences(own, codes[start:stop], int(MOST_DIFFERENCES * len(wording))):
                first, end = first + start, end + start
                passage, joined = set(words[first:end]), wording[0] in ("or", "and")
                if needed <= passage and passage & TELLING <= needed and not (joined and first):
                    saved, share = _saving(" ".join(words[first:end]), " ".join(wording))
                    yield saved, first, end, license_id, share, differences

    def find(self, text: str) -> list[tuple[int, int, str, float, int]]:
        """Start, length, license, share of the compressed size saved, and differing words of each notice."""
        found = []
        for start, end in surroundings(text):
            places = [m for m in _WORD.finditer(text, start, end) if m.group().lower() not in _COMMENT_WORDS]
            words = [m.group().lower() for m in places]
            waiting = [(0, len(words))]
            while waiting:
                low, high = waiting.pop()
                free = np.ones(high - low + 2, dtype=bool)
                free[[0, -1]] = False
                fitting = sorted(self._fitting(words[low:high], low > 0), key=lambda x: (-x[0], x[5], x[1:4]))
                for _, first, last, license_id, share, differences in fitting:
                    if free[first + 1 : last + 1].all():
                        free[first + 1 : last + 1] = False
                        begin = places[low + first].start()
                        found.append((begin, places[low + last - 1].end() - begin, license_id, share, differences))
                if fitting:
                    edges = np.flatnonzero(np.diff(free)).reshape(-1, 2) + low
                    waiting += [(int(a), int(b)) for a, b in edges]
        return sorted(found)


def surroundings(text: str) -> list[tuple[int, int]]:
    """Start and end of the stretches within ``REACH`` of a mention of licensing."""
    found: list[tuple[int, int]] = []
    for mention in re.finditer(MENTION, text):
        start, end = max(mention.start() - REACH, 0), min(mention.end() + REACH, len(text))
        if found and start <= found[-1][1]:
            start = found.pop()[0]
        found.append((start, end))
    return found


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``(doc_id, start, length, license, saved, differences)`` for each notice found in ``docs``."""
    known = notices or NOTICES

    def scan(batches):
        finder = NoticeFinder(known)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows += [(doc_id, *notice) for notice in finder.find(text.as_py())]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.int32()]
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                [part.split()[0] for part in SCHEMA.split(", ")])

    text = F.col("text").cast("string")
    return docs.where(text.rlike(MENTION)).select(F.col("doc_id").cast("bigint"), text).mapInArrow(scan, SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, data_dir, "documents"))
