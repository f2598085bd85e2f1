"""Packing of documents into as few training sequences as possible.

Documents are cut only where they are longer than a sequence.  How pieces fill
sequences depends on their lengths alone, and there are at most ``capacity``
different lengths, so the plan is made from the counts of the lengths: the
longest piece opens a sequence, and an index of single, pair and triple sums
finds pieces that fill the rest exactly, as many times as there are such pieces.
Where no combination fits exactly, the longest piece that fits goes in.  Spark
then numbers the pieces of each length and looks each up in the plan.

Defined results: null and empty texts are documents of one token, the end mark;
repeated rows are packed as often as they occur; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored
from tidemark.llm.tokens import END_OF_DOCUMENT, WordTokenizer, tokenizer_path
from tidemark.llm.words import text_slices

CAPACITY = 4096
GROUP_ROWS = 50_000  # pieces of one length that are numbered together


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for each piece of each document."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches):
        encoder = WordTokenizer(tokenizer)
        for batch in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _exact_filling(gap: int, left: np.ndarray) -> list[int] | None:
    """One, two or three lengths that sum up to ``gap``, if ``left`` (counts by length) has them."""
    if left[gap]:
        return [gap]
    lengths = np.flatnonzero(left[: gap + 1])[::-1]
    if not len(lengths) or 3 * lengths[0] < gap:
        return None

    def pair(total: int) -> list[int] | None:
        first = lengths[(2 * lengths >= total) & (lengths < total)]
        fits = first[(left[first] > 0) & (left[total - first] > 0) & ((2 * first != total) | (left[first] > 1))]
        return [int(fits[0]), total - int(fits[0])] if len(fits) else None

    if found := pair(gap):
        return found
    for length in lengths[(lengths < gap) & (3 * lengths >= gap)]:  # the longest of three
        length = int(length)
        left[length] -= 1
        found = pair(gap - length)
        left[length] += 1
        if found:
            return [length, *found]
    return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Sequence contents (pieces by length) and how many sequences have them.

    Each step uses up the pieces of at least one length, so the plan has at most
    ``capacity`` entries however many pieces there are.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        content: defaultdict[int, int] = defaultdict(int)
        gap = capacity
        while gap and len(lengths := np.flatnonzero(left[: gap + 1])):
            filling = _exact_filling(gap, left) if content else None
            if not filling:
                length = int(lengths[-1])
                # Short pieces go in together, down to a gap that three of them could fill.
                filling = [length] * min(int(left[length]), max(1, gap // length - 2))
            for length in filling:
                content[length] += 1
                left[length] -= 1
                gap -= length
        for length, n in content.items():
            left[length] += n
        times = min(int(left[length]) // n for length, n in content.items())
        for length, n in content.items():
            left[length] -= n * times
        plan.append((dict(content), times))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length: rows of (first piece number, first sequence, offset, pieces in a sequence)."""
    used: defaultdict[int, int] = defaultdict(int)
    places: defaultdict[int, list] = defaultdict(list)
    sequence = 0
    for content, times in plan:
        offset = 0
        for length, n in content.items():
            places[length].append((used[length], sequence, offset, n))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def packed(found: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``found`` (of ``pieces``) with ``sequence_id`` and ``offset``, the piece's place in the sequence."""
    found = stored(found, "packing")
    counts = {row.length: row.n for row in found.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return found.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})
    places = _places(packing_plan(counts, capacity))

    # A length with many pieces is numbered in groups, each after the ones before it.
    cuts = F.create_map(*[F.lit(x) for n, c in counts.items() for x in (n, c // GROUP_ROWS + 1)])
    order = ["doc_id", "piece", "start", "ids_crc32"]
    grouped = found.withColumn("group", F.pmod(F.xxhash64(*order), cuts[F.col("length")]))
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)) - 1
    numbered = grouped.withColumn("number", number).join(sizes, ["length", "group"])
    numbered = numbered.select(*found.columns, (F.col("number") + F.col("before")).alias("number"))

    def place(batches):
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                own, rows = lengths == length, places[int(length)]
                at = rows[np.searchsorted(rows[:, 0], numbers[own], side="right") - 1]
                inside = numbers[own] - at[:, 0]
                sequence[own] = at[:, 1] + inside // at[:, 3]
                offset[own] = at[:, 2] + inside % at[:, 3] * length
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return numbered.mapInArrow(place, schema)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    return packed(pieces(read_table(spark, data_dir, "documents"), tokenizer_path()))
