"""Token ids of documents packed into matrices for training.

Each task tokenizes its documents and packs them batch by batch, best fit
first: pieces in order of length, longest first, each into the open sequence
with the least room that still holds it, found with a segment tree over the
free capacities.  Documents longer than a sequence are cut and lose nothing.
A row holds one sequence: its ids, the cumulative lengths of its segments and
the position in its document at which each segment starts.

Defined results: null and empty texts are documents of one token, the end mark;
rows with a null id are packed too; a table without rows gives no sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.llm.common import read_table
from tidemark.llm.tokens import END_OF_DOCUMENT, WordTokenizer, tokenizer_path
from tidemark.llm.words import text_slices

CAPACITY = 4096
SEQUENCES_AT_ONCE = 2000  # about the number that one packing fills
SCHEMA = "input_ids binary, doc_ids array<bigint>, cumulative_lengths array<int>, positions array<bigint>"


class RoomTree:
    """Sequences by free room: a segment tree whose leaves count the sequences with that room left."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += n
            node //= 2

    def put(self, sequence: int, room: int) -> None:
        self.sequences[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """A sequence with the least room of at least ``length``, and that room."""
        node = length + self.size
        while not self.counts[node]:
            while node % 2:  # the way up ends at the last leaf
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.size:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.sequences[room].pop(), room


def best_fit(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Positions of the ``lengths`` in each sequence."""
    tree, contents = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[piece])
        if found is None:
            found = len(contents), capacity
            contents.append([])
        sequence, room = found
        contents[sequence].append(piece)
        tree.put(sequence, room - lengths[piece])
    return contents


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per training sequence, see ``SCHEMA``; ``input_ids`` holds little-endian 16-bit ids."""

    def flushed(parts: list[tuple]) -> pa.RecordBatch:
        rows = []
        for content in best_fit([len(ids) for _, _, ids in parts], capacity):
            own = [parts[piece] for piece in content]
            rows.append({
                "input_ids": b"".join(ids.tobytes() for _, _, ids in own),
                "doc_ids": [doc_id for doc_id, _, _ in own],
                "cumulative_lengths": np.cumsum([0, *(len(ids) for _, _, ids in own)]).tolist(),
                "positions": [start for _, start, _ in own],
            })
        return pa.RecordBatch.from_pylist(rows, schema)

    def pack(batches):
        encoder, parts, tokens = WordTokenizer(tokenizer), [], 0
        for batch in text_slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint16(END_OF_DOCUMENT)).astype("<u2")
                parts += [(doc_id, start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)]
                tokens += len(ids)
            if tokens > SEQUENCES_AT_ONCE * capacity:
                yield flushed(parts)
                parts, tokens = [], 0
        if parts:
            yield flushed(parts)

    schema = pa.schema([("input_ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                        ("cumulative_lengths", pa.list_(pa.int32())), ("positions", pa.list_(pa.int64()))])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def write_sequences(docs: DataFrame, tokenizer: str, path: str, capacity: int = CAPACITY) -> None:
    """Write the packed sequences of ``docs`` as Parquet files to the new folder ``path``."""
    packed_sequences(docs, tokenizer, capacity).write.parquet(path)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written as packed sequences of 4096 to a new shared folder and read back."""
    path = new_run_dir(spark, "sequences")
    write_sequences(read_table(spark, data_dir, "documents"), tokenizer_path(), path)
    return spark.read.schema(SCHEMA).parquet(path)
