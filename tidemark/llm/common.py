"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import new_run_dir, table_path

# The characters that separate words in every operator: space and tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared storage and read back.

    Later passes read the files instead of computing the rows again, and an
    executor lost in between costs nothing.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _c_library() -> ctypes.CDLL:
    return ctypes.CDLL(None)


def release_memory() -> None:
    """Give freed memory back to the system, where it knows how.

    Spark keeps its Python workers, so what one task leaves behind counts against all that follow.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_c_library(), "malloc_trim"):
        _c_library().malloc_trim(0)


def training_rows(doc_id: str, folds: int, held_out: int):
    """True for documents whose label may be learnt: CRC-32 of the id, modulo ``folds``, is not ``held_out``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds != held_out


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of ``batches`` cut only between groups.

    Rows equal in ``keys`` must be adjacent, and a group small enough for memory.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        last = np.ones(table.num_rows, dtype=bool)
        for key in keys:
            last &= pc.equal(table[key], table[key][-1]).to_numpy(zero_copy_only=False)
        others = np.flatnonzero(~last)
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None:
        yield held


def group_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    """0, 1, 2, ... for each run of rows that are equal in ``keys``."""
    new = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (each row's smallest known member of its set) after joining rows ``a[i]`` and ``b[i]``."""
    while len(a):
        low = np.minimum(roots[a], roots[b])
        merged = roots.copy()
        for side in (a, b):
            np.minimum.at(merged, roots[side], low)
            np.minimum.at(merged, side, low)
        merged = merged[merged]
        if np.array_equal(merged, roots):
            break
        roots = merged
    return roots


def connected(links: DataFrame, job: str) -> DataFrame:
    """``(node, root)`` for every linked node: ``root`` is the smallest node reachable from it.

    ``links`` has the bigint columns ``node`` and ``root``, in any direction.
    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest of them, until only stars are left.  A round is made of
    aggregations and joins; its links are written to shared storage.
    """
    ordered = links.where("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    current, before = stored(ordered.distinct(), job), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return current
        before = state
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), "low")
        current = stored(small.unionByName(lowest).distinct().withColumnRenamed("low", "root"), job)


def summed(parts: DataFrame, fan_in: int = 16) -> np.ndarray | None:
    """The sum of equally long float64 arrays, one in each row of the binary column ``part``.

    Tasks first add the rows up into ``fan_in`` arrays, so the size of what
    reaches the driver does not depend on the number of rows.
    """

    def add(batches):
        total = None
        for batch in batches:
            for row in batch.column(0):
                values = np.frombuffer(row.as_py())
                total = values.copy() if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    rows = parts.repartition(fan_in).mapInArrow(add, "part binary").collect()
    return np.sum([np.frombuffer(row.part) for row in rows], axis=0) if rows else None
