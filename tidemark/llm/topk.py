"""Exact search for the vectors with the largest inner products.

Candidates are sorted by length, longest first, and cut into blocks.  Every
query first meets the longest vectors, which gives it a score that its results
must reach.  A block is then scored in steps: after a rotation that moves most
of the vectors' weight into the first coordinates, a partial sum plus the
product of the remaining lengths bounds the score (Cauchy-Schwarz), and
candidates whose bound stays below the query's score are left out.  The scores
of the others are computed exactly, from whole numbers.  A group of queries gets
only the blocks whose longest vector can reach a score that one of them needs,
and its blocks are dealt to several tasks.

Defined results: vectors that are null or hold null or non-finite components,
and rows without an id, take no part; shorter vectors count as padded with
zeros; a repeated query id is answered once for each different vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored, summed
from tidemark.llm.vectors import finite, matrix, packed_rows, unpacked, width_of
from tidemark.operators.ordered import range_count

TOP = 20
QUERY_EVERY = 20
LEVELS = 64  # whole-number steps of one unit
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
STEPS = 4  # partial sums of a score
TASK_BLOCKS = 4  # blocks that one task compares with a group of queries


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores, ties to smaller ids; -inf stands for no score."""
    if np.count_nonzero(scores > -np.inf) > top:
        least = np.partition(scores, -top)[-top]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.flatnonzero(scores > -np.inf)
    return places[np.lexsort((ids[places], -scores[places]))[:top]]


def _scored(queries: np.ndarray, rows: np.ndarray, rotation: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Inner products of all queries and rows that can reach the query's ``least``; -inf for the others."""
    turned_queries, turned_rows = queries @ rotation, rows @ rotation
    partial = np.zeros((len(queries), len(rows)))
    width = queries.shape[1]
    alive = np.arange(len(rows))
    for part in np.array_split(np.arange(width), STEPS)[:-1]:
        partial += turned_queries[:, part] @ turned_rows[alive][:, part].T
        rest = slice(part[-1] + 1 if len(part) else 0, width)
        bound = np.outer(np.linalg.norm(turned_queries[:, rest], axis=1), np.linalg.norm(turned_rows[alive][:, rest], axis=1))
        reach = partial + bound + 1e-6 * (1 + np.abs(partial) + bound) >= least[:, None]
        useful = reach.any(axis=0)
        alive, partial = alive[useful], partial[:, useful]
    scores = np.full((len(queries), len(rows)), -np.inf)
    exact = queries @ rows[alive].T
    scores[:, alive] = np.where(exact >= least[:, None], exact, -np.inf)
    return scores


def top_inner_products(
    vectors: DataFrame, is_query: Column, top: int = TOP, levels: int = LEVELS, query_rows: int = QUERY_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` other rows for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components are turned
    into whole numbers, ``floor(levels * x)``.
    """
    width = width_of(vectors)
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding", is_query.alias("is_query")).where(
        finite() & F.col("vec_id").isNotNull())

    def whole(batches):
        for batch in batches:
            values = np.floor(levels * matrix(batch.column(1), width))
            lengths = pa.array(np.linalg.norm(values, axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), packed_rows(values), lengths, batch.column(2)], ["vec_id", "vector", "length", "is_query"])

    numbers = stored(rows.mapInArrow(whole, "vec_id bigint, vector binary, length double, is_query boolean"), "topk")

    def moments(batches):
        for batch in batches:
            values = unpacked(batch.column(0), width)
            yield pa.RecordBatch.from_arrays([pa.array([(values.T @ values).tobytes()], pa.binary())], ["part"])

    total = summed(numbers.select("vector").mapInArrow(moments, "part binary"))
    schema = "query_id bigint, query_key bigint, vec_id bigint, score bigint"
    if total is None or not width:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    rotation = np.linalg.svd(total.reshape(width, width))[0]
    longest = numbers.orderBy(F.desc("length"), "vec_id").limit(block_rows).select("vec_id", "vector").toPandas()
    first_ids, first = longest["vec_id"].to_numpy(), np.frombuffer(b"".join(longest["vector"])).reshape(-1, width)

    # Queries in groups of about ``query_rows``.
    queries = numbers.where("is_query").select("vec_id", "vector").distinct()
    groups = max(1, -(-queries.count() // query_rows))
    group = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups))
    asked = queries.groupBy(group.alias("group")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))

    def least_scores(batches):
        for batch in batches:
            for number, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([query["vec_id"] for query in own])
                values = np.frombuffer(b"".join(query["vector"] for query in own)).reshape(-1, width)
                scores = np.where(ids[:, None] == first_ids, -np.inf, values @ first.T)
                least = np.full(len(ids), -np.inf)
                if scores.shape[1] > top:
                    least = np.partition(scores, -top, axis=1)[:, -top]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([needed_length(values, least)]),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (ids, values, least))],
                    ["group", "needed", "query_ids", "query_rows", "least"])

    asked = stored(asked.mapInArrow(
        least_scores, "group bigint, needed double, query_ids binary, query_rows binary, least binary"), "topk")
    needs = asked.select("needed", "group").orderBy("needed").toPandas()  # one row for each group
    needed, numbered = needs["needed"].to_numpy(), needs["group"].to_numpy()

    def blocks(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                ids, values = part.column(0).to_numpy(), unpacked(part.column(1), width)
                longest = np.linalg.norm(values, axis=1).max()
                groups = numbered[: np.searchsorted(needed, longest, side="right")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary()),
                     pa.array([groups], pa.list_(pa.int64()))], ["ids", "rows", "groups"])

    candidates = numbers.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    candidates = candidates.select("vec_id", "vector").mapInArrow(blocks, "ids binary, rows binary, groups array<bigint>")
    parts = -(-numbers.count() // (TASK_BLOCKS * block_rows))
    part = F.pmod(F.xxhash64("ids"), F.lit(parts)).alias("part")
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part")

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, own, query_ids, query_values, least = (batch.column(i)[row].as_py() for i in range(5))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                query_values, least = np.frombuffer(query_values).reshape(-1, width), np.frombuffer(least)
                scores = _scored(query_values, np.frombuffer(own).reshape(-1, width), rotation, least)
                scores[query_ids[:, None] == ids] = -np.inf
                found = [_best(line, ids, top) for line in scores]
                size = [len(places) for places in found]
                places = np.concatenate(found).astype(int)
                lines = np.repeat(np.arange(len(found)), size)
                columns = [query_ids[lines], keys_of(query_values)[lines], ids[places], scores[lines, places].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "query_key", "vec_id", "score"])

    tasks = max(1, min(groups * parts, range_count(vectors.sparkSession)))  # a given number, so that small rows are not merged
    sent = candidates.select("ids", "rows", part, F.explode("groups").alias("group")).repartition(tasks, "group", "part")
    pairs = sent.join(asked.select("*", every_part).repartition(tasks, "group", "part").hint("shuffle_hash"), ["group", "part"])
    results = pairs.select("ids", "rows", "query_ids", "query_rows", "least").mapInArrow(search, schema)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def needed_length(queries: np.ndarray, least: np.ndarray) -> float:
    """Length below which no vector reaches the ``least`` score of any of the queries."""
    lengths = np.linalg.norm(queries, axis=1)
    needed = np.divide(least, lengths, out=np.zeros(len(least)), where=(lengths > 0) & (least > 0))
    return float(needed.min()) * (1 - 1e-9)  # for the rounding of the lengths


def keys_of(rows: np.ndarray) -> np.ndarray:
    """A number for each row by its values, to tell different vectors of one id apart."""
    random = np.random.default_rng(5).integers(1, 1 << 62, rows.shape[1])
    return (rows.astype(np.int64) * random).sum(axis=1)


def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
