"""Near-duplicate embeddings, found by sorted projection passes.

Equal vectors are joined first and compared once.  Each pass draws random
hyperplanes and orders all vectors by the string of their sides.  A vector is
then compared with its neighbours in that order: strings first, and the vectors
themselves only where few sides differ and the two are not yet connected.  Pairs
whose cosine reaches the threshold are united across the passes.

Passes come in rounds, each with more passes and wider windows.  After a round,
a sample of vectors is compared with all others; rounds go on until the share of
their links that lie within one component reaches ``recall``.  Crowded vectors
therefore get more passes.  The links of a vector are counted exactly among the
members of its component.

Defined results: vectors that are null or zero, or hold null or non-finite
components, link with nothing; shorter vectors count as padded with zeros; rows
without an id can link but never name a component; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import connected, group_numbers, merge_roots, read_table, stored, summed, whole_groups
from tidemark.llm.vectors import finite, matrix, packed_rows, unpacked, width_of

COSINE = 0.95
RECALL = 0.995
SIDES = 63  # hyperplanes of a pass
WINDOWS = (256, 512, 1024)  # neighbours on either side, by round; later rounds keep the last
PASSES = (2, 8, 32)
TILE_ROWS = 1024
SAMPLE = 2000  # vectors whose links are looked up to measure the recall


def _unit_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``(vec_id, node, unit)``: vectors of length one; ``node`` is the same for equal ones."""

    def unit(batches):
        for batch in batches:
            values = matrix(batch.column(1), width)
            largest = np.abs(values).max(axis=1, initial=0)
            usable = largest > 0
            values = values[usable] / largest[usable, None]  # squares of huge or tiny numbers stay in range
            values /= np.linalg.norm(values, axis=1)[:, None]
            ids = batch.column(0).filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([ids, packed_rows(values)], ["vec_id", "unit"])

    rows = vectors.where(finite()).select(F.col("vec_id").cast("bigint"), "embedding")
    return rows.mapInArrow(unit, "vec_id bigint, unit binary").withColumn("node", F.xxhash64("unit"))


def _tiled(rows: DataFrame, keys: list[str], tile_rows: int) -> DataFrame:
    """``rows`` with ``tile``, once for each pair of tiles (``first``, ``second``) that its group is compared in.

    Rows equal in ``keys`` are a group; a large one is cut into tiles, and each
    pair of tiles is compared by a task of its own.
    """
    large = rows.groupBy(*keys).agg(F.ceil(F.count("*") / tile_rows).alias("tiles")).where("tiles > 1")
    tiles = F.coalesce("tiles", F.lit(1).cast("bigint"))
    tiled = rows.join(large, keys, "left").withColumn("tile", F.pmod(F.xxhash64("node", F.lit(1)), tiles))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), tiles - 1)))
    tiled = tiled.withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))
    keys = [*keys, "first", "second"]
    return tiled.drop("tiles", "other").repartition(*keys).sortWithinPartitions(*keys)


def _in_order(units: DataFrame, width: int, passes: range, seed: int) -> DataFrame:
    """``(number, sides, node, root, place)``: all vectors once for each pass, numbered in the order of their sides."""

    def sign(batches):
        for batch in batches:
            values = unpacked(batch.column(2), width)
            for number in passes:
                planes = np.random.default_rng((seed, number)).normal(size=(width, SIDES))
                bits = np.zeros((len(values), SIDES + 1), dtype=bool)
                bits[:, 1:] = values @ planes > 0
                sides = np.packbits(bits, axis=1).view(">i8").ravel().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), number, np.int32)), pa.array(sides), batch.column(0), batch.column(1)],
                    ["number", "sides", "node", "root"])

    order = ["number", "sides", "node"]
    signed = units.select("node", "root", "unit").mapInArrow(sign, "number int, sides bigint, node bigint, root bigint")
    ranges = signed.repartitionByRange(*order).sortWithinPartitions(*order)
    # An increasing id holds the number of the range in its upper bits and the place within it in the lower 33.
    rows = stored(ranges.withColumn("id", F.monotonically_increasing_id()), "embeddings-order")
    rows = rows.withColumn("range", F.shiftright("id", 33))
    sizes = rows.groupBy("range").agg(F.count("*").alias("size"))
    starts = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("start"))
    place = F.col("start") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "range").select(*order, "root", place.alias("place"))  # one row for each task


def _neighbour_links(
    units: DataFrame, width: int, passes: range, window: int, cosine: float, seed: int
) -> DataFrame:
    """``(node, root)``: links that connect the pairs within the threshold that are neighbours in one of the passes.

    The order is cut into blocks of ``window`` rows, and each block is compared
    with itself and the next one.
    """
    differing = math.acos(min(cosine, 1.0)) / math.pi  # chance that a pair at the threshold differs in a side
    most = math.ceil(SIDES * differing + 4 * math.sqrt(SIDES * differing * (1 - differing)))

    def candidates(batches):
        for table in whole_groups(batches, ["block"]):
            block, own, number, sides, node, root = (table[name].to_numpy() for name in table.column_names)
            useful = np.zeros(len(node), dtype=bool)
            starts = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
            for start, end in zip(starts, [*starts[1:], len(node)], strict=True):
                part, left = slice(start, end), start + np.flatnonzero(own[start:end])
                near = np.bitwise_count(sides[left, None] ^ sides[part]) <= most
                near &= (root[left, None] != root[part]) & (number[left, None] == number[part])
                useful[part] |= near.any(axis=0)
                useful[left] |= near.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(block[useful]), pa.array(node[useful])], ["block", "node"])

    def compare(batches):
        for table in whole_groups(batches, ["block"]):
            values, nodes, block = unpacked(table["unit"], width), table["node"].to_numpy(), table["block"].to_numpy()
            starts = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
            found = [nodes[:0]], [nodes[:0]]
            for start, end in zip(starts, [*starts[1:], len(nodes)], strict=True):
                a, b = np.nonzero(np.triu(values[start:end] @ values[start:end].T >= cosine, 1))
                roots = merge_roots(np.arange(end - start), a, b)
                linked = np.flatnonzero(roots != np.arange(end - start))
                found[0].append(nodes[start + linked])
                found[1].append(nodes[start + roots[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in found], ["node", "root"])

    rows = _in_order(units, width, passes, seed).withColumn("home", F.floor(F.col("place") / window))
    blocks = rows.withColumn("block", F.explode(F.array("home", F.col("home") - 1)))
    blocks = blocks.select("block", (F.col("block") == F.col("home")).alias("own"), "number", "sides", "node", "root")
    chosen = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(candidates, "block bigint, node bigint")
    vectors = chosen.distinct().join(units.select("node", "unit"), "node")
    vectors = vectors.repartition("block").sortWithinPartitions("block")
    return vectors.mapInArrow(compare, "node bigint, root bigint").distinct()


def measured_recall(units: DataFrame, width: int, cosine: float = COSINE, sample: int = SAMPLE) -> float:
    """Mean share of a vector's links that lie within its component, over the sampled vectors that have links.

    ``units`` has ``node`` (a hash of the vector), ``root`` and ``unit``.  The sample meets every row.
    """
    chosen = units.orderBy("node").limit(sample).select("node", "root", "unit").toArrow()
    if not len(chosen):
        return 1.0
    nodes, roots, values = chosen["node"].to_numpy(), chosen["root"].to_numpy(), unpacked(chosen["unit"], width)

    def count(batches):
        total = np.zeros((2, len(nodes)))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                near = unpacked(part.column(2), width) @ values.T >= cosine + 1e-9  # beyond the rounding of a sum
                near &= part.column(0).to_numpy()[:, None] != nodes
                total[0] += near.sum(axis=0)
                total[1] += (near & (part.column(1).to_numpy()[:, None] == roots)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    links, found = summed(units.select("node", "root", "unit").mapInArrow(count, "part binary")).reshape(2, -1)
    return float((found[links > 0] / links[links > 0]).mean()) if links.any() else 1.0


def _components(units: DataFrame, width: int, cosine: float, recall: float, seed: int) -> DataFrame:
    """``(node, root)`` for every linked vector.

    There are always as many rounds as evenly spread vectors need, since a sample may hold no links.
    """
    vectors, same = units.count(), 1 - math.acos(min(cosine, 1.0)) / math.pi
    roots, done, missed, number = None, 0, 1.0, 0
    while True:
        window, more = (steps[min(number, len(steps) - 1)] for steps in (WINDOWS, PASSES))
        rooted = units.withColumn("root", F.col("node")) if roots is None else _with_roots(units, roots)
        links = _neighbour_links(rooted, width, range(done, done + more), window, cosine, seed)
        roots = connected(links if roots is None else links.unionByName(roots), "embeddings-links")
        missed *= (1 - same ** max(math.log2(max(vectors, 1) / window), 0)) ** more
        if missed <= 1 - recall and measured_recall(_with_roots(units, roots), width, cosine) >= recall:
            return roots
        done, number = done + more, number + 1


def _with_roots(units: DataFrame, roots: DataFrame) -> DataFrame:
    return units.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _link_counts(members: DataFrame, width: int, cosine: float, tile_rows: int) -> DataFrame:
    """``(node, links)``: members of the same component within the threshold, copies of the vector itself left out."""
    keys = ["root", "first", "second"]

    def count(batches):
        for table in whole_groups(batches, keys):
            values, copies = unpacked(table["unit"], width), table["copies"].to_numpy()
            tile, nodes = table["tile"].to_numpy(), table["node"].to_numpy()
            crossed = table["first"].to_numpy() != table["second"].to_numpy()
            links = np.zeros(len(nodes), dtype=np.int64)
            starts = np.flatnonzero(np.diff(group_numbers(table, keys), prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(nodes)], strict=True):
                near = values[start:end] @ values[start:end].T >= cosine
                np.fill_diagonal(near, False)
                if crossed[start]:
                    near &= tile[start:end, None] != tile[start:end]
                links[start:end] = near @ copies[start:end]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links)], ["node", "links"])

    tiled = _tiled(members, ["root"], tile_rows).select(*keys, "tile", "node", "copies", "unit")
    parts = tiled.mapInArrow(count, "node bigint, links bigint")
    return parts.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, seed: int = 11, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors`` (``vec_id``, ``embedding``)."""
    width = width_of(vectors)
    rows = stored(_unit_vectors(vectors, width), "embeddings")
    units = stored(rows.groupBy("node").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "embeddings")
    roots = _components(units, width, cosine, recall, seed)
    roots = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = units.join(roots, "node")
    links = _link_counts(linked.select("root", "node", "copies", "unit"), width, cosine, tile_rows)
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = (
        units.select("node", "copies", "first_id").join(roots, "node", "left").join(named, "root", "left")
        .join(links, "node", "left")
        .select("node", F.coalesce("component_id", "first_id").alias("component_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    joined = rows.select("vec_id", "node").join(nodes, "node").select("vec_id", "n_links", "component_id")
    usable = finite() & F.exists("embedding", lambda x: x != 0)
    others = vectors.where(~F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("bigint"))
    alone = others.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
