"""Near-duplicate documents by SimHash fingerprints compared bit by bit.

Every document gets a 64-bit fingerprint of its word shingles, and documents
whose fingerprints differ in few bits are linked.  The comparison is exact.  Two
fingerprints within ``radius`` bits agree on at least one of ``radius + 1``
bands of bits, so only fingerprints that share a band are compared.  They form
a tile; a band value with too many fingerprints is cut into tiles by population
count, and tile pairs whose population counts differ by more than the radius
are never built, because each differing bit changes the count by one at most.

Defined results: a null or empty text has fingerprint 0 and is linked like any
other; equal fingerprints are always linked; rows with a null id belong to
their component but never name it; other columns are ignored.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import connected, group_numbers, merge_roots, read_table, release_memory, stored, whole_groups

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TILE_ROWS = 4096  # fingerprints of one band value that are compared in one piece
MERGE_AT = 1_000_000  # found pairs kept before they are merged into sets
TILE_KEYS = ["band", "value", "first", "second"]


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the bits of the XXH64 hashes of all word shingles, repeats included.

    A-Z are lower-cased.  A text shorter than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(words) - width + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65535):  # a block's counts fit 16 bits
        block = hashes[start : start + 65535].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, bits)`` of each row: the fingerprint is a signed bigint."""
    names = ["doc_id", "text_hash", "bits"]

    def prints(batches):
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            bits = np.array(bits, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits)], names)
            release_memory()

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_hash"), text.cast("binary"))
    return rows.mapInArrow(prints, "doc_id bigint, text_hash bigint, bits bigint")


def _tiles(bits: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Each fingerprint once for every pair of tiles in which it has to be compared."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = [
        F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1))
        for low, high in zip(edges, edges[1:], strict=False)
    ]
    keyed = bits.select("bits", F.bit_count("bits").alias("ones"), F.posexplode(F.array(*bands)).alias("band", "value"))
    shared = keyed.groupBy("band", "value").agg(F.count("*").alias("rows")).where("rows > 1")
    # A large value is cut by population count, and each count into ``cuts`` tiles.
    cuts = F.ceil(F.col("rows") / (8 * tile_rows))
    tile = F.col("ones") * cuts + F.pmod(F.xxhash64("bits"), cuts)
    reach = F.sequence((F.col("ones") - radius) * cuts, (F.col("ones") + radius + 1) * cuts - 1)
    large = F.col("rows") > tile_rows
    return (
        keyed.join(shared, ["band", "value"])
        .withColumn("tile", F.when(large, tile).otherwise(F.lit(0)))
        .withColumn("other", F.explode(F.when(large, reach).otherwise(F.array(F.lit(0).cast("bigint")))))
        .select("band", "value", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
                "ones", "bits")
    )


def _near_pairs(group: np.ndarray, ones: np.ndarray, bits: np.ndarray, radius: int):
    """Positions of the rows of a group within ``radius`` bits; groups are sorted by ``ones``."""
    left, step = np.arange(len(bits) - 1), 1
    while len(left):
        right = left + step
        # Once a row's partner lies in another group or beyond the radius, all later ones do.
        near = (group[left] == group[right]) & (ones[right] - ones[left] <= radius)
        left, right = left[near], right[near]
        hit = np.bitwise_count(bits[left] ^ bits[right]) <= radius
        yield left[hit], right[hit]
        step += 1
        left = left[left + step < len(bits)]


def linked_fingerprints(bits: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(node, root)``: links that connect all distinct ``bits`` differing in at most ``radius`` bits.

    Within a pair of tiles, each fingerprint is linked to the smallest one of its
    set only, so a dense group does not give a row for each of its pairs.
    """

    def compare(batches):
        for table in whole_groups(batches, TILE_KEYS):
            values = table["bits"].to_numpy()
            roots = np.arange(len(values))
            found, waiting = [], 0
            group, ones = group_numbers(table, TILE_KEYS), table["ones"].to_numpy()
            for pair in _near_pairs(group, ones, values.view(np.uint64), radius):
                found.append(pair)
                waiting += len(pair[0])
                if waiting > MERGE_AT:
                    roots, found, waiting = merge_roots(roots, *map(np.concatenate, zip(*found))), [], 0
            if found:
                roots = merge_roots(roots, *map(np.concatenate, zip(*found)))
            linked = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[linked]), pa.array(values[roots[linked]])], ["node", "root"]
            )

    return (
        _tiles(bits, radius, tile_rows)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "ones")
        .mapInArrow(compare, "node bigint, root bigint")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id, component, text_hash)``, one row per document.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``radius`` differing bits, the document's own included.  ``component``
    tells components apart even where no document has an id.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected(linked_fingerprints(first.select("bits"), radius, tile_rows), "simhash-links")
    rooted = first.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("component")
    )
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "component").select("bits", "component", "component_id")
    fingerprint_text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(components, "bits").select(
        "doc_id", fingerprint_text.alias("fingerprint"), "component_id", "component", "text_hash"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` less all but one of each component: the one with the smallest id stays.

    Of rows equal in id and text one stays; rows without an id come after all others.
    """
    found = near_duplicates(docs, shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = found.groupBy("component").agg(F.min(order).alias("kept")).select("kept.*")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").isNull().alias("no_id"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    keys = ["no_id", "doc_id", "text_hash"]
    return rows.join(kept.fillna(0, ["doc_id"]), keys).dropDuplicates(keys).select("row.*")


def document_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
