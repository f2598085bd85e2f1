"""Counting the pairs of items that groups have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_unique

TILE = 1000  # items of a group that one task pairs with as many others


def count_pairs(members: DataFrame, group: str, item: str, tile: int = TILE) -> DataFrame:
    """``(item, partner, groups)``: in how many groups both items are, for each ordered pair of different items.

    ``members`` holds each item of a group once.  A group with many items is cut
    into chunks by hash, and each pair of chunks is a tile of its own, so its
    pairs are counted by many tasks; no group or item is left out.  Each task
    adds up its pairs before they are shuffled.
    """
    rows = members.select(F.col(group).alias("_group"), F.col(item).alias("item"))
    chunks = rows.groupBy("_group").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("_chunks"))
    rows = join_unique(rows, chunks.where("_chunks > 1"), "_group", "_group", "left")
    number = F.coalesce("_chunks", F.lit(1))
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64("item"), number).cast("int"))
    tiles = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), number - 1))).select(
        "_group", F.least("_chunk", "_other").alias("_low"), F.greatest("_chunk", "_other").alias("_high"), "_chunk", "item"
    )
    tile_key = ["_group", "_low", "_high"]
    right = tiles.select(*tile_key, F.col("_chunk").alias("_partner_chunk"), F.col("item").alias("partner"))
    across = (F.col("_low") == F.col("_high")) | (F.col("_chunk") != F.col("_partner_chunk"))
    pairs = tiles.join(right, tile_key).where((F.col("item") < F.col("partner")) & across)
    counts = pairs.groupBy("item", "partner").agg(F.count(F.lit(1)).alias("groups"))
    both = F.explode(F.array(F.struct("item", "partner"), F.struct(F.col("partner").alias("item"), F.col("item").alias("partner"))))
    return counts.select(both.alias("pair"), "groups").select("pair.*", "groups")
