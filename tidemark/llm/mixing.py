"""Mixing of sources to target weights.

Documents may belong to several sources.  They are summed up by membership
pattern, and a flow routes the words of each pattern to the quotas of its
sources.  Repeating a text costs more each time, so a repetition is used only
where fewer ones cannot fill the quotas; that makes the greedy order of the
levels the cheapest flow.  A seeded ticket of each document then decides which
documents are taken once more than the others of their pattern.

Defined results: a null source is a source of its own, the last in order; null
and empty texts have no words and are never needed; rows equal in id and text
are taken equally often.
"""

from __future__ import annotations

from collections import defaultdict, deque
from itertools import cycle

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD_PATTERN, read_table, stored

WEIGHTS = (1, 2, 3)  # of the sources in order, repeating
MOST_COPIES = 3
SEED = 20240115
SLOTS = 1 << 20  # equal ranges of the tickets
BLOCK_SLOTS = 1 << 10
POOL = 1000  # documents next in order that are tried first, one by one, to close the last gap of a pattern

Pattern = tuple[str | None, ...]


def word_count(text: str | Column = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def in_order(sources) -> list[str | None]:
    """By code point, null last."""
    return sorted(sources, key=lambda source: (source is None, source or ""))


def source_targets(
    sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES
) -> dict[str | None, float]:
    """Share of all words for each source by weight, at most ``most`` times its size.

    What a source cannot take is shared anew by weight among the others.
    """
    weight = dict(zip(in_order(sizes), cycle(weights)))
    rest, targets = float(sum(sizes.values())), {}
    while len(targets) < len(sizes):
        total = sum(w for source, w in weight.items() if source not in targets)
        share = {source: rest * w / total for source, w in weight.items() if source not in targets}
        full = {source: float(most * sizes[source]) for source in share if share[source] > most * sizes[source]}
        targets |= full or share
        rest -= sum(full.values())
    return targets


def route(supplies: dict[Pattern, int], quotas: dict[str | None, int], most: int = MOST_COPIES) -> dict[Pattern, int]:
    """Words taken from each pattern so that the quotas are filled with as few repetitions as possible."""
    left = dict(quotas)
    flow: dict[str | None, defaultdict[Pattern, int]] = {source: defaultdict(int) for source in quotas}
    taken = dict.fromkeys(supplies, 0)

    def path(start: Pattern) -> list[tuple[Pattern, str | None]]:
        """Steps (pattern, source it gives to); each next pattern gives up its flow to the source before."""
        came: dict[str | None, tuple[Pattern, str | None] | None] = {}
        waiting = deque([(start, None, True)])
        while waiting:
            pattern, before, first = waiting.popleft()
            for source in pattern:
                if source in came:
                    continue
                came[source] = None if first else (pattern, before)
                if left[source] > 0:
                    steps = []
                    while came[source]:
                        steps.append((came[source][0], source))
                        source = came[source][1]
                    return [(start, source), *reversed(steps)]
                waiting.extend((other, source, False) for other, n in flow[source].items() if n and other != pattern)
        return []

    for _ in range(most):
        for pattern, supply in supplies.items():
            room = supply
            while room and (steps := path(pattern)):
                moved = [flow[source][other] for (_, source), (other, _) in zip(steps, steps[1:], strict=False)]
                amount = min(room, left[steps[-1][1]], *moved)
                for (_, source), (other, _) in zip(steps, steps[1:], strict=False):
                    flow[source][other] -= amount
                for giver, source in steps:
                    flow[source][giver] += amount
                left[steps[-1][1]] -= amount
                taken[pattern] += amount
                room -= amount
    return taken


def _fitting(rows: pd.DataFrame) -> tuple[list[int], int]:
    """Tickets of the rows that fit into the gap, tried in order, and the gap that is left."""
    gap, picked = int(rows["gap"].iloc[0]), []
    for ticket, size in zip(rows["ticket"], rows["size"], strict=True):
        if 0 < size <= gap:
            picked.append(ticket)
            gap -= size
    return picked, gap


def _next_in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of one pattern's pool that are taken, by ticket."""
    picked, gap = _fitting(rows.sort_values(["ticket", "size"]))
    return pd.DataFrame({"pattern": rows["pattern"].iloc[0], "picked": [picked], "gap": gap})


def _closing(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents of different sizes that close what is left: the largest that fit, then one that comes closer."""
    picked, gap = _fitting(rows.sort_values("size", ascending=False))
    others = rows[~rows["ticket"].isin(picked) & (rows["size"] < 2 * gap)]
    if len(others):
        picked.append(others.loc[(others["size"] - gap).abs().idxmin(), "ticket"])
    return pd.DataFrame({"pattern": rows["pattern"].iloc[0], "more": [picked]})


def mix_plan(docs: DataFrame, members: Column, weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """One row per membership pattern: how often its documents are taken, and which once more.

    ``members`` is the array of a document's sources.  The plan has as many rows
    as there are patterns.  The last gap of a pattern is closed by the documents
    next in order, then by any of its other documents: one of each size is tried.
    """
    spark = docs.sparkSession
    units = docs.select(members.alias("members"), pattern_of(members).alias("pattern"), word_count().alias("size"),
                        ticket(seed).alias("ticket"))
    units = stored(units.groupBy("pattern", "ticket").agg(
        F.first("members").alias("members"), F.sum("size").alias("size")), "mixing")
    patterns = units.groupBy("pattern").agg(F.first("members").alias("members"), F.sum("size").alias("size")).collect()
    supplies = {tuple(in_order(set(row.members))): row.size for row in patterns}
    sizes: defaultdict[str | None, int] = defaultdict(int)
    for pattern, size in supplies.items():
        for source in pattern:
            sizes[source] += size
    targets = source_targets(sizes, weights)
    taken = route(supplies, {source: round(target) for source, target in targets.items()})
    rows = []
    for row in patterns:
        own = tuple(in_order(set(row.members)))
        copies, gap = divmod(taken[own], row.size) if row.size else (0, 0)
        first = own[0] if own else None
        rows.append((row.pattern, copies, gap, sizes[first], float(targets.get(first, 0.0))))
    schema = "pattern bigint, copies bigint, gap bigint, source_size bigint, target double"
    plan = spark.createDataFrame(rows, schema)

    # The first slot whose documents no longer fit, and the documents that come from there on.
    slots = units.groupBy("pattern", slot_of(F.col("ticket")).alias("slot")).agg(
        F.sum("size").alias("words"), F.count("*").alias("docs"))
    slots = with_running_sums(slots)
    bounds = (
        slots.join(F.broadcast(plan), "pattern").where(F.col("upto") > F.col("gap"))
        .groupBy("pattern").agg(F.min(F.struct("slot", "earlier", (F.col("gap") - F.col("upto") + F.col("words")).alias("gap"))).alias("x"))
        .select("pattern", "x.*")
    )
    bounds = spark.createDataFrame(bounds.collect(), "pattern bigint, slot bigint, earlier bigint, gap bigint")
    pool = slots.join(F.broadcast(bounds.withColumnRenamed("slot", "bound").withColumnRenamed("earlier", "start")), "pattern")
    pool = pool.where((F.col("slot") >= F.col("bound")) & (F.col("earlier") < F.col("start") + POOL) & (F.col("gap") > 0))
    candidates = units.withColumn("slot", slot_of(F.col("ticket"))).join(pool.select("pattern", "slot", "gap"), ["pattern", "slot"])
    schema = "pattern bigint, picked array<bigint>, gap bigint"
    picked = candidates.select("pattern", "ticket", "size", "gap").groupBy("pattern").applyInPandas(_next_in_order, schema)
    picked = spark.createDataFrame(picked.collect(), schema)
    bounds = bounds.select("pattern", "slot")
    left = F.broadcast(picked.where("gap > 0").join(bounds, "pattern"))  # at most one row for each pattern
    others = units.join(left, "pattern").where(
        (slot_of(F.col("ticket")) >= F.col("slot")) & ~F.array_contains("picked", F.col("ticket"))
        & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
    sizes_left = others.groupBy("pattern", "size").agg(F.min("ticket").alias("ticket"), F.first("gap").alias("gap"))
    more = sizes_left.groupBy("pattern").applyInPandas(_closing, "pattern bigint, more array<bigint>")
    more = spark.createDataFrame(more.collect(), "pattern bigint, more array<bigint>")
    picked = picked.join(more, "pattern", "left").select(
        "pattern", F.concat("picked", F.coalesce("more", F.array().cast("array<bigint>"))).alias("picked"))
    return plan.drop("gap").join(bounds, "pattern", "left").join(picked, "pattern", "left")


def with_running_sums(slots: DataFrame) -> DataFrame:
    """``slots`` with ``upto``, a pattern's words up to each slot, and ``earlier``, its documents before it.

    Sums run within blocks of slots, then over the totals of the blocks, so no
    task reads all slots of a large pattern.
    """
    slots = slots.withColumn("block", F.floor(F.col("slot") / BLOCK_SLOTS))
    blocks = slots.groupBy("pattern", "block").agg(F.sum("words").alias("words"), F.sum("docs").alias("docs"))
    before = Window.partitionBy("pattern").orderBy("block")
    blocks = blocks.select("pattern", "block", (F.sum("words").over(before) - F.col("words")).alias("words_before"),
                           (F.sum("docs").over(before) - F.col("docs")).alias("docs_before"))
    within = Window.partitionBy("pattern", "block").orderBy("slot")
    sums = slots.select("pattern", "block", "slot", "words", F.sum("words").over(within).alias("upto"),
                        (F.sum("docs").over(within) - F.col("docs")).alias("earlier"))
    return sums.join(blocks, ["pattern", "block"]).select(
        "pattern", "slot", (F.col("upto") + F.col("words_before")).alias("upto"), "words",
        (F.col("earlier") + F.col("docs_before")).alias("earlier"))


def pattern_of(members: Column) -> Column:
    return F.xxhash64(F.array_sort(F.array_distinct(members)))


def ticket(seed: int = SEED) -> Column:
    """A document's place in the seeded order, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def slot_of(place: Column) -> Column:
    return F.shiftright(place, 63 - SLOTS.bit_length() + 1)


def mixed(docs: DataFrame, members: Column, weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """``(row, copies, source_size, target)``: each row of ``docs`` as a struct, and how often the mix takes it.

    ``source_size`` and ``target`` are those of the document's first source, in words.
    """
    plan = mix_plan(docs, members, weights, seed)
    plan = plan.select(F.col("pattern").alias("plan_pattern"), F.struct(*plan.columns).alias("plan"))
    rows = docs.select(F.struct("*").alias("row"), F.struct(ticket(seed).alias("ticket"), pattern_of(members).alias("pattern")).alias("own"))
    more = (slot_of(F.col("own.ticket")) < F.col("plan.slot")) | F.array_contains("plan.picked", F.col("own.ticket"))
    return rows.join(F.broadcast(plan), F.col("own.pattern") == F.col("plan_pattern")).select(
        "row", (F.col("plan.copies") + F.when(more, 1).otherwise(0)).alias("copies"), "plan.source_size", "plan.target"
    )


def mixed_documents(docs: DataFrame, members: Column, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix, each row as often as the mix takes it."""
    chosen = mixed(docs, members, weights).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    size = word_count("row.text")
    return mixed(docs, F.array("source")).select(
        "row.doc_id", size.alias("size"), "source_size", "target", (F.col("copies") * size).alias("taken")
    )
