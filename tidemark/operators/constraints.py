"""Constraint checks a relational source enforces, reported instead of raised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_unique


def violations(
    df: DataFrame,
    table_name: str,
    key: Sequence[str],
    required: dict[str, str] | None = None,
    parents: dict[str, tuple[DataFrame, str, str]] | None = None,
) -> DataFrame:
    """Counts of constraint violations as ``(table_name, rule, violations)`` rows.

    * ``duplicate_key``: key values held by more than one row;
    * ``required``: rule name -> column that must not be NULL;
    * ``parents``: rule name -> (parent table, foreign key, parent key); counts
      rows whose non-NULL foreign key has no parent.

    Every rule yields a row, 0 included.  The NULL and foreign-key rules share
    one pass over ``df``; the parent side is reduced to its distinct keys first.
    """
    required = required or {}
    parents = parents or {}
    dup = (
        df.groupBy(*key).count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(table_name).alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations")
    )
    checked = df
    flags = {}
    for i, (rule, (parent, fk, pk)) in enumerate(parents.items()):
        mark = f"_has_parent_{i}"
        keys = parent.select(F.col(pk).alias(fk)).distinct().withColumn(mark, F.lit(True))
        checked = join_unique(checked, keys, fk, fk, "left")
        flags[rule] = F.col(fk).isNotNull() & F.col(mark).isNull()
    for rule, column in required.items():
        flags[rule] = F.col(column).isNull()
    if not flags:
        return dup
    counts = checked.agg(*[F.count_if(cond).alias(rule) for rule, cond in flags.items()])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in flags])
        ).alias("r")
    ).select(F.lit(table_name).alias("table_name"), "r.rule", "r.violations")
    return dup.unionByName(stacked)
