"""Operators on keyed tables: upserts, change application and partial updates.

A change row carries the payload plus an operation and a log position.  Folding
the changes of a key picks its latest row by the log position; a fold is
associative and commutative, so any split of a feed into batches, any arrival
order and any repeated delivery give the same table.

All folds are single ``groupBy`` aggregations: the partial (map-side) aggregate
collapses a hot key inside each task before the shuffle, so a key holding a third
of all rows costs one row per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPSERT_OPS = ("I", "U")
DELETE_OP = "D"


def _cols(names: Iterable[str]) -> list[Column]:
    return [F.col(n) for n in names]


def latest_by_key(
    changes: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
    earliest: bool = False,
) -> DataFrame:
    """One row per key: the row with the largest ``order`` (smallest if ``earliest``).

    Remaining ties are broken on the payload itself, so the result never depends
    on file or task order.  Returns ``key + payload`` columns (order columns are
    dropped unless listed in ``payload``).
    """
    key = list(key)
    payload = [c for c in (payload or changes.columns) if c not in key]
    carried = [c for c in payload if c not in order]
    rank = F.struct(*_cols(order), *_cols(carried))
    pick = F.min(rank) if earliest else F.max(rank)
    folded = changes.groupBy(*_cols(key)).agg(pick.alias("_latest"))
    return folded.select(*_cols(key), *[F.col(f"_latest.{c}").alias(c) for c in payload])


def fold_changes(
    changes: DataFrame,
    key: Sequence[str],
    seq: str,
    op: str = "op",
    ignore_deletes: bool = True,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Current table of a change feed of ``I``/``U``/``D`` rows.

    ``ignore_deletes=True``: ``D`` rows and unknown operations change nothing, so
    a deleted key keeps its last value (filter before the fold).  Otherwise the
    latest change decides and a key whose latest change is ``D`` is absent
    (filter after the fold); unknown operations are still ignored.
    """
    payload = [c for c in (payload or changes.columns) if c not in (seq, op) and c not in key]
    if ignore_deletes:
        upserts = changes.where(F.col(op).isin(*UPSERT_OPS))
        return latest_by_key(upserts, key, [seq], payload)
    known = changes.where(F.col(op).isin(*UPSERT_OPS, DELETE_OP))
    folded = latest_by_key(known, key, [seq], [op, *payload])
    return folded.where(F.col(op) != DELETE_OP).drop(op)


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    seq: str = "change_seq",
    op: str = "op",
    ignore_deletes: bool = True,
) -> DataFrame:
    """Apply a change feed on top of an initial snapshot (CDC apply).

    Every snapshot row is older than every change: it enters the fold as an
    upsert with a log position below any change's.
    """
    columns = snapshot.columns
    base = snapshot.select(
        F.lit(0).alias("_phase"), F.lit(None).cast(T.LongType()).alias(seq),
        F.lit("I").alias(op), *_cols(columns),
    )
    feed = changes.select(F.lit(1).alias("_phase"), F.col(seq), F.col(op), *_cols(columns))
    both = base.unionByName(feed)
    if ignore_deletes:
        both = both.where(F.col(op).isin(*UPSERT_OPS))
    else:
        both = both.where(F.col(op).isin(*UPSERT_OPS, DELETE_OP))
    payload = [c for c in columns if c not in key]
    folded = latest_by_key(both, key, ["_phase", seq], [op, *payload])
    if not ignore_deletes:
        folded = folded.where(F.col(op) != DELETE_OP)
    return folded.select(*columns)


def partial_rows(df: DataFrame, key: Sequence[str], seq: str, supplies: dict[str, str]) -> DataFrame:
    """Change rows of one feed that writes only some columns of a wide row.

    ``supplies`` maps each wide column to the feed column that fills it.  Every
    wide column ``c`` travels with ``_seq_c``: the log position of the write, or
    NULL when this feed does not supply ``c``.
    """
    out = [F.col(k) for k in key]
    for wide, source in supplies.items():
        out.append(F.col(source).alias(wide))
        out.append(F.col(seq).alias(f"_seq_{wide}"))
    return df.select(*out)


def fold_partial(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str], schema: T.StructType | None = None
) -> DataFrame:
    """Fold partial writes per key: each column takes the value of its latest write.

    A write that supplies NULL clears the column; a write that omits the column
    (NULL ``_seq_c``) leaves it alone.  The per-column positions are kept in the
    output, so folding a stored wide table with new writes stays correct when
    batches arrive out of order.  A key with no write for ``c`` gets NULL.
    """
    types = {f.name: f.dataType for f in (schema or rows.schema).fields}
    present = set(rows.columns)
    aligned = [F.col(k) for k in key]
    for c in columns:
        aligned.append(F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c))
        seq_c = f"_seq_{c}"
        aligned.append(F.col(seq_c) if seq_c in present else F.lit(None).cast(T.LongType()).alias(seq_c))
    aligned_rows = rows.select(*aligned)
    aggs = []
    for c in columns:
        aggs.append(F.max_by(F.col(c), F.col(f"_seq_{c}")).alias(c))
        aggs.append(F.max(F.col(f"_seq_{c}")).alias(f"_seq_{c}"))
    return aligned_rows.groupBy(*_cols(key)).agg(*aggs)


def union_partial(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union partial-row feeds that supply different columns."""
    out = feeds[0]
    for other in feeds[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def insert_if_absent(
    target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: the first write of a key wins.

    Among ``rows`` the earliest by ``order`` is the candidate; keys already in
    ``target`` keep their row.  Returns the target after the insert.
    """
    first = latest_by_key(rows, key, order, target.columns, earliest=True)
    fresh = first.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE t SET c = v WHERE p`` as one projection.  A NULL predicate matches nothing."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``.  Rows where ``p`` is NULL stay, as in SQL."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def referencing(child: DataFrame, parents: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose foreign key names one of ``parents``."""
    return child.join(parents.select(F.col(pk).alias(fk)).distinct(), fk, "left_semi").select(*child.columns)


def cascade(child: DataFrame, deleted_parents: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows left after the parents are deleted with ``ON DELETE CASCADE``."""
    return child.join(deleted_parents.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti").select(
        *child.columns
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``INSERT INTO t SELECT ...``: bind by position, then cast to the declared types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"insert has {len(df.columns)} columns, target has {len(schema.fields)}")
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )


def with_defaults(df: DataFrame, schema: T.StructType, defaults: dict[str, Column]) -> DataFrame:
    """Rows of an insert that named only some columns, completed to ``schema``.

    Columns the insert omitted take their default (NULL without one); a column
    the insert supplied keeps its value, an explicit NULL included.
    """
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            out.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def changes_between(earlier: DataFrame, current: DataFrame, key: Sequence[str]) -> DataFrame:
    """What turns one version of a keyed table into the other: ``change`` and the row's columns.

    ``I`` and ``U`` rows carry the current values, ``D`` rows the earlier ones;
    a row that both versions hold unchanged is left out.  NULL equals NULL.  Both
    versions go through one aggregation by key, with no join.
    """
    values = [c for c in current.columns if c not in key]
    versions = [df.select(*key, F.lit(n).alias("_version"), F.struct(*_cols(values)).alias("_row"))
                for n, df in enumerate((earlier, current))]
    both = versions[0].unionByName(versions[1]).groupBy(*_cols(key)).agg(*[
        F.max(F.when(F.col("_version") == n, F.col("_row"))).alias(name) for n, name in enumerate(("_old", "_new"))
    ])
    change = (
        F.when(F.col("_old").isNull(), "I").when(F.col("_new").isNull(), "D")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "U")
    )
    row = both.select(change.alias("change"), *_cols(key), F.coalesce("_new", "_old").alias("_row"))
    return row.where(F.col("change").isNotNull()).select("change", *key, "_row.*").select("change", *current.columns)
