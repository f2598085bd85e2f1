"""Joins of the warehouse: enrichment, the bid-auction join and its incremental form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fallbacks of the detail layer for a reading whose user, or one of its
# fields, is missing: unknown user, region 0, unknown region, unknown type.
UNKNOWN_USER = "未知用户"
UNKNOWN_REGION_ID = 0
UNKNOWN_REGION = "未知地区"
UNKNOWN_TYPE = "未知"

# A key whose share of the fact rows is at least this is joined apart (see hot_keys).
HOT_KEY_SHARE = 0.01


def hot_keys(fact: DataFrame, on: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``fact``.

    At most ``1 / share`` keys qualify, so the result is small by construction
    and safe to broadcast.  It costs one aggregation over the key column.
    """
    counts = fact.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()  # shares the shuffle of the counts
    return counts.where(F.col(on).isNotNull() & (F.col("_n") >= total * F.lit(share))).select(on)


def join_unique(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    share: float | None = HOT_KEY_SHARE,
) -> DataFrame:
    """Join ``fact`` to ``dim``, which holds at most one row per ``dim_key``.

    The rows of hot keys (``hot_keys``) would pile into one task of a hash or
    bucketed join.  The hot keys are found by one aggregation and collected:
    at most ``1 / share`` of them exist, a bound that holds for any data size.
    Their fact rows join their (at most ``1 / share``) dimension rows by
    broadcast; rows with a NULL key match nothing and skip the join; the rest
    takes the planner's normal path.  The output has the columns of ``fact`` then
    those of ``dim`` except ``dim_key``.
    ``share=None`` skips the split, for inputs already narrowed to few keys or
    for streaming inputs.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    dim_cols = [c for c in dim.columns if c != dim_key]
    columns = [*fact.columns, *dim_cols]
    renamed = dim.withColumnRenamed(dim_key, fact_key)
    if share is None:
        return fact.join(renamed, fact_key, how).select(*columns)
    hot = [row[0] for row in hot_keys(fact, fact_key, share).collect()]
    keyed = fact.where(F.col(fact_key).isNotNull())
    is_hot = F.col(fact_key).isin(hot)
    joined = (keyed.where(~is_hot) if hot else keyed).join(renamed, fact_key, how).select(*columns)
    if hot:
        warm = keyed.where(is_hot).join(F.broadcast(renamed.where(is_hot)), fact_key, how)
        joined = joined.unionByName(warm.select(*columns))
    if how == "left":
        nothing = [F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in dim_cols]
        joined = joined.unionByName(fact.where(F.col(fact_key).isNull()).select(*fact.columns, *nothing))
    return joined


def unmatched(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Rows of ``fact`` without a row in ``dim``, NULL keys included; joined as in ``join_unique``."""
    known = dim.select(dim_key, F.lit(True).alias("_known"))
    return join_unique(fact, known, fact_key, dim_key, "left").where(F.col("_known").isNull()).drop("_known")


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    defaults: dict[str, Column],
    share: float | None = HOT_KEY_SHARE,
) -> DataFrame:
    """Keep every fact row and add the dimension's columns, NULLs replaced by ``defaults``.

    A NULL or unmatched key matches nothing; the row is kept and every
    attribute takes its default, as does a matched attribute that is NULL.
    """
    attrs = [c for c in dim.columns if c != on]
    joined = join_unique(fact, dim, on, on, "left", share)
    return joined.withColumns(
        {c: F.coalesce(F.col(c), defaults[c]) for c in attrs if c in defaults}
    )


def user_defaults() -> dict[str, Column]:
    return {
        "user_name": F.lit(UNKNOWN_USER),
        "region_id": F.lit(UNKNOWN_REGION_ID),
        "region_name": F.lit(UNKNOWN_REGION),
        "usage_type": F.lit(UNKNOWN_TYPE),
    }


JOINED_COLUMNS = (
    "auction", "bidder", "price", "channel", "url", "bid_dateTime", "bid_extra", "itemName",
    "description", "initialBid", "reserve", "auction_dateTime", "expires", "seller", "category",
    "auction_extra",
)


def bids_with_auctions(bids: DataFrame, auctions: DataFrame, share: float | None = HOT_KEY_SHARE) -> DataFrame:
    """Each bid with its auction (inner join on ``bid.auction = auction.id``), 16 columns.

    One auction may draw a large share of all bids; ``join_unique`` splits it off.
    """
    b = bids.select(
        "auction", "bidder", "price", "channel", "url",
        F.col("dateTime").alias("bid_dateTime"), F.col("extra").alias("bid_extra"),
    )
    a = auctions.select(
        "id", "itemName", "description", "initialBid", "reserve",
        F.col("dateTime").alias("auction_dateTime"), "expires", "seller", "category",
        F.col("extra").alias("auction_extra"),
    )
    return join_unique(b, a, "auction", "id", "inner", share).select(*JOINED_COLUMNS)


def delta_join(
    left_new: DataFrame,
    right_new: DataFrame,
    left_changed: DataFrame,
    right_changed: DataFrame,
    left_key: Sequence[str],
    left_on: str,
    right_on: str,
    join,
) -> DataFrame:
    """Joined rows touched by one batch of changes to either side.

    ``(L ⋉ ΔL) ⋈ R  ∪  (L ⋉ ΔR) ⋈ (R ⋉ ΔR)`` over the tables *after* the batch:
    the left rows that changed, joined to the whole right table, plus the left
    rows of changed right keys joined to those right rows.  ``join(left, right)``
    builds the joined rows.  A row in both terms appears twice; upserting by the
    output key removes the overlap.  No join state is kept: the stored tables
    are the state, probed only at the touched keys.
    """
    left_keys = left_changed.select(*left_key).distinct()
    right_keys = right_changed.select(F.col(right_on)).distinct()
    touched_left = left_new.join(left_keys, list(left_key), "left_semi")
    by_left = join(touched_left, right_new)
    right_touched = right_new.join(right_keys, right_on, "left_semi")
    left_of_right = left_new.join(right_keys.withColumnRenamed(right_on, left_on), left_on, "left_semi")
    by_right = join(left_of_right, right_touched)
    return by_left.unionByName(by_right)
