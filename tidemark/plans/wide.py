"""The wide table: three feeds each write their own column of one keyed row.

No join: the feeds' rows are unioned as partial writes and folded per key in
one aggregation, a single shuffle for any number of feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import keyed
from tidemark.operators.pairs import count_pairs
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_feed

KEY = ["user_id", "item_id"]
WIDE_COLUMNS = ["rec_score", "imp_cnt", "click_cnt"]
# Feed name -> {wide column: feed column}.
FEED_COLUMNS = {
    "rec_feed": {"rec_score": "rec_score"},
    "impression_feed": {"imp_cnt": "imp_cnt"},
    "click_feed": {"click_cnt": "click_cnt"},
}


def feed_writes(feed: DataFrame, supplies: dict[str, str]) -> DataFrame:
    """Partial writes of one feed; rows with a NULL key part are ignored."""
    keyed_rows = feed.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return keyed.partial_rows(keyed_rows, KEY, "seq", supplies)


def stitch(feeds: dict[str, DataFrame]) -> DataFrame:
    """Wide rows with per-column write positions (``_seq_<column>``)."""
    writes = keyed.union_partial([feed_writes(df, FEED_COLUMNS[name]) for name, df in feeds.items()])
    return keyed.fold_partial(writes, KEY, WIDE_COLUMNS, schemas.WIDE_ROW)


def wide_table_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user_id, item_id) present in any feed; stored with 3 buckets."""
    feeds = {name: read_feed(spark, data_dir, name) for name in FEED_COLUMNS}
    store = KeyedStore(spark, "wide")
    return store.write(stitch(feeds), schemas.WIDE_TABLE)


def item_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item of the wide table: users, impressions, clicks, click-through rate, mean score.

    ``ctr`` is clicks / impressions over the users with both counts, NULL when
    those impressions sum to 0.
    """
    wide_rows = wide_table_stitch(spark, data_dir)
    both = F.col("imp_cnt").isNotNull() & F.col("click_cnt").isNotNull()
    per_item = wide_rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("imp_cnt").alias("impressions"),
        F.sum("click_cnt").alias("clicks"),
        F.sum(F.when(both, F.col("imp_cnt"))).alias("_imp_both"),
        F.sum(F.when(both, F.col("click_cnt"))).alias("_clk_both"),
        F.avg("rec_score").alias("avg_rec_score"),
    )
    return per_item.select(
        "item_id", "users", "impressions", "clicks",
        F.when(F.col("_imp_both") > 0, F.col("_clk_both") / F.col("_imp_both")).alias("ctr"),
        "avg_rec_score",
    )


def items_clicked_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each item, the ``k`` items that most of its clicking users also clicked.

    Candidates for a recommender.  Only the click feed is read, since no other
    feed writes the wide table's click count.
    """
    clicks = stitch({"click_feed": read_feed(spark, data_dir, "click_feed")}).where("click_cnt > 0")
    order = Window.partitionBy("item").orderBy(F.col("groups").desc(), "partner")
    ranked = count_pairs(clicks, "user_id", "item_id").withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select(
        F.col("item").alias("item_id"), "partner", F.col("groups").alias("users"), "position"
    )
