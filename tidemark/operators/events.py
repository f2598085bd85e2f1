"""The tagged auction event stream: event time, routing and validation.

``event_type`` selects which of the ``person`` / ``auction`` / ``bid`` structs
is filled: 0 person, 1 auction, 2 bid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON, AUCTION, BID = 0, 1, 2
STRUCT_OF_TAG = {PERSON: "person", AUCTION: "auction", BID: "bid"}
KEY_FIELDS = {PERSON: ("id",), AUCTION: ("id",), BID: ("auction", "bidder")}


def event_time() -> Column:
    """Time of the struct the tag selects; any other tag, or NULL, uses the bid's."""
    return (
        F.when(F.col("event_type") == PERSON, F.col("person.dateTime"))
        .when(F.col("event_type") == AUCTION, F.col("auction.dateTime"))
        .otherwise(F.col("bid.dateTime"))
    )


def with_event_time(events: DataFrame, name: str = "dateTime") -> DataFrame:
    return events.withColumn(name, event_time())


def _keys_present(tag: int) -> Column:
    struct = STRUCT_OF_TAG[tag]
    cond = F.lit(True)
    for field in KEY_FIELDS[tag]:
        cond = cond & F.col(f"{struct}.{field}").isNotNull()
    return cond


def route(events: DataFrame, tag: int, order: str = "event_seq") -> DataFrame:
    """Rows of one tag with a filled key, flattened to the struct's fields plus ``order``.

    Only the named struct's fields are selected, so the scan reads no other struct.
    """
    struct = STRUCT_OF_TAG[tag]
    rows = events.where((F.col("event_type") == tag) & _keys_present(tag))
    return rows.select(F.col(order), f"{struct}.*")


def invalid_events(events: DataFrame) -> DataFrame:
    """Events no route can use, with the first reason that applies.

    ``unknown_tag`` (NULL or not 0/1/2), ``missing_payload`` (the tag's struct
    is NULL), ``null_key`` (a key field of the tag's struct is NULL).
    """
    tag = F.col("event_type")
    known = tag.isin(*STRUCT_OF_TAG)
    payload = F.lit(False)
    key_ok = F.lit(False)
    for t, struct in STRUCT_OF_TAG.items():
        payload = F.when(tag == t, F.col(struct).isNotNull()).otherwise(payload)
        key_ok = F.when(tag == t, _keys_present(t)).otherwise(key_ok)
    reason = (
        F.when(tag.isNull() | ~known, F.lit("unknown_tag"))
        .when(~payload, F.lit("missing_payload"))
        .when(~key_ok, F.lit("null_key"))
    )
    return events.withColumn("reason", reason).where(F.col("reason").isNotNull())
