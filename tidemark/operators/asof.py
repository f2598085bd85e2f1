"""As-of join: each fact with the state that held at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    key: str,
    fact_time: str,
    state_time: str,
    order: str,
    payload: Sequence[str],
    span: str = "HOUR",
) -> DataFrame:
    """``facts`` with ``state``: among the states of the same ``key`` with ``state_time`` at or before
    ``fact_time``, the ``payload`` of the one with the largest ``order``.  NULL if there is none.

    A key's facts and states meet span by span (a unit that ``date_trunc`` knows),
    so a busy key is spread over many tasks and each row is looked at once.  What
    the spans before hold comes from one running maximum over a row for each key
    and span.  Facts with a NULL key or time have no state, and those of a key
    without states take no part in this.
    """
    usable = F.when(F.col(fact_time).isNotNull(), F.col(key))
    facts_by_key = facts.withColumn("_key", usable)
    keys = states.select(F.col(key).alias("_key")).distinct()
    state = F.struct(F.col(order).alias("_order"), *payload)
    asked = facts_by_key.join(keys, "_key", "left_semi").select(
        "_key", F.col(fact_time).alias("_at"), F.struct(*facts.columns).alias("_fact")
    )
    known = states.select(F.col(key).alias("_key"), F.col(state_time).alias("_at"), state.alias("_state"))
    rows = asked.unionByName(known, allowMissingColumns=True).withColumn("_span", F.date_trunc(span, "_at"))
    spans = rows.groupBy("_key", "_span").agg(F.max("_state").alias("_newest"))
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select("_key", "_span", F.max("_newest").over(earlier).alias("_before"))
    # Rows of equal time are peers of this window, so a state counts for facts at its very moment.
    so_far = Window.partitionBy("_key", "_span").orderBy("_at")
    found = rows.withColumn("_within", F.max("_state").over(so_far)).where(F.col("_fact").isNotNull())
    joined = found.join(before, ["_key", "_span"]).select("_fact.*", F.greatest("_within", "_before").alias("state"))
    nothing = F.lit(None).cast(joined.schema["state"].dataType).alias("state")
    return joined.unionByName(facts_by_key.join(keys, "_key", "left_anti").select(*facts.columns, nothing))
