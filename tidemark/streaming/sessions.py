"""Activity sessions of auction participants, kept current from the tagged event stream.

A session ends when its participant does nothing for longer than a gap of event
time.  No event is too late: it may extend a session or join two.  Each
participant's sessions are keyed state of the query, on disk in RocksDB; a
micro-batch reads and writes only the participants that it holds events of.  Before
the shuffle each task folds its own events into sessions, so a very active
participant sends few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidemark import schemas
from tidemark.functions.columns import instant_to_ntz, ntz_to_instant
from tidemark.operators import events as ev
from tidemark.streaming.changelog import DELETE, UPSERT, ChangeLog, Commits, compact_regularly

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Times are microseconds since 1970; ``top_bid`` is NULL without a bid that has a price.
SESSION = "participant bigint, start bigint, end bigint, auctions bigint, bids bigint, top_bid bigint"
COLUMNS = [column.split()[0] for column in SESSION.split(", ")]
TOTALS = {"end": "max", "auctions": "sum", "bids": "sum", "top_bid": "max"}


def disk_state_session(spark: SparkSession) -> SparkSession:
    """A session whose streaming queries keep their state in RocksDB; ``spark`` itself stays as it is."""
    own = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        own.conf.set(name, spark.conf.get(name))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return own


def activity(events: DataFrame) -> DataFrame:
    """Each event as a session of its own; events without a participant or time are left out."""
    tag = F.col("event_type")
    who = F.when(tag == ev.PERSON, F.col("person.id")).when(tag == ev.AUCTION, F.col("auction.seller"))
    timed = ev.with_event_time(events, "_at").where(tag.isin(*ev.STRUCT_OF_TAG))
    at = F.unix_micros(ntz_to_instant("_at"))
    rows = timed.select(
        who.otherwise(F.when(tag == ev.BID, F.col("bid.bidder"))).alias("participant"), at.alias("start"), at.alias("end"),
        *[(tag == kind).cast("bigint").alias(name) for kind, name in ((ev.AUCTION, "auctions"), (ev.BID, "bids"))],
        F.when(tag == ev.BID, F.col("bid.price")).alias("top_bid"),
    )
    return rows.where(F.col("participant").isNotNull() & F.col("start").isNotNull())


def joined_sessions(rows: pd.DataFrame, gap: int) -> pd.DataFrame:
    """``rows`` (see ``SESSION``) with those joined that are at most ``gap`` microseconds apart."""
    rows = rows.astype({"top_bid": "Int64"}).sort_values(["participant", "start"])
    reach = rows.groupby("participant")["end"].cummax()
    same = rows["participant"].eq(rows["participant"].shift()) & (rows["start"] - reach.shift() <= gap)
    grouped = rows.groupby((~same).cumsum())
    return grouped.agg({"participant": "first", "start": "first"} | TOTALS).reset_index(drop=True)


class Sessions(StatefulProcessor):
    """The sessions of each participant; a batch gives out those that it adds, changes or takes away."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        key, value = "start bigint", "end bigint, auctions bigint, bids bigint, top_bid bigint"
        self.sessions = handle.getMapState("sessions", key, value)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [tuple(None if pd.isna(value) else int(value) for value in row)
               for part in rows for row in part.itertuples(index=False, name=None)]
        first, last = min(row[1] for row in new) - self.gap, max(row[2] for row in new) + self.gap
        old = ((key[0], *start, *value) for start, value in self.sessions.iterator())
        before = {row[1]: row for row in old if row[2] >= first and row[1] <= last}
        after = self._merged([*before.values(), *new])
        gone = [row for start, row in before.items() if start not in after]
        changed = [row for start, row in after.items() if before.get(start) != row]
        for row in gone:
            self.sessions.removeKey((row[1],))
        for row in changed:
            self.sessions.updateValue((row[1],), row[2:])
        out = [(*row, DELETE) for row in gone] + [(*row, UPSERT) for row in changed]
        yield pd.DataFrame(out, columns=[*COLUMNS, "_op"]).astype({"top_bid": "Int64"})

    def _merged(self, rows: list[tuple]) -> dict[int, tuple]:
        """One participant's sessions by start, those at most a gap apart joined; few rows, so without pandas."""
        found: list[tuple] = []
        for row in sorted(rows, key=lambda row: row[1]):
            if found and row[1] - found[-1][2] <= self.gap:
                who, start, end, auctions, bids, top = found.pop()
                tops = [bid for bid in (top, row[5]) if bid is not None]
                row = who, start, max(end, row[2]), auctions + row[3], bids + row[4], max(tops, default=None)
            found.append(row)
        return {row[1]: row for row in found}

    def close(self) -> None:
        pass


class SessionStream:
    """The keyed session table under ``root``, written by one streaming query."""

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = timedelta(hours=1), compact_every: int = 20):
        self.gap = gap // timedelta(microseconds=1)
        self.compact_every = compact_every
        self.commits = Commits(spark, root)
        self.sessions = ChangeLog(spark, f"{root}/participant_sessions", schemas.PARTICIPANT_SESSIONS, self.commits)

    def changes(self, events: DataFrame) -> DataFrame:
        """The stream of session changes; ``events`` must come from a ``disk_state_session``."""
        gap = self.gap

        def fold(batches):
            for batch in batches:
                if len(batch):
                    yield joined_sessions(batch, gap)

        folded = activity(events).mapInPandas(fold, SESSION)
        return folded.groupBy("participant").transformWithStateInPandas(
            Sessions(gap), f"{SESSION}, _op string", "Update", "None"
        )

    def process(self, batch: DataFrame, b: int) -> None:
        times = {f"session_{side}": instant_to_ntz(F.timestamp_micros(side)) for side in ("start", "end")}
        self.sessions.write_batch(batch.withColumns(times | {"_seq": F.lit(b)}), b)
        self.commits.mark(b)
        compact_regularly([self.sessions], b, self.compact_every)

    def start(self, events: DataFrame, checkpoint: str, trigger: dict | None = None,
              name: str = "participant_sessions") -> StreamingQuery:
        return (
            self.changes(events).writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(self.process).trigger(**(trigger or {"processingTime": "5 seconds"})).start()
        )
