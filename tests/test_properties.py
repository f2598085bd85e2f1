"""Properties: any split of a change list into batches folds to the same table."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import keyed

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

changes = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["I", "U", "D"]), st.one_of(st.none(), st.text("ab", max_size=2))),
    min_size=1, max_size=25,
).map(lambda rows: [(k, seq, op, None if op == "D" else v) for seq, (k, op, v) in enumerate(rows)])
cuts = st.lists(st.integers(0, 25), max_size=3)

SCHEMA = "k BIGINT, seq BIGINT, op STRING, v STRING"


def brute_force(rows, ignore_deletes):
    latest = {}
    for k, seq, op, v in sorted(rows, key=lambda r: r[1]):
        if op == "D" and ignore_deletes:
            continue
        latest[k] = (op, v)
    return sorted((k, v) for k, (op, v) in latest.items() if op != "D")


def split(rows, points):
    edges = sorted(set([0, len(rows), *[min(p, len(rows)) for p in points]]))
    return [rows[a:b] for a, b in zip(edges, edges[1:]) if rows[a:b]]


@SETTINGS
@given(changes, cuts, st.booleans())
def test_fold_of_batches_equals_fold_of_all(spark, rows, points, ignore_deletes):
    # Each batch is folded with its order column kept; the batches' results fold again.
    parts = []
    for batch in split(rows, points):
        df = spark.createDataFrame(batch, SCHEMA)
        if ignore_deletes:
            df = df.where(F.col("op") != "D")
        parts.append(keyed.latest_by_key(df, ["k"], ["seq"], ["seq", "op", "v"]))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    final = keyed.latest_by_key(merged, ["k"], ["seq"], ["op", "v"]).where(F.col("op") != "D")
    got = sorted((r.k, r.v) for r in final.collect())
    assert got == brute_force(rows, ignore_deletes)
    direct = keyed.fold_changes(spark.createDataFrame(rows, SCHEMA), ["k"], "seq", ignore_deletes=ignore_deletes)
    assert sorted((r.k, r.v) for r in direct.collect()) == brute_force(rows, ignore_deletes)


partial = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=20,
).map(lambda rows: [(f"u{k}", "i", col, v, seq) for seq, (k, col, v) in enumerate(rows)])


@SETTINGS
@given(partial, cuts)
def test_partial_fold_of_batches_equals_brute_force(spark, rows, points):
    def writes(batch):
        df = spark.createDataFrame(batch, "user_id STRING, item_id STRING, col STRING, v INT, seq BIGINT")
        a = keyed.partial_rows(df.where(F.col("col") == "a"), ["user_id", "item_id"], "seq", {"a": "v"})
        b = keyed.partial_rows(df.where(F.col("col") == "b"), ["user_id", "item_id"], "seq", {"b": "v"})
        return keyed.union_partial([a, b])

    folded = [keyed.fold_partial(writes(b), ["user_id", "item_id"], ["a", "b"]) for b in split(rows, points)]
    merged = keyed.union_partial(folded)
    final = keyed.fold_partial(merged, ["user_id", "item_id"], ["a", "b"])
    got = sorted((r.user_id, r.a, r.b) for r in final.collect())
    expected = {}
    for user, _, col, v, _ in sorted(rows, key=lambda r: r[4]):
        row = expected.setdefault(user, {"a": None, "b": None})
        row[col] = v
    assert got == sorted((u, r["a"], r["b"]) for u, r in expected.items())


events_list = st.lists(
    st.one_of(
        st.tuples(st.just(1), st.integers(1, 3), st.text("xy", min_size=1, max_size=2)),
        st.tuples(st.just(2), st.integers(1, 4), st.integers(1, 2)),
    ),
    min_size=2, max_size=14,
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(events_list, cuts)
def test_delta_join_of_any_split_equals_batch_join(spark, items, points):
    import tempfile
    from datetime import datetime

    from tidemark import schemas
    from tidemark.operators.joins import bids_with_auctions
    from tidemark.plans.auction import auction_rows, bid_rows
    from tidemark.streaming.auction import DeltaJoinStream

    t = datetime(2024, 1, 1)
    rows = []
    for seq, item in enumerate(items):
        if item[0] == 1:
            rows.append((seq, 1, None, (item[1], item[2], None, 1, 1, t, t, 1, 1, None), None))
        else:
            rows.append((seq, 2, None, None, (item[1], item[2], seq * 10, None, None, t, None)))
    job = DeltaJoinStream(spark, tempfile.mkdtemp(prefix="tidemark-prop-"))
    for b, batch in enumerate(split(rows, points)):
        job.process(spark.createDataFrame(batch, schemas.AUCTION_EVENTS), b)
    everything = spark.createDataFrame(rows, schemas.AUCTION_EVENTS)
    expected = bids_with_auctions(bid_rows(everything), auction_rows(everything))
    assert sorted(map(tuple, job.joined.current().collect())) == sorted(map(tuple, expected.collect()))
