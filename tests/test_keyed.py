"""Keyed-table operators on small hand-made change lists."""

import itertools
import random

from pyspark.sql import functions as F

from tidemark.operators import keyed
from tidemark.operators.constraints import violations
from tidemark.operators.ordered import running_max_before
from tidemark.operators.sequence import assign_ids

CHANGES = "k BIGINT, seq BIGINT, op STRING, v STRING"


def rows(df, order="k"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_latest_write_wins_whatever_the_arrival_order(spark):
    data = [(1, 1, "I", "a"), (1, 3, "U", "c"), (1, 2, "U", "b"), (2, 5, "I", "x"), (2, 5, "I", "x")]
    for perm in itertools.permutations(data):
        df = spark.createDataFrame(list(perm), CHANGES)
        assert rows(keyed.fold_changes(df, ["k"], "seq", ignore_deletes=True)) == [(1, "c"), (2, "x")]


def test_delete_policies_and_reinsert(spark):
    df = spark.createDataFrame(
        [(1, 1, "I", "a"), (1, 2, "D", None), (2, 1, "I", "b"), (2, 2, "D", None), (2, 3, "I", "again"),
         (3, 1, "X", "unknown op")],
        CHANGES,
    )
    assert rows(keyed.fold_changes(df, ["k"], "seq", ignore_deletes=True)) == [(1, "a"), (2, "again")]
    assert rows(keyed.fold_changes(df, ["k"], "seq", ignore_deletes=False)) == [(2, "again")]


def test_snapshot_is_older_than_every_change(spark):
    snap = spark.createDataFrame([(1, "snap"), (2, "snap"), (4, "snap")], "k BIGINT, v STRING")
    ch = spark.createDataFrame([(1, 0, "U", "changed"), (2, 1, "D", None), (3, 2, "I", "new")], CHANGES)
    kept = keyed.apply_changes(snap, ch.withColumnRenamed("seq", "change_seq"), ["k"])
    assert rows(kept) == [(1, "changed"), (2, "snap"), (3, "new"), (4, "snap")]
    applied = keyed.apply_changes(snap, ch.withColumnRenamed("seq", "change_seq"), ["k"], ignore_deletes=False)
    assert rows(applied) == [(1, "changed"), (3, "new"), (4, "snap")]


def test_partial_update_supplied_null_clears_omitted_column_stays(spark):
    a = spark.createDataFrame([("u", "i", 0.5, 1), ("u", "i", None, 3)], "user_id STRING, item_id STRING, a DOUBLE, seq BIGINT")
    b = spark.createDataFrame([("u", "i", 7, 2), ("v", "j", 1, 1)], "user_id STRING, item_id STRING, b INT, seq BIGINT")
    writes = keyed.union_partial([
        keyed.partial_rows(a, ["user_id", "item_id"], "seq", {"a": "a"}),
        keyed.partial_rows(b, ["user_id", "item_id"], "seq", {"b": "b"}),
    ])
    out = keyed.fold_partial(writes, ["user_id", "item_id"], ["a", "b"]).select("user_id", "item_id", "a", "b")
    assert rows(out, "user_id") == [("u", "i", None, 7), ("v", "j", None, 1)]


def test_partial_fold_of_folds_equals_one_fold(spark):
    rnd = random.Random(7)
    data = [("u%d" % rnd.randint(0, 4), "i", rnd.choice([None, rnd.random()]), s) for s in range(60)]
    df = spark.createDataFrame(data, "user_id STRING, item_id STRING, a DOUBLE, seq BIGINT")
    writes = keyed.partial_rows(df, ["user_id", "item_id"], "seq", {"a": "a"})
    whole = keyed.fold_partial(writes, ["user_id", "item_id"], ["a"])
    parts = [keyed.fold_partial(writes.where(F.col("_seq_a") % 3 == r), ["user_id", "item_id"], ["a"]) for r in range(3)]
    merged = keyed.fold_partial(keyed.union_partial(parts), ["user_id", "item_id"], ["a"])
    assert rows(whole, "user_id") == rows(merged, "user_id")


def test_insert_if_absent_keeps_first_write(spark):
    target = spark.createDataFrame([(1, "old")], "k BIGINT, v STRING")
    incoming = spark.createDataFrame([(1, 5, "new"), (2, 9, "late"), (2, 4, "early")], "k BIGINT, seq BIGINT, v STRING")
    out = keyed.insert_if_absent(target, incoming, ["k"], ["seq"])
    assert rows(out) == [(1, "old"), (2, "early")]


def test_update_and_delete_where_treat_null_predicate_as_false(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "k BIGINT, v STRING")
    up = keyed.update_where(df, F.col("k") == 1, {"v": F.lit("z")})
    assert sorted(up.collect(), key=str) == sorted(spark.createDataFrame([(1, "z"), (None, "b")], "k BIGINT, v STRING").collect(), key=str)
    assert keyed.delete_where(df, F.col("k") == 1).count() == 1


def test_cascade_and_referencing(spark):
    parents = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "cid BIGINT, pid BIGINT")
    assert rows(keyed.referencing(child, parents, "pid", "id"), "cid") == [(10, 1)]
    assert [r[0] for r in rows(keyed.cascade(child, parents, "pid", "id"), "cid")] == [11, 12]


def test_conform_binds_by_position_and_with_defaults_keeps_explicit_null(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()), T.StructField("c", T.StringType())])
    df = spark.createDataFrame([(1, "x", "y")], "p INT, q STRING, r STRING")
    assert keyed.conform(df, schema).schema == schema
    partial = spark.createDataFrame([(1, None)], "a BIGINT, b STRING")
    out = keyed.with_defaults(partial, schema, {"b": F.lit("dflt"), "c": F.lit("filled")}).first()
    assert tuple(out) == (1, None, "filled")


def test_assign_ids_are_consecutive_in_order_over_several_ranges(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(data, "seq BIGINT, t BIGINT")
    out = assign_ids(df, 1000, ["t", "seq"], "new_id").collect()
    expected = {seq: 1000 + i + 1 for i, (seq, _) in enumerate(sorted(data, key=lambda r: (r[1], r[0])))}
    assert {r["seq"]: r["new_id"] for r in out} == expected


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(5)
    data = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(400)]
    rnd.shuffle(data)
    df = spark.createDataFrame(data, "seq BIGINT, v BIGINT")
    out = {r["seq"]: r["m"] for r in running_max_before(df, ["seq"], "v", "m", ranges=5).collect()}
    best = None
    for seq, v in sorted(data):
        assert out[seq] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_violation_counts(spark):
    users = spark.createDataFrame([(1,), (2,), (2,)], "user_id BIGINT")
    readings = spark.createDataFrame([(10, 1, None), (11, 9, 1.0), (12, None, 1.0), (12, 2, 2.0)], "rid BIGINT, user_id BIGINT, x DOUBLE")
    got = {(r.table_name, r.rule): r.violations for r in violations(users, "users", ["user_id"]).collect()}
    assert got == {("users", "duplicate_key"): 1}
    got = {(r.rule): r.violations for r in violations(
        readings, "readings", ["rid"], {"null_user": "user_id", "null_x": "x"}, {"orphan_user": (users, "user_id", "user_id")}
    ).collect()}
    assert got == {"duplicate_key": 1, "null_user": 1, "null_x": 1, "orphan_user": 1}


def test_group_row_number_splits_hot_groups_and_matches_a_window(spark):
    from pyspark.sql import Window
    from tidemark.operators.ordered import group_row_number
    rnd = random.Random(11)
    # Group 0 holds about a third of the rows; ties in v are broken by id.
    data = [(0 if i % 3 == 0 else rnd.randint(1, 200), rnd.choice([None, rnd.randint(0, 30)]), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g BIGINT, v BIGINT, id BIGINT")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.rn for r in group_row_number(df, ["g"], order, "rn", share=0.05).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want
