"""Vector search, near-duplicate vectors and web archives against brute force, odd rows included."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.llm import embeddings, topk, warc

VECTORS = "vec_id bigint, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(300, 16))
    rows[100:160] = rows[0] + draw.normal(size=(60, 16)) * 0.05  # near copies
    rows[160:170] = rows[1]  # exact copies
    odd = [(900, None, 1), (901, [None] + [1.0] * 15, 1), (902, [float("nan")] * 16, 1), (903, [0.0] * 16, 1),
           (904, [float("inf")] * 16, 1), (905, [], 1), (906, [1.0], 1)]
    return spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(rows)] + odd, VECTORS), odd


def usable(frame):
    rows = [row for row in frame.orderBy("vec_id").collect()
            if row.embedding is not None and all(x is not None and np.isfinite(x) for x in row.embedding)]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding + [0.0] * (16 - len(r.embedding)) for r in rows])


def test_top_k_equals_brute_force(vectors):
    frame, _ = vectors
    ids, rows = usable(frame)
    whole = np.floor(64 * rows).astype(int)
    found = topk.top_inner_products(frame, F.col("vec_id") % 7 == 0, top=5, query_rows=16, block_rows=50)
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    expected = {}
    for i in np.flatnonzero(ids % 7 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        expected[ids[i]] = [(ids[j], scores[j]) for j in order]
    assert got == expected


def test_groups_of_queries_need_a_length(spark):
    queries, least = np.array([[3.0, 4.0], [0.0, 2.0]]), np.array([50.0, 8.0])
    assert topk.needed_length(queries, least) == pytest.approx(4)
    assert topk.needed_length(queries, np.array([50.0, -np.inf])) == 0  # any vector may be among its results
    assert topk.needed_length(np.zeros((1, 2)), np.zeros(1)) == 0


def test_short_vectors_are_not_searched_for_nothing(spark):
    draw = np.random.default_rng(8)
    rows = draw.normal(size=(400, 8)) * np.repeat([20.0, 0.1], 200)[:, None]
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id bigint, embedding array<double>")
    whole = np.floor(64 * rows).astype(int)
    found = topk.top_inner_products(frame, F.col("vec_id") % 50 == 0, top=3, query_rows=2, block_rows=40).collect()
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        order = [int(j) for j in np.lexsort((np.arange(400), -scores)) if j != query][:3]
        assert [row.vec_id for row in sorted(found, key=lambda row: row.rank) if row.query_id == query] == order


def test_near_duplicate_vectors_equal_brute_force(vectors):
    frame, odd = vectors
    ids, rows = usable(frame)
    lengths = np.linalg.norm(rows, axis=1)
    near = (rows @ rows.T >= 0.95 * np.outer(lengths, lengths)) & (lengths > 0) & (lengths[:, None] > 0)
    np.fill_diagonal(near, False)
    found = {row.vec_id: row for row in embeddings.near_duplicate_vectors(frame, tile_rows=16).collect()}
    assert len(found) == 300 + len(odd)
    assert [found[i].n_links for i in ids] == near.sum(axis=1).tolist()
    assert all(found[i].component_id == 0 for i in range(100, 160)) and found[165].component_id == 1
    assert all(row.kept == (row.vec_id == row.component_id) for row in found.values())


def test_near_duplicates_in_a_clump_of_similar_vectors_are_found(spark):
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(6000, 64)) * 0.35 + draw.normal(size=64)  # cosine about 0.9, so few are linked
    rows[:300] = rows[300:600] + draw.normal(size=(300, 64)) * 0.2
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    a, b = np.nonzero(np.triu(rows @ rows.T >= 0.95, 1))
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id bigint, embedding array<double>")
    found = {row.vec_id: row.component_id for row in embeddings.near_duplicate_vectors(frame).collect()}
    missed = sum(found[i] != found[j] for i, j in zip(a.tolist(), b.tolist(), strict=True))
    assert len(a) >= 300 and missed <= 0.005 * len(a)


def test_recall_counts_links_within_components(spark):
    angles = [0.0, 0.1, 0.2, 1.5, 1.6]  # the first three are linked with each other, and so are the last two
    rows = [(i, root, np.array([np.cos(x), np.sin(x)]).tobytes()) for i, (x, root) in enumerate(zip(angles, [0, 0, 2, 3, 3]))]
    units = spark.createDataFrame(rows, "node bigint, root bigint, unit binary")
    assert embeddings.measured_recall(units, 2) == pytest.approx((0.5 + 0.5 + 0 + 1 + 1) / 5)
    assert embeddings.measured_recall(units.limit(0), 2) == 1


def test_empty_vector_tables(spark):
    frame = spark.createDataFrame([], VECTORS)
    assert topk.top_inner_products(frame, F.lit(True)).count() == 0
    assert embeddings.near_duplicate_vectors(frame).count() == 0


def test_archives_round_trip(spark):
    big, small = "é" * 60, "x" * 99
    pages = [(5, "http://a", big), (3, "http://b\nc", big), (9, None, big), (1, "u", small), (2, "u", small),
             (4, "u", None), (6, "u", ""), (7, "u", "a\r\n\r\nWARC/1.1 b" * 9000)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("digest", F.lit("clash"))
    index = warc.write_archives(frame, new_run_dir(spark, "warc-test"))
    rows = {row.page_id: row for row in warc.read_records(index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha256(payload).hexdigest()
        assert row.refers_to == (3 if page_id in (5, 9) else None)
        assert row.record_type == ("revisit" if row.refers_to else "response")
        assert row.payload == (None if row.refers_to else payload)
    assert [row.page_id for row in warc.read_records(index.where("page_id = 7")).collect()] == [7]
    assert warc.read_records(warc.write_archives(frame.limit(0), new_run_dir(spark, "warc-test"))).count() == 0
