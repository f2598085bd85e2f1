"""Text likelihoods: exact word counts and base scores, and a model that is normalised and learns order."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.llm import likelihood, neural


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in which each word depends on the one before, with odd rows."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(600):
        at, text = draw.randrange(60), []
        for _ in range(draw.randint(5, 120)):
            at = (at * 7 + draw.randrange(3)) % 60
            text.append(words[at].upper() if at % 9 == 0 else words[at])
        rows.append((i, " ".join(text), "x"))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " \n\t", None), (None, "w1 new Älter", "x")]
    rows += [(1003, "w1 w2 twice", "x")] * 2 + [(1004, "long é " * 20_000, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string").repartition(4)


def test_base_scores_equal_plain_counts_and_the_model_learns(docs):
    learnt = F.col("doc_id") % 5 != 0
    found = likelihood.text_likelihoods(docs, learnt).toPandas().sort_values(["doc_id", "n_tokens"])
    texts = [(row.doc_id, [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), row.text or "")), None])
             for row in docs.collect()]
    counts = Counter(word for doc_id, words in texts if doc_id is not None and doc_id % 5 for word in words)
    total, size = sum(counts.values()), len(counts)
    expected = sorted((
        (doc_id is None, doc_id or 0, len(words), sum(counts[word] > 0 for word in words), total,
         round(sum(math.log10((counts[word] + 1) / (total + size + 1)) for word in words), 4))
        for doc_id, words in texts
    ))
    got = sorted(
        (np.isnan(row.doc_id), 0 if np.isnan(row.doc_id) else int(row.doc_id), row.n_tokens, row.n_known, row.train_tokens,
         round(row.base_score, 4)) for row in found.itertuples()
    )
    assert got == expected
    unseen = found[found.held_out & (found.doc_id < 600)]
    assert unseen["score"].sum() > unseen["base_score"].sum()
    assert (found["score"] < 0).all()


def test_a_task_writes_and_reads_one_slice_at_a_time(spark, docs):
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "50")
    try:
        slices = likelihood.stored_slices(docs.coalesce(1), F.lit(True))
    finally:
        spark.conf.set(batch, before)
    groups = []
    for path in slices.inputFiles():
        file = pq.ParquetFile(path.removeprefix("file://")).metadata
        groups += [file.row_group(i).num_rows for i in range(file.num_row_groups)]
    assert len(groups) > 10 and set(groups) == {1}


def test_probabilities_sum_up_to_one():
    draw = np.random.default_rng(3)
    model = neural.Model(draw.normal(0, 0.5, (3 * neural.WIDTH + 1, neural.SYMBOLS)).astype(np.float32))
    second, last, normaliser = model.log_table()
    for a, b in draw.integers(0, neural.SYMBOLS, (20, 2)):
        assert np.exp(second[a] + last[b] - normaliser[a, b]).sum() == pytest.approx(1, abs=1e-3)


def test_training_learns_which_words_follow():
    draw = np.random.default_rng(4)
    steps = draw.integers(0, 3, 400_000)
    symbols = np.zeros(len(steps), np.int64)
    for i, step in enumerate(steps[1:], 1):  # each word has three equally likely followers among sixty
        symbols[i] = (symbols[i - 1] * 7 + step) % 60
    rows = neural.with_contexts(symbols, np.array([len(symbols)]))
    counts = np.bincount(symbols, minlength=neural.SYMBOLS)
    noise = (counts + 1) / (counts + 1).sum()
    model = neural.Model.initial(counts)
    for seed in range(3):
        model = neural.train(model, rows[:, :350_000], noise, seed)
    second, last, normaliser = model.log_table()
    a, b, following = rows[:, 350_000:]
    found = (second[a, following] + last[b, following] - normaliser[a, b]).mean()
    assert np.log(1 / 3) - 0.7 < found <= np.log(1 / 3) + 0.05  # words alone give log(1 / 60)


def test_contexts_stop_at_documents():
    end = neural.END
    rows = neural.with_contexts(np.array([1, 2, 3, end, end, 4, end]), np.array([4, 5, 7]))
    assert rows.T.tolist() == [[end, end, 1], [end, 1, 2], [1, 2, 3], [2, 3, end], [end, end, end], [end, end, 4], [end, 4, end]]


def test_tables_without_training_documents(spark):
    schema = "doc_id bigint, text string"
    assert likelihood.text_likelihoods(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    (row,) = likelihood.text_likelihoods(spark.createDataFrame([(1, "a b")], schema), F.lit(False)).collect()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (True, 3, 0, 0, 0)
