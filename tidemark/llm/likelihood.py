"""How likely a text is: by word frequencies, and by a log-bilinear model that knows the words before.

Texts are taken apart once, in slices of bounded size whose rows hold the slice's
different words and the order in which they occur.  The words' counts over all
training documents come from one shuffle of the slices' word lists and go back to
the slices, so no task or machine needs the whole vocabulary.  The model is
trained in rounds: every task continues the shared model on its own documents, and
the results are averaged by the tokens that they saw.  The rounds together read
each training token once.

Defined results: null and empty texts consist of their end mark.  Rows with a null
id, and repeated rows, are scored like others.  A word that no training document
holds is as likely as half of one that occurs once.  Without training documents,
nothing is known and every word is equally unlikely.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import neural
from tidemark.llm.common import read_table, stored, summed, training_rows
from tidemark.llm.words import split_words, text_slices

ROUNDS = 3
FOLDS, HELD_OUT = 7, 2
DOCUMENTS_AT_ONCE = 500  # of a slice, scored together

SLICES = ("slice bigint, doc_ids array<bigint>, learnt array<boolean>, ends array<bigint>, numbers binary, "
          "words array<string>, counts array<bigint>")
SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def sliced(docs: DataFrame, learnt: Column) -> DataFrame:
    """Slices of documents, see ``SLICES``.

    ``numbers`` holds each word's place in ``words`` as 32-bit integers, up to
    ``ends`` for each document; ``counts`` how often the training documents have it.
    """
    schema = pa.schema([("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learnt", pa.list_(pa.bool_())),
                        ("ends", pa.list_(pa.int64())), ("numbers", pa.binary()), ("words", pa.list_(pa.string())),
                        ("counts", pa.list_(pa.int64()))])

    def take_apart(batches):
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_slices(batches)):
            words = split_words(batch.column(1), lower=True)
            known = batch.column(2).to_numpy(zero_copy_only=False)
            size = len(words.distinct)
            # Frequent words get small numbers, which compress well.
            order = np.argsort(-np.bincount(words.numbers, minlength=size), kind="stable")
            place = np.empty(size, np.int32)
            place[order] = np.arange(size)
            numbers = place[words.numbers]
            row = [first + number, batch.column(0), known, words.ends, numbers.tobytes(),
                   words.distinct.take(pa.array(order)), np.bincount(numbers[known[words.texts]], minlength=size)]
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, schema.types, strict=True)],
                                             schema=schema)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.coalesce(learnt, F.lit(False)))
    return rows.mapInArrow(take_apart, SLICES)


def stored_slices(docs: DataFrame, learnt: Column) -> DataFrame:
    """The slices on shared storage, each in a row group of its own.

    A slice is one large row, and files are written and read a row group at a
    time: a task then holds one slice, however many its share of the texts has.
    """
    return stored(sliced(docs, learnt), "likelihood-slices", compression="zstd", **{"parquet.block.row.count.limit": "1"})


def word_counts(slices: DataFrame) -> DataFrame:
    """``(slice, number, count, word)``: the count over all slices; only one row of each word names it."""
    entries = slices.select("slice", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "entry"))
    same = Window.partitionBy("entry.words")
    return entries.select(
        "slice", "number", F.sum("entry.counts").over(same).alias("count"),
        F.when(F.min("slice").over(same) == F.col("slice"), F.col("entry.words")).alias("word"),
    )


class Vocabulary:
    """The frequent words, and for each symbol how many training tokens and different words it stands for."""

    def __init__(self, counts: DataFrame, documents: int):
        words = counts.where(F.col("word").isNotNull() & (F.col("count") > 0))
        frequent = words.orderBy(F.col("count").desc(), "word").limit(neural.FREQUENT).select("word", "count").toArrow()
        ending = F.crc32(F.right("word", F.lit(neural.ENDING_LENGTH)).cast("binary")) % neural.ENDINGS
        endings = words.groupBy((ending + neural.FREQUENT).cast("int").alias("symbol")).agg(
            F.sum("count").alias("tokens"), F.count("*").alias("words")
        ).toPandas()
        self.frequent = frequent.column("word").combine_chunks()
        own = frequent.column("count").to_numpy()
        self.tokens, self.words = np.zeros(neural.SYMBOLS), np.zeros(neural.SYMBOLS)
        self.tokens[endings["symbol"]], self.words[endings["symbol"]] = endings["tokens"], endings["words"]
        shared = neural.ending_symbols(self.frequent)
        np.subtract.at(self.tokens, shared, own)
        np.subtract.at(self.words, shared, 1)
        self.tokens[: len(own)], self.words[: len(own)] = own, 1
        self.tokens[neural.END], self.words[neural.END] = documents, documents > 0
        self.documents, self.total, self.size = documents, int(self.tokens.sum()), int(self.words.sum())

    def symbols(self, words: pa.Array) -> np.ndarray:
        return neural.word_symbols(words, self.frequent)


def _with_ends(values: np.ndarray, ends: np.ndarray, mark) -> tuple[np.ndarray, np.ndarray]:
    """``values`` with ``mark`` after each document, and where the documents end then."""
    return np.insert(values, ends, mark), ends + np.arange(1, len(ends) + 1)


def trained(slices: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> neural.Model:
    """The model after ``rounds`` over the training documents, each on other tokens."""
    model = neural.Model.initial(vocabulary.tokens)
    noise = (vocabulary.tokens + 1) / (vocabulary.tokens + 1).sum()
    rows = slices.select("slice", "learnt", "ends", "numbers", "words")

    for turn in range(rounds):
        def learn(batches, turn=turn, start=model):
            own, seen = start, 0
            for batch in batches:
                for number, learnt, ends, numbers, words in zip(*batch.columns, strict=True):
                    symbols = vocabulary.symbols(words.values)[np.frombuffer(numbers.as_buffer(), np.int32)]
                    symbols, ends = _with_ends(symbols, ends.values.to_numpy(), neural.END)
                    contexts = neural.with_contexts(symbols, ends)
                    known = np.repeat(learnt.values.to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
                    contexts = contexts[:, known][:, turn::rounds]
                    if contexts.shape[1]:
                        own = neural.train(own, contexts, noise, number.as_py())
                        seen += contexts.shape[1]
            if seen:
                part = np.append(own.values.astype(np.float64).ravel() * seen, seen)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["part"])

        total = summed(rows.mapInArrow(learn, "part binary"))
        if total is not None:
            model = neural.Model((total[:-1] / total[-1]).reshape(model.values.shape).astype(np.float32))
    return model


def text_likelihoods(docs: DataFrame, learnt: Column) -> DataFrame:
    """Per document: its tokens, those known from documents where ``learnt`` holds, and two log10 probabilities.

    ``base_score`` takes each word's training count plus one as its weight;
    ``score`` is the model's.
    """
    spark = docs.sparkSession
    slices = stored_slices(docs, learnt)
    counts = stored(word_counts(slices), "likelihood-counts", compression="zstd")
    documents = slices.select(F.sum(F.size(F.filter("learnt", lambda known: known)))).first()[0] or 0
    vocabulary = Vocabulary(counts, documents)
    shared = spark.sparkContext.broadcast((vocabulary, trained(slices, vocabulary).log_table()))

    def score(key, own: pa.Table, found: pa.Table) -> pa.Table:
        words, (by_second, by_last, normaliser) = shared.value
        row = {name: own.column(name)[0] for name in ("doc_ids", "learnt", "ends", "numbers", "words")}
        numbers, ends = np.frombuffer(row["numbers"].as_buffer(), np.int32), row["ends"].values.to_numpy()
        count = np.zeros(len(row["words"]), np.int64)
        count[found.column("number").to_numpy()] = found.column("count").to_numpy()
        symbols = words.symbols(row["words"].values) if len(count) else np.zeros(0, np.int32)
        shares = np.log10((count + 1) / (words.tokens[symbols] + words.words[symbols] + 1))
        shares[symbols < neural.FREQUENT] = 0
        held_out = ~row["learnt"].values.to_numpy(zero_copy_only=False)
        parts = []
        for start in range(0, len(ends), DOCUMENTS_AT_ONCE):
            first = ends[start - 1] if start else 0
            own_ends = ends[start : start + DOCUMENTS_AT_ONCE] - first
            own = numbers[first : first + own_ends[-1]]
            token_shares, _ = _with_ends(shares[own], own_ends, 0.0)
            token_counts, _ = _with_ends(count[own], own_ends, words.documents)
            tokens, own_ends = _with_ends(symbols[own], own_ends, neural.END)
            second, last, following = neural.with_contexts(tokens, own_ends)
            model = by_second[second, following] + by_last[last, following] - normaliser[second, last]
            base = np.log10((token_counts + 1) / (words.total + words.size + 1))
            lengths = np.diff(own_ends, prepend=0)
            texts = np.repeat(np.arange(len(own_ends)), lengths)
            parts.append(pa.table({
                "doc_id": row["doc_ids"].values.slice(start, len(own_ends)),
                "held_out": held_out[start : start + len(own_ends)],
                "n_tokens": lengths,
                "n_known": np.bincount(texts[token_counts > 0], minlength=len(own_ends)),
                "train_tokens": np.full(len(own_ends), words.total),
                "base_score": np.bincount(texts, base),
                "score": np.bincount(texts, model / np.log(10) + token_shares),
            }))
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(parts)

    counts = counts.select("slice", "number", "count")
    return slices.drop("counts").groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(score, SCORES)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likelihood, learnt from six of seven documents."""
    return text_likelihoods(read_table(spark, data_dir, "documents"), training_rows("doc_id", FOLDS, HELD_OUT))
