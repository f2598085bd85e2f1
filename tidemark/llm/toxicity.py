"""Toxicity scores by two Kneser-Ney language models, one of toxic and one of ordinary text.

The models predict each byte of a word from the bytes before it, so they know
the forms of a word that they have never seen.  They differ only in the counts
of their own class and share one backoff distribution, counted over all
documents: where neither class has seen enough, both give the same probability
and the word says nothing.  A word's evidence is the difference of its two
log-likelihoods.  A document's is the sum over the words that stand out as
toxic, divided by its number of words; repeated words count once.

Defined results: null and empty texts have no evidence; labels that are null or
belong to no document are ignored; without labels of both kinds every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, release_memory, stored, training_rows
from tidemark.llm.quality import isotonic, kept_rows

ORDER = 8  # bytes of an expression, packed into 64 bits: seven of history and the one they predict
DISCOUNT = 0.75
STRENGTH = 2.0  # occurrences that the shared distribution counts as, at each history
MAX_LABELS = 20_000  # labelled documents that the class counts are taken from
LEAST_DOCUMENTS = 2  # labelled documents with an expression, below which the shared counts decide
CALIBRATION_FOLDS = 4  # one of them is kept from the counts and calibrates the score
STANDS_OUT = 2.0  # evidence of a word up to which it counts as ordinary
WORDS_IN_MEMORY = 200_000
WORDS_COUNTED = 100_000  # words whose expressions are counted together
LABEL_FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3

_BYTE = np.uint64(8)


def _ending(codes: np.ndarray, length: int) -> np.ndarray:
    return codes & np.uint64((1 << 8 * length) - 1)


def expressions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word, and each word's end, packed with the bytes before it in the word.

    Returns the packed expressions and, for each of them, the position of its
    word.  The predicted byte is the lowest one; a space marks a word's start.
    """
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    space = text == 32
    place = np.arange(len(text))
    since = np.zeros(len(text), dtype=np.int64)  # bytes back to the last space before this one
    since[1:] = place[1:] - np.maximum.accumulate(np.where(space, place, 0))[:-1]
    codes = text.astype(np.uint64)
    for back in range(1, ORDER):
        codes[back:] |= np.where(since[back:] >= back, text[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return codes[1:], (np.cumsum(space) - space - 1)[1:]


@dataclass
class ToxicityModel:
    """Evidence of known expressions, and of known histories that anything else follows; both sorted."""

    seen: np.ndarray | None = None
    seen_evidence: np.ndarray | None = None
    histories: np.ndarray | None = None
    other_evidence: np.ndarray | None = None
    knots: np.ndarray | None = None
    levels: np.ndarray | None = None

    def word_evidence(self, words: list[bytes]) -> np.ndarray:
        codes, word = expressions(words)
        at = np.minimum(np.searchsorted(self.seen, codes), len(self.seen) - 1)
        history = codes >> _BYTE
        other = np.minimum(np.searchsorted(self.histories, history), len(self.histories) - 1)
        unknown = np.where(self.histories[other] == history, self.other_evidence[other], 0.0)
        evidence = np.where(self.seen[at] == codes, self.seen_evidence[at], unknown)
        return np.bincount(word, evidence, len(words))

    def evidence(self, texts: list[bytes | None]) -> np.ndarray:
        """Log-likelihood ratio of the words that stand out as toxic, per word of the text."""
        known: dict[bytes, float] = {}
        out = np.zeros(len(texts))
        for start in range(0, len(texts), 256):
            split = [set((text or b"").lower().split()) for text in texts[start : start + 256]]
            new = list(set().union(*split) - known.keys())
            for first in range(0, len(new), WORDS_IN_MEMORY):
                part = new[first : first + WORDS_IN_MEMORY]
                excess = np.maximum(self.word_evidence(part) - STANDS_OUT, 0)
                known.update(zip(part, excess.tolist(), strict=True))
            for i, words in enumerate(split, start):
                out[i] = sum(map(known.__getitem__, words)) / max(len(words), 1)
            if len(known) > WORDS_IN_MEMORY:
                known.clear()
        return out

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Learn which share of the texts is toxic at each evidence; texts of equal evidence count as one point."""
        self.knots, place = np.unique(evidence, return_inverse=True)
        texts = np.bincount(place)
        self.levels = isotonic(np.bincount(place, toxic) / texts, texts)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Between 0 and 1 for each text; higher means likelier to be toxic."""
        if self.knots is None:
            return np.zeros(len(texts))
        return np.interp(self.evidence(texts), self.knots, self.levels)


def _expression_counts(docs: DataFrame, ids: np.ndarray, toxic: np.ndarray) -> DataFrame:
    """``(code, ordinary, toxic)`` of every expression in ``docs``: the labelled documents that have it."""
    names = ["code", "ordinary", "toxic"]

    def added(codes: np.ndarray, counts: np.ndarray, parts: list) -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([codes, *(part for part, _ in parts)])
        codes, place = np.unique(every, return_inverse=True)
        weights = np.concatenate([counts, *(np.tile(row, (len(part), 1)) for part, row in parts)])
        return codes, np.column_stack([np.bincount(place, column, len(codes)) for column in weights.T])

    def count(batches):
        codes, counts = np.zeros(0, np.uint64), np.zeros((0, 2))
        words, parts = set(), []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = set((text.as_py() or b"").lower().split())
                words |= own
                at = np.searchsorted(ids, doc_id) if doc_id is not None else len(ids)
                if own and at < len(ids) and ids[at] == doc_id:
                    parts.append((np.unique(expressions(list(own))[0]), np.eye(2)[toxic[at]]))
                if len(words) > WORDS_COUNTED or len(parts) > 500:
                    parts.append((np.unique(expressions(list(words))[0]), np.zeros(2)))
                    codes, counts = added(codes, counts, parts)
                    words, parts = set(), []
                    release_memory()
        if words:
            parts.append((np.unique(expressions(list(words))[0]), np.zeros(2)))
        codes, counts = added(codes, counts, parts)
        columns = []
        for start in range(0, len(codes), 100_000):
            columns = [codes, *counts.T]
            columns = [pa.array(column[start : start + 100_000].astype(np.int64)) for column in columns]
            yield pa.RecordBatch.from_arrays(columns, names)
        del codes, counts, words, parts, columns
        release_memory()

    text = F.col("text").cast("string").cast("binary")
    parts = docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        count, "code bigint, ordinary bigint, toxic bigint"
    )
    return parts.groupBy("code").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _shared_backoff(counts: DataFrame, known: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each known expression after all but the first byte of its history.

    Kneser-Ney: an ending counts once for each different byte seen before it, in
    any document.  Spark counts the endings of every length; those of known
    expressions come to the driver.
    """
    spark, longer, found = counts.sparkSession, counts.select("code"), []
    for length in range(ORDER - 1, 0, -1):
        ending = F.col("code").bitwiseAND((1 << 8 * length) - 1).alias("code")
        longer = stored(longer.groupBy(ending).agg(F.count("*").alias("n")), "toxicity")
        history = F.shiftrightunsigned("code", 8).alias("history")
        totals = longer.groupBy(history).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        asked = spark.createDataFrame(pa.table({"code": np.unique(_ending(known, length)).astype(np.int64)}))
        rows = longer.join(asked, "code").select("code", "n", history).join(totals, "history")
        found.append(rows.select("code", "n", "total", "kinds").toArrow().sort_by("code"))
    chances, before = np.full(1, 1 / 256), np.zeros(1, np.uint64)
    for length, own in enumerate(reversed(found), 1):
        codes = own["code"].to_numpy().astype(np.uint64)
        shorter = chances[np.searchsorted(before, _ending(codes, length - 1))]
        n, total, kinds = (own[name].to_numpy().astype(float) for name in ("n", "total", "kinds"))
        chances, before = (n - DISCOUNT + DISCOUNT * kinds * shorter) / total, codes
    return chances[np.searchsorted(before, _ending(known, ORDER - 1))]


def _language_models(counts: DataFrame) -> ToxicityModel:
    known = counts.where(F.col("ordinary") + F.col("toxic") >= LEAST_DOCUMENTS).toArrow()
    codes = known["code"].to_numpy().astype(np.uint64)
    if not len(codes):
        return ToxicityModel()
    order = np.argsort(codes)
    codes = codes[order]
    backoff = _shared_backoff(counts, codes)
    histories, place = np.unique(codes >> _BYTE, return_inverse=True)
    logs, spares = [], []
    for kind in ("ordinary", "toxic"):
        n = known[kind].to_numpy().astype(float)[order]
        total = np.bincount(place, n) + STRENGTH
        # The share of a history's occurrences that goes to the shared distribution.
        spare = (STRENGTH + DISCOUNT * np.bincount(place, n > 0)) / total
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / total[place] + spare[place] * backoff))
        spares.append(np.log(spare))
    return ToxicityModel(codes, logs[1] - logs[0], histories, spares[1] - spares[0])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> ToxicityModel:
    """Fit on ``docs`` and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Class counts come from at most ``max_labels`` labelled documents, chosen by
    a hash of the id; the shared counts come from every document.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")
    )
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labels).toPandas()
    picked = picked.drop_duplicates("doc_id").sort_values("doc_id")
    ids, toxic = picked["doc_id"].to_numpy(np.int64), picked["toxic"].to_numpy(np.int64)
    checked = np.random.default_rng(1).permutation(len(ids)) % CALIBRATION_FOLDS == 0
    if len(set(toxic[~checked])) < 2:
        return ToxicityModel()
    model = _language_models(stored(_expression_counts(docs, ids[~checked], toxic[~checked]), "toxicity"))
    if model.seen is None:
        return model
    found = dict(_evidence_of(docs, model, ids[checked]))
    pairs = [(found[i], kind) for i, kind in zip(ids[checked], toxic[checked], strict=True) if i in found]
    if not pairs:
        return ToxicityModel()
    model.calibrate(*np.array(pairs, dtype=float).T)
    return model


def _evidence_of(docs: DataFrame, model: ToxicityModel, ids: np.ndarray) -> list[tuple[int, float]]:
    """Id and evidence of the documents in ``ids``."""

    def evidence(batches):
        for batch in batches:
            batch = batch.filter(pa.array(np.isin(batch.column(0).to_numpy(), ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.evidence(batch.column(1).to_pylist()))], ["doc_id", "evidence"]
            )
            release_memory()

    text = F.col("text").cast("string").cast("binary")
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), text)
    return [tuple(row) for row in rows.mapInArrow(evidence, "doc_id bigint, evidence double").collect()]


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every document."""

    def score(batches):
        for batch in batches:
            scores = model.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])
            release_memory()

    text = F.col("text").cast("string").cast("binary")
    return docs.select("doc_id", text).mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def not_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged."""
    return kept_rows(docs, lambda texts: model.score(texts) < threshold)


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; the labels of a quarter of them are held out."""
    docs = read_table(spark, data_dir, "documents")
    learnt = training_rows("doc_id", LABEL_FOLDS, HELD_OUT)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(learnt))
    return toxicity_scores(docs, model).select(
        "doc_id", (~learnt).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
