"""Quality scores from document statistics, by a kernel ridge classifier.

Each text is described by a few statistics (word lengths, repeats, kinds of
characters, lines).  Random Fourier features turn them into an approximation of
a Gaussian kernel.  The ridge solution needs only the sums of the features'
products, which every task adds up over its own rows.  Isotonic regression on
scores from models that did not see the row turns the result into the share of
good documents at that score.

Defined results: null and empty texts are scored like any other text (all
statistics zero); labels of unknown or repeated documents and null labels are
ignored or count once each; without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, release_memory, stored, summed, training_rows

FEATURES = 256
RIDGE = 1e-3  # per labelled row
FOLDS = 4  # models fitted without one part of the rows, for the calibration
BINS = 2000  # of the ridge score, in the calibration
LABEL_FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.5

_CLASSES = np.zeros((256, 6))
for _column, _bytes in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b"")
):
    _CLASSES[list(_bytes), _column] = 1
_CLASSES[128:, 5] = 1  # beyond ASCII; what is left is punctuation


def statistics(text: bytes | None) -> np.ndarray:
    """Numbers that describe a text, most of them shares between 0 and 1."""
    text = text or b""
    words = text.split()
    size, count = max(len(text), 1), max(len(words), 1)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / size
    seen = Counter(words)
    lines = text.split(b"\n")
    pairs = sum(map(bytes.__eq__, words, words[1:]))
    marks = sum(not word[-1:].isalnum() and word[-1] < 128 for word in seen)
    return np.array([
        *kinds,
        float(len(text) > 0) - kinds.sum(),
        np.log1p(len(text)) / 12,
        np.log1p(len(words)) / 10,
        np.log1p(len(text) / count) / 4,
        len(seen) / count,
        max(seen.values(), default=0) / count,
        pairs / count,
        marks / max(len(seen), 1),
        len(set(lines)) / len(lines),
        np.log1p(count / len(lines)) / 8,
    ])


SIZE = len(statistics(b""))


@dataclass(frozen=True)
class Fourier:
    """Cosine features of standardised statistics; inner products approximate a Gaussian kernel."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(cls, mean: np.ndarray, scale: np.ndarray, features: int, seed: int) -> Fourier:
        random = np.random.default_rng(seed)
        directions = random.normal(size=(len(mean), features)) / np.sqrt(len(mean))
        return cls(mean, scale, directions, random.uniform(0, 2 * np.pi, features))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        standard = np.clip((values - self.mean) / self.scale, -5, 5)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(values), 1))])


@dataclass(frozen=True)
class QualityModel:
    fourier: Fourier | None = None
    weights: np.ndarray | None = None
    knots: np.ndarray | None = None
    levels: np.ndarray | None = None

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Between 0 and 1 for each text; higher means likelier to be good."""
        if self.fourier is None or not texts:
            return np.full(len(texts), 0.5)
        raw = self.fourier(np.array([statistics(text) for text in texts])) @ self.weights
        return np.interp(raw, self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, heavy, length = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * heavy) / (last[1] + heavy)
            last[1] += heavy
            last[2] += length
    return np.concatenate([np.full(length, mean) for mean, _, length in blocks])


def _partial_sums(rows: DataFrame, of) -> np.ndarray | None:
    """The sum over all rows of the array that ``of(statistics, labels, folds)`` gives for a batch."""

    def sums(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(batch.num_rows, SIZE)
                part = of(values, batch.column(1).to_numpy().astype(float), batch.column(2).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    return summed(rows.mapInArrow(sums, "part binary"))


def _described(docs: DataFrame) -> DataFrame:
    def describe(batches):
        for batch in batches:
            rows = [statistics(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "stats"])

    text = F.col("text").cast("string").cast("binary")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(describe, "doc_id bigint, stats binary")


def fit_quality(docs: DataFrame, labels: DataFrame, features: int = FEATURES, seed: int = 7) -> QualityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers, all of them."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("int")
    )
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
    rows = stored(_described(docs).join(known, "doc_id").select("stats", "quality", fold), "quality")

    def moments(values, good, folds):
        return np.concatenate([[len(good), good.sum()], values.sum(0), (values**2).sum(0)])

    sums = _partial_sums(rows, moments)
    if sums is None or not 0 < sums[1] < sums[0]:
        return QualityModel()
    mean = sums[2 : 2 + SIZE] / sums[0]
    scale = np.sqrt(np.maximum(sums[2 + SIZE :] / sums[0] - mean**2, 1e-6))
    fourier = Fourier.drawn(mean, scale, features, seed)
    width = features + 1

    def normal_equations(values, good, folds):
        waves = fourier(values)
        out = np.zeros((FOLDS, width, width + 1))
        for number in range(FOLDS):
            own = waves[folds == number]
            out[number] = own.T @ np.column_stack([own, good[folds == number]])
        return out.ravel()

    folds = _partial_sums(rows, normal_equations).reshape(FOLDS, width, width + 1)

    def solved(equations):
        size = equations[-1, -2]  # the constant feature counts the rows
        return np.linalg.solve(equations[:, :-1] + RIDGE * max(size, 1) / width * np.eye(width), equations[:, -1])

    weights = solved(folds.sum(0))
    others = np.array([solved(folds.sum(0) - own) for own in folds])

    def histogram(values, good, own):
        raw = np.einsum("ij,ij->i", fourier(values), others[own])
        bins = np.clip(((raw + 0.5) / 2 * BINS).astype(int), 0, BINS - 1)
        return np.concatenate([np.bincount(bins, minlength=BINS), np.bincount(bins, good, BINS), np.bincount(bins, raw, BINS)])

    rows_in, good_in, raw_in = _partial_sums(rows, histogram).reshape(3, BINS)
    filled = rows_in > 0
    levels = isotonic(good_in[filled] / rows_in[filled], rows_in[filled])
    return QualityModel(fourier, weights, raw_in[filled] / rows_in[filled], levels)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` of every document."""

    def score(batches):
        for batch in batches:
            scores = model.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    text = F.col("text").cast("string").cast("binary")
    return docs.select("doc_id", text).mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def of_good_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    return kept_rows(docs, lambda texts: model.score(texts) >= threshold)


def kept_rows(docs: DataFrame, keep) -> DataFrame:
    """The rows of ``docs`` for whose texts (UTF-8, or None) ``keep`` returns true."""
    place = docs.columns.index("text")

    def chosen(batches):
        for batch in batches:
            kept = np.asarray(keep(batch.column(place).cast(pa.large_binary()).to_pylist()), dtype=bool)
            yield batch.filter(pa.array(kept))
            release_memory()

    return docs.mapInArrow(chosen, docs.schema)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the labels of a third of them are held out."""
    docs = read_table(spark, data_dir, "documents")
    learnt = training_rows("doc_id", LABEL_FOLDS, HELD_OUT)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(learnt))
    return quality_scores(docs, model).select(
        "doc_id", (~learnt).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
