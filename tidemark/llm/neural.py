"""A log-bilinear language model trained by noise-contrastive estimation.

The model predicts a symbol from the two before it: the context's vectors are
added up, and a symbol's score is their product with the symbol's own vector plus
its bias.  Symbols are the most frequent words; all other words share symbols by
how they end.  A word's probability is that of its symbol in this context, times
the word's share of the symbol's occurrences.

As scores are sums, the normaliser of every context is one entry of a product of
two matrices, so probabilities are exact and cost a few look-ups for each token.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FREQUENT = 1000  # words with a symbol of their own
ENDINGS = 300  # symbols of the other words
END = FREQUENT + ENDINGS  # the end of a document; it also stands before the first word
SYMBOLS = END + 1
WIDTH = 24
NOISE = 64  # samples that each batch is told apart from
BATCH = 8192
RATE = 0.15

ENDING_LENGTH = 2  # characters


def ending_symbols(words: pa.Array) -> np.ndarray:
    """The shared symbol of each word, by CRC-32 of its last characters."""
    endings = pc.utf8_slice_codeunits(words, -ENDING_LENGTH, None).dictionary_encode()
    symbols = [FREQUENT + zlib.crc32(ending.encode()) % ENDINGS for ending in endings.dictionary.to_pylist()]
    return np.array(symbols, np.int32)[endings.indices.to_numpy()] if symbols else np.zeros(0, np.int32)


def word_symbols(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    own = pc.index_in(words, frequent)
    return np.where(own.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(own, 0).to_numpy(), ending_symbols(words))


def with_contexts(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of (second last, last, next symbol) for documents whose tokens, the end included, stop at ``ends``."""
    rows = np.full((3, len(symbols)), END, np.int32)
    rows[2] = symbols
    rows[1, 1:] = symbols[:-1]
    rows[0, 2:] = symbols[:-2]
    starts = ends[:-1]  # the end mark of the document before is already there
    second = starts[starts + 1 < len(symbols)] + 1
    rows[0, second] = END
    rows[0, starts] = END
    return rows


@dataclass
class Model:
    """Vectors of the symbols as second last, last and next one, and the biases; a column for each symbol."""

    values: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray) -> Model:
        """Small random vectors, and biases that give the symbols' own frequencies."""
        values = np.random.default_rng(7).normal(0, 0.1, (3 * WIDTH + 1, SYMBOLS)).astype(np.float32)
        values[-1] = np.log((counts + 1) / (counts + 1).sum())
        return cls(values)

    @property
    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return self.values[:WIDTH], self.values[WIDTH : 2 * WIDTH], self.values[2 * WIDTH : -1], self.values[-1]

    def log_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by (second last, next), by (last, next), and the log normaliser by (second last, last)."""
        second, last, following, bias = self.parts
        a, b = second.T @ following, last.T @ following + bias
        top_a, top_b = a.max(1), b.max(1)
        total = np.exp(a - top_a[:, None]) @ np.exp(b - top_b[:, None]).T
        return a, b, np.log(np.maximum(total, 1e-30)) + top_a[:, None] + top_b


def train(model: Model, rows: np.ndarray, noise: np.ndarray, seed: int) -> Model:
    """The model after one pass over ``rows`` (see ``with_contexts``) in random order.

    Each symbol that follows a context is told apart from symbols drawn from
    ``noise``, their overall distribution.
    """
    draw = np.random.default_rng(seed)
    values = model.values.copy()
    second, last, following, bias = Model(values).parts
    squares = np.full_like(values, 0.1)
    log_noise = np.log(NOISE * noise).astype(np.float32)
    order = draw.permutation(rows.shape[1])
    samples = draw.choice(SYMBOLS, (len(order) // BATCH + 1, NOISE), p=noise)

    def scattered(places: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(places, row, SYMBOLS) for row in gradient])

    for number, sample in enumerate(samples):
        a, b, target = rows[:, order[number * BATCH : (number + 1) * BATCH]]
        if not len(target):
            break
        context = second[:, a] + last[:, b]
        own = following[:, target]
        told = 1 / (1 + np.exp((context * own).sum(0) + bias[target] - log_noise[target]))
        others = following[:, sample]
        mistaken = 1 / (1 + np.exp(log_noise[sample, None] - bias[sample, None] - others.T @ context))
        to_context = told * own - others @ mistaken
        gradient = np.concatenate([
            scattered(a, to_context), scattered(b, to_context), scattered(target, told * context), scattered(target, told[None]),
        ])
        np.subtract.at(gradient[2 * WIDTH : -1].T, sample, mistaken @ context.T)
        np.subtract.at(gradient[-1], sample, mistaken.sum(1))
        gradient /= np.sqrt(len(target))
        squares += gradient**2
        values += RATE * gradient / np.sqrt(squares)
    return Model(values)
