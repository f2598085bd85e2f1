"""Token ids of two tokenizers aligned on the same text.

Each document is encoded whole by a byte-level tokenizer (A) and by one with
byte fallback (B).  Where both have a token that starts with a space at the same
byte, the tokens before it end together too.  Such anchors split a document into
short windows of token ids.  Windows repeat like words do, so each different
pair of id sequences is aligned once for a whole batch of documents: the bytes at
which tokens of both end cut it into groups.  The last tokens of a group end
together and are linked.  How often two ids are linked is counted over all
documents, and each document is then held against these counts.

Defined results: a text that is null, empty, or that one of the tokenizers does
not give back byte for byte has no tokens, and all its counts are 0.  Repeated
rows are aligned and counted as often as they occur; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored
from tidemark.llm.tokens import byte_characters, loaded_tokenizer
from tidemark.llm.words import flat_text, text_slices

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies split a text before they merge its bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTES_AT_ONCE = 3 << 20  # text that is aligned together; its token ids take many times its size
LONG_SPACE = 50_000  # characters of white space in a row that the faster encoder of A may not survive
SPACE = "▁"  # marks a space in the pieces of B

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, links array<int>, groups_sha256 string"


class Vocabulary:
    """The bytes of each id of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in tokens], np.int32)
        self.spaced = np.array([token.startswith(b" ") for token in tokens])
        self.numbers = pa.array([str(i) for i in range(len(tokens))])

    def text(self, ids: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.tokens.take(pa.array(ids)).buffers()[2] or b"", np.uint8)[: self.lengths[ids].sum()]


class TokenizerPair:
    """Both tokenizers, from the files in ``folder``.  Ids fit 16 bits."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
            known = json.load(file)["model"]["vocab"]
        to_byte = {character: byte for byte, character in enumerate(byte_characters())}
        special = {token for token in known if any(character not in to_byte for character in token)}
        ranks = {bytes(to_byte[c] for c in token): i for token, i in known.items() if token not in special}
        ranks.pop(b"<|endoftext|>", None)  # in a text, its string is ordinary text
        by_id = {i: token for token, i in ranks.items()}
        self.a = Vocabulary([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self.fast_a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow_a = loaded_tokenizer(os.path.join(folder, BYTE_FILE))
        self.slow_a.encode_special_tokens = True
        pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self.pieces = pieces
        self.b = Vocabulary([
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))
        ])

    def encode_a(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.slow_a.encode(text, add_special_tokens=False).ids
        return self.fast_a.encode_ordinary(text)

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text by A and by B; none where the bytes of either differ from a space and the text."""
        ids_a, ids_b, nothing = [], [], np.zeros(0, np.uint16)
        data, starts = flat_text(texts)
        strings = pc.fill_null(texts, "").to_pylist()
        all_b = self.pieces.encode(strings, num_threads=1)
        for text, b, start, end in zip(strings, all_b, starts, starts[1:], strict=False):
            found = nothing, nothing
            if text:
                a, b = np.array(self.encode_a(" " + text), np.uint16), np.array(b, np.uint16)
                sides = self.a.text(a), self.b.text(b)
                if all(len(x) == end - start + 1 and x[0] == 0x20 and np.array_equal(x[1:], data[start:end]) for x in sides):
                    found = a, b
            ids_a.append(found[0])
            ids_b.append(found[1])
        return ids_a, ids_b


@cache
def tokenizer_pair(folder: str) -> TokenizerPair:
    """Both tokenizers, read once by each process."""
    return TokenizerPair(folder)


def _windows(ids: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """The id sequences that start at ``starts``, as bytes, each different one once."""
    offsets = np.append(starts, len(ids)).astype(np.int64) * 2
    rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
    return rows.cast(pa.binary()).dictionary_encode()


def _flat(windows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the windows, and the place behind each window's last one."""
    ends = np.cumsum(pc.binary_length(windows).to_numpy()) // 2
    return np.frombuffer(windows.buffers()[2] or b"", np.uint16)[: ends[-1] if len(ends) else 0], ends


def _joined(values: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """The strings up to each of ``ends`` joined by ``mark``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values), mark)


def align_windows(pair: TokenizerPair, a: pa.Array, b: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """For windows of the same bytes: the groups as text, the places behind each window's last link, and the links."""
    (ids_a, windows_a), (ids_b, _) = _flat(a), _flat(b)
    ends_a, ends_b = np.cumsum(pair.a.lengths[ids_a]), np.cumsum(pair.b.lengths[ids_b])
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    last_a, last_b = np.searchsorted(ends_a, shared), np.searchsorted(ends_b, shared)
    links = ids_a[last_a].astype(np.int32) * len(pair.b.lengths) + ids_b[last_b]
    ends = np.searchsorted(shared, ends_a[windows_a - 1], side="right")
    sides = [_joined(vocabulary.numbers.take(pa.array(ids)), last + 1, ",")
             for vocabulary, ids, last in ((pair.a, ids_a, last_a), (pair.b, ids_b, last_b))]
    return _joined(pc.binary_join_element_wise(*sides, "|"), ends, ";"), ends, links


def align_texts(pair: TokenizerPair, texts: pa.Array) -> list[tuple[int, int, np.ndarray, str]]:
    """For each text: its tokens by A and by B, its links in order, and the digest of its groups."""
    ids_a, ids_b = pair.encode(texts)
    counts = np.array([len(ids) for ids in ids_a])
    filled = np.flatnonzero(counts)
    out = [(0, 0, np.zeros(0, np.int32), "")] * len(texts)
    if not len(filled):
        return out
    flat_a, flat_b = np.concatenate(ids_a), np.concatenate(ids_b)
    starts_a = np.cumsum(pair.a.lengths[flat_a]) - pair.a.lengths[flat_a]
    starts_b = np.cumsum(pair.b.lengths[flat_b]) - pair.b.lengths[flat_b]
    # Both sides spell the same bytes, so a place in one is a place in the other.
    anchors = np.zeros(starts_a[-1] + 1, np.int8)
    anchors[starts_a[pair.a.spaced[flat_a]]] += 1
    spaced_b = starts_b[pair.b.spaced[flat_b]]
    anchors[spaced_b[spaced_b < len(anchors)]] += 1
    firsts = starts_a[np.cumsum(counts)[filled] - counts[filled]]
    anchors[firsts] = 2
    known = np.append(anchors == 2, np.zeros(max(0, starts_b[-1] - starts_a[-1]), bool))
    windows_a = _windows(flat_a, np.flatnonzero(known[starts_a]))
    windows_b = _windows(flat_b, np.flatnonzero(known[starts_b]))
    both = windows_a.indices.to_numpy().astype(np.int64) * len(windows_b.dictionary) + windows_b.indices.to_numpy()
    both = pa.array(both).dictionary_encode()  # each different pair of id sequences is aligned once
    of_a, of_b = np.divmod(both.dictionary.to_numpy(), len(windows_b.dictionary))
    groups, ends, links = align_windows(
        pair, windows_a.dictionary.take(pa.array(of_a)), windows_b.dictionary.take(pa.array(of_b))
    )
    own_links = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends)), pa.array(links))
    own_links = own_links.take(both.indices)
    windows = np.searchsorted(np.flatnonzero(known), np.append(firsts, len(known)))
    offsets, values = own_links.offsets.to_numpy(), own_links.values.to_numpy()
    texts_of = _joined(groups.take(both.indices), windows[1:], ";")
    for place, first, last, text in zip(filled, windows, windows[1:], texts_of, strict=False):
        digest = hashlib.sha256(text.as_buffer()).hexdigest()
        out[place] = len(ids_a[place]), len(ids_b[place]), values[offsets[first] : offsets[last]], digest
    return out


def aligned_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Per document: token counts, its links as ``id of A * size of B + id of B``, and the digest of its groups."""

    def align(batches):
        pair = tokenizer_pair(folder)
        for batch in text_slices(batches, size=BYTES_AT_ONCE):
            n_a, n_b, links, digests = zip(*align_texts(pair, batch.column(1)), strict=True)
            ends = np.cumsum([0, *map(len, links)]).astype(np.int32)
            columns = [batch.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                       pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(links))), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "links", "groups_sha256"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``(link, n, best)``: how often two ids are linked, and whether no id of A is linked to that of B more often.

    Of two tokens that end together, the shorter is an ending of the longer.  So
    there are at most as many different links as the tokens of both vocabularies
    have bytes, some hundred thousand, however many documents there are.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    highest = counts.groupBy((F.col("link") % size_b).alias("b")).agg(F.max("n").alias("highest"))
    return counts.join(highest, F.col("link") % size_b == F.col("b")).select(
        "link", "n", (F.col("n") == F.col("highest")).alias("best")
    )


def token_alignment(docs: DataFrame, folder: str) -> DataFrame:
    """Per document: tokens, groups and links, and how usual its links are among all documents."""
    spark = docs.sparkSession
    aligned = stored(aligned_documents(docs, folder), "alignment")
    table = link_counts(aligned, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE)).vocab_size())
    table = table.orderBy("link").toArrow()
    known = spark.sparkContext.broadcast([table.column(name).to_numpy() for name in ("link", "n", "best")])

    def weigh(batches):
        links, counts, best = known.value
        for batch in batches:
            own = batch.column("links")
            ends = own.offsets.to_numpy() - own.offsets[0].as_py()
            at = np.searchsorted(links, own.flatten().to_numpy())
            sums = [np.append(0, np.cumsum(values[at], dtype=np.int64))[ends] for values in (counts, best)]
            n_links = pa.array(np.diff(ends).astype(np.int64))
            columns = [batch.column("doc_id"), batch.column("n_a"), batch.column("n_b"), n_links, n_links,
                       pa.array(np.diff(sums[1])), pa.array(np.diff(sums[0])), batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            )

    return aligned.mapInArrow(
        weigh, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups_sha256 string",
    )


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tokenizers of the folder that TOKENIZER_DIR names, aligned on every document."""
    return token_alignment(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
