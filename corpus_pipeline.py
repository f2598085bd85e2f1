"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the place of every piece in the packed
sequences.  Low-quality and toxic documents go, near duplicates are reduced to
one document each, sources are brought to their target shares, and the result
is packed into sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, quality, simhash, toxicity
from tidemark.llm.common import read_table, stored, training_rows
from tidemark.llm.tokens import tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    learnt = training_rows("doc_id", quality.LABEL_FOLDS, quality.HELD_OUT)
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(learnt))
    return quality.of_good_quality(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    learnt = training_rows("doc_id", toxicity.LABEL_FOLDS, toxicity.HELD_OUT)
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(learnt))
    return toxicity.not_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs, F.array("source"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.packed(packing.pieces(docs, tokenizer_path()))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, each one's result written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
