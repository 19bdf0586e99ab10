"""From raw documents to token ids of a cleaned and mixed corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the same
columns, the last one their tokens.  :func:`run` writes every stage's result to
the shared checkpoint folder and reads it back as the next one's input, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tilth.llm import bpe, exact_duplicates, mixing, near_duplicates, toxicity
from tilth.session import fresh_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the ``labels`` table does not find toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text: the one with the largest id."""
    index = exact_duplicates.DigestIndex(spark, fresh_dir(spark, "digest-index"))
    kept = exact_duplicates.drop_duplicates(docs, index)
    index.close()
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80 % or more common five-word shingles."""
    return near_duplicates.keep_one_of_each(docs, percent=80, words=5)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated until languages have their target shares; none is left out."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    return bpe.encode_documents(docs, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        place = fresh_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
