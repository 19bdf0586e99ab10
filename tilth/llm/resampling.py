"""Draw the documents of a corpus that look most like a target corpus.

Texts are described by runs of consecutive words, hashed into buckets.  A bucket
that is more frequent in the target than in the corpus has a positive gain; a
document's weight is the sum of its runs' gains.  Adding noise of the Gumbel
distribution and taking the highest sums draws documents without replacement, in
proportion to their importance weights.

Both passes over the texts work on whole Arrow columns: words become dictionary
indices, shifted indices form the runs, and only distinct runs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.words import portions, split_words
from tilth.operators.features import number_in_order
from tilth.session import fresh_dir, read_table, ship_package

#: Most words of a run, buckets that runs are hashed into, and seed of the noise.
RUN, BUCKETS, SEED = 1, 10_000, 2024
#: Percent of the documents to draw, and words that a document needs to be drawn.
PERCENT, LEAST_WORDS = 10, 20


def run_buckets(texts: pa.Array, longest: int = RUN, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, of two and so on: the text that each run is in, and its bucket."""
    words, owner = split_words(texts)
    coded = pc.dictionary_encode(words)
    index, spelled = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.cast(pa.binary()).to_pylist()
    sums = np.fromiter(map(zlib.crc32, spelled), dtype=np.int64, count=len(spelled))
    starts, runs = np.arange(len(index)), index
    yield owner, sums[runs] % buckets
    for size in range(1, longest):
        starts, runs = starts[starts + size < len(index)], runs[starts + size < len(index)]
        inside = owner[starts] == owner[starts + size]
        starts, runs = starts[inside], runs[inside]
        # A run is a shorter run and one more word; its checksum goes on from there.
        pairs, runs = np.unique(runs * len(spelled) + index[starts + size], return_inverse=True)
        sums = np.fromiter((zlib.crc32(b" " + spelled[p % len(spelled)], int(sums[p // len(spelled)])) for p in pairs.tolist()), dtype=np.int64, count=len(pairs))
        yield owner[starts], sums[runs] % buckets


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, texts in portions(batch, batch.column(0)):
                for _, found in run_buckets(texts, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in docs.select(F.col(text_col)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    size, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def noise(id_col: str, seed: int) -> Column:
    """Thousandths of a Gumbel value that depends on seed and id alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``least_words`` or more, ``percent`` of a hundred are
    drawn and have a rank, from 1 for the highest score; ties go to the smaller id.
    Null and empty texts have no features and weigh nothing.  Repeated rows are
    ranked one by one.  A row without an id takes part with the noise of an empty
    id.  Both corpora may be empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast(gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets)))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch, batch.column(1)):
                sizes, weights = [], np.zeros(len(texts), dtype=np.int64)
                for owner, found in run_buckets(texts, longest, buckets):
                    sizes.append(np.bincount(owner, minlength=len(texts)))
                    sums = np.r_[0, np.cumsum(table.value[found])]
                    ends = np.cumsum(sizes[-1])
                    weights += sums[ends] - sums[ends - sizes[-1]]
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, (sizes[0], sum(sizes), weights))], ["id", "n_words", "n_features", "weight"])

    place = fresh_dir(spark, "importance-weights")
    weighed = source.mapInArrow(weigh, f"id {source.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    weighed.withColumn("score", F.col("weight") + noise("id", seed)).write.parquet(place)
    scored = spark.read.parquet(place)
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = number_in_order(able, [F.desc("score"), F.asc("id")], "at").withColumn("rank", F.when(F.col("at") < drawn, F.col("at") + 1))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("at").unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The drawn documents, columns unchanged.  Rows that share a drawn id all stay."""
    drawn = importance_ranks(docs, target, percent, id_col=id_col, text_col=text_col).where("rank is not null").select(F.col(id_col).alias("__id")).distinct()
    return docs.join(drawn, F.col(id_col).eqNullSafe(F.col("__id")), "left_semi")


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the ``benchmark`` texts, with every document's weight."""
    return importance_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
