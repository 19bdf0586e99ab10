"""Ranked lexical search: the best documents of a corpus for every query of a set.

Documents are reduced to the terms that some query has.  Those with the same
terms, equally often, and the same length factor score alike, so they form one
class; each class is scored once, against all queries, and its members take its
score in order of their ids.  No class sends more members than a query can return.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.llm.words import portions, split_words
from tilth.session import fresh_dir, read_table, ship_package

#: Documents returned for a query.
TOP = 10
#: Characters of queries that are sent to the tasks at a time, and most queries.
SENT_CHARS, SENT_QUERIES = 16_000_000, 2_000
#: Bytes of documents' term counts that are scored at a time.
SCORED_BYTES = 400_000


class Queries:
    """The terms of some queries, numbered, and how often each query has them."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        words, owner = split_words(texts)
        coded = pc.dictionary_encode(words)
        self.ids, self.terms = ids, coded.dictionary
        pairs, self.times = np.unique(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(ids) + owner, return_counts=True)
        self.query = pairs % len(ids)
        self.first = np.searchsorted(pairs // len(ids), np.arange(len(self.terms) + 1))

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """How many terms each text has; and the numbers and counts of those that
        a query has too, as pairs of 32-bit integers in order."""
        words, owner = split_words(texts)
        term = pc.fill_null(pc.index_in(words, value_set=self.terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        pairs, counts = np.unique(owner[term >= 0] * len(self.terms) + term[term >= 0], return_counts=True)
        size = max(1, len(self.terms))
        ends = np.searchsorted(pairs // size, np.arange(len(texts) + 1)).astype(np.int32) * 8
        data = np.stack([pairs % size, counts], axis=1).astype("<i4")
        return np.bincount(owner, minlength=len(texts)), pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])

    def scores(self, bags: pa.Array, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of every bag (rows) for every query (columns)."""
        row = np.repeat(np.arange(len(bags)), pc.binary_length(bags).to_numpy() // 8)
        term, times = np.frombuffer(b"".join(bags.to_pylist()), dtype="<i4").reshape(-1, 2).astype(np.int64).T
        value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[row]))
        spread = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term] - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
        total = np.zeros(len(bags) * len(self.ids), dtype=np.int64)
        np.add.at(total, np.repeat(row, spread) * len(self.ids) + self.query[at], np.repeat(value, spread) * self.times[at])
        return total.reshape(len(bags), len(self.ids))


def best_of_each(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each query, equal ones by ascending document."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < top
    return query[kept], score[kept], doc[kept]


def _search(docs: DataFrame, known: Queries, top: int) -> DataFrame:
    """``query`` (its place), ``item``, ``doc`` and ``score`` of the best documents in each task."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(known)

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch, batch.column(1)):
                counts, bags = shared.value.bags(texts)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(counts), bags], ["doc", "n", "bag"])

    place = fresh_dir(spark, "term-counts")
    docs.mapInArrow(reduce, "doc long, n long, bag binary").write.parquet(place)
    reduced = spark.read.parquet(place)
    filled, terms = reduced.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.terms), dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<i4")[::2], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    found = np.zeros(len(known.terms), dtype=np.int64)
    for term, n in reduced.select("bag").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in found.tolist()], dtype=np.int64)

    # 25 to begin with, and 75 more for a document of average length.
    length = F.expr(f"25 + cast((cast(75 * n as decimal(20, 0)) * {filled}) div {max(terms, 1)} as bigint)")
    alike = ["hash", "length", "bag"]
    members = reduced.where((F.length("bag") > 0) & F.col("doc").isNotNull()).select("doc", length.alias("length"), "bag", F.xxhash64("bag").alias("hash"))
    # The hash only brings equal rows together; the bags themselves are compared.
    first = members.withColumn("at", F.row_number().over(Window.partitionBy(*alike).orderBy("doc"))).where(F.col("at") <= top)
    classes = first.groupBy(*alike).agg(F.collect_list("doc").alias("docs")).select("length", "bag", "docs")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        # A document below a query's last one so far can't be among its best.
        least = np.ones(len(known.ids), dtype=np.int64)
        for batch in batches:
            for rows, bags in portions(batch, batch.column(1), SCORED_BYTES):
                found = known.scores(bags, rows.column(0).to_numpy(), weights)
                row, query = np.nonzero(found >= least)
                members = rows.column(2).take(pa.array(row))
                own = pc.list_parent_indices(members).to_numpy()
                more = query[own], found[row, query][own], pc.list_flatten(members).to_numpy()
                best = best_of_each(*(np.concatenate(both) for both in zip(best, more)), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), known.ids.take(pa.array(best[0])), pa.array(best[2]), pa.array(best[1])], ["query", "item", "doc", "score"])

    return classes.mapInArrow(score, "query long, item string, doc long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``id_col`` and ``score`` of the ``top`` best documents of each item.

    ``items`` has ``item_id`` and ``text``; ids of documents are integers.  Only
    scores above 0 count, equal ones go by ascending id, and an item with fewer
    such documents has fewer rows.  Null and empty texts match nothing.  Repeated
    documents are ranked one by one, and repeated items answered one by one.
    Documents without an id count in the statistics, but are not returned.  Either
    table may be empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = items.schema["item_id"].dataType
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked = items.select(F.col("item_id").cast("string").alias("item"), "text")
    rows, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = max(1, -(-chars // SENT_CHARS), -(-rows // SENT_QUERIES))
    answers = []
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        if len(own):
            found = _search(source, Queries(*(own[c].combine_chunks() for c in ("item", "text"))), top)
            place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
            answers.append(found.withColumn("rank", place).where(F.col("rank") <= top))
    columns = [F.col("item").cast(kind).alias("item_id"), "rank", F.col("doc").alias(id_col), "score"]
    if not answers:
        return spark.createDataFrame([], "item string, rank int, doc long, score long").select(*columns)
    union = answers[0]
    for more in answers[1:]:
        union = union.unionByName(more)
    return union.select(*columns)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
