"""Find and remove passages of test sets in a training corpus.

The word n-grams of all test items form a set that every task receives.  Tasks
slide a window over the words of whole documents, look its hash up in the set and
compare the words of each hit, so only true occurrences count.  A test set too
large to send at once is sent in parts, and each part's findings are added to
those before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.words import portions, split_words
from tilth.session import fresh_dir, read_table, ship_package

#: Words of a window.
WORDS = 10
#: Characters of windows and item ids that are sent to the tasks at a time.
SENT_CHARS = 64_000_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "items array<string>, spans array<struct<start:int,end:int>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def windows_of(items: DataFrame, words: int = WORDS, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item`` and ``gram``: each run of ``words`` words of every item, joined by
    spaces.  An item of fewer words is one run; one without words has none."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch, batch.column(1)):
                own, owner = split_words(texts)
                own, counts = own.to_pylist(), np.bincount(owner, minlength=len(texts))
                ends = np.cumsum(counts)
                for i, (n, end) in enumerate(zip(counts.tolist(), ends.tolist(), strict=True)):
                    grams = [" ".join(own[k : k + words]) for k in range(end - n, max(end - n + 1, end - words + 1))] if n > words else [" ".join(own[end - n : end])] * (n > 0)
                    yield pa.RecordBatch.from_arrays([pa.array([rows.column(0)[i].as_py()] * len(grams), pa.string()), pa.array(grams, pa.string())], ["item", "gram"])

    return items.select(F.col(id_col).cast("string"), F.col(text_col)).mapInArrow(cut, "item string, gram string").distinct()


class WindowSet:
    """Windows as rows of word numbers, found by their hash."""

    def __init__(self, grams: list[str], items: list[str | None]):
        distinct = sorted(set(grams))
        split = [g.split(" ") for g in distinct]
        self.vocabulary = pa.array(sorted({w for own in split for w in own}), pa.string())
        number = {w: i for i, w in enumerate(self.vocabulary.to_pylist())}
        place = {g: i for i, g in enumerate(distinct)}
        window = np.array([place[g] for g in grams], dtype=np.int64)
        order = np.argsort(window, kind="stable")
        self.items = np.array(items, dtype=object)[order]
        self.first = np.searchsorted(window[order], np.arange(len(distinct) + 1))
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in sorted({len(own) for own in split}):
            at = np.array([i for i, own in enumerate(split) if len(own) == size])
            rows = np.array([[number[w] for w in split[i]] for i in at.tolist()], dtype=np.int64)
            rng = np.random.default_rng(size)
            while True:
                # Other factors, until no two windows share a hash.
                factors = rng.integers(1, 1 << 62, size, dtype=np.int64) | 1
                hashes = (rows + 1) @ factors
                order = np.argsort(hashes)
                if len(np.unique(hashes)) == len(hashes):
                    break
            self.by_size[size] = (factors, hashes[order], rows[order], at[order])

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, int]]]:
        """The text that each word is in; and for every size of window where it
        starts (index of the word), and which window it is."""
        words, owner = split_words(texts)
        ids = pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        strange = np.r_[0, np.cumsum(ids < 0)]
        found = []
        for size, (factors, hashes, rows, windows) in self.by_size.items():
            if len(ids) < size:
                continue
            starts = np.flatnonzero((strange[size:] == strange[:-size]) & (owner[: len(ids) - size + 1] == owner[size - 1 :]))
            total = sum(((ids[starts + k] + 1) * factors[k] for k in range(size)), np.zeros(len(starts), dtype=np.int64))
            at = np.minimum(np.searchsorted(hashes, total), len(hashes) - 1)
            maybe = hashes[at] == total
            starts, at = starts[maybe], at[maybe]
            same = np.ones(len(starts), dtype=bool)
            for k in range(size):
                same &= ids[starts + k] == rows[at, k]
            found.append((starts[same], windows[at[same]], size))
        return owner, found


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    """Values as one list for each row; ``owner`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), values)


def _scan(found: DataFrame, known: WindowSet, with_text: bool) -> DataFrame:
    """Adds to ``items`` and ``spans`` what the known windows hit; the text comes back only if asked for."""
    shared = found.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch, batch["text"]):
                owner, hits = shared.value.search(texts)
                change = np.zeros(len(owner) + 1, dtype=np.int64)
                first = np.searchsorted(owner, np.arange(len(texts)))
                # What earlier parts of the test set hit stays hit.
                earlier, before = pc.list_flatten(rows["spans"]), first[pc.list_parent_indices(rows["spans"]).to_numpy()]
                np.add.at(change, before + earlier.field("start").to_numpy(), 1)
                np.add.at(change, before + earlier.field("end").to_numpy(), -1)
                pairs = []
                for starts, windows, size in hits:
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + size, -1)
                    pairs.append(np.unique(np.stack([owner[starts], windows]), axis=1))
                owners, window = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
                named = sorted({(t, i) for t, w in zip(owners.tolist(), window.tolist(), strict=True) for i in shared.value.items[shared.value.first[w] : shared.value.first[w + 1]] if i is not None})
                items = _lists(pa.array([i for _, i in named], pa.string()), np.array([t for t, _ in named], dtype=np.int64), len(texts))
                hit = np.cumsum(change[:-1]) > 0
                new = np.r_[True, owner[1:] != owner[:-1]][: len(owner)]
                begins = np.flatnonzero(hit & (new | ~np.r_[False, hit[:-1]][: len(hit)]))
                ends = np.flatnonzero(hit & np.r_[(new | ~hit)[1:], True][: len(hit)]) + 1
                inside = [pa.array((x - first[owner[begins]]).astype(np.int32)) for x in (begins, ends)]
                spans = _lists(pa.StructArray.from_arrays(inside, fields=list(_SPAN)), owner[begins], len(texts))
                counts = pa.array(np.bincount(owner, minlength=len(texts)))
                text = rows["text"] if with_text else pa.nulls(len(rows), pa.string())
                yield pa.RecordBatch.from_arrays([rows["row"], text, counts, rows["items"], items, spans], ["row", "text", "n_words", "items", "more", "spans"])

    kind = found.schema["row"].dataType.simpleString()
    scanned = found.mapInArrow(scan, f"row {kind}, text string, n_words long, items array<string>, more array<string>, spans array<struct<start:int,end:int>>")
    return scanned.withColumn("items", F.array_union("items", "more")).drop("more")


def _search(row: Column, docs: DataFrame, items: DataFrame, words: int, text_col: str, with_text: bool = False) -> DataFrame:
    """``row``, ``text`` (null unless asked for), ``n_words``, ``items`` and ``spans`` of every document."""
    spark = docs.sparkSession
    ship_package(spark)
    place = fresh_dir(spark, "test-windows")
    windows_of(items, words).write.parquet(f"{place}/windows")
    windows = spark.read.parquet(f"{place}/windows")
    chars = windows.agg(F.sum(F.length("gram") + F.coalesce(F.length("item"), F.lit(0)))).first()[0] or 0
    parts = max(1, -(-chars // SENT_CHARS))
    none = F.from_json(F.lit('{"items": [], "spans": []}'), FOUND)
    found = docs.select(row.alias("row"), F.col(text_col).alias("text")).select("*", F.lit(0).cast("long").alias("n_words"), none["items"].alias("items"), none["spans"].alias("spans"))
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("gram", "item"), F.lit(parts)) == part).select("gram", "item").toPandas()
        found = _scan(found, WindowSet(own["gram"].tolist(), own["item"].tolist()), with_text or part < parts - 1)
        if part < parts - 1:
            found.write.parquet(f"{place}/after-{part}")
            found = spark.read.parquet(f"{place}/after-{part}")
    return found


def find_test_passages(docs: DataFrame, items: DataFrame, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_hit``, ``items`` and ``spans`` of every document.

    ``items`` has ``item_id`` and ``text``.  A span is a run of hit words, from the
    word ``start`` (from 0) up to before ``end``; ``n_hit`` is how many words all
    spans hold, and ``items`` lists each test item with a window in the document
    once, sorted as text.  Null and empty texts have no words, on both sides.
    Items without an id hit words, but are not listed.  Repeated documents are
    reported as often as they occur; either table may be empty.
    """
    found = _search(F.col(id_col), docs, items, words, text_col)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("row").alias(id_col), "n_words", hit.alias("n_hit"), F.array_sort("items").alias("items"), "spans")


def without_words(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """The text without the given runs of words."""
    words = [m.span() for m in WORD.finditer(text)]
    left, at = [], 0
    for start, end in spans:
        left.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join([*left, text[at:]])


def remove_test_passages(docs: DataFrame, items: DataFrame, whole_documents: bool = False, words: int = WORDS, text_col: str = "text") -> DataFrame:
    """The documents, columns unchanged, without the words that test items share
    with them, or with ``whole_documents`` without each document that has any."""
    found = _search(F.struct(*(F.col(f"`{c}`") for c in docs.columns)), docs, items, words, text_col, with_text=not whole_documents)
    if whole_documents:
        return found.where(F.size("spans") == 0).select("row.*")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, [(s["start"], s["end"]) for s in own]) if len(own) else t for t, own in zip(texts, spans, strict=True)], dtype=object)

    cleaned = found.withColumn("text", cut("text", "spans"))
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in ``benchmark`` items, and in which."""
    found = find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
