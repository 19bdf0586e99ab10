"""Document quality from random-indexing word vectors and a small network.

Every word falls into one of a fixed number of slots, and every slot owns a sparse
random vector.  What a slot means is the sum of the random vectors of its words'
neighbours, gathered by tasks over the whole corpus, so no word is unknown and the
vectors have one size whatever the corpus.  A document is the mean of its words'
vectors, the mean of random vectors of their shapes (case, digits and signs) and a
few measures of its form.  A two-layer network turns that into a probability,
calibrated by a temperature on documents kept out of its training.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.labelled import fold, labelled_rows
from tilth.llm.words import portions
from tilth.session import read_table, ship_package

#: Labelled documents that the network is fitted on, at most.
TRAINING_DOCUMENTS = 10_000
THRESHOLD = 0.3
FOLDS, HELD_OUT = 5, 0

SLOTS = 1 << 15
WIDTH = 64
#: Entries of a random vector that are not zero.
ENTRIES = 6
HIDDEN = 32
#: Measures of a text's form beside the two mean vectors.
MEASURES = 5
#: Bytes of text, and words, whose vectors are in memory at a time.
BYTES_AT_A_TIME, WORDS_AT_A_TIME = 1_000_000, 1 << 15

#: What the letters and digits of a word become in its shape: ``Thing.`` is ``Aa.``.
SHAPES = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+": "a", r"\p{Nd}+": "0"}


def slots_of(words: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(w) % SLOTS for w in words.cast(pa.binary()).to_pylist()), dtype=np.int64, count=len(words))


def shapes_of(words: pa.Array) -> pa.Array:
    for letters, sign in SHAPES.items():
        words = pc.replace_substring_regex(words, letters, sign)
    return pc.utf8_slice_codeunits(words, 0, 8)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The texts' words as indices of their distinct spellings, these spellings,
    and the text that each word is in.  Null and empty texts have no words."""
    parts = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(words), 0)
    coded = pc.dictionary_encode(words.filter(real))
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)


def random_vectors(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every slot's random vector."""
    rng = np.random.default_rng(seed)
    return rng.random((SLOTS, WIDTH)).argsort(axis=1)[:, :ENTRIES], rng.choice([-1, 1], (SLOTS, ENTRIES))


class WordVectors:
    """Vectors of all slots, from how often each occurs and its neighbours' sums."""

    def __init__(self, documents: int, holding: np.ndarray, seen: np.ndarray, contexts: np.ndarray) -> None:
        places, signs = random_vectors()
        self.own = np.zeros((SLOTS, WIDTH), dtype=np.float32)
        np.put_along_axis(self.own, places, signs.astype(np.float32), axis=1)
        # A slot's own vector stays in, so that words with like neighbours still differ.
        self.vectors = (contexts / np.maximum(1, seen)[:, None]).astype(np.float32) + self.own
        self.rarity = np.log((documents + 1) / (holding + 1))

    def describe(self, texts: pa.Array) -> np.ndarray:
        """One row of ``2 * WIDTH + MEASURES`` numbers for each text."""
        index, spelled, owner = coded_words(texts)
        slots = slots_of(spelled)
        shapes = pc.dictionary_encode(shapes_of(spelled))
        shape_slots = slots_of(shapes.dictionary)[shapes.indices.to_numpy(zero_copy_only=False)]
        sums = np.zeros((len(texts), 2 * WIDTH))
        for start in range(0, len(index), WORDS_AT_A_TIME):
            part, whose = index[start : start + WORDS_AT_A_TIME], owner[start : start + WORDS_AT_A_TIME]
            first = np.flatnonzero(np.diff(whose, prepend=-1))
            for side, (table, at) in enumerate(((self.vectors, slots), (self.own, shape_slots))):
                sums[whose[first], side * WIDTH : (side + 1) * WIDTH] += np.add.reduceat(table[at[part]], first, axis=0)
        n = np.bincount(owner, minlength=len(texts))
        distinct = np.bincount(np.unique(owner * max(1, len(spelled)) + index) // max(1, len(spelled)), minlength=len(texts))
        again = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (index[1:] == index[:-1])], minlength=len(texts))
        rarity = np.bincount(owner, weights=self.rarity[slots[index]], minlength=len(texts))
        some = np.maximum(1, n)
        return np.column_stack([sums / some[:, None], np.log1p(n) / 8, distinct / some, again / some, rarity / some, n > 0])


def learn_vectors(docs: DataFrame, text_col: str = "text") -> WordVectors:
    """Gather neighbour sums and document frequencies of all slots over all texts.

    Every task sums up its texts in a table of fixed size; the tables are added by slot.
    """
    ship_package(docs.sparkSession)
    sums = [f"c{i}" for i in range(WIDTH)]

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors()
        holding, seen, contexts = np.zeros(SLOTS, dtype=np.int64), np.zeros(SLOTS, dtype=np.int64), np.zeros(SLOTS * WIDTH, dtype=np.int64)
        for batch in batches:
            for _, texts in portions(batch, batch.column(0), BYTES_AT_A_TIME):
                index, spelled, owner = coded_words(texts)
                slots = slots_of(spelled)[index]
                seen += np.bincount(slots, minlength=SLOTS)
                holding += np.bincount(np.unique(owner * SLOTS + slots) % SLOTS, minlength=SLOTS)
                inside = owner[1:] == owner[:-1]
                left, right = slots[:-1][inside], slots[1:][inside]
                for word, other in ((left, right), (right, left)):
                    np.add.at(contexts, (word[:, None] * WIDTH + places[other]).ravel(), signs[other].ravel())
        found = np.flatnonzero(seen)
        table = contexts.reshape(SLOTS, WIDTH)[found]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, holding[found], seen[found], *table.T)], ["slot", "holding", "seen", *sums])

    counts = ("holding", "seen", *sums)
    parts = docs.select(text_col).mapInArrow(gather, ", ".join(f"{c} long" for c in ("slot", *counts)))
    rows = parts.groupBy("slot").agg(*(F.sum(c).alias(c) for c in counts)).toPandas()
    whole = np.zeros((SLOTS, len(counts)))
    whole[rows["slot"].to_numpy(dtype=np.int64)] = rows[list(counts)].to_numpy(dtype=float)
    return WordVectors(docs.count(), whole[:, 0], whole[:, 1], whole[:, 2:])


class QualityNetwork:
    """Two layers over described texts, with a temperature for calibrated probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        spare, own = order[: len(x) // 8], order[len(x) // 8 :]
        self.mean, self.scale = (x[own].mean(axis=0), x[own].std(axis=0) + 1e-3) if len(own) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        z = (x - self.mean) / self.scale
        self.layers = [rng.normal(0, np.sqrt(2 / z.shape[1]), (z.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.layers]
        step = 0
        for _ in range(epochs if len(own) else 0):
            for batch in np.array_split(rng.permutation(own), max(1, len(own) // 64)):
                step += 1
                w1, b1, w2, b2 = self.layers
                hidden = np.maximum(0, z[batch] @ w1 + b1)
                error = (_sigmoid(hidden @ w2 + b2) - y[batch]) / len(batch)
                back = np.outer(error, w2) * (hidden > 0)
                gradients = [z[batch].T @ back + 1e-3 * w1, back.sum(axis=0), hidden.T @ error + 1e-3 * w2, np.array([error.sum()])]
                for p, g, (m, v) in zip(self.layers, gradients, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.temperature = 1.0
        if len(spare):
            logits = self._logits(x[spare])
            losses = {t: -np.mean(np.log(1e-12 + np.where(y[spare] > 0, _sigmoid(logits / t), _sigmoid(-logits / t)))) for t in np.geomspace(0.5, 8, 40)}
            self.temperature = min(losses, key=losses.__getitem__)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(0, (x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def in_portions(texts: pa.Array, describe) -> np.ndarray:
    """``describe`` applied to a bounded part of the texts at a time."""
    rows = pa.RecordBatch.from_arrays([texts], ["text"])
    return np.concatenate([describe(part) for _, part in portions(rows, texts, BYTES_AT_A_TIME)] or [describe(texts)])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = TRAINING_DOCUMENTS) -> tuple[WordVectors, QualityNetwork]:
    """Word vectors from all texts, and a network from at most ``most`` labelled
    documents outside the held-out fold.

    Tasks describe the labelled texts; only their numbers reach the driver.
    """
    vectors = learn_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(in_portions(texts, shared.value.describe)), pa.list_(pa.float64()))

    sample = labelled_rows(docs, labels, label_col, FOLDS, HELD_OUT, most)
    rows = sample.select("label", F.xxhash64("text").alias("order"), describe("text").alias("x")).toPandas().sort_values(["order", "label"])
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), 2 * WIDTH + MEASURES)
    return vectors, QualityNetwork(x, rows["label"].to_numpy(dtype=float))


def quality_scores(docs: DataFrame, model: tuple[WordVectors, QualityNetwork], text_col: str = "text", score_col: str = "quality") -> DataFrame:
    """Append each document's probability of being of good quality, in place of a
    column of that name.  Null and empty texts are scored alike, as texts without words."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors, network = shared.value
        return pa.array(in_portions(texts, lambda part: network.score(vectors.describe(part))))

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: fold membership, score and decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality_scores(docs, model, score_col="score").select(
        "doc_id",
        (F.coalesce(fold("doc_id", FOLDS), F.lit(-1)) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
