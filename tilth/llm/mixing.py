"""Mix a corpus to target weights by soft membership.

A classifier trained on a bounded table of labelled documents gives each document
its probabilities over domains, so a text of two languages counts for both.  The
rates at which documents are repeated are then fitted by projected gradient steps on
a least-squares problem: expected tokens per domain against their targets, with no
rate below its least value.  Every step is one aggregate over a narrow table; all of
it is DataFrame work.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import fresh_dir, read_table

#: Share of tokens wanted from each domain.
TARGET_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
#: Labelled documents that the classifier learns from, at most.
TRAINING_DOCUMENTS = 4_000
WORD_BUCKETS = 1_024
#: Words that a document's evidence counts as; keeps long mixed texts mixed.
EVIDENCE_WORDS = 25.0
#: Steps for one size of the mixed corpus, and how much of the gap each must close at least.
MAX_STEPS, LEAST_GAIN = 60, 0.05
#: Names of added columns while the input's own are kept.
OWN = {"words": "__n_words", "membership": "__membership"}
#: Distance of a domain's share of tokens from its target that counts as reached.
TOLERANCE = 1e-6


def with_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+")
    return docs.withColumn("__words", F.filter(words, lambda w: w != ""))


def fit_domains(docs: DataFrame, domain_col: str, domains: list[str], most: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], PipelineModel]:
    """Learn to tell ``domains`` by their words from at most ``most`` documents, one for each id.

    Returns the domains that occur, in the order of the model's probabilities.
    """
    labelled = docs.where(F.col(domain_col).isin(domains) & F.col(text_col).isNotNull())
    chosen = labelled.select(F.col(id_col).alias("__id"), F.col(domain_col).alias("__domain"))
    chosen = chosen.groupBy("__id").agg(F.min("__domain").alias("__domain")).orderBy(F.xxhash64("__id"), "__id").limit(most)
    place = fresh_dir(docs.sparkSession, "domain-sample")
    texts = labelled.select(F.col(id_col).alias("__id"), text_col).join(F.broadcast(chosen), "__id")
    texts.groupBy("__id", "__domain").agg(F.min(text_col).alias(text_col)).write.parquet(place)
    sample = docs.sparkSession.read.parquet(place)
    present = sorted(r[0] for r in sample.select("__domain").distinct().collect())
    if not present:
        raise ValueError(f"no document names one of the domains {domains} in {domain_col}")
    number = F.array_position(F.array(*map(F.lit, present)), F.col("__domain")) - 1
    stages = [
        HashingTF(inputCol="__words", outputCol="__counts", numFeatures=WORD_BUCKETS),
        Normalizer(inputCol="__counts", outputCol="__shares", p=1.0),
        ElementwiseProduct(inputCol="__shares", outputCol="__features", scalingVec=Vectors.dense([EVIDENCE_WORDS] * WORD_BUCKETS)),
        NaiveBayes(featuresCol="__features", labelCol="__label", probabilityCol="__probability", rawPredictionCol="__raw", predictionCol="__prediction"),
    ]
    return present, Pipeline(stages=stages).fit(with_words(sample.withColumn("__label", number.cast("double")), text_col))


def with_memberships(docs: DataFrame, model: PipelineModel, text_col: str = "text", words: str = "n_words", membership: str = "membership") -> DataFrame:
    """Append the number of words and the ``membership``, the probabilities of the domains.

    Null and empty texts have no words and the memberships of the sample at large.
    """
    return (
        model.transform(with_words(docs, text_col))
        .withColumn(words, F.size("__words").cast("long"))
        .withColumn(membership, vector_to_array("__probability"))
        .drop("__words", "__counts", "__shares", "__features", "__raw", "__probability", "__prediction")
    )


def fit_rates(memberships: DataFrame, targets: list[float], least: float = 0.0, growth: float | None = None, words: str = "n_words", membership: str = "membership") -> Column:
    """Rates of at least ``least`` that bring expected tokens per domain to ``targets``.

    ``growth`` is the size of the mixed corpus over that of the input.  By
    default it is 1, or with a positive ``least`` it rises from the smallest that
    pure documents would need until the targets are reached.  Of all such rates
    these change documents least.  Warns when a share of the mixed tokens stays
    more than ``TOLERANCE`` from its target.
    """
    share = [F.col(membership)[k] for k in range(len(targets))]
    tokens = F.col(words).cast("double")
    start = max(1.0, least)
    wanted = np.array(targets) / sum(targets)

    def rate(moved: np.ndarray) -> Column:
        """All steps so far at once, then the projection onto rates of at least ``least``."""
        return F.greatest(F.lit(float(least)), sum((a * float(m) for a, m in zip(share, moved, strict=True)), F.lit(start)))

    def reach(moved: np.ndarray) -> np.ndarray:
        kept = tokens * rate(moved)
        return np.array([x or 0.0 for x in memberships.select(*(F.sum(kept * a) for a in share)).first()])

    moved = np.zeros(len(targets))
    reached = reach(moved)
    own = reached / start
    total = own.sum()
    if total == 0:
        return F.lit(start)
    growths = [growth]
    if growth is None:
        smallest = max(1.0, float(np.max(least * own / total / np.maximum(wanted, 1e-12))))
        growths = [smallest * more for more in ((1.0, 1.02, 1.05, 1.1, 1.2, 1.5, 2.0) if least > 0 else (1.0,))]
    for size in growths:
        aim, last = size * total * wanted, np.inf
        for _ in range(MAX_STEPS):
            gap = reached - aim
            if np.abs(gap).max() < TOLERANCE * size * total:
                return rate(moved)
            if np.abs(gap).sum() > (1 - LEAST_GAIN) * last:
                break  # rates at their least value keep this size from its targets
            last = np.abs(gap).sum()
            # A document's gradient is its share of each domain's gap.  A domain's own
            # tokens bound how far the totals can move, so such a step never overshoots.
            moved = moved - gap / np.maximum(own, 1e-9 * total)
            reached = reach(moved)
    off = np.abs(reached / reached.sum() - wanted).max()
    if off > TOLERANCE:
        warnings.warn(f"the mixed corpus misses a target share of tokens by {off:.6f}", stacklevel=2)
    return rate(moved)


def _fit(docs: DataFrame, weights: dict[str, float], domain_col: str, least: float) -> tuple[PipelineModel, list[str], DataFrame, Column]:
    domains, model = fit_domains(docs, domain_col, list(weights))
    place = fresh_dir(docs.sparkSession, "memberships")
    with_memberships(docs.select("doc_id", "text"), model, **OWN).drop("text").write.parquet(place)
    memberships = docs.sparkSession.read.parquet(place)
    return model, domains, memberships, fit_rates(memberships, [weights[x] for x in domains], least, **OWN)


def rates(docs: DataFrame, weights: dict[str, float] = TARGET_WEIGHTS, domain_col: str = "lang") -> DataFrame:
    """``doc_id``, ``n_words``, ``membership`` by domain and the ``rate`` at which to
    draw each document so that domains take their target share of tokens.

    Null and empty texts have no words, and a rate like any other; documents without a
    domain take part by their words alone.  Repeated rows count, and are returned, as
    often as they occur.  An empty table gives an empty result.
    """
    if docs.isEmpty():
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("n_words", "long"), ("membership", "map<string, double>"), ("rate", "double"))]
        return docs.select("doc_id", *nothing)
    _, domains, memberships, rate = _fit(docs, weights, domain_col, least=0.0)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col(OWN["membership"]))
    return memberships.select("doc_id", F.col(OWN["words"]).alias("n_words"), named.alias("membership"), rate.alias("rate"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of every document that gives languages their target share of tokens."""
    return rates(read_table(spark, data_dir, "documents"))


def mix(docs: DataFrame, weights: dict[str, float] = TARGET_WEIGHTS, domain_col: str = "lang") -> DataFrame:
    """The documents repeated to the target weights, columns unchanged.

    No document is left out: rates start at one, and the corpus grows as far as
    the scarcest domain requires.  A rate's fraction is settled by a hash of id
    and text, so reruns repeat the same documents.
    """
    if docs.isEmpty():
        return docs
    columns = docs.columns
    model, _, _, rate = _fit(docs, weights, domain_col, least=1.0)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    copies = F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor(F.col("__rate") + chance).cast("int")))
    return with_memberships(docs, model, **OWN).withColumn("__rate", rate).withColumn("__copy", F.explode(copies)).select(*columns)
