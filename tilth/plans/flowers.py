"""Flower measurement jobs: summaries, label indexes, splits, mini-batches,
linear SVM and perceptron training, and fixed-weight network scoring.

Input ``flower_samples`` (sample_id, sepal_length, sepal_width, petal_length,
petal_width, species, site, measured_at).  Repeated rows are identical
copies of one sample, so they are removed by ``sample_id``.  A *labelled*
flower has all four measurements and a species.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tilth.functions.hashing import seeded_uniform
from tilth.operators.aggregate import distinct_count, preview_unique
from tilth.operators.classifiers import cross_validate, fit_linear_svm, fit_mlp
from tilth.operators.dense import FLOWER_NET_SIZES, dense_logits_sql, formula_weights, parameter_count, score_dense
from tilth.operators.features import (
    apply_index,
    assemble_features,
    assign_minibatches,
    index_labels,
    random_split,
    stratified_split,
)
from tilth.operators.metrics import correct_flag, cross_entropy
from tilth.operators.ordered import roc_points
from tilth.session import fresh_dir, materialize, read_table, sized_for_iterations
from tilth.sources.csv import scan_csv_texts, sink_predictions

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SEED = 42


def unique_samples(samples: DataFrame, cols: tuple[str, ...] | None = None) -> DataFrame:
    """Each sample once.  Repeated rows are identical copies, so a hash
    distinct over the id and the needed columns removes them while shuffling
    only those columns."""
    if cols is None:
        return samples.distinct()
    return samples.select("sample_id", *[c for c in cols if c != "sample_id"]).distinct()


def labelled_flowers(samples: DataFrame) -> DataFrame:
    """(sample_id, measurements, species) of samples with all four
    measurements and a species, each once."""
    cond = F.col("species").isNotNull()
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return unique_samples(samples.where(cond), (*MEASUREMENTS, "species"))


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_samples")


def feature_means(samples: DataFrame) -> DataFrame:
    """Row count and the mean of each measurement per species (NULL species
    is a group; NULL measurements are skipped)."""
    flowers = unique_samples(samples, (*MEASUREMENTS, "species"))
    return flowers.groupBy("species").agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in MEASUREMENTS])


def flower_feature_means_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`feature_means` of the stored samples."""
    return feature_means(_samples(spark, data_dir))


def feature_means_of_files(spark: SparkSession, path: str) -> DataFrame:
    """:func:`feature_means` of CSV files with a header, columns found by name."""
    texts = scan_csv_texts(spark, path)
    return feature_means(texts.withColumns({c: F.col(c).cast("double") for c in MEASUREMENTS}))


def distinct_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct species values, NULL counted once."""
    return distinct_count(_samples(spark, data_dir), "species", alias="classes")


def flower_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five samples with the smallest ids, all columns as stored."""
    return preview_unique(_samples(spark, data_dir), "sample_id", 5)


def species_index_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """species -> double class id, most frequent first, ties alphabetical."""
    index = index_labels(labelled_flowers(_samples(spark, data_dir)), "species", "frequencyDesc")
    return index.select("species", "rows", F.col("label").cast("double").alias("label"))


def species_index_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """species -> int class id in ascending order of the name."""
    return index_labels(labelled_flowers(_samples(spark, data_dir)), "species", "alphabetAsc").select("species", "label")


def feature_vectors(flowers: DataFrame, index: DataFrame) -> DataFrame:
    """(sample_id, features, label, species) for labelled flowers."""
    labelled = apply_index(flowers, index, "species", "label", "double")
    return labelled.select("sample_id", assemble_features(MEASUREMENTS).alias("features"), "label", "species")


def flower_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four measurements as one array with the frequency-ordered label."""
    flowers = labelled_flowers(_samples(spark, data_dir))
    return feature_vectors(flowers, index_labels(flowers, "species")).select("sample_id", "features", "label")


def flower_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded-hash 80/20 split of labelled flowers."""
    return random_split(labelled_flowers(_samples(spark, data_dir)), "sample_id", 0.2, SEED).select("sample_id", "part")


def flower_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size 80/20 split keeping species proportions in the test part."""
    flowers = labelled_flowers(_samples(spark, data_dir))
    return stratified_split(flowers, "sample_id", "species", 0.2, SEED).select("sample_id", "species", "part")


def flower_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled batches of 16 per epoch (1 to 3) over 4 shards."""
    flowers = labelled_flowers(_samples(spark, data_dir)).select("sample_id")
    return assign_minibatches(flowers, "sample_id", 16, epochs=(1, 2, 3), shards=4, seed=SEED).select(
        "sample_id", "epoch", "shard", "batch"
    )


# ---------------------------------------------------------------------------
# Classifiers
# ---------------------------------------------------------------------------


def prepared_flowers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """(sample_id, features, label, part) with the frequency-ordered label and
    the seeded-hash split, the input of both MLlib classifiers, and the number
    of classes."""
    flowers = labelled_flowers(_samples(spark, data_dir))
    index = index_labels(flowers, "species")
    return random_split(feature_vectors(flowers, index), "sample_id", 0.2, SEED), index.count()


def _svm(train: DataFrame):
    return fit_linear_svm(train, "features", "label", max_iter=10, reg=0.1)


def _mlp(train: DataFrame, classes: int):
    return fit_mlp(train, classes, len(MEASUREMENTS), hidden=(5,), max_iter=100, block_size=128, seed=SEED)


def _write_and_rate(scored: DataFrame, path: str) -> tuple[int, float]:
    """Write predictions as CSV and return their number and accuracy, both
    observed during the write."""
    seen = Observation()
    sink_predictions(scored.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(correct_flag()).alias("correct")), path)
    rows, correct = seen.get["rows"], seen.get["correct"]
    return rows, correct / rows if rows else float("nan")


def _fit_both(train: DataFrame, classes: int):
    """Fit the SVM and the perceptron on the same cached training rows; the
    two fits are independent, so their jobs run side by side."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=2) as pool:
        svm = pool.submit(_svm, train)
        mlp = pool.submit(_mlp, train, classes)
        return svm.result(), mlp.result()


# Approximate in-memory size of one training row: four doubles, a label and
# row overhead.
TRAIN_ROW_BYTES = 96
# Regularisations that the tuning chooses from.
REGULARISATIONS = (0.01, 0.1, 1.0)


def _train_part(data: DataFrame) -> DataFrame:
    """The training rows, cached and sized: every solver iteration passes
    over them."""
    return sized_for_iterations(data.where(F.col("part") == "train").select("features", "label"), TRAIN_ROW_BYTES)


def fit_linear_svm_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the one-vs-rest SVM on the training part, save it, and return
    intercept and coefficients per class."""
    data, _ = prepared_flowers(spark, data_dir)
    train = _train_part(data)
    try:
        model = _svm(train)
    finally:
        train.unpersist()
    model.save(model_dir or fresh_dir(spark, "flower-svm-model"))
    return model.coefficients(spark)


def fit_mlp_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the [4, 5, k] perceptron, k from the distinct label count; save it
    and return layer sizes and weights."""
    data, classes = prepared_flowers(spark, data_dir)
    train = _train_part(data)
    try:
        model = _mlp(train, classes)
    finally:
        train.unpersist()
    model.save(model_dir or fresh_dir(spark, "flower-mlp-model"))
    return model.weights_table(spark)


def score_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled flower scored by the SVM trained on the training part."""
    data, _ = prepared_flowers(spark, data_dir)
    train = _train_part(data)
    try:
        model = _svm(train)
    finally:
        train.unpersist()
    return model.transform(data).select("sample_id", "part", "label", "prediction")


def _held_out_job(spark: SparkSession, data_dir: str, kind: str, output_dir: str | None) -> DataFrame:
    data, classes = prepared_flowers(spark, data_dir)
    train = _train_part(data)
    try:
        model = _svm(train) if kind == "svm" else _mlp(train, classes)
    finally:
        train.unpersist()
    test = data.where(F.col("part") == "test")
    scored = model.transform(test).select("sample_id", "prediction", "label")
    _, share = _write_and_rate(scored, output_dir or fresh_dir(spark, f"{kind}-results"))
    print(f"{kind} held-out accuracy: {share:.4f}")
    return scored


def flower_svm_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the SVM, score the held-out fifth, print its accuracy and write
    ``prediction,label`` as CSV; returns the held-out predictions."""
    return _held_out_job(spark, data_dir, "svm", output_dir)


def flower_mlp_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The same as :func:`flower_svm_job` with the perceptron."""
    return _held_out_job(spark, data_dir, "mlp", output_dir)


def flower_two_model_comparison(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both classifiers on the same split; the training part is cached once
    and feeds both fits.  Writes each model's CSV and prints both
    accuracies."""
    data, classes = prepared_flowers(spark, data_dir)
    train = _train_part(data)
    try:
        test = data.where(F.col("part") == "test")
        base = output_dir or fresh_dir(spark, "flower-comparison")
        rows = []
        svm, mlp = _fit_both(train, classes)
        for kind, model in (("svm", svm), ("mlp", mlp)):
            scored = model.transform(test).select("prediction", "label")
            n, share = _write_and_rate(scored, f"{base}/{kind}_results.csv")
            print(f"{kind} accuracy: {share:.4f}")
            rows.append((kind, n, share))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, test_rows bigint, accuracy double")


def flower_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and
    weighted rows, of the SVM and the perceptron trained on the same
    training part and scored on the held-out part."""
    from tilth.operators.metrics import classification_report, confusion_cells

    data, classes = prepared_flowers(spark, data_dir)
    train = _train_part(data)
    try:
        svm, mlp = _fit_both(train, classes)
        models = (("svm", svm), ("mlp", mlp))
    finally:
        train.unpersist()
    test = data.where(F.col("part") == "test")
    scored = None
    for name, model in models:
        part = model.transform(test).select(
            F.lit(name).alias("model"), F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
        )
        scored = part if scored is None else scored.unionByName(part)
    # The report reads the confusion cells several times; checkpoint that
    # small table so the models score the held-out rows only once.
    cells = materialize(confusion_cells(scored, by="model"))
    return classification_report(cells, by="model").select(
        "model", "row_kind", "class", "precision", "recall", "f1", "support"
    )


def flower_svm_tuning(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Choose the SVM's regularisation by cross-validation over four parts of the
    training rows, then fit it on all of them, save the model and test it on the
    held-out rows, which take no part in the choice."""
    data, _ = prepared_flowers(spark, data_dir)
    u = seeded_uniform("sample_id", SEED)
    fold = sum((u >= edge).cast("int") for edge in (0.2, 0.4, 0.6))
    train = sized_for_iterations(data.where(F.col("part") == "train").select("features", "label", fold.alias("fold")), TRAIN_ROW_BYTES)
    try:
        fits = {reg: partial(fit_linear_svm, max_iter=10, reg=reg) for reg in REGULARISATIONS}
        found = cross_validate(train, "fold", fits)
        best = max(REGULARISATIONS, key=lambda reg: (found[reg][1], -reg))
        model = fits[best](train)
    finally:
        train.unpersist()
    model.save(model_dir or fresh_dir(spark, "flower-tuned-svm"))
    share = model.transform(data.where(F.col("part") == "test")).agg(F.avg(correct_flag())).first()[0]
    rows = [(reg, n, right / n if n else None, reg == best, share if reg == best else None) for reg, (n, right) in found.items()]
    return spark.createDataFrame(rows, "regularisation double, scored bigint, cv_accuracy double, best boolean, test_accuracy double")


def flower_species_for_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most probable species of every flower that was measured but not labelled,
    by the perceptron, whose held-out accuracy is printed."""
    samples = _samples(spark, data_dir)
    flowers = labelled_flowers(samples)
    index = index_labels(flowers, "species")
    data = random_split(feature_vectors(flowers, index), "sample_id", 0.2, SEED)
    train = _train_part(data)
    try:
        model = _mlp(train, index.count())
    finally:
        train.unpersist()
    share = model.transform(data.where(F.col("part") == "test")).agg(F.avg(correct_flag())).first()[0]
    print(f"mlp held-out accuracy: {share:.4f}")
    complete = F.greatest(*[F.col(c).isNull() for c in MEASUREMENTS]) == F.lit(False)
    unnamed = unique_samples(samples.where(F.col("species").isNull() & complete), MEASUREMENTS)
    scored = model.transform(unnamed.select("sample_id", assemble_features(MEASUREMENTS).alias("features")), probabilities="chances")
    named = scored.join(index.select("species", F.col("label").cast("double").alias("prediction")), "prediction")
    return named.select("sample_id", "species", F.array_max("chances").alias("probability"))


def flower_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and its area per species, for the SVM's margins and the perceptron's
    probabilities on the held-out rows."""
    flowers = labelled_flowers(_samples(spark, data_dir))
    index = index_labels(flowers, "species")
    data = random_split(feature_vectors(flowers, index), "sample_id", 0.2, SEED)
    train = _train_part(data)
    try:
        svm, mlp = _fit_both(train, index.count())
    finally:
        train.unpersist()
    test = data.where(F.col("part") == "test")
    by_model = test.select("label", svm.scores().alias("scores"), F.lit("svm").alias("model")).unionByName(
        mlp.transform(test, probabilities="scores").select("label", "scores", F.lit("mlp").alias("model"))
    )
    by_class = by_model.select("model", "label", F.posexplode("scores").alias("class", "score"))
    named = by_class.join(index.select("species", F.col("label").alias("class")), "class")
    return roc_points(named.select("model", "species", "score", (F.col("label") == F.col("class")).alias("positive")), ["model", "species"])


# ---------------------------------------------------------------------------
# Fixed-weight flower network
# ---------------------------------------------------------------------------


def fixed_dense_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits and predicted class of the 4-5-4-3 ReLU network under the
    formula weights, with the alphabetical species label."""
    flowers = labelled_flowers(_samples(spark, data_dir))
    index = index_labels(flowers, "species", "alphabetAsc")
    labelled = apply_index(flowers, index, "species", "label", "int")
    weights = formula_weights(parameter_count(FLOWER_NET_SIZES))
    return score_dense(labelled, MEASUREMENTS, weights, FLOWER_NET_SIZES).select("sample_id", "logits", "prediction", "label")


def score_dense_net_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled flower: logits, prediction, label."""
    return fixed_dense_scores(spark, data_dir)


def dense_net_fixed_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy and accuracy of the fixed-weight network."""
    scored = fixed_dense_scores(spark, data_dir)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(cross_entropy("logits", "label")).alias("loss"),
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------

_LABELLED_CTE = """
WITH uniq AS (SELECT DISTINCT * FROM flower_samples),
labelled AS (
  SELECT * FROM uniq
  WHERE species IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
by_frequency AS (
  SELECT species, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS label
  FROM labelled GROUP BY species
),
alphabetical AS (
  SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS label
  FROM (SELECT DISTINCT species FROM labelled)
)
"""

FLOWER_FEATURE_MEANS_SQL = _LABELLED_CTE + """
SELECT species, count(*) AS rows, avg(sepal_length) AS sepal_length, avg(sepal_width) AS sepal_width,
       avg(petal_length) AS petal_length, avg(petal_width) AS petal_width
FROM uniq GROUP BY species
"""

DISTINCT_SPECIES_SQL = "SELECT count(*) AS classes FROM (SELECT DISTINCT species FROM flower_samples)"

FLOWER_PREVIEW_SQL = _LABELLED_CTE + "SELECT * FROM uniq ORDER BY sample_id LIMIT 5"

SPECIES_INDEX_BY_FREQUENCY_SQL = _LABELLED_CTE + "SELECT species, rows, CAST(label AS DOUBLE) AS label FROM by_frequency"

SPECIES_INDEX_ALPHABETICAL_SQL = _LABELLED_CTE + "SELECT species, label FROM alphabetical"

FLOWER_FEATURE_VECTORS_SQL = _LABELLED_CTE + """
SELECT sample_id, [sepal_length, sepal_width, petal_length, petal_width] AS features, CAST(f.label AS DOUBLE) AS label
FROM labelled JOIN by_frequency f USING (species)
"""

_TEST_FLAG = "CAST('0x' || substr(md5(concat('42:', sample_id)), 1, 8) AS BIGINT) / 4294967296.0 >= 0.8"

FLOWER_RANDOM_SPLIT_SQL = _LABELLED_CTE + f"""
SELECT sample_id, CASE WHEN {_TEST_FLAG} THEN 'test' ELSE 'train' END AS part FROM labelled
"""

def _fixed_logits_sql() -> str:
    exprs = dense_logits_sql(list(MEASUREMENTS), formula_weights(parameter_count(FLOWER_NET_SIZES)), FLOWER_NET_SIZES)
    return "[" + ", ".join(exprs) + "]"


SCORE_DENSE_NET_FIXED_SQL = _LABELLED_CTE + f"""
, scored AS (
  SELECT sample_id, {_fixed_logits_sql()} AS logits, a.label FROM labelled JOIN alphabetical a USING (species)
)
SELECT sample_id, logits, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction, label FROM scored
"""

DENSE_NET_FIXED_CROSS_ENTROPY_SQL = f"""
WITH s AS ({SCORE_DENSE_NET_FIXED_SQL})
SELECT count(*) AS rows,
       avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits))))) - logits[label + 1])
         AS loss,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s
"""
