from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tilth.operators.features import assign_minibatches, index_by_frequency, index_labels, stratified_quotas, stratified_split
from tilth.plans import flowers


def test_feature_means(spark, sf_dir):
    assert_same_rows(flowers.flower_feature_means_by_species(spark, sf_dir), sf_dir, flowers.FLOWER_FEATURE_MEANS_SQL)


def test_distinct_species(spark, sf_dir):
    assert_same_rows(flowers.distinct_species(spark, sf_dir), sf_dir, flowers.DISTINCT_SPECIES_SQL)


def test_preview(spark, sf_dir):
    assert_same_rows(flowers.flower_preview(spark, sf_dir), sf_dir, flowers.FLOWER_PREVIEW_SQL)


def test_indexes(spark, sf_dir):
    assert_same_rows(flowers.species_index_by_frequency(spark, sf_dir), sf_dir, flowers.SPECIES_INDEX_BY_FREQUENCY_SQL)
    assert_same_rows(flowers.species_index_alphabetical(spark, sf_dir), sf_dir, flowers.SPECIES_INDEX_ALPHABETICAL_SQL)


def test_vectors_and_split(spark, sf_dir):
    assert_same_rows(flowers.flower_feature_vectors(spark, sf_dir), sf_dir, flowers.FLOWER_FEATURE_VECTORS_SQL)
    assert_same_rows(flowers.flower_random_split(spark, sf_dir), sf_dir, flowers.FLOWER_RANDOM_SPLIT_SQL)


def test_random_split_ignores_partitioning(spark, sf_dir):
    from tilth.operators.features import random_split

    df = spark.read.parquet(f"{sf_dir}/flower_samples.parquet").select("sample_id").distinct()
    a = {r[0]: r[1] for r in random_split(df.repartition(1), "sample_id").collect()}
    b = {r[0]: r[1] for r in random_split(df.repartition(7), "sample_id").collect()}
    assert a == b


def test_index_orders(spark):
    df = spark.createDataFrame([(s,) for s in "zzzbbcca"], "s string")
    freq = [r["s"] for r in index_labels(df, "s", "frequencyDesc").orderBy("label").collect()]
    alpha = [r["s"] for r in index_labels(df, "s", "alphabetAsc").orderBy("label").collect()]
    assert freq == ["z", "b", "c", "a"] and alpha == ["a", "b", "c", "z"]


def quotas_of(spark, counts, **kwargs):
    table = spark.createDataFrame(list(counts), "name string, n long")
    return {r.name: r.quota for r in stratified_quotas(table, "name", **kwargs).collect()}


def test_stratified_quotas(spark):
    assert quotas_of(spark, [("a", 50), ("b", 50), ("c", 50)]) == {"a": 10, "b": 10, "c": 10}
    assert quotas_of(spark, [("a", 7), ("b", 3), ("c", 2)]) == {"a": 2, "b": 1, "c": 0}
    # The product of such counts does not fit a long.
    assert quotas_of(spark, [("a", 30 * 10**9), ("b", 10**10)]) == {"a": 6 * 10**9, "b": 2 * 10**9}
    assert quotas_of(spark, []) == {}
    with pytest.raises(ValueError, match="'b' has 1 row"):
        quotas_of(spark, [("a", 7), ("b", 1)])


def test_more_than_100_000_classes(spark):
    df = spark.range(0, 240_002).select("id", F.format_string("c%06d", F.col("id") % 120_001).alias("c"))
    index = index_labels(df, "c", "alphabetAsc")
    wrong = index_by_frequency(df, "c").where(F.col("label") != F.col("id") % 120_001)
    assert index.where(F.col("label") != F.substring("c", 2, 6).cast("int")).count() == 0 and index.count() == 120_001
    assert wrong.count() == 0
    split = stratified_split(df, "id", "c")
    # Equal remainders: the first names get the 48,001 test rows, one each.
    picked = split.where("part = 'test'").agg(F.count("c"), F.count_distinct("c"), F.max("c")).first()
    assert tuple(picked) == (48_001, 48_001, "c048000")


def test_stratified_split_counts(spark, sf_dir):
    df = flowers.flower_stratified_split(spark, sf_dir)
    rows = df.collect()
    assert len({r.sample_id for r in rows}) == len(rows)
    per = Counter(r.species for r in rows)
    test = Counter(r.species for r in rows if r.part == "test")
    assert test == Counter(quotas_of(spark, per.items()))
    again = {r.sample_id: r.part for r in flowers.flower_stratified_split(spark, sf_dir).collect()}
    assert again == {r.sample_id: r.part for r in rows}


def test_stratified_split_partition_independent(spark):
    df = spark.range(0, 500).select(F.col("id").alias("sid"), (F.col("id") % 3).cast("string").alias("c"))
    a = {r.sid: r.part for r in stratified_split(df.repartition(1), "sid", "c").collect()}
    b = {r.sid: r.part for r in stratified_split(df.repartition(5), "sid", "c").collect()}
    assert a == b


def _check_batches(rows, size, epochs):
    by_epoch = Counter((r.sample_id, r.epoch) for r in rows)
    assert set(by_epoch.values()) == {1}
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault(r.sample_id, r.shard) == r.shard
    sizes = Counter((r.epoch, r.shard, r.batch) for r in rows)
    for e in epochs:
        shards = {s for (ep, s, _) in sizes if ep == e}
        for s in shards:
            counts = sorted(((b, n) for (ep, sh, b), n in sizes.items() if ep == e and sh == s))
            assert [b for b, _ in counts] == list(range(len(counts)))
            assert all(n == size for _, n in counts[:-1]) and 0 < counts[-1][1] <= size


def test_flower_minibatches(spark, sf_dir):
    rows = flowers.flower_minibatches(spark, sf_dir).collect()
    _check_batches(rows, 16, (1, 2, 3))
    pos = {}
    for r in rows:
        pos.setdefault(r.sample_id, {})[r.epoch] = r.batch
    assert any(p[1] != p[2] for p in pos.values())


def test_minibatches_edge(spark):
    df = spark.range(0, 37).select(F.col("id").alias("sample_id"))
    rows = assign_minibatches(df, "sample_id", 16, epochs=(1, 2), shards=1, shuffle=False).collect()
    _check_batches(rows, 16, (1, 2))
    order = sorted((r.batch, r.sample_id) for r in rows if r.epoch == 1)
    assert [b for b, _ in order] == [0] * 16 + [1] * 16 + [2] * 5
    assert [s for b, s in order if b == 0] == list(range(16))


def test_svm_coefficients_and_score(spark, sf_dir, scratch):
    coef = flowers.fit_linear_svm_job(spark, sf_dir, model_dir=f"{scratch}/svm").collect()
    assert sorted(r.label for r in coef) == [0.0, 1.0, 2.0] and all(len(r.coefficients) == 4 for r in coef)
    scored = flowers.score_flowers(spark, sf_dir)
    test = scored.where("part = 'test'")
    acc = test.where("prediction = label").count() / test.count()
    assert acc >= 0.85
    # Scoring by the returned coefficients gives the same classes.
    w = {r.label: (r.intercept, r.coefficients) for r in coef}
    feats = {r.sample_id: r.features for r in flowers.flower_feature_vectors(spark, sf_dir).collect()}
    for r in scored.limit(200).collect():
        m = [w[c][0] + sum(a * b for a, b in zip(w[c][1], feats[r.sample_id])) for c in (0.0, 1.0, 2.0)]
        assert float(m.index(max(m))) == r.prediction


def test_svm_and_mlp_jobs(spark, sf_dir, scratch):
    svm = flowers.flower_svm_job(spark, sf_dir, output_dir=f"{scratch}/svm")
    n = svm.count()
    assert svm.where("prediction = label").count() / n >= 0.85
    back = spark.read.option("header", True).csv(f"{scratch}/svm")
    assert back.columns == ["prediction", "label"] and back.count() == n
    weights = flowers.fit_mlp_job(spark, sf_dir, model_dir=f"{scratch}/mlp").first()
    assert list(weights.layers) == [4, 5, 3] and len(weights.weights) == 43
    cmp = {r.model: r for r in flowers.flower_two_model_comparison(spark, sf_dir, output_dir=f"{scratch}/cmp").collect()}
    assert cmp["svm"].test_rows == cmp["mlp"].test_rows == n
    assert cmp["svm"].accuracy >= 0.85 and cmp["mlp"].accuracy >= 0.85


def test_fixed_dense_scores(spark, sf_dir):
    assert_same_rows(flowers.score_dense_net_fixed(spark, sf_dir), sf_dir, flowers.SCORE_DENSE_NET_FIXED_SQL, rel=1e-12)
    assert_same_rows(flowers.dense_net_fixed_cross_entropy(spark, sf_dir), sf_dir, flowers.DENSE_NET_FIXED_CROSS_ENTROPY_SQL, rel=1e-9)


def test_cross_entropy_stable(spark):
    from tilth.operators.metrics import cross_entropy
    from tilth.functions.arrays import argmax_class

    df = spark.createDataFrame([([1000.0, 0.0], 0), ([1.0, 3.0, 3.0], 1)], "z array<double>, y int")
    rows = df.select(cross_entropy("z", "y").alias("l"), argmax_class("z").alias("p")).collect()
    assert rows[0].l == 0.0 and rows[1].p == 1


def test_model_report(spark, small_dir):
    rep = flowers.flower_model_report(spark, small_dir).collect()
    for model in ("svm", "mlp"):
        rows = {(r.row_kind, r["class"]): r for r in rep if r.model == model}
        acc = rows[("accuracy", None)]
        assert acc.precision == acc.recall == acc.f1 and acc.precision >= 0.8
        assert sum(r.support for (kind, _), r in rows.items() if kind == "class") == acc.support


def test_null_group_is_a_group(spark):
    from tilth.functions.hashing import seeded_hash
    from tilth.operators.features import rank_within_groups

    df = spark.createDataFrame([(i, None if i % 3 == 0 else "a") for i in range(30)], "id long, g string")
    ranked = rank_within_groups(df, ["g"], seeded_hash("id", 1), "id").collect()
    assert len(ranked) == 30
    assert sorted(r["rank"] for r in ranked if r.g is None) == list(range(1, 11))
    split = stratified_split(df, "id", "g").collect()
    assert len(split) == 30
    assert sum(1 for r in split if r.part == "test") == 6
    assert sum(1 for r in split if r.part == "test" and r.g is None) == 2
