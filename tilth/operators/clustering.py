"""k-means clustering, assignment and the silhouette score.

Fitting uses MLlib (k-means|| seeding, tree-aggregated Lloyd steps); a final
exact Lloyd pass over the same points confirms the solution is stable, i.e.
every point's nearest centre is its own centre and every centre is its
cluster's mean.  Centres are then renumbered by ascending coordinates, since
MLlib's ids are arbitrary.

The silhouette under squared Euclidean distance needs no pairwise join: the
summed squared distance from ``p`` to cluster ``C`` is
``n_C |p|^2 - 2 p.S_C + Q_C`` with ``S_C`` the coordinate sums and ``Q_C`` the
summed squared norms, so two aggregate passes suffice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Centres:
    """Cluster centres ordered by id, with member counts."""

    coords: list[list[float]]
    sizes: list[int]
    names: tuple[str, ...]

    def table(self, spark) -> DataFrame:
        rows = [(i, *c, n) for i, (c, n) in enumerate(zip(self.coords, self.sizes))]
        cols = ", ".join([f"center_{n} double" for n in self.names])
        return spark.createDataFrame(rows, f"cluster int, {cols}, points bigint")


def _scores(names: Sequence[str], coords: list[list[float]]) -> list[Column]:
    """Per centre ``|c|^2 - 2 p.c``: the squared distance minus ``|p|^2``,
    which is the same for every centre, so the smallest score is the nearest
    centre.  Each coordinate appears once per centre."""
    out = []
    for c in coords:
        s = F.lit(float(sum(v * v for v in c)))
        for n, v in zip(names, c):
            s = s - F.lit(2.0 * float(v)) * F.col(n)
        out.append(s)
    return out


def nearest_centre(names: Sequence[str], coords: list[list[float]]) -> Column:
    """0-based id of the nearest centre (squared Euclidean), the smaller id on
    a tie."""
    arr = F.array(*_scores(names, coords))
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def _lloyd_step(
    points: DataFrame, names: Sequence[str], coords: list[list[float]], before: list[list[float]] | None
) -> tuple[list[list[float]], list[int], bool]:
    """Means and sizes of the clusters around ``coords``, and whether every point
    is still in the cluster that it had around ``before``."""
    own = nearest_centre(names, coords)
    moved = F.lit(1) if before is None else (own != nearest_centre(names, before)).cast("int")
    assigned = points.select(*names, own.alias("__c"), moved.alias("__moved"))
    aggs = [F.count(F.lit(1)).alias("__n"), F.max("__moved").alias("__moved"), *[F.avg(n).alias(n) for n in names]]
    by_id = {r["__c"]: r for r in assigned.groupBy("__c").agg(*aggs).collect()}
    new = [[by_id[i][n] for n in names] if i in by_id else list(c) for i, c in enumerate(coords)]
    sizes = [int(by_id[i]["__n"]) if i in by_id else 0 for i in range(len(coords))]
    return new, sizes, not any(r["__moved"] for r in by_id.values())


def fit_kmeans(
    points: DataFrame,
    names: Sequence[str] = ("x", "y"),
    k: int = 2,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    refine_iter: int = 1000,
) -> Centres:
    """Fit k-means and return stable, renumbered centres with their sizes.

    After MLlib's fit, exact steps follow until no point changes its cluster; it
    is an error if ``refine_iter`` of them are not enough.
    """
    vec = points.select(array_to_vector(F.array(*[F.col(n).cast("double") for n in names])).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(vec)
    coords = [[float(v) for v in c] for c in model.clusterCenters()]
    sizes: list[int] = []
    before = None
    for _ in range(refine_iter):
        means, sizes, stable = _lloyd_step(points, names, coords, before)
        before, coords = coords, means
        if stable:
            break
    else:
        raise RuntimeError(f"points still change clusters after {refine_iter} steps")
    order = sorted(range(len(coords)), key=lambda i: tuple(coords[i]))
    return Centres([coords[i] for i in order], [sizes[i] for i in order], tuple(names))


def assign_clusters(points: DataFrame, centres: Centres, out: str = "prediction") -> DataFrame:
    """Append the id of the nearest centre."""
    return points.withColumn(out, nearest_centre(centres.names, centres.coords))


def silhouette(assigned: DataFrame, names: Sequence[str] = ("x", "y"), cluster: str = "prediction") -> DataFrame:
    """Mean silhouette under squared Euclidean distance, one row.

    For a point of cluster A: a = summed squared distance to A / (n_A - 1),
    b = the smallest over other clusters C of summed distance / n_C, score
    (b - a) / max(a, b), or 0 when A has one member.  A single cluster is an
    error.
    """
    sq = None
    for n in names:
        sq = F.col(n) * F.col(n) if sq is None else sq + F.col(n) * F.col(n)
    stats = (
        assigned.groupBy(cluster)
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(f"s_{n}") for n in names], F.sum(sq).alias("q"))
        .collect()
    )
    if len(stats) < 2:
        raise ValueError("silhouette needs at least two clusters")
    sums = {}
    for r in stats:
        dot = None
        for n in names:
            t = F.col(n) * F.lit(float(r[f"s_{n}"]))
            dot = t if dot is None else dot + t
        sums[r[cluster]] = (int(r["n"]), F.lit(float(r["n"])) * sq - F.lit(2.0) * dot + F.lit(float(r["q"])))
    own_n = F.lit(None).cast("long")
    own_sum = F.lit(None).cast("double")
    for cid, (n, total) in sums.items():
        own_n = F.when(F.col(cluster) == cid, F.lit(n)).otherwise(own_n)
        own_sum = F.when(F.col(cluster) == cid, total).otherwise(own_sum)
    others = [F.when(F.col(cluster) != cid, total / F.lit(float(n))) for cid, (n, total) in sums.items()]
    a = own_sum / (own_n - 1)
    b = F.least(*others) if len(others) > 1 else others[0]
    score = F.when(own_n <= 1, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return assigned.agg(F.avg(score).alias("silhouette"))


def squared_distance(names: Sequence[str], coords: list[list[float]]) -> Column:
    """Squared Euclidean distance to the nearest of the centres."""
    to = [sum((F.col(n) - F.lit(float(v))) * (F.col(n) - F.lit(float(v))) for n, v in zip(names, c)) for c in coords]
    return F.least(*to) if len(to) > 1 else to[0]


def nested_kmeans(points: DataFrame, start: Centres, most: int, steps: int = 12) -> list[Centres]:
    """Centres for every number of clusters from that of ``start`` up to ``most``.

    Each fit begins with the centres of the one before and the point farthest from
    them, and moves on until no point changes its cluster or ``steps`` are done.
    Neither can raise the summed squared distance, so more clusters never cost more.
    Centres are in ascending order.
    """
    names, found = start.names, [start]
    while len(found[-1].coords) < most:
        coords = found[-1].coords
        distance = squared_distance(names, coords).alias("d")
        far = points.agg(F.max(F.struct(distance, *names)).alias("far")).first()["far"]
        coords, before = [*coords, [float(far[n]) for n in names]], None
        for _ in range(steps):
            means, sizes, stable = _lloyd_step(points, names, coords, before)
            before, coords = coords, means
            if stable:
                break
        order = sorted(range(len(coords)), key=lambda i: tuple(coords[i]))
        found.append(Centres([coords[i] for i in order], [sizes[i] for i in order], names))
    return found


    return assigned.agg(F.avg(score).alias("silhouette"))


def cluster_summary(assigned: DataFrame, centres: Centres, names: Sequence[str] = ("x", "y"), cluster: str = "prediction") -> DataFrame:
    """One row per cluster: id, centre, member count, k and the silhouette of
    the whole assignment."""
    spark = assigned.sparkSession
    score = silhouette(assigned, names, cluster).first()["silhouette"]
    return centres.table(spark).withColumn("k", F.lit(len(centres.coords))).withColumn("silhouette", F.lit(score))
