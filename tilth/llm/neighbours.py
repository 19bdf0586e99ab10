"""Approximate nearest neighbours by largest inner product.

An index is a graph that links each vector with near ones.  It starts from blocks
of vectors that fall on the same sides of random planes and is improved by
NN-descent: neighbours of a common vector are introduced to each other, and each
keeps the nearest it has met.  A query walks the graph greedily from its own
place.  Each step of building and searching is a few joins over the whole table.

Graph work uses vectors rounded to one byte a component; what is found is ranked
by exact products of the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.session import fresh_dir, read_table, ship_package

NEIGHBOURS = 20
#: Links kept per vector, and links from others that are followed backwards.
LINKS, BACK_LINKS = 28, 20
BLOCK, PLANTINGS = 256, 4
#: Neighbours that one introduction round may suggest to a vector at one place.
SUGGESTIONS = 10
DESCENTS = 6
#: Search: candidates kept per query, places visited per step, steps.
BEAM, STRIDE, STEPS = 384, 64, 7

LONG, FLOAT = np.dtype("<i8"), np.dtype("<f4")


def _written(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table in the shared folder, so no later step repeats this one."""
    place = fresh_dir(df.sparkSession, label)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def pack(vectors: np.ndarray) -> np.ndarray:
    """Rounded vectors: per row four bytes of scale and one byte per component."""
    scale = (np.abs(vectors).max(axis=1) / 127).astype(FLOAT)
    rounded = np.rint(vectors / scale[:, None]).astype(np.int8)
    return np.concatenate([scale[:, None].view(np.uint8).reshape(len(vectors), 4), rounded.view(np.uint8)], axis=1)


def unpack(packed: np.ndarray) -> np.ndarray:
    """Inverse of :func:`pack` over the last axis."""
    scale = np.ascontiguousarray(packed[..., :4]).view(FLOAT)
    return np.ascontiguousarray(packed[..., 4:]).view(np.int8).astype(FLOAT) * scale


def _bytes(column: pa.Array) -> np.ndarray:
    """Equal-length binary values as rows of a matrix."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]].reshape(len(column), -1) if len(column) else np.zeros((0, 4), dtype=np.uint8)


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def by_group(batches: Iterable[pa.RecordBatch], key: str, most: int = 20_000) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never part a key."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for start in range(0, whole.num_rows, most):
            batch = whole.slice(start, most)
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(keys, keys[-1], side="left"))
            if cut or (held and held[-1].column(key)[-1].as_py() != keys[-1]):
                table = pa.Table.from_batches([*held, batch.slice(0, cut)])
                if table.num_rows:
                    yield table.combine_chunks()
                held = []
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _gathered(df: DataFrame, key: str, work: Callable, schema: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(work, schema)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted keys, each row's group number, and its place in the group."""
    distinct, start, group = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, group, np.arange(len(keys)) - start[group]


PAIRS = "a long, b long, nearness float"


def _pairs(a: np.ndarray, b: np.ndarray, nearness: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(nearness.astype(np.float32))], ["a", "b", "nearness"])


def _best(products: np.ndarray, ids: np.ndarray, floor: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """For each row of each group its best partners above its floor."""
    groups, size, _ = products.shape
    most = min(most, size)
    if most < size:
        at = np.argpartition(-products, most - 1, axis=2)[:, :, :most]
    else:
        at = np.broadcast_to(np.arange(size), products.shape)
    found = np.take_along_axis(products, at, axis=2)
    good = found > floor[:, :, None]
    g, r, _ = np.nonzero(good)
    return ids[g, r], ids[g, at[good]], found[good]


def nearest_of(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest distinct partners ``b`` of every ``a``."""

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "a", 200_000):
            a, b, near = (table.column(c).to_numpy() for c in ("a", "b", "nearness"))
            order = np.lexsort((b, -near, a))
            a, b, near = a[order], b[order], near[order]
            _, first = np.unique(np.stack([a, b], axis=1), axis=0, return_index=True)
            first.sort()
            a, b, near = a[first], b[first], near[first]
            top = _places(a)[2] < most
            yield _pairs(a[top], b[top], near[top])

    return _gathered(pairs, "a", choose, PAIRS)


def plant(vectors: DataFrame, width: int, seed: int = 11) -> DataFrame:
    """First links: best partners within blocks of ``BLOCK`` vectors that fall on
    the same sides of random planes, several times over."""
    planes = np.random.default_rng(seed).normal(size=(PLANTINGS, width, 20)).astype(FLOAT)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = unpack(_bytes(batch.column("v"))) @ planes > 0
            for t, own in enumerate(sides):
                code = own @ (1 << np.arange(19, -1, -1)) + (t << 20)
                yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), batch.column("id"), batch.column("v")], ["place", "id", "v"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                ids, v = part.column("id").to_numpy(), unpack(_bytes(part.column("v")))
                products = v @ v.T
                products[ids[:, None] == ids[None, :]] = -np.inf
                yield _pairs(*_best(products[None], ids[None], np.full((1, len(ids)), -np.inf), LINKS // 2))

    placed = vectors.mapInArrow(place, "place long, id long, v binary")
    return nearest_of(placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").mapInArrow(link, PAIRS), LINKS)


def _meetings(links: DataFrame, vectors: DataFrame) -> DataFrame:
    """Who meets at each vector ``w``: those it links to, and a share of those that
    link to it, with their rounded vectors and the nearness they must beat."""
    popular = links.groupBy("b").agg(F.count("*").alias("fans"))
    chance = F.pmod(F.xxhash64("a", "b"), F.lit(1_000_003)) / 1_000_003
    back = links.join(popular, "b").where(chance * F.col("fans") < BACK_LINKS).select(F.col("b").alias("w"), F.col("a").alias("m"))
    met = links.select(F.col("a").alias("w"), F.col("b").alias("m")).union(back)
    floors = links.groupBy(F.col("a").alias("id")).agg(F.min("nearness").alias("floor"), F.count("*").alias("n"))
    known = vectors.join(floors, "id", "left").select(F.col("id").alias("m"), "v", F.when(F.col("n") >= LINKS, F.col("floor")).otherwise(F.lit(-3e38)).cast("float").alias("floor"))
    return met.join(known, "m")


def descend(links: DataFrame, vectors: DataFrame) -> DataFrame:
    """One round of introductions."""

    def introduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "w"):
            distinct, group, place = _places(table.column("w").to_numpy())
            v = unpack(_bytes(table.column("v").chunk(0)))
            size = int(place.max()) + 1
            ids = np.full((len(distinct), size), -1, dtype=np.int64)
            full = np.zeros((len(distinct), size, v.shape[1]), dtype=FLOAT)
            floor = np.full((len(distinct), size), np.inf, dtype=FLOAT)
            m = table.column("m").to_numpy()
            ids[group, place], full[group, place], floor[group, place] = m, v, table.column("floor").to_numpy()
            for start in range(0, len(distinct), 256):
                own, some = ids[start : start + 256], full[start : start + 256]
                products = some @ some.transpose(0, 2, 1)
                products[(own[:, :, None] == own[:, None, :]) | (own[:, None, :] < 0)] = -np.inf
                yield _pairs(*_best(products, own, floor[start : start + 256], SUGGESTIONS))

    suggested = _gathered(_meetings(links, vectors), "w", introduce, PAIRS)
    return nearest_of(links.union(suggested), LINKS)


def build_graph(vectors: DataFrame, width: int, descents: int = DESCENTS) -> DataFrame:
    """Links ``a``, ``b``, ``nearness`` between vectors ``id``, ``v``."""
    links = _written(plant(vectors, width), "links")
    for _ in range(descents):
        links = _written(descend(links, vectors), "links")
    return links


STATE = "q long, v binary, ids binary, near binary, seen binary"


def search(queries: DataFrame, links: DataFrame, vectors: DataFrame, beam: int = BEAM, stride: int = STRIDE, steps: int = STEPS) -> DataFrame:
    """The ``beam`` best candidates found for each query ``id``, ``v``, as ``q``, ``b``.

    In each step a query visits its best candidates not visited before and meets
    all they are linked with.
    """

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "w"):
            w, starts = np.unique(table.column("w").to_numpy(), return_index=True)
            m, v = table.column("m").to_numpy(), _bytes(table.column("v").chunk(0))
            ends = np.r_[starts[1:], len(m)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(w), pa.array([m[s:e].tobytes() for s, e in zip(starts, ends)], type=pa.binary()), pa.array([v[s:e].tobytes() for s, e in zip(starts, ends)], type=pa.binary())],
                ["w", "m", "mv"],
            )

    around = _written(_gathered(_meetings(links, vectors).select("w", "m", "v"), "w", spread, "w long, m binary, mv binary"), "surroundings")

    def visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, v, ids, near, seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, near, seen = np.frombuffer(ids, LONG), np.frombuffer(near, FLOAT), np.frombuffer(seen, np.bool_)
                to = ids[~seen][:stride]
                floor = float(near[-1]) if len(near) >= beam else -3e38
                if len(to):
                    yield pa.RecordBatch.from_arrays([pa.array(to), pa.array([q] * len(to)), pa.array([v] * len(to), type=pa.binary()), pa.array([floor] * len(to), type=pa.float32())], ["w", "q", "v", "floor"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for q, v, floor, m, mv in zip(*(batch.column(c).to_pylist() for c in ("q", "v", "floor", "m", "mv")), strict=True):
                ids = np.frombuffer(m, LONG)
                near = unpack(np.frombuffer(mv, np.uint8).reshape(len(ids), -1)) @ unpack(np.frombuffer(v, np.uint8))
                good = (near > floor) & (ids != q)
                out.append((q, ids[good].tobytes(), near[good].astype(FLOAT).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], type=t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["q", "ids", "near"])

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, "q", 2_000):
            rows: dict[int, list] = {}
            for q, *rest in zip(*(table.column(c).to_pylist() for c in ("q", "v", "ids", "near", "seen")), strict=True):
                rows.setdefault(q, []).append(rest)
            out = []
            for q, found in rows.items():
                own = next(r for r in found if r[0] is not None)
                before = np.frombuffer(own[1], LONG)
                visited = np.frombuffer(own[3], np.bool_).copy()
                visited[np.flatnonzero(~visited)[:stride]] = True
                ids = np.concatenate([before, *(np.frombuffer(r[1], LONG) for r in found if r is not own)])
                near = np.concatenate([np.frombuffer(own[2], FLOAT), *(np.frombuffer(r[2], FLOAT) for r in found if r is not own)])
                seen = np.r_[visited, np.zeros(len(ids) - len(before), dtype=bool)]
                _, first = np.unique(ids, return_index=True)
                best = first[np.lexsort((ids[first], -near[first]))][:beam]
                out.append((q, own[0], ids[best].tobytes(), near[best].tobytes(), seen[best].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], type=pa.int64() if i == 0 else pa.binary()) for i in range(5)], ["q", "v", "ids", "near", "seen"])

    def begin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            columns = [_binary(ids.reshape(-1, 1)), _binary(np.full((len(ids), 1), -3e38, FLOAT)), _binary(np.zeros((len(ids), 1), bool))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), *columns], ["q", "v", "ids", "near", "seen"])

    def unfold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.frombuffer(x, LONG) for x in batch.column("ids").to_pylist()]
            if lists:
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("q").to_numpy(), [len(x) for x in lists])), pa.array(np.concatenate(lists))], ["q", "b"])

    state = queries.select("id", "v").mapInArrow(begin, STATE)
    for _ in range(steps):
        state = _written(state, "search")
        met = state.mapInArrow(visits, "w long, q long, v binary, floor float").join(around, "w").select("q", "v", "floor", "m", "mv").mapInArrow(meet, "q long, ids binary, near binary")
        nothing = F.lit(None).cast("binary")
        state = _gathered(state.union(met.select("q", nothing.alias("v"), "ids", "near", nothing.alias("seen"))), "q", settle, STATE)
    return state.mapInArrow(unfold, "q long, b long").where("q <> b")


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, not-a-number or infinite component, not all zero."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding", descents: int = DESCENTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``k`` nearest rows found
    for each row that ``is_query`` names.

    Vectors that are null, zero or hold a null or non-finite component, rows
    without an id and vectors of another length than most take no part.  Equal
    vectors share one place in the graph, so any number of copies is found; ties
    go to the smaller id, and a repeated row counts once.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("x")))
    widths = rows.groupBy(F.size("x").alias("w")).count().orderBy(F.desc("count"), "w").limit(1).collect()
    width = widths[0][0] if widths else 1
    rows = rows.where(F.size("x") == width)

    # Of equal vectors only the first k + 1 can be anyone's neighbours.
    first = Window.partitionBy("x").orderBy("id")
    members = rows.select("id", "x").distinct().withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    members = _written(members.withColumn("place", F.min("id").over(Window.partitionBy("x"))), "members")

    def rounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), _binary(pack(x))], ["id", "v"])

    vectors = _written(members.where("nth = 1").select("id", "x").mapInArrow(rounded, "id long, v binary"), "vectors")
    asking = _written(rows.where("asks").select("id", "x").distinct().join(members.where("nth = 1").select("x", "place"), "x"), "queries")
    places = asking.select(F.col("place").alias("id")).distinct()
    links = build_graph(vectors, width, descents)
    found = search(vectors.join(places, "id", "left_semi"), links, vectors)
    own = places.select(F.col("id").alias("q"), F.col("id").alias("b"))

    product = F.aggregate(F.zip_with("qx", "x", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = (
        found.union(own)
        .join(asking.select(F.col("place").alias("q"), F.col("id").alias("query_id"), F.col("x").alias("qx")), "q")
        .join(members.select(F.col("place").alias("b"), F.col("id").alias("vec_id"), "x"), "b")
        .where("query_id <> vec_id")
        .select("query_id", "vec_id", product.alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, searched among all."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
