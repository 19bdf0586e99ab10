"""Near duplicates: groups of documents linked by the Jaccard similarity of
their word n-grams, exactly.

Every document's set of n-grams is folded into a parity sketch: the n-grams fall
into parts, and each part holds the XOR of their hashes.  One n-gram that only
one of two documents has changes one part, so similar documents must agree in
some parts; how many n-grams may differ follows from size and threshold.  Parts
are joined within bands of like size.

Documents that agree in a part form a bucket, however large.  They are compared
with one pivot of it first.  Those that no pivot ties to their bucket's group are
then compared with the others in blocks, within tasks, so neither pairs nor whole
buckets are ever gathered, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.neighbours import by_group
from tilth.session import fresh_dir, read_table, ship_package

#: Words of a shingle, and the similarity in percent at which documents link.
WORDS, PERCENT = 4, 85
#: Bands of set sizes grow by this factor.
BAND = 1.35
#: Parts of a sketch over those that must be compared; the rest lets each set
#: leave out its parts of fewest n-grams, which tell least.
SPARE = 1.5
#: Up to so many ids (16 bytes each) are sent to every task instead of shuffling texts.
SENT_IDS = 1_000_000
#: Counters of how common shingles are, and rows they travel in.
COUNTERS, ROWS_OF_COUNTERS = 1 << 18, 64
#: Sets on each side of a block in which all are compared.
BLOCK = 256
#: Tasks over which the members of one pivot are spread.
SALTS = 32
#: Characters handled at a time.
CHARS = 1_000_000

U64 = np.uint64
_MULTIPLIER, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTES = mixed(np.arange(1, 257, dtype=U64))


def shingle_sets(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Owner (index of the text) and 64-bit hash of every distinct shingle, in order.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than a shingle has its whole sequence as one.
    """
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    begins = np.cumsum([0, *(len(d) + 1 for d in data)])
    raw = np.frombuffer(b"\n".join([*data, b""]), dtype=np.uint8)
    raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    change = np.flatnonzero(np.diff(np.r_[True, blank].view(np.int8)))
    starts, ends = change[::2], change[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=U64)
    with np.errstate(over="ignore"):
        factor = np.full(len(raw), _MULTIPLIER, dtype=U64)
        factor[0] = 1
        total = np.r_[U64(0), np.cumsum(_BYTES[raw] * np.cumprod(factor), dtype=U64)]
        factor[1:] = U64(_INVERSE)
        word = mixed((total[ends] - total[starts]) * np.cumprod(factor)[starts] + (ends - starts).astype(U64))
        owner = np.searchsorted(begins, starts, side="right") - 1
        counts = np.bincount(owner, minlength=len(texts))
        first = np.cumsum(counts) - counts
        # Shingles start where enough words of the same text follow; short texts have one.
        place = np.arange(len(word)) - first[owner]
        at = np.flatnonzero(place <= np.maximum(counts[owner] - words, 0))
        length = np.minimum(counts[owner[at]], words)
        shingle = length.astype(U64)
        for k in range(words):
            more = k < length
            shingle[more] = mixed(shingle[more] * U64(_MULTIPLIER) + word[at[more] + k])
    owner = owner[at]
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])]
    return owner[new], shingle[new]


def set_ids(owner: np.ndarray, shingles: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit id of each text's set; equal sets have equal ids."""
    sizes = np.bincount(owner, minlength=texts)
    ids = np.zeros(texts, dtype=U64)
    some = np.flatnonzero(sizes)
    if len(some):
        with np.errstate(over="ignore"):
            sums = np.add.reduceat(mixed(shingles ^ U64(_MULTIPLIER)), np.r_[0, np.cumsum(sizes[some])[:-1]])
            ids[some] = mixed(sums + sizes[some].astype(U64))
    return sizes, ids.view(np.int64)


@dataclass(frozen=True)
class Threshold:
    """What a least similarity in percent allows sets of a given size."""

    percent: int = PERCENT

    def differences(self, size: np.ndarray | int) -> np.ndarray | int:
        """Most elements in which a set of this size and a similar one differ."""
        return (100 - self.percent) * size // self.percent

    def bands(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A set's own band, and whether smaller partners lie in the band below."""
        starts = self._starts(int(size.max(initial=1)))
        band = np.searchsorted(starts, size, side="right") - 1
        return band, -(-self.percent * size // 100) < starts[band]

    def parts(self, band: int) -> int:
        """Parts of the sketches that meet in a band."""
        largest = (self._starts(band=band + 1)[band + 1] - 1) * 100 // self.percent
        return int(np.ceil(SPARE * (self.differences(int(largest)) + 1)))

    @staticmethod
    def _starts(size: int = 0, band: int = 0) -> np.ndarray:
        """First size of each band."""
        starts = [1]
        while starts[-1] <= size or len(starts) <= band + 1:
            starts.append(max(starts[-1] + 1, int(np.ceil(starts[-1] * BAND))))
        return np.array(starts)


def rarity(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """From 0 (very common) to 15: how rare each shingle is, by powers of two of
    the mean counter."""
    over = common[(shingles >> U64(20)) % U64(len(common))] / max(1.0, common.mean())
    return (15 - np.clip(np.log2(np.maximum(over, 1)), 0, 15)).astype(U64)


def sketch_keys(owner: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, threshold: Threshold, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts by which each set finds all similar ones.

    Two sets within the threshold differ in at most ``differences`` parts.  Each
    gives that many keys and one more, those of its most telling parts: with the
    rarest shingle, then with most shingles.  Equal parts are equally telling, so
    the most telling part that two similar sets share is among both's.
    """
    rare = rarity(shingles, common)
    band, below = threshold.bands(sizes)
    able = threshold.differences(sizes) > 0
    first = np.cumsum(sizes) - sizes
    owners, keys = [], []
    for b in np.unique(np.r_[band[able], band[able & below] - 1]):
        chosen = np.flatnonzero(able & ((band == b) | (below & (band == b + 1))))
        parts = threshold.parts(int(b))
        for some in np.array_split(chosen, max(1, len(chosen) * parts // 4_000_000)):
            rows = np.repeat(np.arange(len(some)), sizes[some])
            at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some]) + np.repeat(first[some], sizes[some])
            own, own_rarity = shingles[at], rare[at]
            cell = rows * parts + (own % U64(parts)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            cell, own, own_rarity = cell[order], own[order], own_rarity[order]
            start = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            sketch = np.zeros(len(some) * parts, dtype=U64)
            filled = np.zeros(len(some) * parts, dtype=U64)
            rarest = np.zeros(len(some) * parts, dtype=U64)
            sketch[cell[start]] = np.bitwise_xor.reduceat(mixed(own), start)
            filled[cell[start]] = np.diff(np.r_[start, len(cell)])
            rarest[cell[start]] = np.maximum.reduceat(own_rarity, start)
            with np.errstate(over="ignore"):
                part = np.tile(np.arange(parts, dtype=U64), len(some)) + U64(int(b) << 32)
                key = mixed(sketch + mixed(part * U64(_MULTIPLIER) + filled))
            rank = (rarest << U64(60) | np.minimum(filled, U64(255)) << U64(52) | key >> U64(12)).reshape(len(some), parts)
            telling = np.argsort(rank, axis=1)[:, ::-1]
            wanted = np.arange(parts) < (threshold.differences(sizes[some]) + 1)[:, None]
            keys.append(np.take_along_axis(key.reshape(len(some), parts), telling, axis=1)[wanted])
            owners.append(np.repeat(some, wanted.sum(axis=1)))
    if not owners:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(owners), np.concatenate(keys).view(np.int64)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts (last column) have about ``CHARS`` bytes."""
    sizes = np.array([len(x) for x in batch.column(batch.num_columns - 1).to_pylist()])
    portion = np.cumsum(sizes) // CHARS
    for start, end in zip(np.r_[0, np.flatnonzero(np.diff(portion)) + 1], np.r_[np.flatnonzero(np.diff(portion)) + 1, len(sizes)], strict=True):
        if end > start:
            yield batch.slice(int(start), int(end - start))


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def _read(df: DataFrame, label: str) -> DataFrame:
    place = fresh_dir(df.sparkSession, label)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def describe(docs: DataFrame, words: int = WORDS) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, ``n_shingles`` and ``set_id`` of documents ``doc_id``, ``text``;
    and counters over all of them of how common shingles are."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ids = np.zeros(COUNTERS, dtype=np.int64), None
        for batch in batches:
            ids = batch.schema.field(0).type
            for part in _portions(batch):
                owner, shingles = shingle_sets(part.column(1).to_pylist(), words)
                sizes, sets = set_ids(owner, shingles, part.num_rows)
                new = np.zeros(len(sets), dtype=bool)
                new[np.unique(sets, return_index=True)[1]] = True
                common += np.bincount(((shingles[new[owner]] >> U64(20)) % U64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                none = pa.nulls(part.num_rows)
                yield _batch(doc_id=part.column(0), n_shingles=sizes, set_id=sets, part=none.cast(pa.int32()), counts=none.cast(pa.binary()))
        if ids is not None:
            none = pa.nulls(ROWS_OF_COUNTERS)
            counts = [c.astype(np.int32).tobytes() for c in np.split(common, ROWS_OF_COUNTERS)]
            yield _batch(doc_id=none.cast(ids), n_shingles=none.cast(pa.int64()), set_id=none.cast(pa.int64()), part=np.arange(ROWS_OF_COUNTERS, dtype=np.int32), counts=pa.array(counts, type=pa.binary()))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, dtype=np.int32).astype(np.int64)
        yield _batch(part=np.array(list(total), dtype=np.int32), counts=pa.array([c.tobytes() for c in total.values()], type=pa.binary()))

    found = _read(docs.mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, part int, counts binary"), "described")
    summed = found.where("part is not null").select("part", "counts").repartition("part").mapInArrow(add, "part int, counts binary").collect()
    common = np.zeros((ROWS_OF_COUNTERS, COUNTERS // ROWS_OF_COUNTERS), dtype=np.int64)
    for part, counts in summed:
        common[part] = np.frombuffer(counts, dtype=np.int64)
    return found.where("part is null").drop("part", "counts"), common.reshape(-1)


def buckets(docs: DataFrame, common: np.ndarray, threshold: Threshold, words: int = WORDS) -> DataFrame:
    """``pivot`` and ``member`` for every set that shares a key with others; the
    pivot is the smallest set id with that key."""
    counters = docs.sparkSession.sparkContext.broadcast(common)

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)  # copies within a task give their keys once
        for batch in batches:
            for part in _portions(batch):
                owner, shingles = shingle_sets(part.column(1).to_pylist(), words)
                sizes, ids = set_ids(owner, shingles, part.num_rows)
                new = np.zeros(len(ids), dtype=bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= ~np.isin(ids, seen)
                seen = np.r_[seen, ids[new]]
                kept = new[owner]
                owners, keys = sketch_keys(owner[kept], shingles[kept], np.where(new, sizes, 0), threshold, counters.value)
                yield _batch(key=keys, member=ids[owners])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, pivot, last = None, 0, 0
        for batch in batches:
            keys, members = (c.to_numpy() for c in batch.columns)
            if not len(keys):
                continue
            begins = np.r_[keys[0] != last_key or last_key is None, keys[1:] != keys[:-1]]
            again = ~begins & (members == np.r_[last, members[:-1]])
            leader = np.r_[pivot, members[begins]][np.cumsum(begins)]
            good = ~begins & ~again & (members != leader)
            yield _batch(pivot=leader[good], member=members[good])
            last_key, pivot, last = keys[-1], leader[-1], members[-1]

    keyed = docs.mapInArrow(spell, "key long, member long")
    return keyed.repartition("key").sortWithinPartitions("key", "member").mapInArrow(meet, "pivot long, member long")


def sets_of(needed: DataFrame, docs: DataFrame, described: DataFrame, words: int = WORDS) -> DataFrame:
    """``set_id`` and ``shingles``, six bytes each and sorted, of the sets named."""
    holders = _read(needed.join(described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set_id"), "holders")
    few = holders.count() <= SENT_IDS

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                owner, shingles = shingle_sets(part.column(1).to_pylist(), words)
                sizes, ids = set_ids(owner, shingles, part.num_rows)
                # Six bytes tell a set's few thousand elements apart.
                packed = np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8)[:, 2:]
                ends = np.cumsum(sizes)
                own = ids == part.column(0).to_numpy()  # ids may repeat with other texts
                data = [packed[e - n : e].tobytes() for e, n in zip(ends[own], sizes[own], strict=True)]
                yield _batch(set_id=ids[own], shingles=pa.array(data, type=pa.binary()))

    texts = docs.join(F.broadcast(holders) if few else holders, "doc_id").select("set_id", "text")
    return _read(texts.mapInArrow(spell, "set_id long, shingles binary"), "sets")


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6).astype(np.int64) @ (1 << np.arange(0, 48, 8))


def with_pivots(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """``pivot``, ``member`` and whether they are ``similar``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                both = _numbers(x + y)
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                similar.append(100 * common >= threshold.percent * (len(both) - common))
            yield _batch(pivot=batch.column(0), member=batch.column(1), similar=pa.array(similar, type=pa.bool_()))

    side = lambda name, data: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(data))
    full = pairs.join(side("member", "x"), "member").join(side("pivot", "y"), "pivot")
    return full.select("pivot", "member", "x", "y").mapInArrow(compare, "pivot long, member long, similar boolean")


def in_blocks(members: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Links ``a``, ``b`` between groups that pivots did not show.

    ``members`` has ``pivot``, ``member``, its ``group`` and whether it is
    ``apart`` from the pivot's.  Members apart meet all others of their pivot, in
    blocks of at most about ``BLOCK`` by ``BLOCK``.
    """
    slices = members.groupBy("pivot").agg(
        F.ceil(F.count_if("apart") / BLOCK).cast("int").alias("rows"), F.ceil(F.count("*") / BLOCK).cast("int").alias("columns"), F.count("*").alias("n")
    )
    # A pivot with many members meets them in several tasks.
    salt = F.pmod(F.xxhash64("member"), F.lit(SALTS)).cast("int")
    spread = slices.where("rows > 0 and n > 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    cut = members.withColumn("salt", salt).join(spread, ["pivot", "salt"]).drop("salt")
    own = lambda n: F.pmod(F.xxhash64("member"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    down = cut.where("apart").withColumn("i", own("rows")).withColumn("j", every("columns")).withColumn("asks", F.lit(True))
    across = cut.withColumn("j", own("columns")).withColumn("i", every("rows")).withColumn("asks", F.lit(False))
    placed = down.unionByName(across).select(F.xxhash64("pivot", "i", "j").alias("block"), "asks", F.col("member").alias("set_id"), "group")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_group(batches, "block", 2_000):
            blocks = block.column("block").to_numpy()
            begins = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
            for start, end in zip(begins, np.r_[begins[1:], len(blocks)], strict=True):
                links = _block_links(block.slice(start, end - start), threshold)
                if len(links):
                    yield _batch(a=links[:, 0], b=links[:, 1])

    full = placed.join(sets, "set_id").select("block", "asks", "set_id", "group", "shingles")
    return full.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def _block_links(block: pa.Table, threshold: Threshold) -> np.ndarray:
    """Links between groups with similar sets, as few as tie these groups together."""
    asks, groups = (block.column(c).to_numpy() for c in ("asks", "group"))
    asks = asks.astype(bool)
    names, group = np.unique(groups, return_inverse=True)
    if len(names) < 2:
        return np.zeros((0, 2), dtype=np.int64)
    data = block.column("shingles").to_pylist()
    sizes = np.array([len(x) // 6 for x in data])
    _, numbers = np.unique(_numbers(b"".join(data)), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    met = np.flatnonzero(~asks)
    elements = np.concatenate([numbers[first[i] : first[i] + sizes[i]] for i in met])
    starts = np.cumsum(sizes[met]) - sizes[met]
    inside = np.zeros(numbers.max() + 1, dtype=np.int64)
    links, tied = [], np.arange(len(names))  # groups with the same number are tied already
    for i in np.flatnonzero(asks):
        own = numbers[first[i] : first[i] + sizes[i]]
        inside[own] = 1
        common = np.add.reduceat(inside[elements], starts)
        inside[own] = 0
        similar = (100 * common >= threshold.percent * (sizes[i] + sizes[met] - common)) & (tied[group[met]] != tied[group[i]])
        for other in np.unique(tied[group[met[similar]]]):
            links.append((names[group[i]], names[other]))
            tied[tied == other] = tied[group[i]]
    return np.array(links, dtype=np.int64).reshape(-1, 2)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for the ends of ``a``, ``b``.

    Every round ties each node's larger neighbours to its smallest one and then
    each node to its smallest neighbour, until all hang directly on their root.
    """
    edges = _read(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a <> b")
        edges = _read(small.union(root.select("a", F.col("m").alias("b"))).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id that a
    document reaches over links; a link needs at least ``percent`` similarity.

    Null texts and texts without words have no shingles and link with nothing.
    Rows without an id are returned alone, with a null component.  Repeated rows
    are returned as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    threshold = Threshold(percent)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described, common = describe(docs, words)
    named = docs.where("doc_id is not null")
    pairs = _read(buckets(named, common, threshold, words).distinct(), "pairs")
    sets = sets_of(pairs.select(F.explode(F.array("pivot", "member")).alias("set_id")).distinct(), named, described, words)
    compared = _read(with_pivots(pairs, sets, threshold), "compared")
    groups = _read(components(compared.where("similar").select(F.col("pivot").alias("a"), F.col("member").alias("b"))), "groups")

    # Whoever no link ties to its pivot's group meets the others of the bucket.
    label = lambda df, node, name: df.join(groups.select(F.col("node").alias(node), F.col("root").alias(name)), node, "left").withColumn(name, F.coalesce(name, node))
    members = label(label(compared, "pivot", "pivot_group"), "member", "group").select("pivot", "member", "group", (F.col("group") != F.col("pivot_group")).alias("apart"))
    links = in_blocks(_read(members, "members"), sets, threshold)
    groups = _read(components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links)), "groups")

    smallest = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    labelled = smallest.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    roots = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    found = _read(labelled.join(roots, "root").select("set_id", "component_id"), "components")
    component = F.when(F.col("doc_id").isNull(), F.lit(None)).when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return described.join(found, "set_id", "left").select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The document with the smallest id of each group, columns unchanged; rows
    without an id and texts without words stay."""
    if docs.isEmpty():
        return docs
    drop = near_duplicate_groups(docs, percent, words).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(drop, "doc_id", "left_anti").select(*docs.columns)
