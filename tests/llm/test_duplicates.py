import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tilth.llm import exact_duplicates, near_duplicates
from tilth.session import fresh_dir


def family(rng, base, generations):
    """Made-up texts that drift from a base by replaced words."""
    texts = [base]
    for _ in range(generations):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = []
    for size in (3, 6, 8, 12, 40, 150, 400):
        for _ in range(6):
            base = " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))
            texts += family(rng, base, rng.choice([0, 2, 12]))
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [f"{passage} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(25)) for _ in range(60)]
    texts += ["", "  \t ", None, None, "One Two", "one two", "one two three", "a b c d", "A B C D", texts[40], texts[40]]
    numbered = [(3 * i + 1, t) for i, t in enumerate(texts)]
    rng.shuffle(numbered)
    return [*numbered, numbered[0]]


def brute_force(rows, percent, n):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(sets[i]), find(i)) for i, _ in rows)


@pytest.mark.parametrize(("percent", "words"), [(85, 4), (80, 5)])
def test_groups_equal_brute_force(spark, rows, percent, words):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = near_duplicates.near_duplicate_groups(docs, percent, words).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, percent, words)


def test_blocks_find_links_between_groups(spark, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == brute_force(rows, 85, 4)


def test_one_of_each_group_stays_and_odd_rows_survive(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, "a"), (2, text + " more", "b"), (None, text, "c"), (4, None, "d"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "None"]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_exact_duplicates_equal_grouping(spark, rows):
    docs = spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string")
    index = exact_duplicates.DigestIndex(spark, fresh_dir(spark, "index"), buckets=4)
    groups = {}
    for i, text in [*rows, (None, "no id")]:
        groups.setdefault(text or "", []).append(i)
    for row in exact_duplicates.find_duplicates(docs, index).collect():
        own = next((t, g) for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == row.text_sha256)
        assert row.group_size == len(own[1])
        assert row.keep_id == max((i for i in own[1] if i is not None), default=None)
        assert row.kept == (row.doc_id == row.keep_id)


def test_later_batches_lose_to_the_index(spark):
    path = fresh_dir(spark, "index")
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    first = exact_duplicates.DigestIndex(spark, path, buckets=4)
    exact_duplicates.find_duplicates(batch((1, "a"), (2, "a"), (3, "b")), first)
    again = exact_duplicates.DigestIndex(spark, path, buckets=4)
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_duplicates.find_duplicates(batch((7, "a"), (8, "c")), again).collect()}
    assert found == {7: (2, False), 8: (8, True)}
    assert again.read().count() == 3


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, keep_id long")
    index = exact_duplicates.DigestIndex(spark, fresh_dir(spark, "index"), buckets=4)
    kept = exact_duplicates.drop_duplicates(docs, index)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_similar_sets_give_few_links():
    """200 similar sets that nothing ties yet need 199 links, however many pairs they form."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:k] + [f"new{i}"] + base[k + 1 :]) for i, k in ((i, rng.randrange(50, 60)) for i in range(200))]
    owner, shingles = near_duplicates.shingle_sets(texts)
    _, ids = near_duplicates.set_ids(owner, shingles, len(texts))
    packed = [np.ascontiguousarray(shingles[owner == i]).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for i in range(len(texts))]
    both = pa.table({"asks": [True] * 200 + [False] * 200, "set_id": np.r_[ids, ids], "group": np.r_[ids, ids], "shingles": packed * 2})
    links = near_duplicates._block_links(both, near_duplicates.Threshold(60))
    assert len(links) == 199
    reached, left = {int(ids[0])}, links.tolist()
    for _ in links:
        reached |= {x for pair in left if set(pair) & reached for x in pair}
    assert reached == set(ids.tolist())


def test_reopened_index_keeps_its_buckets(spark):
    place = fresh_dir(spark, "index")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    first = exact_duplicates.DigestIndex(spark, place, buckets=4)
    assert exact_duplicates.find_duplicates(docs, first).where("kept").count() == 40
    first.close()
    again = exact_duplicates.DigestIndex(spark, place)
    later = docs.selectExpr("doc_id + 100 as doc_id", "text")
    assert again.buckets == 4
    assert exact_duplicates.find_duplicates(later, again).where("kept").count() == 0
