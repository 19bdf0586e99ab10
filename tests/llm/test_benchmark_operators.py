"""Search, decontamination and resampling against plain versions over made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from tilth.llm import decontamination, lexical_search, resampling

DOCS = "doc_id long, text string, lang string"
ITEMS = "item_id long, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(4)
    made = [(i, " ".join(rng.choice(["Über", "alpha", "beta", "x1", "y", "z"]) + str(rng.randrange(12)) for _ in range(rng.choice([1, 4, 10, 11, 25])))) for i in range(30)]
    return [*made, (30, None), (31, ""), (32, "?!"), (33, "alpha1"), (34, made[3][1]), (35, made[5][1] + "\n" + made[6][1]), (None, made[7][1])]


@pytest.fixture(scope="module")
def rows(items):
    rng = random.Random(5)
    texts = []
    for i in range(150):
        words = [rng.choice(["Über", "alpha", "beta", "x1", "y", "q"]) + str(rng.randrange(12)) for _ in range(rng.choice([0, 1, 5, 19, 20, 60]))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words) + 1), (rng.choice(items)[1] or "").upper().replace("Ü", "ü"))
        texts.append(rng.choice([" ", "-", ", "]).join(words))
    texts += [None, "", " .. ", "É é alpha1", "alpha1 " * 5000, *["beta3 x14 alpha1 common"] * 40]
    made = [(7 * i % 1009, t, "en") for i, t in enumerate(texts)]
    return [*made, made[4], made[9]]


def test_search_equals_scoring_every_document(spark, rows, items):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = lexical_search.search(docs, spark.createDataFrame(items, ITEMS))
    bags = [(i, Counter(terms(t))) for i, t, _ in rows]
    n_docs, size = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    holders = Counter(term for _, b in bags for term in b)
    expected = []
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n_docs // size
            weights = (math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if t in bag)
            scored.append((-sum(weights), i))
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:10], 1) if s < 0]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_search_in_parts_is_the_same(spark, rows, items, monkeypatch):
    docs, asked = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    whole = sorted(map(tuple, lexical_search.search(docs, asked).collect()), key=str)
    monkeypatch.setattr(lexical_search, "SENT_QUERIES", 15)
    assert sorted(map(tuple, lexical_search.search(docs, asked).collect()), key=str) == whole


def plain_hits(text, items, size):
    words, hit, found = terms(text), set(), set()
    for item, other in items:
        own = terms(other)
        for k in range(max(1, len(own) - size + 1)) if own else ():
            window = own[k : k + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {str(item)} if item is not None else set()
    return words, hit, sorted(found)


@pytest.mark.parametrize("sent", [decontamination.SENT_CHARS, 4000])
def test_passages_equal_a_plain_search(spark, rows, items, monkeypatch, sent):
    monkeypatch.setattr(decontamination, "SENT_CHARS", sent)
    rows = [r for r in rows if len(r[1] or "") < 10_000]
    found = decontamination.find_test_passages(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    expected = []
    for i, text, _ in rows:
        words, hit, named = plain_hits(text, items, 10)
        expected.append((i, len(words), len(hit), named))
    assert sorted(map(tuple, found.drop("spans").collect())) == sorted(expected)
    for row in found.collect():
        assert row.n_hit == sum(s.end - s.start for s in row.spans)


def test_removal_leaves_only_clean_words(spark, rows, items):
    rows = [(i, t, lang) for i, t, lang in rows if len(t or "") < 10_000]
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    left = decontamination.remove_test_passages(docs, tests)
    assert left.columns == docs.columns
    clean = [(i, t, lang) for i, t, lang in rows if not plain_hits(t, items, 10)[1]]
    expected = sorted((i, [w for k, w in enumerate(plain_hits(t, items, 10)[0]) if k not in plain_hits(t, items, 10)[1]]) for i, t, _ in rows)
    assert sorted((r.doc_id, terms(r.text)) for r in left.collect()) == expected
    untouched = Counter(map(tuple, left.collect()))
    assert all(untouched[row] for row in clean)
    whole = decontamination.remove_test_passages(docs, tests, whole_documents=True)
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(clean, key=str)


def draw(rows, items, longest, percent, least, buckets, seed):
    def features(text):
        words = terms(text)
        return [zlib.crc32(" ".join(words[k : k + n]).encode()) % buckets for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    corpus, target = (Counter(f for row in table for f in features(row[1])) for table in (rows, items))
    s_all, t_all = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    scored = []
    for i, text, _ in rows:
        own = features(text)
        weight = sum(math.floor(1000 * math.log((target[f] + 1) * s_all / ((corpus[f] + 1) * t_all))) for f in own)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(terms(text)) >= least))
    able = sorted((-s[3], s[0]) for s in scored if s[4])
    return scored, able[: percent * len(able) // 100]


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_equal_a_plain_draw(spark, rows, items, longest):
    rows = [r for n, r in enumerate(rows) if n < 150 or r[0] not in {o[0] for o in rows[:150]}]
    found = resampling.importance_ranks(spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(items, ITEMS), percent=30, least_words=5, longest=longest)
    scored, drawn = draw(rows, items, longest, 30, 5, resampling.BUCKETS, resampling.SEED)
    ranks = {i: rank for rank, (_, i) in enumerate(drawn, 1)}
    assert len(drawn) > 20
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((i, n, w, s, ranks.get(i)) for i, n, w, s, _ in scored), key=str)


def test_resampling_keeps_columns_and_extra_names(spark, rows, items):
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "weight")
    kept = resampling.resample(docs, spark.createDataFrame(items, ITEMS), percent=50)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()


def test_empty_tables(spark, rows, items):
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    for docs_, tests_ in ((docs.limit(0), tests), (docs, tests.limit(0)), (docs.limit(0), tests.limit(0))):
        assert lexical_search.search(docs_, tests_).count() == 0
        found = decontamination.find_test_passages(docs_, tests_)
        assert found.count() == docs_.count() and found.where("n_hit > 0").count() == 0
        assert resampling.importance_ranks(docs_, tests_).count() == docs_.count()
