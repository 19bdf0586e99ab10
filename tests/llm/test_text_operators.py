import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tilth.llm import labelled, main_text, mixing, personal_data, quality, token_counts, toxicity

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits or "1"),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), order, kind, m.end()))
    return [(s, k, e) for s, _, k, e in sorted(found)]


def test_fixed_forms_equal_plain_expressions(spark):
    # Made-up pieces; none of the addresses and numbers is anyone's.
    pieces = ["a@b.c", ".", "_d@e.ff", "1", "4242 4242 4242 4242", "+1 (555) 010-9999", " ", "é", "😀", "-", "192.168.1.256", "10.0.0.1", "%", "@", "a", "7", "..", "0012.1.2.3", "+44", "--"]
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 30)))) for i in range(1500)]
    rows += [(-1, None), (-2, ""), (-3, "1 " * 5000), (-4, "4242424242424242" * 300), (-5, "x@" + "b." * 5000 + "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        found = [(s.start, s.kind, s.end) for s in row.spans if s.kind != "other"]
        expected = plain_spans(dict(rows)[row.doc_id])
        assert found == expected
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for _, k, _ in expected) for kind in FORMS]


def test_context_reveals_identifiers_without_a_form(spark):
    # Made-up keys: known ones teach the announcing word, the last looks like nothing.
    rows = [(i, f"text secret={random.Random(i).randrange(16**20):020x}a more") for i in range(8)]
    rows += [(100, "so secret=tiny77 ends"), (101, "see figure: plate77 here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[100] == [(10, "other", 16)]
    assert found[101] == []


def test_words_before_known_entities_become_patterns(spark):
    # Made-up numbers and addresses: some have a known form, and tell what follows the same words.
    rng = random.Random(5)
    rows = [(i, f"Your customer number {rng.randrange(16**18):018x}a7 is set") for i in range(6)]
    rows += [(i, f"on day {i} reach us at user{i}@mail.example or at 10{i}.500km") for i in range(10, 20)]
    rows += [(i, f"meet in room number {i}b-{i}") for i in range(2000, 2006)]
    rows += [(100, "the customer number K1234567. Thanks"), (101, 'CUSTOMER  Number "K7654321"'), (102, "the room number K1234568, at 2024-05-06"), (103, None), (104, "")]
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100] == [(20, "other", 28)]
    assert found[101] == [(18, "other", 26)]
    assert found[102] == found[103] == found[104] == found[2000] == []
    assert all([kind for _, kind, _ in found[i]] == ["email"] for i in range(10, 20))


def test_trust_spreads_over_shared_values(spark):
    # "a" is known from its own values, "b" only from those that it shares with "a"; "d" is an everyday word.
    graph = [("a", f"v{i}", int(i < 6), 1) for i in range(8)] + [("b", f"v{i}", int(i < 3), 1) for i in (0, 1, 2, 6, 7)]
    graph += [("c", f"w{i}", int(i < 3), 1) for i in range(6)] + [("d", f"v{i}", 1, 1) for i in range(6)]
    totals = [("a", 8), ("b", 6), ("c", 6), ("d", 500)]
    found = personal_data.confident_patterns(spark.createDataFrame(graph, "cue string, value string, known int, n long"), spark.createDataFrame(totals, "cue string, total long"))
    assert {r.cue for r in found.collect()} == {"a", "b"}


def test_patterns_are_counted_wherever_they_occur(spark):
    texts = spark.createDataFrame([("Customer number 7, (customer  number: x",), ('the "Number" and\nnumber',), (None,), ("",)], "text string")
    cues = spark.createDataFrame([("number ",), ("customer number ",), ("customer number:",), ("missing ",)], "cue string")
    assert {r.cue: r.total for r in personal_data.cue_totals(texts, cues).collect()} == {"number ": 2, "customer number ": 1, "customer number:": 1}


def test_personal_data_of_an_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_disguised_words_are_restored(spark):
    rng = random.Random(1)
    clean = ["river", "stone", "window", "garden", "paper", "morning", "silver", "bottle"]
    # Made-up labelled texts with mild insults.
    texts = [" ".join(rng.choices(clean, k=12)) for _ in range(600)]
    labels = [i % 4 == 0 for i in range(600)]
    texts = [f"{t} {rng.choice(['stupid', 'idiot'])}" if bad else t for t, bad in zip(texts, labels, strict=True)]
    sample = spark.createDataFrame(list(zip(texts, map(int, labels), strict=True)), "text string, label int")
    model = toxicity.learn(toxicity.letter_counts(texts), sample)
    for text in ("stupid", "STUPID!!", "$tup1d", "s t u p i d", "stuuupid", "1d10t", "i.d.i.o.t", "a river and an id!ot"):
        assert model.score(text) > 0.8, text
    for text in ("", "river", "silver  stone 123", "r i v e r", "paper!!! garden###"):
        assert model.score(text) < 0.3, text


@pytest.fixture(scope="module")
def insults():
    # Made-up evidence on mild insults, and letters of a few plain words.
    plain = "river stone window garden paper morning silver bottle you are such a person with the other looks " * 200
    return toxicity.ToxicityModel(toxicity.letter_counts([plain]), {"idiot": 0.9, "stupid": 0.9, "loser": 0.9, "silly": 0.9})


def test_spaced_words_are_restored_like_others(insults):
    for text in ("i d ! o t", "$ t u p i d", "1 o s e r", "i d d d i o t", "you are a 1 o s e r", "i d | o t", "| d i o t", "i | d | i | o | t", "s i | | y", "s_t_u_p_i_d", "s t u p ! d !"):
        assert insults.strongest(text) == 0.9, text
    for text in ("r ! v e r", "1 2 3 4 5", "| | | | |", "a | b | c | d", "! ! ! !", "_" * 5000 + "ab", "| " * 5000 + "ab"):
        assert insults.strongest(text) == 0, text


def test_long_and_glued_words_are_restored(insults):
    for text in (f"stu{'u' * 60}pid", "you/1d10t", "you!1d10t/man", "you-id!ot-you", "such-i.d.i.0.t", "river-stone-window-garden-paper-morning-1d10t", "you,$tup1d,person"):
        assert insults.strongest(text) == 0.9, text
    for text in ("river-st0ne/window", "x1" * 20_000):
        assert insults.strongest(text) == 0, text


def ranked(labels, scores):
    good, bad = scores[labels == 1], scores[labels == 0]
    return np.mean([(s > bad).mean() + 0.5 * (s == bad).mean() for s in good])


@pytest.mark.parametrize(("job", "label", "least"), [(toxicity.document_toxicity, "toxic", 0.9), (quality.document_quality, "quality", 0.95)])
def test_held_out_documents_are_told_apart(spark, data_root, job, label, least):
    data_dir = f"{data_root}/sf0.1"
    found = job(spark, data_dir).toPandas()
    assert len(found) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert found["score"].between(0, 1).all() and ((found["score"] >= 0.3) == (found["predicted"] == 1)).all()
    both = found[found["held_out"]].merge(spark.read.parquet(f"{data_dir}/labels.parquet").toPandas(), on="doc_id")
    assert ranked(both[label].to_numpy(), both["score"].to_numpy()) >= least


def test_word_vectors_are_sums_over_all_texts(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["Ab", "cd,", "é7", "x", "x"], k=rng.randint(0, 9))) for _ in range(60)] + [None, "", "  lone\n"]
    vectors = quality.learn_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4))
    slot = {w: int(quality.slots_of(pa.array([w]))[0]) for t in texts for w in (t or "").split()}
    contexts, seen, holding = {w: 0 for w in slot}, dict.fromkeys(slot, 0), dict.fromkeys(slot, 0)
    for words in ((t or "").split() for t in texts):
        for i, word in enumerate(words):
            seen[word] += 1
            contexts[word] = contexts[word] + sum(vectors.own[slot[other]] for other in words[max(0, i - 1) : i] + words[i + 1 : i + 2])
        for word in set(words):
            holding[word] += 1
    for word, at in slot.items():
        assert np.allclose(vectors.vectors[at], contexts[word] / seen[word] + vectors.own[at], atol=1e-5)
        assert np.isclose(vectors.rarity[at], np.log((len(texts) + 1) / (holding[word] + 1)))


def test_described_texts_do_not_depend_on_their_company(spark):
    vectors = quality.WordVectors(3, np.ones(quality.SLOTS), np.ones(quality.SLOTS), np.zeros((quality.SLOTS, quality.WIDTH)))
    texts = ["one two two THREE!", None, "", "a " * 70_000 + "b", "one"]
    together = vectors.describe(pa.array(texts))
    for text, row in zip(texts, together, strict=True):
        assert np.allclose(vectors.describe(pa.array([text], pa.string()))[0], row)
    assert not together[1:3].any()
    assert np.allclose(together[0, -4:], [3 / 4, 1 / 4, np.log(4 / 2), 1])


def test_quality_of_empty_tables(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit_quality(docs.limit(0), labels)
    assert quality.quality_scores(docs.limit(0), model).count() == 0
    assert quality.quality_scores(docs, quality.fit_quality(docs, labels.limit(0))).where("quality between 0 and 1").count() == docs.count()


def test_odd_tables_are_scored(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert toxicity.document_toxicity(spark, odd_dir).where("score is not null").count() == n
    assert quality.document_quality(spark, odd_dir).where("score is not null").count() == n


def test_page_text():
    page = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><nav>Menu</nav>
    <div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>One<br>two&nbsp; three<p>Four <i>fi</i>ve</p><aside>note</aside>
    <div class="comments"><p>first!</p></div><!-- gone --><form>mail</form>6 &lt; 7</article><footer>&copy;</footer></body>"""
    assert main_text.blocks(page) == (["A & B", "One two three", "Four five", "6 < 7"], [])


def test_shared_runs_are_boilerplate_without_an_article(spark):
    shared = "all rights of these made up pages stay with their made up owners"
    rows = [(i, f"http://a.example/{i}", f"<body><p>{shared}</p><p>{i}. page with a story of its own</p></body>") for i in range(4)]
    rows += [(9, "http://b.example/", f"<p>{shared}</p>"), (10, None, None), (11, "not a link", "")]
    found = {r.page_id: r for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert len(found) == 7
    assert found[9].text == shared and found[10].text == "" and found[11].n_chars == 0
    together = main_text.unique_runs([[shared, f"{i}. page with a story of its own"] for i in range(4)])
    assert together == [[f"{i}. page with a story of its own"] for i in range(4)]


def test_every_page_of_a_large_batch_comes_back_once(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>{' '.join(f'w{i}x{k}' for k in range(12))}</p>") for i in range(700)]
    found = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(i, page[3:-4]) for i, _, page in rows]


def test_boilerplate_is_found_across_a_whole_host(spark):
    # Two pages share each line, and lie far apart by id and in different partitions.
    lines = [" ".join(f"line{i}x{k}" for k in range(9)) for i in range(600)]
    rows = [(i, f"http://a.example/{i}", f"<p>{lines[i % 600]}</p><p>{i} story</p>") for i in range(1200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    found = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert found == {i: f"{i} story" for i in range(1200)}


def test_sections_sum_to_the_document():
    ends = np.array([3, 6, 7, 12])
    assert token_counts.allot(np.array([2, 5, 9, 12]), ends, "first").tolist() == [0, 0, 1, 3]
    assert token_counts.allot(np.array([2, 5, 9, 12]), ends, "most").tolist() == [0, 1, 3, 3]


def test_section_counts_add_up(spark, small_dir):
    found = token_counts.document_section_tokens(spark, small_dir).toPandas()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").toPandas().set_index("doc_id")["text"].fillna("")
    ends = found.groupby("doc_id")["end_byte"].max()
    assert all(ends[i] == len(t.encode()) for i, t in docs.items())
    tiktoken = pytest.importorskip("tiktoken")
    assert tiktoken and (found.groupby("doc_id")["n_tokens"].sum() > 0).sum() == (docs != "").sum()


def test_mixing_reaches_its_targets(spark, odd_dir):
    found = mixing.document_rates(spark, odd_dir).toPandas()
    tokens = {}
    for n, membership, rate in zip(found["n_words"], found["membership"], found["rate"], strict=True):
        for domain, share in membership.items():
            tokens[domain] = tokens.get(domain, 0) + n * share * rate
    total = sum(tokens.values())
    assert (found["rate"] >= 0).all()
    assert {d: round(t / total, 3) for d, t in tokens.items()} == mixing.TARGET_WEIGHTS


def test_rates_reach_their_targets_with_every_document_kept(spark):
    rng = np.random.default_rng(5)
    shares = np.vstack([rng.dirichlet([0.3, 0.1, 0.1], 400), np.eye(3).repeat(5, axis=0)])
    words = rng.integers(20, 200, len(shares))
    table = spark.createDataFrame([(int(n), [float(x) for x in m]) for n, m in zip(words, shares, strict=True)], "n_words long, membership array<double>").coalesce(1).cache()
    rates = np.array([r[0] for r in table.select(mixing.fit_rates(table, [0.5, 0.3, 0.2], least=1.0)).collect()])
    tokens = (words * rates) @ shares
    assert rates.min() >= 1
    assert np.abs(tokens / tokens.sum() - [0.5, 0.3, 0.2]).max() < 1e-5


def test_mixing_leaves_no_document_out(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert docs.exceptAll(mixed).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixing_keeps_columns_of_its_own_names(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("n_words", F.lit("own")).withColumn("membership", F.lit(7))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("n_words <> 'own' or membership <> 7").count() == 0


def test_rates_of_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    nothing = mixing.rates(docs.limit(0))
    assert nothing.schema.simpleString() == mixing.rates(docs).schema.simpleString() and nothing.count() == 0


def test_samples_take_one_document_for_each_id(spark):
    docs = spark.createDataFrame([(1, "a b", "en")] * 50 + [(2, "c d", "de")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    assert labelled.labelled_rows(docs, labels, "toxic", 4, 9, most=1).count() == 1
    assert labelled.labelled_rows(docs, labels, "toxic", 4, 9, most=5).count() == 2


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="with-sidebar"><article><p>Story</p></article></div>', "Story"),
        ('<div class="widget"><article><p>Story</p><div class="ad">Buy</div></article></div><p>other</p>', "Story"),
        ('<div class="sidebar"><article>Teaser</article></div><article>Story</article>', "Story"),
        ('<article><div class="post-header"><h1>Title</h1></div><div class="related-work"><p>Others did this</p></div></article>', "Title\nOthers did this"),
        ('<article>Story</article><section><article class="comment">Nice</article></section><div id="comments-list"><article>Me too</article></div>', "Story"),
        ('<article>Story <span class="ad-slot">Buy</span> goes on</article><div class="site-header">Menu</div>', "Story\ngoes on"),
        ("<aside><article>Teaser</article></aside>", ""),
        (None, ""),
    ],
)
def test_names_of_elements_decide_only_as_a_whole(page, text):
    inside, outside = main_text.blocks(page or "")
    assert "\n".join(inside) == text
    assert not inside or "Menu" not in outside


def test_repeated_pages_keep_their_text(spark):
    story = " ".join(f"w{k}" for k in range(30))
    rows = [(1, "http://a.example/x", f"<p>{story}</p>"), (2, "http://a.example/x", f"<p>{story}</p>"), (3, "http://a.example/y", "<p>short</p>")]
    found = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, story), (2, story), (3, "short")]


def test_shared_runs_equal_a_plain_search(spark):
    """Made-up pages without articles: a word stays unless eight words around it occur on another page too."""
    rng = random.Random(8)
    passages = [[f"p{i}w{k}" for k in range(rng.randint(5, 20))] for i in range(12)]
    pages = [[w for _ in range(4) for w in rng.choice(passages) + [f"own{i}"] * rng.randint(0, 3)] for i in range(40)]
    runs = [{tuple(p[k : k + 8]) for k in range(len(p) - 7)} for p in pages]
    expected = {}
    for i, page in enumerate(pages):
        others = set().union(*(r for j, r in enumerate(runs) if j != i and pages[j] != page))
        covered = {k + n for k in range(len(page) - 7) if tuple(page[k : k + 8]) in others for n in range(8)}
        expected[i] = " ".join(w for k, w in enumerate(page) if k not in covered)
    rows = [(i, "http://a.example/", f"<p>{' '.join(p)}</p>") for i, p in enumerate(pages)]
    found = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    assert {r.page_id: r.text for r in found} == expected
    assert any(len(t.split()) < len(pages[i]) for i, t in expected.items())
