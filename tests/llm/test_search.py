"""Spelling variants, ranked text search and vector search against brute force.  All rows are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from transitlake.llm import lexical_search, spelling_variants, vector_search

DOCS = "doc_id long, text string, n long, word string"


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected_variants(texts):
    counts = Counter(w for t in texts for w in t.split())
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(6, 8))) for _ in range(150)]
    long = "".join(draw.choices("abc", k=90))
    words += [long, long[:60] + long[61:], long[:5] + "z" + long[6:], long[:70] + "z" + long[71:], long + "a", "x" * 40, "x" * 41]
    texts = [" ".join([w] * (5 * 6 ** draw.randint(0, 2))) for w in words]
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)] + [(None, None, None, None), (1, "", 1, ""), (2, "12 abc", 1, "")]
    got = spelling_variants.spelling_variants(spark.createDataFrame(rows, DOCS)).collect()
    want = expected_variants(texts)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r["root"] not in (r["word"], r["form"]) for r in got)


def test_spelling_of_a_very_long_word(spark):
    word = "ab" * 50_000
    rows = [(i, t, 1, "") for i in range(5) for t in (word, word[:-1] + "c")]
    got = spelling_variants.spelling_variants(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((len(r["word"]), r["n"], r["n_near"]) for r in got) == [(100_000, 5, 1)] * 2


def test_spelling_variants_broadcast_no_words(spark):
    rows = [(i, t, 1, "") for i in range(5) for t in ("station " * 6, "staton")]
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = spelling_variants.spelling_variants(spark.createDataFrame(rows, DOCS)).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted((r["word"], r["form"]) for r in got) == [("station", None), ("staton", "station")]


def test_no_texts_have_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], DOCS)).collect() == []


def expected_ranks(docs, items, top):
    terms = [Counter(t.decode() for t in lexical_search.terms_of(text)) for _, text in docs]
    sizes = [sum(t.values()) for t in terms]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(w for t in terms for w in t)
    rows = []
    for item, text in items:
        scores = []
        for (doc, _), found, size in zip(docs, terms, sizes):
            length = 10 + 90 * size * n // total if total else 0
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                                * (10**9 * found[w] // (1000 * found[w] + 8 * length))
                                for w in {t.decode() for t in lexical_search.terms_of(text)} if w in found), doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return rows


@pytest.mark.parametrize("pass_terms", [50_000, 20])
def test_ranked_documents_equal_brute_force(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Été", "été", "x²"]
    text = lambda n: " ".join(words[int(len(words) * draw.random() ** 2)] for _ in range(n))
    docs = [(i, text(draw.randint(0, 30))) for i in range(300)] + [(300, None), (301, "w1 " * 50_000)]
    docs += [(302 + i, docs[7][1]) for i in range(15)]
    items = [(i, text(12)) for i in range(20)] + [(20, ""), (21, None), (22, "-- !"), (23, "unheard"), (24, "W1, w1; w2")]
    found = lexical_search.ranked_documents(spark.createDataFrame([(*d, 1, "") for d in docs], "doc_id long, text string, score long, rank string"),
                                            spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id long"))
    assert [tuple(r) for r in found.orderBy("item_id", "rank").collect()] == expected_ranks(docs, items, 10)


def test_terms():
    found = lexical_search.terms_of("Don't STOP—Été 3.5\x00É")
    assert [t.decode() for t in found] == ["don", "t", "stop—Été", "3", "5", "É"]


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs, items).collect() == []
    assert lexical_search.ranked_documents(docs, items.limit(0)).collect() == []


def test_shared_sets_are_added_once():
    graph = lexical_search.SharingGraph([{0, 1, 2, 3}, {0, 1, 2, 4}, {0, 1, 5}, {6}])
    values = np.array([1, 10, 100, 1000, 10_000, 100_000, 7])
    first = np.array([graph.first[t] for t in range(7)])
    assert graph.scores(np.zeros(7, dtype=int), first, values, 1)[:, 0].tolist() == [1111, 10_111, 100_011, 7]
    assert graph.joins


VECTORS = "vec_id long, embedding array<double>, score double, rank int"


def test_vector_search_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", (1_000, 1_000))
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, size=(3_000, 1))
    points[1_000:1_900] = points[20]  # many copies of one vector
    rows = [(i, p.tolist(), 0.0, 0) for i, p in enumerate(points)]
    odd = [(5_000, None), (5_020, []), (5_040, [0.0] * 24), (5_060, [math.nan] * 24), (5_080, [None] * 24), (None, [1.0] * 24), (5_100, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + [(*o, 0.0, 0) for o in odd], VECTORS)
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    scores = points[::20] @ points.T
    hits = 0
    for query, ranks in found.groupby("query_id"):
        ranks = ranks.sort_values("rank")
        own = scores[query // 20]
        others = np.delete(np.arange(3_000), query)
        best = others[np.lexsort((others, -own[others]))[:20]]
        hits += len(set(best) & set(ranks["vec_id"]))
        assert ranks["rank"].tolist() == list(range(1, 21)) and query not in set(ranks["vec_id"])
        assert np.allclose(own[ranks["vec_id"]], ranks["score"], rtol=1e-12) and (np.diff(ranks["score"]) <= 0).all()
    assert hits >= 0.9 * 150 * 20


def test_vector_search_with_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], 0.0, 0), (1, [1.0, 1.0], 0.0, 0), (2, [-1.0, 0.0], 0.0, 0)], VECTORS)
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).collect() == []
    assert vector_search.nearest_vectors(vectors, vectors.limit(0)).collect() == []
