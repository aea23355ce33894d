import hashlib
import random

import pytest

from pricelens.llm.decontamination import contaminated_documents, find_passages
from tests.llm.brute import texts_of, words


def expected(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        own = words(text)
        hit, found = set(), set()
        places = {}
        for i in range(len(own)):
            for n in range(1, window + 1):
                places.setdefault(tuple(own[i : i + n]), set()).add(i) if i + n <= len(own) else None
        for item_id, passage in items:
            passage = words(passage)
            size = min(window, len(passage))
            for s in range(len(passage) - size + 1 if passage else 0):
                for i in places.get(tuple(passage[s : s + size]), ()):
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return out


def _rows(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in df.collect()), key=repr)


def test_small_alphabet_against_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["the", "of", "Ab", "é1", "x"]) for _ in range(n))
    docs = [(i, text(rng.randrange(0, 60))) for i in range(60)]
    items = [(i, text(rng.choice([1, 3, 8, 10, 14, 200]))) for i in range(12)]
    docs += [(100 + i, "zz " + items[i][1] + " yy") for i in range(12)] + [(7, None), (None, items[5][1]), (7, ""), (8, text(30))]
    items += [(50, None), (51, "..."), (52, items[3][1])]
    found = find_passages(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS segment", "3 AS found"),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS size"),
    )
    assert _rows(found) == sorted(expected(docs, items), key=repr)


def test_proximity(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    changed = item.replace("epsilon", "epsilon extra").replace("eta theta", "eta other theta")
    docs = spark.createDataFrame([(1, changed), (2, item), (3, "alpha is far from mu")], "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.n_near) for r in found.collect()} == {1: (0, 1), 2: (12, 0), 3: (0, 0)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert find_passages(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.n_hit) for r in find_passages(docs, items.limit(0)).collect()] == [(2, 0)]


@pytest.mark.parametrize("odd", [False, True])
def test_tables(spark, small_dir, odd):
    folder = small_dir.replace("sf0.001", "odd") if odd else small_dir
    want = [
        (d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0)
        for d, n, h, i in expected(texts_of(folder, "documents", "doc_id"), texts_of(folder, "benchmark", "item_id"))
    ]
    got = [tuple(r)[:6] for r in contaminated_documents(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(w[5] for w in want)
