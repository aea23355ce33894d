import random
import re

import numpy as np
import pytest

from pricelens.llm import jaccard_join
from pricelens.llm.jaccard_join import near_duplicates, similar_groups, tree_pairs
from tests.llm.brute import LOWER, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, percent=75):
    sets = []
    for _, text in docs:
        own = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in holders[x] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= percent * len(s | sets[j]):
                root[top(i)] = top(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            smallest[top(i)] = min(doc_id, smallest.get(top(i), doc_id))
    return [(d, len(sets[i]), smallest.get(top(i)) if sets[i] else d) for i, (d, _) in enumerate(docs)]


def test_copies_chains_and_odd_rows(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(4))
    docs = []
    for _ in range(12):
        text = [word() for _ in range(rng.randrange(20, 150))]
        for _ in range(14):  # a chain of edits, so that distant copies link only through others
            text = list(text)
            text[rng.randrange(len(text))] = word()
            docs.append(" ".join(text))
    passage = " ".join(word() for _ in range(60))
    docs += [passage + " " + " ".join(word() for _ in range(rng.randrange(5, 25))) for _ in range(60)]
    docs += ["", None, " \t", "One two", "one TWO", "two one", docs[0], docs[0]]
    order = list(range(len(docs)))
    rng.shuffle(order)
    rows = [*zip(order, docs), (None, docs[3]), (None, "alone here"), (5, docs[40])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS label")
    assert sorted(map(tuple, similar_groups(df).collect()), key=repr) == sorted(expected(rows), key=repr)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_finds_every_pair_the_bound_allows():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 9, (20, 1024))
    points = np.abs(centres[rng.integers(0, 20, 300)] + rng.integers(-1, 2, (300, 1024)))
    sizes = points.sum(1)
    allowed = {(i, j) for i in range(300) for j in range(i) if 175 * np.minimum(points[i], points[j]).sum() >= 75 * (sizes[i] + sizes[j])}
    found = [(int(max(p)), int(min(p))) for a, b in tree_pairs((points.astype(np.int8), np.zeros(300, int), sizes), 75) for p in zip(a, b)]
    assert len(found) == len(set(found)) and set(found) == allowed


@pytest.mark.parametrize("odd", [False, True])
def test_tables(spark, small_dir, odd):
    folder = small_dir.replace("sf0.001", "odd") if odd else small_dir
    want = expected(texts_of(folder, "documents", "doc_id"))
    assert sorted(map(tuple, near_duplicates(spark, folder).collect()), key=repr) == sorted(want, key=repr)


def test_blocks_hold_every_pair_of_two_labels(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    # Shingle 1: a large group and some others; 2: the same documents; 3: a single group; 4: only small groups.
    rows = [(s, node, 0 if node < 23 else node % 5) for s in (1, 2) for node in range(35)]
    rows += [(3, node, 7) for node in range(50, 60)] + [(4, node, node // 2) for node in range(100, 121)]
    buckets = {}
    for r in jaccard_join._in_blocks(spark.createDataFrame(rows, "shingle long, node long, label long")).collect():
        buckets.setdefault(r.bucket, []).append((r.node, r.label))
    met = {(a, b) for bucket in buckets.values() for a, la in bucket for b, lb in bucket if a < b and la != lb}
    assert met == {(a, b) for s, a, la in rows for t, b, lb in rows if s == t and a < b and la != lb}
    assert max(map(len, buckets.values())) < 20 and not {n for bucket in buckets.values() for n, _ in bucket} & set(range(50, 60))


def test_large_groups_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    monkeypatch.setattr(jaccard_join, "TURNS", 1)
    test_copies_chains_and_odd_rows(spark)
