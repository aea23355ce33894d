import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from pricelens.llm.spelling_variants import document_words, group_variants

from .brute import LOWER


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def expected(words, letters=7, times=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= letters and n >= times}
    by_length, others, form = defaultdict(list), {}, {}
    for word in counts:
        by_length[len(word)].append(word)
    for word, n in counts.items():
        others[word] = [v for k in (-1, 0, 1) for v in by_length[len(word) + k] if near(word, v)]
        best = min(others[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * n else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(others[word]), counts.get(form[word])))
    return sorted(out)


def found(words):
    return sorted(map(tuple, group_variants(words).collect()))


def test_variants(spark):
    # Made up for the test: chains of forms, doubled letters, ties, accents, letters beyond 16 bits and very long words.
    often = {
        "receive": 3, "recieve": 2, "received": 300, "receives": 30, "aaaaaaa": 2, "aaaaaaaa": 40, "aaaaaaab": 20, "aabaaaa": 2, "strasse": 2, "straße": 90,
        "straßen": 50, "straszen": 2, "élection": 20, "election": 20, "elections": 2, "xelection": 2, "short": 9, "oncewas": 1, "𝒳bcdefg": 2, "𝒴bcdefg": 20,
        "long" * 9000: 2, "long" * 9000 + "s": 20, "lone" + "long" * 8999: 3,
    }
    words = [word for word, n in often.items() for _ in range(n)] + [None]
    table = spark.createDataFrame([(word, 0) for word in words], "word string, n int")
    assert found(table) == expected(words)
    assert found(table.limit(0)) == []


def test_words_of_texts(spark):
    texts = ["Reading READINGS, read_reading xÀÿ×÷abcd Ābcdefgh", None, "", "Abcdefg" * 30000]
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    runs = [(i, w.translate(LOWER)) for i, text in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(w) >= 7]
    assert sorted(map(tuple, document_words(docs).collect())) == sorted(runs)


def test_documents(spark, small_dir):
    words = document_words(spark.read.parquet(os.path.join(small_dir, "documents.parquet")))
    texts = pq.read_table(os.path.join(small_dir, "documents.parquet"))["text"].to_pylist()
    runs = [w.translate(LOWER) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    result = expected(runs)
    print(len(result))
    assert found(words) == result
