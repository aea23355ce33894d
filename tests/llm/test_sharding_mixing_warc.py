import base64
import collections
import hashlib
import os
import random
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelens.llm.mixing import mix_sources, mixed_documents
from pricelens.llm.sharding import Shard, assign_shards, shard_documents, shard_placement
from pricelens.llm.warc import archive_pages, mark_revisits, read_archives, resolve_revisits, write_archives


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shards_of_documents(spark, sf_dir, scale):
    folder = sf_dir.replace("sf0.01", scale)
    got, want = shard_documents(spark, folder).collect(), table(folder, "documents")
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in want]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=repr) == sorted(((d, len(t) + 1, zlib.crc32(t)) for d, t in texts), key=repr)
    assert len({(r.doc_id, r.shard, r.grown_shard) for r in got}) == len({r.doc_id for r in got})
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.grown_shard for r in got} == set(range(9))


def test_weights_decide_and_confine_moves(spark):
    tree = [Shard("a", "r", 0, 1.0), Shard("a", "r", 1, 3.0), Shard("b", "r", 2, 2.0), Shard("b", "s", 3, 2.0)]
    lighter = [*tree[:2], tree[2]._replace(weight=1.0), tree[3]]
    keys = spark.range(20000)
    rows = assign_shards(assign_shards(keys, F.col("id"), tree), F.col("id"), lighter, out="after").collect()
    share = collections.Counter(r.shard for r in rows)
    assert all(abs(share[s.number] / 20000 - s.weight / 8) < 0.02 for s in tree)
    moved = {(r.shard, r.after) for r in rows if r.shard != r.after}
    assert moved and all(a == 2 or (a == 3 and b in (0, 1)) for a, b in moved)  # only out of the subtree that lost weight, or to its sibling
    with pytest.raises(ValueError):
        assign_shards(keys, F.col("id"), [Shard("a", "r", 0, 0.0)])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shard_placement(empty).collect() == []


def _targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        total = sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and left * weight[s] / total > most * sizes[s] + 1e-9}
        if not over:
            return {s: most * sizes[s] if s in capped else left * weight[s] / total for s in names}
        capped |= over


def _check_mix(rows, docs):
    sizes = collections.Counter()
    for d in docs:
        sizes[d["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or ""))
    taken, longest, targets = collections.Counter(), collections.Counter(), _targets(sizes)
    for r in rows:
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.taken <= 3 * r.size
    assert len(rows) == len(docs)
    # The last document of a queue is taken whole or not at all.
    assert all(abs(taken[s] - targets[s]) <= 2 * max(longest.values()) for s in sizes)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mix_of_documents(spark, sf_dir, scale):
    folder = sf_dir.replace("sf0.01", scale)
    first = mixed_documents(spark, folder).collect()
    _check_mix(first, table(folder, "documents"))
    assert sorted(first, key=repr) == sorted(mixed_documents(spark, folder).collect(), key=repr)


def test_mix_of_odd_rows(spark):
    rng = random.Random(1)
    docs = [{"doc_id": i, "text": "w " * rng.randrange(9), "source": rng.choice(["a", "b", "b", "b", None, "é"])} for i in range(400)]
    docs += [{"doc_id": 1, "text": None, "source": "only nulls"}, {"doc_id": None, "text": "x y", "source": "a"}, docs[5], docs[5]]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS key", "3 AS cuts")
    rows = mix_sources(df).withColumn("taken", F.col("size") * F.col("copies"))
    _check_mix(rows.collect(), docs)
    assert mix_sources(df.limit(0)).collect() == []


def _expected_records(pages):
    last = collections.defaultdict(list)
    for page, html in pages:
        last[html or ""].append(page)
    out = []
    for page, html in pages:
        data = (html or "").encode()
        original = max((p for p in last[html or ""] if p is not None), default=None)
        revisit = original is not None and page != original
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", original if revisit else None))
    return sorted(out, key=repr)


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é\r\n\r\nWARC/1.1\r\n", "", None, "\n", "a\r", "<p>é\r\n\r\nWARC/1.1\r\n", "x" * 300000, "😀", ""]
    pages = [*enumerate(html), (None, "alone"), (3, "\n")]
    df = spark.createDataFrame([(p, None if p == 4 else f"http://a.test/{p}\r\nX: y", h) for p, h in pages], "page_id long, url string, html string").withColumn("payload", F.lit(1))
    path = str(tmp_path / "archives")
    write_archives(df, path)
    records = read_archives(spark, path)
    assert sorted((tuple(r) for r in records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=repr) == _expected_records(pages)
    assert sorted(((r.page_id, r.payload) for r in resolve_revisits(records).collect()), key=repr) == sorted(((p, h or "") for p, h in pages), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archives_of_pages(spark, sf_dir, scale):
    folder = sf_dir.replace("sf0.01", scale)
    got = sorted((tuple(r)[:5] for r in archive_pages(spark, folder).collect()), key=repr)
    assert got == _expected_records([(r["page_id"], r["html"]) for r in table(folder, "pages")])


def test_pages_of_a_frequent_payload_are_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    html = F.when(F.col("id") % 3 == 0, F.repeat(F.lit("not found "), 500)).otherwise(F.concat(F.lit("page "), (F.col("id") / 2).cast("long")))
    pages = spark.range(0, 6000, 1, 8).select(F.col("id").alias("page_id"), F.lit("http://a.test/").alias("url"), html.alias("html"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        marked = mark_revisits(pages)
        rows = marked.collect()
        plan = marked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan
    assert {(r.record_type, r.refers_to) for r in rows if r.page_id % 3 == 0} == {("response", None), ("revisit", 5997)}
    assert len(rows) == 6000
