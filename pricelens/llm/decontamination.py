"""Find benchmark passages in documents with a positional inverted index.

The index keeps the places of terms in the documents.  Each benchmark passage
is looked up by its rarest terms: their places, less the terms' own offsets in
the passage, agree on one alignment where the passage stands.  Alignments on
which enough rare terms meet are compared word by word for exact matches;
terms that meet within a few places of each other are a proximity match.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.filters import passes, send_filter
from pricelens.llm.words import ALPHANUMERIC, split_words
from pricelens.session import work_dir

#: Windows in one segment of an item; a segment is the unit that is looked up.
SEGMENT = 64
#: Terms looked up in one pass over the documents; they are sent to every task (8 bytes each).
TERMS_PER_PASS = 1 << 20


def _segments(items: DataFrame, window: int) -> DataFrame:
    """Items cut into segments of at most ``SEGMENT`` windows; equal segments are one row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), ALPHANUMERIC):
                for row, own in words.texts():
                    starts = range(0, max(1, len(own) - window + 1), SEGMENT) if len(own) else ()
                    parts = [own[s : s + SEGMENT + window - 1].view(np.int64) for s in starts]
                    if parts:
                        yield pa.record_batch({
                            "item": pa.array([batch.column(0)[row].as_py()] * len(parts), pa.string()),
                            "size": pa.array([min(window, len(own))] * len(parts), pa.int32()),
                            "words": pa.array(parts, pa.list_(pa.int64())),
                        })

    cuts = items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, "item string, size int, words array<long>")
    return (
        cuts.groupBy("size", "words").agg(F.collect_set("item").alias("items")).withColumn("segment", F.xxhash64("size", "words"))
    )


def _passes(terms: DataFrame) -> Iterator[np.ndarray]:
    """Distinct terms, sorted, in blocks of about ``TERMS_PER_PASS``."""
    blocks = max(1, math.ceil(terms.count() / TERMS_PER_PASS))
    for block in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block).toPandas()["term"]
        yield np.sort(own.to_numpy(np.int64).view(np.uint64))


def _lookup(terms: np.ndarray):
    """A function that gives the places of known terms among hashes, and which terms they are."""
    seen = np.zeros(1 << 22, bool)
    seen[terms >> np.uint64(42)] = True

    def find(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(seen[hashes >> np.uint64(42)])
        index = np.minimum(np.searchsorted(terms, hashes[at]), len(terms) - 1)
        known = terms[index] == hashes[at]
        return at[known], index[known]

    return find


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the terms stands in all documents."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "term-counts")
    for block in _passes(terms):
        sent = spark.sparkContext.broadcast(block)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own, find = np.zeros(len(sent.value), np.int64), _lookup(sent.value) if len(sent.value) else None
            for batch in batches:
                for words in split_words(batch.column(0), ALPHANUMERIC) if find else ():
                    own += np.bincount(find(words.hashes)[1], minlength=len(own))
            at = np.flatnonzero(own)
            yield pa.record_batch({"term": sent.value[at].view(np.int64), "n": own[at]})

        docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).write.mode("append").parquet(path)
    return spark.read.schema("term long, n long").parquet(path)


def term_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored index: ``term, doc_id, place`` for every place of the terms in the documents."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "postings")
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, term long, place int"
    for block in _passes(terms):
        sent = spark.sparkContext.broadcast(block)

        def post(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            find = _lookup(sent.value) if len(sent.value) else None
            for batch in batches:
                for words in split_words(batch.column(1), ALPHANUMERIC) if find else ():
                    at, index = find(words.hashes)
                    owner = np.searchsorted(words.first, at, "right") - 1
                    yield pa.record_batch({
                        "doc_id": batch.column(0).take(pa.array(owner + words.row)),
                        "term": sent.value[index].view(np.int64),
                        "place": (at - words.first[owner]).astype(np.int32),
                    })

        docs.select("doc_id", "text").mapInArrow(post, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def rare_places(segments: DataFrame, counts: DataFrame, rarest: int = 2) -> DataFrame:
    """The places of each segment that are among the rarest ``rarest`` of any of its windows."""
    placed = segments.select("segment", "size", F.posexplode("words").alias("place", "term"))
    # A term that stands in no document rules its windows out, so it is the rarest of all.
    ranked = placed.join(counts, "term", "left").select("segment", "size", F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term").alias("p"))
    listed = ranked.groupBy("segment", "size").agg(F.array_sort(F.collect_list("p")).alias("ps"))
    by_count = F.transform("ps", lambda p: F.struct(p["n"].alias("n"), p["place"].alias("place"), p["term"].alias("term")))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("ps") - F.col("size") + 1),
        lambda start: F.slice(F.array_sort(F.slice("by_count", start, F.col("size"))), 1, rarest),
    )
    chosen = listed.withColumn("by_count", by_count).select("segment", "size", F.array_distinct(F.flatten(windows)).alias("rare"))
    return chosen.select("segment", "size", F.size("rare").alias("n_rare"), F.explode("rare").alias("r")).select(
        "segment", "size", "n_rare", F.col("r.place").alias("offset"), F.col("r.term").alias("term")
    )


def alignments(postings: DataFrame, rare: DataFrame, slack: int, rarest: int = 2) -> DataFrame:
    """Documents and segments whose rare terms meet: exact candidates and proximity matches."""
    met = (
        postings.join(rare, "term")
        .groupBy("doc_id", "segment", "size", "n_rare", (F.col("place") - F.col("offset")).alias("start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    close = Window.partitionBy("doc_id", "segment").orderBy("start").rangeBetween(0, slack)
    near = F.sum("n").over(close) >= F.greatest(F.lit(rarest), F.ceil(F.col("n_rare") / 2))
    return (
        met.withColumn("near", near)
        .where((F.col("n") >= F.least(F.lit(rarest), "size")) | F.col("near"))
        .groupBy("doc_id", "segment")
        .agg(F.collect_set(F.when(F.col("n") >= F.least(F.lit(rarest), "size"), F.col("start"))).alias("starts"), F.max("near").alias("near"))
    )


def _compare(own: np.ndarray, passage: np.ndarray, size: int, start: int, hit: np.ndarray) -> bool:
    """Mark the words of all windows of the passage that stand here in the text."""
    low, high = max(0, -start), min(len(passage), len(own) - start)
    if high - low < size:
        return False
    wrong = np.concatenate([[0], np.cumsum(own[start + low : start + high] != passage[low:high])])
    found = np.flatnonzero(wrong[size:] == wrong[:-size]) + start + low
    for at in found:
        hit[at : at + size] = True
    return len(found) > 0


def _read(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and the words themselves where an alignment may have been found."""
    for batch in batches:
        passed = passes(wanted, batch.column(2).to_numpy())
        for words in split_words(batch.column(1), ALPHANUMERIC):
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(words.row, len(words.first) - 1),
                "n_words": np.diff(words.first).astype(np.int64),
                "words": pa.array([own.view(np.int64) if passed[row] else None for row, own in words.texts()], pa.list_(pa.int64())),
            })


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_hit, items, n_near = [], [], []
        for words, found in zip(batch.column(2), batch.column(3)):
            exact, near, hit = set(), set(), np.zeros(0, bool)
            if found.is_valid:
                own = words.values.to_numpy().view(np.uint64)
                hit = np.zeros(len(own), bool)
                for c in found.as_py():
                    passage = np.array(c["words"], np.int64).view(np.uint64)
                    if any([_compare(own, passage, c["size"], start, hit) for start in c["starts"]]):
                        exact.update(c["items"])
                    elif c["near"]:
                        near.update(c["items"])
            n_hit.append(int(hit.sum()))
            items.append(sorted(exact))
            n_near.append(len(near - exact))
        yield pa.record_batch({
            "doc_id": batch.column(0), "n_words": batch.column(1), "n_hit": pa.array(n_hit, pa.int64()),
            "items": pa.array(items, pa.list_(pa.string())), "n_near": pa.array(n_near, pa.int64()),
        })


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 3) -> DataFrame:
    """Per document: ``n_words, n_hit`` (words in exact matches), ``items`` (ids matched exactly), ``n_near``.

    A match is ``window`` consecutive words of an item, or a whole item of
    fewer words.  ``n_near`` counts the items whose rare terms stand within
    ``slack`` places of one alignment without any exact match.  Texts that are
    NULL or empty have no words, items without words match nothing, and every
    row of ``docs`` gives one row, repeated rows too.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "segments")
    _segments(items, window).write.parquet(path)
    segments = spark.read.parquet(path)
    terms = segments.select(F.explode("words").alias("term")).distinct()
    rare_path = work_dir(spark, "rare-places")
    rare_places(segments, term_counts(docs, terms)).write.parquet(rare_path)
    rare = spark.read.parquet(rare_path)
    met = alignments(term_postings(docs, rare.select("term").distinct()), rare, slack)
    found = met.join(segments, "segment").groupBy("doc_id").agg(F.collect_list(F.struct("words", "size", "items", "starts", "near")).alias("found"))
    found_path = work_dir(spark, "alignments")
    found.withColumnRenamed("doc_id", "found_id").write.parquet(found_path)
    found = spark.read.parquet(found_path)
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    sent = send_filter(found.select(F.xxhash64("found_id")))
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(lambda rows: _read(rows, sent.value), f"doc_id {kind}, n_words long, words array<long>")
    rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select("doc_id", "n_words", "words", "found")
    return rows.mapInArrow(_verify, f"doc_id {kind}, n_words long, n_hit long, items array<string>, n_near long")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs, items = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return find_passages(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )
