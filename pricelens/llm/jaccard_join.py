"""Group documents whose word shingles overlap, with an R-tree over count vectors.

Shingles are hashed into groups; a document's counts per group are a point.
Two documents share at most the sum of the smaller counts of each group, and
the largest counts in a box of points bound all of them, so pairs of boxes are
ruled out before pairs of documents, and only surviving pairs are compared
shingle by shingle.

Two linked documents always share one of their rarest shingles (as many as may
differ, plus one), so a tree is searched per such shingle and the work spreads
over the cluster.  Documents already known to be in one group are not compared
again: first every document is compared with one centre per shingle, which
joins most copies, and the trees then look for links between groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.filters import passes, send_filter
from pricelens.llm.words import NOT_SPACE, Words, distinct, mixed, shingles, small_batches, split_words
from pricelens.session import checkpoint_root, work_dir

#: Words in a shingle, and coordinates of a count vector.
SHINGLE, GROUPS = 5, 1024
#: Counts are kept up to this; what exceeds it is bounded by its sum.
MOST = 127
#: Orders of the documents in which a shingle's first one is its centre.
ORDERS = 8
#: How often documents are compared with centres before the trees are searched.
TURNS = 2
#: The most frequent shingles are sent to every task (16 bytes each), to be passed over while rarer ones are left.
FREQUENT = 1 << 18
#: Shingles that a task counts at a time to find frequent ones.
COUNTED = 1 << 21
#: Documents of a shingle in one block; a task compares two blocks.
BLOCK = 1 << 12


def _sets(column: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """The shingle set of each text, and a hash of the set (0 for none)."""
    for words in split_words(column, NOT_SPACE):
        own = distinct(shingles(words, SHINGLE))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(own.hashes + np.uint64(1)), dtype=np.uint64)])
        n = np.diff(own.first)
        nodes = np.where(n > 0, mixed(total[own.first[1:]] - total[own.first[:-1]] + n.astype(np.uint64)), np.uint64(0))
        yield own, nodes.view(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, and rows for shingles that stand in several of the last documents read."""
    seen: list[np.ndarray] = []
    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for own, nodes in _sets(batch.column(1)):
            seen.append(own.hashes)
            nothing = pa.nulls(len(nodes), pa.int64())
            group = own.owner() * GROUPS + (own.hashes % np.uint64(GROUPS)).astype(np.int64)
            points = np.minimum(np.bincount(group, minlength=len(nodes) * GROUPS), MOST).astype(np.int8)
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(own.row, len(nodes)), "n": np.diff(own.first).astype(np.int64), "node": nodes,
                "point": pa.array([zlib.compress(point, 1) for point in points.reshape(-1, GROUPS)], pa.binary()),
                "shingle": nothing, "seen": nothing,
            })
            if sum(map(len, seen)) >= COUNTED:
                yield _repeated(seen, kind)
    if kind is not None:
        yield _repeated(seen, kind)


def _repeated(seen: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
    """Rows for the shingles that occur more than once; ``seen`` is emptied."""
    every = np.concatenate([np.zeros(0, np.uint64), *seen])
    seen.clear()
    every.sort()
    found, counts = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
    nothing = pa.nulls(len(found), pa.int64())
    return pa.record_batch({
        "doc_id": pa.nulls(len(found), kind), "n": nothing, "node": nothing, "point": pa.nulls(len(found), pa.binary()),
        "shingle": found.view(np.int64), "seen": counts.astype(np.int64) + 1,
    })


def _prefixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each distinct set: one more than a linked set may lack."""
    by_hash = np.argsort(frequent)
    known, rank = frequent[by_hash], by_hash + 1  # from the least to the most frequent
    done: set[int] = set()
    for batch in batches:
        for own, nodes in _sets(batch.column(0)):
            n, owner = np.diff(own.first), own.owner()
            order = np.zeros(len(owner), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, own.hashes), len(known) - 1)
                order = np.where(known[at] == own.hashes, rank[at], 0)
            rarest = np.argsort((owner << 32) | order, kind="stable")
            fresh = np.array([not (node in done or done.add(node)) for node in nodes.tolist()], bool)
            length = np.where(fresh & (n > 0), n + 1 + -percent * n // 100, 0)
            keep = np.arange(len(owner)) - own.first[owner] < length[owner]
            owner = owner[keep]
            yield pa.record_batch({"shingle": own.hashes[rarest[keep]].view(np.int64), "node": nodes[owner]})


def _fetch(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sets that the filter lets through, each once a task."""
    done: set[int] = set()
    for batch in batches:
        for own, nodes in _sets(batch.column(0)):
            passed = passes(wanted, nodes).tolist()
            fresh = np.array([p and not (node in done or done.add(node)) for node, p in zip(nodes.tolist(), passed)], bool)
            hashes = pa.ListArray.from_arrays(own.first.astype(np.int32), own.hashes.view(np.int64))
            yield pa.record_batch({"node": nodes, "hashes": hashes}).filter(pa.array(fresh))


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        (a, b), keep = (batch.column(i) for i in (2, 3)), []
        for i in range(batch.num_rows):
            x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
            x, y = (x, y) if len(x) <= len(y) else (y, x)
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _possible(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], percent: int) -> np.ndarray:
    """Whether points or boxes (counts, excess over ``MOST``, least size) allow enough overlap."""
    shared = np.minimum(a[0], b[0]).sum(1, dtype=np.int64) + np.minimum(a[1], b[1])
    return (100 + percent) * shared >= percent * (a[2] + b[2])


def _bounded(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose counts per group allow enough overlap."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [_leaves(batch.column(f"point_{s}"), batch.column(f"n_{s}")) for s in ("a", "b")]
            yield batch.select(["a", "b"]).filter(pa.array(_possible(*sides, percent)))

    for side in ("a", "b"):
        pairs = pairs.join(points.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("point").alias(f"point_{side}")), side)
    return pairs.mapInArrow(keep, "a long, b long")


def _leaves(points: pa.Array, sizes: pa.Array) -> tuple[np.ndarray, ...]:
    """Counts, excess over ``MOST`` and size of each set; points travel compressed, as most counts are small."""
    counts, n = np.frombuffer(b"".join(map(zlib.decompress, points.to_pylist())), np.int8).reshape(-1, GROUPS), sizes.to_numpy()
    return counts, n - counts.sum(1, dtype=np.int64), n


def _boxes(level: tuple[np.ndarray, ...], width: int) -> tuple[np.ndarray, ...]:
    starts = np.arange(0, len(level[0]), width)
    return np.maximum.reduceat(level[0], starts), np.maximum.reduceat(level[1], starts), np.minimum.reduceat(level[2], starts)


def tree_pairs(
    leaves: tuple[np.ndarray, ...], percent: int, width: int = 8, labels: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points whose groups allow enough overlap, from the root of a packed tree down.

    Points are packed in order of size, so boxes hold sets of like sizes.  With
    ``labels``, pairs of one label are left out; points of frequent labels are
    packed together, so that whole boxes of them are passed over.
    """
    labels = np.arange(len(leaves[2])) if labels is None else np.unique(labels, return_inverse=True)[1]
    order = np.lexsort((leaves[2], np.bincount(labels, minlength=1)[labels]))
    levels = [tuple(part[order] for part in leaves)]
    spans = [(labels[order], labels[order])]
    while len(levels[-1][0]) > width:
        starts = np.arange(0, len(levels[-1][0]), width)
        spans.append((np.minimum.reduceat(spans[-1][0], starts), np.maximum.reduceat(spans[-1][1], starts)))
        levels.append(_boxes(levels[-1], width))
    top = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))]
    while stack:
        depth, a, b = stack.pop()
        a, b = a[a <= b], b[a <= b]
        if len(a) > 1 << 13:  # bounded memory, whatever the number of pairs
            stack += [(depth, a[: len(a) // 2], b[: len(a) // 2]), (depth, a[len(a) // 2 :], b[len(a) // 2 :])]
            continue
        least, most = spans[depth]
        apart = (least[a] != most[a]) | (least[b] != most[b]) | (least[a] != least[b])
        a, b = a[apart], b[apart]
        near = _possible(*(tuple(part[at] for part in levels[depth]) for at in (a, b)), percent)
        a, b = a[near], b[near]
        if not depth:
            yield order[a], order[b]
        elif len(a):
            below = np.arange(width)
            a = np.repeat(a[:, None] * width + below, width, axis=1).ravel()
            b = np.tile(b[:, None] * width + below, (1, width)).ravel()
            inside = (a < len(levels[depth - 1][0])) & (b < len(levels[depth - 1][0]))
            stack.append((depth - 1, a[inside], b[inside]))


def _search(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Surviving pairs between groups; rows arrive with each shingle's documents together."""

    def survivors(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node, label = (table.column(c).to_numpy() for c in ("node", "label"))
        leaves = _leaves(table.column("point").combine_chunks(), table.column("n"))
        cuts = np.flatnonzero(np.diff(table.column("bucket").to_numpy())) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(node)]):
            for a, b in tree_pairs(tuple(part[lo:hi] for part in leaves), percent, labels=label[lo:hi]):
                a, b = a + lo, b + lo
                yield pa.record_batch({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column(batch.schema.get_field_index("bucket")).to_numpy()
        last = int(np.searchsorted(bucket, bucket[-1]))
        if last or (held and held[-1].column("bucket")[-1].as_py() != bucket[0]):
            yield from survivors(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from survivors(pa.Table.from_batches(held))


def _in_blocks(placed: DataFrame) -> DataFrame:
    """``bucket, node, label``: buckets of two blocks at most that together hold each pair of documents with a shingle in common.

    ``placed`` has ``shingle, node, label``.  Pairs with one label need no
    search, so a shingle's largest label is cut into blocks that each meet the
    blocks of its other documents, but not one another.  Shingles with the same
    documents are searched once, those with a single label not at all.
    """
    node_hash = F.xxhash64("node").cast("decimal(38,0)")
    labels = placed.groupBy("shingle", "label").agg(F.sum(node_hash).alias("sum"), F.count(F.lit(1)).alias("n"))
    alike = labels.groupBy("shingle").agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("count"), F.count(F.lit(1)).alias("labels"), F.max(F.struct("n", "label")).alias("main")
    )
    trees = alike.where("labels > 1").groupBy("sum", "count").agg(F.min(F.struct("shingle", "main")).alias("tree"))
    main, blocks = F.ceil(F.col("tree.main.n") / BLOCK), F.ceil(F.col("tree.main.n") / BLOCK) + F.ceil((F.col("count") - F.col("tree.main.n")) / BLOCK)
    trees = trees.select("tree.shingle", F.col("tree.main.label").alias("main_label"), main.cast("int").alias("main"), blocks.cast("int").alias("blocks"))

    largest, spread = F.col("label") == F.col("main_label"), F.xxhash64("node", F.lit(1))
    block = F.when(largest, F.pmod(spread, "main")).otherwise(F.col("main") + F.pmod(spread, F.col("blocks") - F.col("main"))).cast("int")
    meets = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) & (~largest | (other >= F.col("main"))))
    dealt = placed.join(trees, "shingle").withColumn("block", block).withColumn("other", F.explode(meets))
    return dealt.select(F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"), "node", "label")


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, label`` of all nodes of the links ``a, b``; the label is the smallest node within reach."""
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("label").alias("jump"))
        moved = stepped.join(jump, "step").select("node", "label", F.least("step", "jump").alias("to")).checkpoint()
        labels = moved.select("node", F.col("to").alias("label"))
        if not moved.where("to < label").limit(1).count():
            return labels


def _compare(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The linked ones of the pairs ``a, b``, found by comparing their whole sets."""
    spark = docs.sparkSession
    paths = {name: work_dir(spark, name) for name in ("pairs", "sets", "links")}
    pairs.write.parquet(paths["pairs"])
    pairs = spark.read.parquet(paths["pairs"])

    sent = send_filter(pairs.select(F.explode(F.array("a", "b"))))
    sets = docs.select("text").mapInArrow(lambda rows: _fetch(rows, sent.value), "node long, hashes array<long>")
    sets.write.option("compression", "zstd").parquet(paths["sets"])
    sets = spark.read.parquet(paths["sets"])

    both = pairs
    for side in ("a", "b"):
        both = both.join(sets.select(F.col("node").alias(side), F.col("hashes").alias(f"hashes_{side}")).dropDuplicates([side]), side)
    both.select("a", "b", "hashes_a", "hashes_b").mapInArrow(lambda rows: _linked(rows, percent), "a long, b long").write.parquet(paths["links"])
    return spark.read.parquet(paths["links"])


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id within reach over links.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` per cent.  A text of fewer words is one
    shingle; one without words links with nothing.  Every row of ``docs`` gives
    one row; equal texts are one point, however many there are.  Other columns
    of ``docs`` are not read.
    """
    with small_batches(docs.sparkSession):
        return _grouped(docs, percent)


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    spark = docs.sparkSession
    paths = {name: work_dir(spark, name) for name in ("measured", "shared", "points")}
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(_measure, f"doc_id {kind}, n long, node long, point binary, shingle long, seen long").write.parquet(paths["measured"])
    measured = spark.read.parquet(paths["measured"])
    members = measured.where("shingle IS NULL").select("doc_id", "n", "node")

    often = measured.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    often = often.orderBy(F.desc("seen"), "shingle").limit(FREQUENT).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    frequent = spark.sparkContext.broadcast(often[::-1].view(np.uint64).copy())
    postings = docs.select("text").mapInArrow(lambda rows: _prefixes(rows, frequent.value, percent), "shingle long, node long")
    bucket = Window.partitionBy("shingle")
    ends = postings.withColumns({
        "first": F.min("node").over(bucket), "last": F.max("node").over(bucket), "all": F.bit_xor("node").over(bucket)
    })
    # One shingle stands for all that have the same documents and the same order of centres.
    same = F.xxhash64("first", "last", "all")
    one = same - F.pmod(same, F.lit(ORDERS)) + F.pmod("shingle", F.lit(ORDERS))
    ends.where("first != last").select(one.alias("shingle"), "node").distinct().write.parquet(paths["shared"])
    shared = spark.read.parquet(paths["shared"])

    points = measured.where("n > 0").select("node", "n", "point").join(shared.select("node").distinct(), "node").dropDuplicates(["node"])
    points.write.parquet(paths["points"])
    points = spark.read.parquet(paths["points"])
    placed, links = shared.withColumn("label", F.col("node")), None
    for turn in range(TURNS):
        # Centres differ from shingle to shingle, so that a copy is compared with several others.
        order = F.struct(F.xxhash64("node", F.pmod("shingle", F.lit(ORDERS)) + turn * ORDERS), "node", "label")
        stars = placed.withColumn("centre", F.min(order).over(bucket)).where("label != centre.label")
        pairs = stars.select(F.least("centre.node", "node").alias("a"), F.greatest("centre.node", "node").alias("b")).distinct()
        found = _compare(docs, _bounded(pairs, points, percent), percent)
        links = found if links is None else links.union(found)
        placed = shared.join(linked_groups(links), "node", "left").select("shingle", "node", F.coalesce("label", "node").alias("label"))

    leaves = _in_blocks(placed).join(points, "node").select("bucket", "node", "label", "n", "point")
    leaves = leaves.repartition("bucket").sortWithinPartitions("bucket")
    pairs = leaves.mapInArrow(lambda rows: _search(rows, percent), "a long, b long").distinct()
    labels = linked_groups(links.union(_compare(docs, pairs, percent)))

    grouped = members.join(labels, "node", "left").withColumn("label", F.when(F.col("n") > 0, F.coalesce("label", "node")))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
