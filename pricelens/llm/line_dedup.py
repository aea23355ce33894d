"""Delete passages that an earlier document holds already, by lines and by words.

A common line says little, so lines are hashed in runs: from each line on, as
many as make a passage long enough to delete.  Every such run points to the
earliest document that holds it, so a passage that thousands of documents share
makes one pair a document, not a pair for every two, and no repeated passage is
missed because its lines stood apart before.  Each pair is aligned with patience
diff, and aligned blocks of enough words are deleted from the later document.

A passage may also begin or end inside a line, stand several times in a document
or in another order than before.  So the runs of enough words that no aligned
block covers are looked up as well, and the words of those that an earlier
document holds are deleted.  Runs inside a block need no look-up, and nobody
needs to find them there: the earliest document with a run never has it in a
block.  A run is marked by the smallest hash of its halves; neighbouring runs
mostly have the same mark, and only runs whose mark stands in several documents
are compared.

Words are read twice for that, so texts with blocks are stored for it, without
the words that only runs inside a block have.  All that is stored on the way is
removed once the words to delete are known.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.filters import passes, send_filter
from pricelens.llm.words import NOT_SPACE, rolled, small_batches, split_words
from pricelens.session import passing_dir, work_dir

#: Words that an aligned block needs to be deleted.
LEAST_WORDS = 50
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(batches: Iterator[pa.RecordBatch], least: int, wanted: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """A hash of the shortest run of enough words that begins at each line, if the filter lets it through."""
    for batch in batches:
        owners, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for i in range(batch.num_rows):
            lines, words = (batch.column(c)[i].values.to_numpy() for c in ("lines", "words"))
            counted = np.concatenate([[0], np.cumsum(words)])
            summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64))])
            end = np.searchsorted(counted, counted[:-1] + least)
            start = np.flatnonzero((words > 0) & (end < len(counted)))
            owners.append(np.full(len(start), i))
            runs.append(summed[end[start]] - summed[start])
        owner, run = np.concatenate(owners), np.concatenate(runs).view(np.int64)
        if wanted is not None:
            keep = passes(wanted.value, run)
            owner, run = owner[keep], run[keep]
        yield pa.record_batch({"place": batch.column("place").take(pa.array(owner)), "run": run})


def _anchors(a: list, b: list) -> list[tuple[int, int]]:
    """Lines that occur once in each list, in the longest run that has the same order in both."""
    once_a, once_b = Counter(a), Counter(b)
    place = {line: j for j, line in enumerate(b) if once_b[line] == 1}
    tails: list[int] = []
    ends: list[tuple] = []
    for i, line in enumerate(a):
        if once_a[line] == 1 and line in place:
            at = bisect_left(tails, place[line])
            node = (i, place[line], ends[at - 1] if at else None)
            tails[at:at + 1], ends[at:at + 1] = [place[line]], [node]
    out, node = [], ends[-1] if ends else None
    while node:
        out.append(node[:2])
        node = node[2]
    return out[::-1]


def aligned_lines(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of places of the lines that patience diff aligns, in order."""
    found, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        i, i_end, j, j_end = open_parts.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        inner = [(i + x, j + y) for x, y in _anchors(a[i:i_end], b[j:j_end])]
        if inner:
            found += inner
            starts = [(i, j), *((x + 1, y + 1) for x, y in inner)]
            open_parts += [(x, to_x, y, to_y) for (x, y), (to_x, to_y) in zip(starts, [*inner, (i_end, j_end)])]
    return sorted(found)


def _blocks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The aligned blocks of enough words: their lines and words in the later document, from the first to before ``_end``."""
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            node, later, words, earlier = (batch.column(c)[i].as_py() for c in range(4))
            counted = [0, *accumulate(words)]
            blocks: list[list[int]] = []
            before = None
            for x, y in aligned_lines(later, earlier):
                if before != (x - 1, y - 1):
                    blocks.append([x, x])
                blocks[-1][1] = x + 1
                before = x, y
            found += [(node, x, end, counted[x], counted[end]) for x, end in blocks if counted[end] - counted[x] >= least]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in found], kind) for i, kind in enumerate([pa.int64(), *[pa.int32()] * 4])],
            ["node", "line", "line_end", "word", "word_end"],
        )


def _covered(blocks: pa.Array, row: np.ndarray, least: int) -> np.ndarray:
    """Which runs of words lie within one block of their text; ``row`` has each run's text, with all runs of a text in order."""
    covered = np.zeros(len(row) + 1, np.int64)
    for i in np.unique(row).tolist():
        first = np.searchsorted(row, i)
        for block in blocks[i].as_py() or ():
            covered[first + block["word"]] += 1
            covered[first + block["word_end"] - least + 1] -= 1
    return np.cumsum(covered[:-1]) > 0


def _word_runs(batch: pa.RecordBatch, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first word, hash and mark of every run of ``least`` words outside the blocks, many texts at a time."""
    half = (least + 1) // 2
    for words in split_words(batch.column("text"), NOT_SPACE, cased=True):
        runs, marks, width = rolled(words.hashes, least), rolled(words.hashes, half), 1
        while width < least - half + 1:  # the smallest of ever more neighbours
            step = min(width, least - half + 1 - width)
            marks, width = np.minimum(marks[:-step], marks[step:]), width + step
        n = np.maximum(np.diff(words.first) - least + 1, 0)
        owner = np.repeat(np.arange(len(n)), n)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        keep = ~_covered(batch.column("blocks"), owner + words.row, least)
        owner, start = owner[keep], start[keep]
        at = words.first[owner] + start
        yield owner + words.row, start, runs[at].view(np.int64), marks[at].view(np.int64)


def _changes(row: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and marks that differ from those before them."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (mark[1:] != mark[:-1])
    return row[new], mark[new]


def _marks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The different marks of each text."""
    for batch in batches:
        for row, _, _, mark in _word_runs(batch, least):
            row, mark = _changes(row, mark)  # neighbouring runs mostly have the same mark
            order = np.lexsort((mark, row))
            yield pa.record_batch({"mark": _changes(row[order], mark[order])[1]})


def _marked_runs(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """The runs of words whose marks the filter lets through."""
    for batch in batches:
        for row, start, run, mark in _word_runs(batch, least):
            keep = passes(wanted, mark)
            yield pa.record_batch({
                "place": batch.column("place").take(pa.array(row[keep])), "run": run[keep], "start": start[keep].astype(np.int32),
            })


def _stored(table: DataFrame, path: str) -> DataFrame:
    """The table, written and read again, so that Spark knows its size when it joins it and can split what is frequent."""
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def _listed(texts: DataFrame, details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts with what ``details`` has for their ``node``, else NULL, and those that surely have none, so that only the first are shuffled."""
    sent = send_filter(details.select("node"))

    @F.pandas_udf("boolean")
    def listed(node: pd.Series) -> pd.Series:
        return pd.Series(passes(sent.value, node.to_numpy()))

    return texts.where(listed("node")).join(details, "node", "left"), texts.where(~listed("node"))


def _first_holders(held: DataFrame) -> DataFrame:
    """``run, earlier``: the earliest document of each run that is held more than once."""
    first = held.groupBy("run").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return first.select("run", F.col("first.node").alias("earlier"))


def _aligned_blocks(texts: DataFrame, least: int, folder: str) -> DataFrame:
    """``node, blocks``: what patience diff aligns with earlier documents; ``texts`` has ``node, place, text``."""
    lines = F.split("text", "\n", -1)
    # Equal rows are stored once, so that the joins below need no grouping.
    stored = _stored(texts.select(
        "node", "place",
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(lines, lambda x: F.regexp_count(x, F.lit(r"\S+"))).alias("words"),
    ).dropDuplicates(["node"]), f"{folder}/lines")
    held_schema = f"place {texts.schema['place'].dataType.simpleString()}, run long"
    first = _stored(_first_holders(stored.mapInArrow(lambda rows: _runs(rows, least), held_schema)), f"{folder}/first-holders")
    sent = send_filter(first.select("run"))
    held = stored.mapInArrow(lambda rows: _runs(rows, least, sent), held_schema).select("run", "place.node")
    pairs = held.join(first, "run").where("node != earlier").select("node", "earlier").distinct()
    both = pairs.join(stored.drop("place"), "node").join(stored.select(F.col("node").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier")
    found = both.select("node", "lines", "words", "earlier_lines").mapInArrow(
        lambda rows: _blocks(rows, least), "node long, line int, line_end int, word int, word_end int"
    )
    return found.groupBy("node").agg(F.collect_set(F.struct("line", "line_end", "word", "word_end")).alias("blocks"))


def shortened(text: str, blocks: list[dict[str, int]], least: int) -> str:
    """The text's words, with a point for each that only runs of ``least`` words within a block have."""
    words = WORD.findall(text)
    for block in blocks:
        start, end = block["word"] + least - 1, block["word_end"] - least + 1
        if start < end:
            words[start:end] = ["."] * (end - start)
    return " ".join(words)


def _repeated_words(texts: DataFrame, blocks: DataFrame, least: int, folder: str) -> DataFrame:
    """``node, starts``: the first words of the runs outside the blocks that an earlier document holds."""

    @F.pandas_udf("string")
    def short(texts: pd.Series, blocks: pd.Series) -> pd.Series:
        return pd.Series([text if own is None else shortened(text, own, least) for text, own in zip(texts, blocks)], dtype=object)

    listed, others = _listed(texts, blocks)
    with_blocks = listed.select("place", short("text", "blocks").alias("text"), "blocks")
    texts = _stored(with_blocks, f"{folder}/texts-with-blocks").unionByName(others.drop("node"), allowMissingColumns=True)
    marks = texts.select("text", "blocks").mapInArrow(lambda rows: _marks(rows, least), "mark long")
    sent = send_filter(marks.groupBy("mark").count().where("count > 1").select("mark"))
    runs = texts.mapInArrow(
        lambda rows: _marked_runs(rows, sent.value, least), f"place {texts.schema['place'].dataType.simpleString()}, run long, start int"
    )
    runs = _stored(runs, f"{folder}/word-runs")
    found = runs.select("run", "place.node", "start").join(_stored(_first_holders(runs), f"{folder}/first-word-runs"), "run").where("node != earlier")
    return found.groupBy("node").agg(F.collect_set("start").alias("starts"))


def without_passages(text: str, blocks: list[dict[str, int]], starts: list[int], least: int) -> tuple[str, int]:
    """The text without these blocks and the runs of ``least`` words from these words on, and how many lines that changed.

    A line goes as a whole if nothing is left of it, or if it is blank and
    stands between deleted words.
    """
    lines = {at for block in blocks for at in range(block["line"], block["line_end"])}
    gone = bytearray(len(text) // 2 + 2)  # 1 for each word that goes
    for start, end in [*((block["word"], block["word_end"]) for block in blocks), *((start, start + least) for start in starts)]:
        gone[start:end] = b"\1" * (end - start)
    kept, changed, at = [], 0, 0
    for i, line in enumerate(text.split("\n")):
        n = len(WORD.findall(line))
        own = gone[at : at + n]
        between = not n and at and gone[at - 1] and gone[at]
        at += n
        if i in lines or between or (n and 0 not in own):
            changed += 1
        elif 1 not in own:
            kept.append(line)
        else:
            changed += 1
            words = [m.span() for m in WORD.finditer(line)]
            left = [j for j in range(n) if not own[j]]
            # Each word that stays keeps the space behind it, the last one only if the line's last word stays too.
            ends = [start for start, _ in words[1:]] + [len(line)]
            rest = "".join(line[words[j][0] : ends[j]] for j in left[:-1])
            last = left[-1]
            rest += line[words[last][0] : ends[last] if last == len(words) - 1 else words[last][1]]
            kept.append(line[: words[0][0]] + rest)
    return "\n".join(kept), changed


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text, n_dropped``: each text without the passages of earlier documents.

    Earlier means a smaller id; documents without an id come last.  Rows of
    equal id and text count as one document and stay alike.  Null and empty
    texts stay as they are.  ``n_dropped`` counts the lines that were deleted,
    in whole or in part.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("node"))
    texts = keyed.where("text != ''").select("node", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node").alias("place"), "text")
    spark = docs.sparkSession
    with small_batches(spark), passing_dir(spark, "line-dedup") as folder:
        blocks = _stored(_aligned_blocks(texts, least_words, folder), f"{folder}/blocks")
        starts = _repeated_words(texts, blocks, least_words, folder)
        deleted = _stored(blocks.join(starts, "node", "full"), work_dir(spark, "deleted"))

    @F.pandas_udf("text string, n_dropped long")
    def rest(texts: pd.Series, blocks: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [
            (text, 0) if own is None and runs is None else without_passages(text, () if own is None else own, () if runs is None else runs.tolist(), least_words)
            for text, own, runs in zip(texts, blocks, starts)
        ]
        return pd.DataFrame(rows, columns=["text", "n_dropped"])

    listed, others = _listed(keyed, deleted)
    return listed.unionByName(others, allowMissingColumns=True).select("doc_id", rest("text", "blocks", "starts").alias("rest")).select("doc_id", "rest.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return drop_repeated_passages(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
