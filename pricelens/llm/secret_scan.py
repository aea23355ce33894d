"""Find secrets in texts, and weak candidates whose complementary parts stand near.

Assignments, access identifiers and long hexadecimal runs are reported on their
own.  A short identifier, a bare key-like word or an endpoint says little
alone, so it is reported only if the parts that complete a credential stand
within ``scope`` characters of it, from the end of one to the start of the other.
That interval join is a running maximum of ends and minimum of starts over the
parts of a document in order of position, so no two parts are paired up.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import work_dir


class Part(NamedTuple):
    """A kind of finding: its pattern, the group that ``shortest`` measures, and its role."""

    kind: str
    pattern: str
    group: int
    shortest: int
    role: str
    weak: bool


PARTS = (
    Part("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret", False),
    Part("access", r"AKIA[A-Z0-9]{16,}", 0, 20, "identifier", False),
    Part("hex", r"[0-9a-f]{24,}", 0, 24, "secret", False),
    Part("user", r"""(?i:\b(user|username|login|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 3, "identifier", True),
    Part("key", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, "secret", True),
    Part("endpoint", r"""\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", 0, 8, "endpoint", True),
)


#: Matches whose places are added up at a time.
BLOCK = 256

#: What must stand near a weak part of each role.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("identifier", "secret")}
#: Roles of which one is enough; of the others all are needed.
ANY_OF = ("secret",)


def _matches(text: Column, order: int, part: Part) -> Column:
    """Matches of one kind with start and end in code points.

    The texts between the matches and the matches themselves, in turn, add up
    to the place of each match.  They are added up a block at a time, since a
    list that grows is copied for each element it gets.
    """
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group)) if part.group else found
    steps = F.arrays_zip(F.split(text, part.pattern, -1).alias("gap"), found.alias("hit"), measured.alias("core"))
    match = "struct<start:int,order:int,stop:int,keep:boolean>"

    def add(acc: Column, s: Column) -> Column:
        start = acc["at"] + F.length(s["gap"])
        stop = start + F.length(s["hit"])
        own = F.struct(start.alias("start"), F.lit(order).alias("order"), stop.alias("stop"), (F.length(s["core"]) >= part.shortest).alias("keep"))
        return F.struct(stop.alias("at"), F.concat(acc["out"], F.array(own)).alias("out"))

    def add_block(acc: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(acc["at"].alias("at"), F.array().cast(f"array<{match}>").alias("out")), add)
        return _named(own, lambda done: F.struct(done["at"].alias("at"), F.concat(acc["out"], F.array(done["out"])).alias("out")))

    def walk(hits: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(hits) / BLOCK).cast("int")), lambda k: F.slice(hits, k * BLOCK + 1, F.lit(BLOCK)))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{match}>>").alias("out"))
        return F.aggregate(blocks, empty, add_block, lambda acc: F.filter(F.flatten(acc["out"]), lambda m: m["keep"]))

    matches = _named(F.filter(steps, lambda s: s["hit"].isNotNull()), walk)
    return F.when(text.rlike(part.pattern), matches).otherwise(F.array().cast(f"array<{match}>"))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in order."""
    kinds = F.array(*(F.lit(p.kind) for p in PARTS))
    return F.array_join(F.transform(F.array_sort(spans), lambda m: F.concat_ws(":", F.element_at(kinds, m["order"] + 1), m["start"], m["stop"])), ",")


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """The weak parts of each row that the parts around them complete."""
    parts = found.where(F.exists("parts", lambda m: m["order"].isin([i for i, p in enumerate(PARTS) if p.weak]))).select("row", F.explode("parts").alias("m"))
    before, after = (Window.partitionBy("row").orderBy(order) for order in (F.asc("m.start"), F.desc("m.start")))
    complete = F.lit(False)

    def near_role(role: str) -> Column:
        """Whether the gap to a part of this role, from the end of one to the start of the other, is within the scope."""
        own = F.col("m.order").isin([i for i, p in enumerate(PARTS) if p.role == role])
        last_stop, next_start = F.max(F.when(own, F.col("m.stop"))).over(before), F.min(F.when(own, F.col("m.start"))).over(after)
        return F.coalesce(last_stop >= F.col("m.start") - scope, F.lit(False)) | F.coalesce(next_start <= F.col("m.stop") + scope, F.lit(False))

    near = parts.select("row", "m", *(near_role(role).alias(role) for role in COMPLEMENTS))
    for i, part in enumerate(PARTS):
        if part.weak:
            needed = [F.col(role) for role in COMPLEMENTS[part.role]]
            met = needed[0]
            for other in needed[1:]:
                met = met | other if part.role in ANY_OF else met & other
            complete = complete | ((F.col("m.order") == i) & met)
    return near.where(complete).groupBy("row").agg(F.collect_list("m").alias("linked"))


def scan_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_spans, spans`` of each row.

    Spans are ``kind:start:end`` in code points, by start and then kind;
    ``base_spans`` leaves out the weak parts.  A NULL text has no findings;
    repeated rows are scanned each on its own.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "secrets")
    parts = F.concat(*(_matches(F.col("text"), i, p) for i, p in enumerate(PARTS)))
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", parts.alias("parts"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    found = spark.read.parquet(path)  # row numbers hold once they are stored
    base = F.filter("parts", lambda m: m["order"].isin([i for i, p in enumerate(PARTS) if not p.weak]))

    def count(order: int) -> Column:
        return F.size(F.filter("parts", lambda m: m["order"] == order)).cast("long").alias(f"n_{PARTS[order].kind}")

    none = F.filter("parts", lambda m: F.lit(False))
    return found.join(_linked(found, scope), "row", "left").select(
        "doc_id", count(0), count(1), count(2), _listed(base).alias("base_spans"), _listed(F.concat(base, F.coalesce("linked", none))).alias("spans")
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    found = scan_secrets(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
