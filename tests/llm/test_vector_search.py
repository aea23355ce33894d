import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelens.llm import vector_search
from pricelens.llm.vector_search import nearest_vectors, top_products, whole_numbers


def expected(rows, k=5):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in {(i, tuple(v)) for i, v in usable if i % 50 == 0}:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_odd_vectors(spark):
    rows = [(i, [math.sin(i * j) for j in range(7)]) for i in range(120)]
    rows += [(200 + i, rows[3][1]) for i in range(9)]  # ties
    rows += [(300, None), (301, [None, 1.0]), (302, [float("nan")] * 7), (303, [float("inf")] * 7), (350, [1.0, 2.0]), (351, [3.0, -2.0]), (400, []), (401, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"), F.lit(1).alias("score"))
    assert sorted(map(tuple, top_products(table.where("vec_id % 50 = 0"), table).collect())) == expected(rows)
    assert top_products(table.limit(0), table).collect() == []


def test_passes_are_stored_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_PASS", 1)
    rows = [(i, [math.cos(i * j) for j in range(5)]) for i in range(220)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    found = top_products(table.where("vec_id % 50 = 0"), table)
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables(spark, small_dir, scale):
    folder = small_dir.replace("sf0.001", scale)
    rows = [(r["vec_id"], r["embedding"]) for r in pq.read_table(os.path.join(folder, "embeddings.parquet")).to_pylist()]
    assert sorted(map(tuple, nearest_vectors(spark, folder).collect())) == expected([r for r in rows if r[0] is not None])
