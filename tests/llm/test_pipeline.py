from collections import Counter

import corpus_pipeline


def test_stages_take_effect(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = [docs]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(i))
        stage(spark, kept[-1], small_dir).write.parquet(path)
        kept.append(spark.read.parquet(path))
    ids = [{r.doc_id for r in k.select("doc_id").collect()} for k in kept]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert len(ids[2]) < len(ids[1]) and len(ids[3]) < len(ids[2])  # near copies and benchmark passages are gone
    assert all(k.columns == docs.columns for k in kept[:-1]) and kept[-1].columns == [*docs.columns, "shard"]
    assert kept[-1].count() == kept[-2].count()


def test_rows_without_an_own_id_are_filtered_too(spark, tmp_path):
    copied, leaked, clean = (" ".join(f"{name}{i}" for i in range(30)) for name in ("copied", "leaked", "clean"))
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, copied), (7, copied), (7, copied), (3, leaked), (3, clean), (None, leaked + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(7, copied), (3, leaked), (3, clean)])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, copied), (7, copied), (7, copied), (3, clean)])


def test_other_columns_keep_their_values(spark, tmp_path):
    # Made-up texts of three sources; each other column has the name of one that some operator adds.
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(12)] + ["", None]
    names = ["key", "copy", "size", "score", "target", "copies", "source_size", "n_passages", "others", "row", "label", "node"]
    rows = [(i if i % 5 else None, text, "abc"[i % 3], *[f"{name} {text}" for name in names]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["doc_id", "text", "source", *names]).replace("doc_id string", "doc_id long"))
    spark.createDataFrame([("q", texts[3])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(tmp_path)).collect()
        assert kept and all(row[name] == f"{name} {row.text}" for row in kept for name in names)
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    assert len({row.shard for row in kept if row.doc_id is None}) > 1
