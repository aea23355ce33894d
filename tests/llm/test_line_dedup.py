import os
import re
from pathlib import Path
from urllib.parse import urlparse

from pricelens.llm.line_dedup import aligned_lines, drop_repeated_passages, shortened
from pricelens.session import checkpoint_root


def test_alignment_keeps_order():
    assert aligned_lines(list("xabcy"), list("abcz")) == [(1, 0), (2, 1), (3, 2)]
    assert aligned_lines(list("ab"), list("ba")) in ([(0, 1)], [(1, 0)])
    assert aligned_lines([], list("a")) == []


def test_passages_go_from_later_documents_only(spark):
    passage = "\n".join(f"line {i} of a made-up passage" for i in range(10))  # 60 words
    rows = [
        (1, f"own start\n{passage}\nown end"), (2, f"other\n{passage}"), (3, "line 1 of a made-up passage\nshort overlap stays"),
        (4, passage), (4, passage), (5, None), (6, ""), (None, f"{passage}\nlast"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 99, r.text, r.n_dropped) for r in drop_repeated_passages(docs).collect()), key=lambda r: r[0])
    assert got == [(1, rows[0][1], 0), (2, "other", 10), (3, rows[2][1], 0), (4, "", 10), (4, "", 10), (5, None, 0), (6, "", 0), (99, "last", 10)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_found_though_each_line_stood_elsewhere_before(spark):
    lines = [f"line {i} of a made-up passage" for i in range(10)]
    rows = [(i, f"{line}\nalone in {i}") for i, line in enumerate(lines)]
    rows += [(20, "\n".join(lines)), (21, "\n".join(["before", *lines, "after"]))]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**{i: (text, 0) for i, text in rows[:-1]}, 21: ("before\nafter", 10)}


def _cleaned(spark, *texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return [(r.text, r.n_dropped) for r in drop_repeated_passages(docs).orderBy("doc_id").collect()]


def test_passages_inside_lines_are_deleted_word_by_word(spark):
    passage = " ".join(f"word{i}" for i in range(50))
    broken = passage.replace("word20 ", "word20\n\n")
    assert _cleaned(
        spark, f"One long line with {passage} inside.", f"  begins {passage}  and ends", f"closes by {broken}", passage[:-1], passage.upper()
    ) == [(f"One long line with {passage} inside.", 0), ("  begins and ends", 1), ("closes by", 3), (passage[:-1], 0), (passage.upper(), 0)]


def test_passages_that_repeat_or_change_order_are_deleted_wherever_they_stand(spark):
    first, second = ("\n".join(f"{name} line {i} of a made-up passage" for i in range(8)) for name in ("first", "second"))
    texts = [f"w\n{first}\n{second}\nv", f"x\n{first}\ny\n{first}\nz", f"{second}\nbetween\n{first}"]
    assert _cleaned(spark, *texts) == [(texts[0], 0), ("x\ny\nz", 16), ("between", 16)]


def _without_repeats(texts, least=50):
    """Brute force: the words of each text that stand in no run of ``least`` words which an earlier text holds."""
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [hash(tuple(words[i : i + least])) for i in range(len(words) - least + 1)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + least)}
        seen.update(runs)
        out.append([word for i, word in enumerate(words) if i not in gone])
    return out


def test_all_documents_keep_just_the_words_that_are_new(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    rows = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    got = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in drop_repeated_passages(docs).collect()}
    wanted = _without_repeats([text for _, text in rows])
    assert [got[doc_id] for doc_id, _ in rows] == wanted
    assert sum(map(len, wanted)) < sum(len(text.split()) for _, text in rows)


def test_a_passage_across_the_border_of_two_aligned_blocks_is_found(spark):
    first, second = ("\n".join(f"{name} line {i} of a made-up passage" for i in range(8)) for name in ("first", "second"))
    across = "\n".join([*first.split("\n")[-4:], *second.split("\n")[:4]])  # 28 words of each
    assert _cleaned(spark, first, second, f"{first}\n{second}", f"own\n{across}\nwords") == [(first, 0), (second, 0), ("", 16), ("own\nwords", 8)]


def test_words_that_only_runs_within_a_block_have_are_left_out():
    block = {"line": 0, "line_end": 1, "word": 1, "word_end": 8}
    assert shortened("a b c  d e\tf g h\ni j", [block], 3) == "a b c . . . g h i j"
    assert shortened("a b c d e f", [{**block, "word_end": 5}], 3) == "a b c d e f"


def test_only_what_the_result_needs_stays_stored(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    root = Path(urlparse(checkpoint_root(spark)).path)
    before = {*root.iterdir()} if root.exists() else set()
    docs = spark.createDataFrame([(1, passage), (2, f"{passage}\nown"), (3, f"own {passage}")], "doc_id long, text string")
    got = drop_repeated_passages(docs)
    assert [path.name.rpartition("-")[0] for path in {*root.iterdir()} - before] == ["deleted"]
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, passage), (2, "own"), (3, "own")]
