from pyspark.sql import functions as F
from verdant.operators import words
from verdant.plans import words as word_queries


def test_tokenize_positions_rebuild_the_line(spark):
    lines = ["  lead", "trail   ", "in  ner", "", "    ", "one"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id bigint, line string")
    rows = words.tokenize_lines(df).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r["line_id"], []).append((r["position"], r["token"]))
    for i, line in enumerate(lines):
        toks = [t for _, t in sorted(by_line.get(i, []))]
        if line.strip(" ") == "" and line != "":
            assert toks == []
        else:
            assert " ".join(toks) == line.rstrip(" ")


def test_word_count_is_exact_and_keeps_empty_token(spark):
    lines = ["The the the, ", " a", "", "a"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    assert got == {"The": 1, "the": 1, "the,": 1, "": 2, "a": 2}


def test_word_count_lines_render(spark):
    df = spark.createDataFrame([("a,b", 2), ("", 5)], "word string, count bigint")
    assert sorted(r["line"] for r in words.word_count_lines(df).collect()) == ["(,5)", "(a,b,2)"]


def test_profile_counts(spark):
    df = spark.createDataFrame(
        [("f1", "a b"), ("f1", "   "), ("f2", ""), ("f2", "a  c")], "file_name string, line string"
    )
    r = words.text_profile(df).first().asDict()
    assert r == {"n_lines": 4, "n_files": 2, "n_tokens": 6, "n_words": 4, "n_empty_tokens": 2, "n_blank_lines": 1}


def test_vocabulary_estimate_within_three_percent(spark, sf001):
    exact = word_queries.text_profile(spark, sf001).first()["n_words"]
    approx = word_queries.vocabulary_size_approx(spark, sf001).first()
    assert abs(approx["n_words_approx"] - exact) <= 0.03 * exact
    assert approx["n_words_approx"] <= approx["n_tokens"]


def test_batch_job_writes_lines_and_refuses_existing_folder(spark, scratch):
    import os

    import pytest

    src = f"{scratch}/in/sub"
    os.makedirs(src)
    with open(f"{src}/a.txt", "w") as f:
        f.write("a b a\n\nb\n")
    with open(f"{scratch}/in/b.txt", "w") as f:
        f.write("c a\n")
    counts = word_queries.batch_word_count_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert {r["word"]: r["count"] for r in counts.collect()} == {"a": 3, "b": 2, "": 1, "c": 1}
    written = sorted(r["value"] for r in spark.read.text(f"{scratch}/out").collect())
    assert written == ["(,1)", "(a,3)", "(b,2)", "(c,1)"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        word_queries.batch_word_count_job(spark, f"{scratch}/in", f"{scratch}/out")


def test_counts_sum_to_token_rows(spark, sf001):
    total = word_queries.word_count(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == word_queries.tokenize_lines(spark, sf001).count()


def _java_split(line: str) -> list[str]:
    """Java's String.split(" ") on one line, written out by hand."""
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if parts or line == "" else []


def test_scale_settings_size_partitions():
    from verdant.session import scale_settings

    small = scale_settings(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 << 40, 8000)
    assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (128 << 20))
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_word_count(spark, scratch):
    import os

    from verdant.__main__ import main

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as f:
        f.write("x y x\n")
    main(["word-count", f"{scratch}/in", f"{scratch}/out"])
    assert sorted(r["value"] for r in spark.read.text(f"{scratch}/out").collect()) == ["(x,2)", "(y,1)"]
