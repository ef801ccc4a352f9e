import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators import word_index
from tally.operators import words as W
from tally.plans import text

STOP = ["to", "be", "or", "not", "that", "is", "the", "the"]
LINES = ["To be, or not to be: that is the question.", "The question; the QUESTION!"]


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value STRING")


def stop_df(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word STRING")


def test_stopword_totals_and_ranking(spark):
    out = text.content_word_summary(lines_df(spark, LINES), stop_df(spark, STOP), k=10).orderBy("rank").collect()
    assert [(r.word, r.cnt) for r in out] == [("QUESTION", 1), ("The", 1), ("To", 1), ("question", 1), ("question;", 1)]
    assert {(r.total_words, r.stop_words) for r in out} == {(14, 9)}
    assert [r.rank for r in out] == [1, 2, 3, 4, 5]


def test_flags_keep_each_token_once_despite_repeated_stop_entries(spark):
    tokens = W.token_rows(
        spark.createDataFrame([(1, "the cat the")], "line_id BIGINT, value STRING"), "clean"
    )
    flagged = W.flag_stopwords(tokens, stop_df(spark, ["the", "the", "The", "cat ", ""]))
    assert sorted((r.pos, r.word, r.is_stop) for r in flagged.collect()) == [
        (0, "the", True), (1, "cat", False), (2, "the", True)
    ]


def test_remove_stopwords_keeps_positions(spark):
    tokens = W.token_rows(spark.createDataFrame([(7, "a the b")], "line_id BIGINT, value STRING"), "clean")
    kept = W.remove_stopwords(tokens, stop_df(spark, ["the"]))
    assert sorted((r.line_id, r.pos, r.word) for r in kept.collect()) == [(7, 0, "a"), (7, 2, "b")]


def test_word_counts_count_empty_token(spark):
    counts = W.word_counts(W.words(lines_df(spark, ["", "a  b", "   ", "a"]), "space"))
    assert sorted((r.word, r.cnt) for r in counts.collect()) == [("", 2), ("a", 2), ("b", 1)]
    assert W.vocabulary_size(W.words(lines_df(spark, ["", "a  b"]), "space")).first().n_words == 3


def test_top_words_break_ties_by_code_point(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("É", 2), ("Z", 2), ("c", 5)], "word STRING, cnt BIGINT")
    top = W.top_words(counts, 4).orderBy("rank").collect()
    assert [(r.rank, r.word) for r in top] == [(1, "c"), (2, "Z"), (3, "a"), (4, "b")]


def test_top_words_per_group_against_brute_force(spark):
    rows = [("p", f"w{i % 7}", (i * 37) % 11) for i in range(60)] + [("q", "x", 3), ("q", "y", 3)]
    counts = spark.createDataFrame(rows, "path STRING, word STRING, cnt BIGINT").groupBy("path", "word").agg(
        F.sum("cnt").alias("cnt")
    )
    got = {(r.path, r.rank): (r.word, r.cnt) for r in W.top_words_per_group(counts, "path", 3).collect()}
    local = {}
    for r in counts.collect():
        local.setdefault(r.path, []).append((-r.cnt, r.word))
    for path, items in local.items():
        for rank, (neg, word) in enumerate(sorted(items)[:3], start=1):
            assert got[(path, rank)] == (word, -neg)
    assert len(got) == sum(min(3, len(v)) for v in local.values())


def test_ranked_counts_are_dense_and_ordered(spark):
    rows = [(f"w{i}", (i * 7919) % 13) for i in range(500)]
    counts = spark.createDataFrame(rows, "word STRING, cnt BIGINT").repartition(7)
    got = {r.word: r.rank for r in W.ranked_counts(counts).collect()}
    expected = {w: i + 1 for i, (c, w) in enumerate(sorted((-c, w) for w, c in rows))}
    assert got == {w: expected[w] for w in got} and len(got) == 500


def test_ranked_counts_across_many_partitions(spark):
    rows = [(f"w{i:04d}", (i * 7919) % 29) for i in range(3000)]
    counts = spark.createDataFrame(rows, "word STRING, cnt BIGINT")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ranked = W.ranked_counts(counts)
        assert ranked.rdd.getNumPartitions() > 1
        got = {r.word: r.rank for r in ranked.collect()}
    finally:
        spark.conf.set(key, before)
    expected = {w: i + 1 for i, (c, w) in enumerate(sorted((-c, w) for w, c in rows))}
    assert got == expected


def test_word_count_job_reads_text_and_writes_report(spark, scratch):
    src = os.path.join(scratch, "in.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("a b a\n\nc a b\n")
    report = os.path.join(scratch, "report")
    summary = text.word_count_job(spark, src, report, k=5).orderBy("rank").collect()
    assert [(r.word, r.cnt, r.n_distinct) for r in summary] == [("a", 3, 4), ("b", 2, 4), ("", 1, 4), ("c", 1, 4)]
    lines = spark.read.text(report).collect()
    assert [r.value for r in lines] == ["4", "a:3", "b:2", ":1", "c:1"]


def test_content_word_job_report(spark, scratch):
    src, stop = os.path.join(scratch, "text.txt"), os.path.join(scratch, "stop.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("\n".join(LINES))
    with open(stop, "w", encoding="utf-8") as f:
        f.write("\n".join(STOP))
    report = os.path.join(scratch, "report")
    text.content_word_job(spark, stop, src, report, k=2)
    lines = [r.value for r in spark.read.text(report).collect()]
    assert lines == ["Total words:14", "Stop words:9", "word: QUESTION,count: 1", "word: The,count: 1"]


def test_report_folder_must_be_new(spark, scratch):
    src = os.path.join(scratch, "in.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("x\n")
    with pytest.raises(Exception):
        text.word_count_job(spark, src, scratch, k=1)


def test_report_lines_follow_the_summaries(spark, tables):
    summary = text.word_count_report(spark, tables).orderBy("rank").collect()
    lines = [r.value for r in text.word_count_report_lines(spark, tables).orderBy("line_no").collect()]
    assert lines == [str(summary[0].n_distinct)] + [f"{r.word}:{r.cnt}" for r in summary]
    content = text.content_word_report(spark, tables).orderBy("rank").collect()
    lines = [r.value for r in text.content_word_report_lines(spark, tables).orderBy("line_no").collect()]
    assert lines == [f"Total words:{content[0].total_words}", f"Stop words:{content[0].stop_words}"] + [
        f"word: {r.word},count: {r.cnt}" for r in content
    ]


@settings(max_examples=10, deadline=None)
@given(
    st.dictionaries(st.text(alphabet="abcÉé ", min_size=0, max_size=4), st.integers(1, 6), min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_ranked_counts_match_brute_force(spark, counts, parts):
    df = spark.createDataFrame(list(counts.items()), "word STRING, cnt BIGINT").repartition(parts)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = {r.word: r.rank for r in W.ranked_counts(df).collect()}
    finally:
        spark.conf.set(key, before)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert got == {w: i + 1 for i, (w, _) in enumerate(order)}


def test_index_look_up_reads_only_matching_words(spark, scratch):
    rows = [("f", 2, "b"), ("f", 1, "b"), ("f", 1, "b"), ("g", 5, "b"), ("f", 1, "a"), ("f", 3, "B")]
    index = f"{scratch}/index"
    word_index.write_index(word_index.word_places(spark.createDataFrame(rows, "path STRING, line_no BIGINT, word STRING")), index)
    found = word_index.look_up(spark, index, "b", "absent")
    assert sorted(tuple(r) for r in found.collect()) == [("b", "f", 3, [1, 2]), ("b", "g", 1, [5])]
    assert word_index.read_index(spark, index).count() == 4


def test_keywords_keep_counts_without_a_file_and_drop_those_without_a_word(spark):
    rows = [("f1", "a", 2), ("f2", "a", 1), (None, "a", 4), ("f1", "b", 3), (None, "b", 1), ("f2", None, 5), ("f2", "c", 1)]
    found = W.keywords(spark.createDataFrame(rows, "path string, word string, cnt bigint"), F.lit(3), 1)
    assert sorted((r.path or "", r.rank, r.word, r.cnt, r.n_files, r.score) for r in found.collect()) == [
        ("", 1, "b", 1, 2, 0.405465),
        ("f1", 1, "b", 3, 2, 1.216395),
        ("f2", 1, "c", 1, 1, 1.098612),
    ]


def test_top_words_add_up_over_the_blocks_of_a_file(spark, scratch):
    # Made-up files: "long" has lines in two blocks, "odd" has one without a number.
    lines = [
        (1, "long", 1, "a a a b b the the the the"), (2, "long", 10_001, "b b c c c"), (3, "short", 1, "x y y the"),
        (4, "odd", None, "p p"), (5, "odd", 1, "q q q p p"), (6, "stop", 1, "the"), (7, None, 1, "n m m"), (8, "empty", 1, None),
    ]
    spark.createDataFrame(lines, "line_id bigint, path string, line_no bigint, value string").write.parquet(f"{scratch}/text_lines.parquet")
    stop_df(spark, ["the", None]).write.parquet(f"{scratch}/stop_words.parquet")
    found = text.top_words_by_file(spark, scratch, k=1).collect()
    assert {(r.path, r.rank, r.word, r.cnt) for r in found} == {("long", 1, "b", 4), ("short", 1, "y", 2), ("odd", 1, "p", 4), (None, 1, "m", 2)}
