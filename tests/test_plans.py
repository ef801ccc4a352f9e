"""Physical-plan properties the jobs rely on to scale."""

import contextlib
import io

from tally.operators import layout
from tally.operators.layout import by_file
from tally.plans import numbers, text


def plan(df):
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_counts_aggregate_before_the_shuffle(spark, tables):
    p = plan(text.word_counts(spark, tables))
    assert "partial_count" in p


def test_words_of_files_are_counted_in_tasks_of_their_own_width(spark, tables):
    queries = [text.word_counts_by_file, text.vocabulary_size_by_file, text.stopword_share_by_file, text.stopword_list_review]
    for query in queries:
        tree = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
        # The scan's few large splits are dealt out below the first count.
        assert tree.rindex("REPARTITION_BY_NUM") > tree.rindex("partial_count"), query.__name__


def test_tasks_that_count_words_of_files_follow_the_lines(spark, tables, monkeypatch):
    monkeypatch.setattr(layout, "TASK_LINES", 300)
    n_tasks = -(-spark.read.parquet(f"{tables}/text_lines.parquet").count() // 300)
    for query in (text.word_counts_by_file, text.stopword_share_by_file, text.stopword_list_review):
        tree = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
        # Lines are dealt out to them, then the words of files.
        assert tree.count(f", {n_tasks}), REPARTITION_BY_NUM") == 2, query.__name__


def test_keywords_use_the_counts_of_a_word_where_they_are(spark, tables):
    p = plan(text.keywords_by_file(spark, tables))
    assert p.split("== Initial Plan ==")[0].count("Generate") == 1
    assert not [line for line in p.splitlines() if "hashpartitioning(word#" in line and "ENSURE_REQUIREMENTS" in line]


def test_lines_are_dealt_out_by_file_and_block(spark):
    rows = [(f"f{i % 5}", i) for i in range(1000)] + [("large", i) for i in range(0, 400_000, 100)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint").coalesce(1)
    tasks = by_file(lines).rdd.glom().map(lambda part: [tuple(r) for r in part]).collect()
    assert sorted(r for part in tasks for r in part) == sorted(rows)
    assert sum(any(p == "f1" for p, _ in part) for part in tasks) == 1
    assert sum(any(p == "large" for p, _ in part) for part in tasks) > 3


def test_global_top_k_is_taken_per_task(spark, tables):
    assert "TakeOrderedAndProject" in plan(text.top_words(spark, tables))


def test_per_group_top_k_is_cut_before_the_shuffle(spark, tables):
    p = plan(text.top_words_by_file(spark, tables))
    assert "WindowGroupLimit" in p and "Partial" in p
    p = plan(numbers.number_summary_by_list(spark, tables))
    assert "WindowGroupLimit" in p


def test_top_words_of_small_files_are_cut_before_counts_are_shuffled(spark, tables):
    tree = text.top_words_by_file(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert tree.rindex("Window [row_number()") > tree.index("REPARTITION_BY_NUM")


def test_stop_words_are_broadcast(spark, tables):
    p = plan(text.top_content_words(spark, tables))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_report_totals_reuse_the_ranking_aggregation(spark, tables):
    assert "ReusedExchange" in plan(text.content_word_report(spark, tables))
    assert "ReusedExchange" in plan(text.word_count_report(spark, tables))


def test_words_are_counted_before_the_stop_list_joins(spark, tables):
    tree = plan(text.stopword_token_audit(spark, tables)).split("== Initial Plan ==")[0].splitlines()
    places = lambda name: [i for i, line in enumerate(tree) if name in line]
    assert places("BroadcastHashJoin")[0] < places("HashAggregate")[-1]


def test_global_ranking_joins_small_offsets(spark, tables):
    assert "BroadcastHashJoin" in plan(text.ranked_word_counts(spark, tables))
