"""Cross-checks between outputs that must agree, on the smallest tables."""

from pyspark.sql import functions as F

from tally.operators import words as W
from tally.plans import streams, text
from tally.sources.tables import read_table


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_stream_outputs_agree(spark, small_tables):
    lines = read_table(spark, small_tables, "stream_lines")
    totals = as_dict(W.word_counts(W.words(lines, "space")), "word", "cnt")

    history = streams.stream_word_history(spark, small_tables)
    summed = as_dict(history.groupBy("word").agg(F.sum("cnt").alias("cnt")), "word", "cnt")
    assert summed == totals

    running = streams.stream_running_word_counts(spark, small_tables)
    assert as_dict(running.groupBy("word").agg(F.max("total").alias("t")), "word", "t") == totals
    assert running.count() == sum(totals.values())

    snaps = streams.stream_word_snapshots(spark, small_tables)
    last = snaps.agg(F.max("batch_time")).first()[0]
    assert as_dict(snaps.where(F.col("batch_time") == last), "word", "total") == totals

    updates = streams.stream_update_counts(spark, small_tables)
    assert as_dict(updates.groupBy("word").agg(F.max("total").alias("t")), "word", "t") == totals

    counters = as_dict(streams.stream_counter_increment(spark, small_tables), "word", "total")
    seed = as_dict(read_table(spark, small_tables, "word_counters"), "word", "total")
    assert {w: counters[w] - seed.get(w, 0) for w in counters if counters[w] - seed.get(w, 0)} == totals


def test_counts_do_not_depend_on_partitioning(spark, tables):
    lines = read_table(spark, tables, "text_lines").select("value")
    base = as_dict(W.word_counts(W.words(lines, "clean")), "word", "cnt")
    for n in (1, 3, 17):
        assert as_dict(W.word_counts(W.words(lines.repartition(n), "clean")), "word", "cnt") == base


def test_audit_adds_up(spark, tables):
    audit = text.stopword_token_audit(spark, tables).first()
    assert audit.total_words == audit.stop_words + audit.kept_words
    assert audit.total_words == text.clean_word_counts(spark, tables).agg(F.sum("cnt")).first()[0]
    assert audit.kept_words == text.non_stop_tokens(spark, tables).count()
