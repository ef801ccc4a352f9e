"""Every query against its DuckDB reference SQL, on regular and odd-row tables."""

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from tally.plans import streams, text

STREAMS = {
    "stream_batch_word_counts": (streams.stream_batch_word_counts, streams.STREAM_BATCH_WORD_COUNTS_SQL),
    "stream_batch_sql_word_counts": (streams.stream_batch_sql_word_counts, streams.STREAM_BATCH_SQL_WORD_COUNTS_SQL),
    "stream_running_word_counts": (streams.stream_running_word_counts, streams.STREAM_RUNNING_WORD_COUNTS_SQL),
    "stream_word_snapshots": (streams.stream_word_snapshots, streams.STREAM_WORD_SNAPSHOTS_SQL),
    "stream_update_counts": (streams.stream_update_counts, streams.STREAM_UPDATE_COUNTS_SQL),
    "stream_counter_increment": (streams.stream_counter_increment, streams.STREAM_COUNTER_INCREMENT_SQL),
    "stream_word_history": (streams.stream_word_history, streams.STREAM_WORD_HISTORY_SQL),
    "stream_history_wide": (streams.stream_history_wide, streams.STREAM_HISTORY_WIDE_SQL),
    "stream_batch_top_words": (streams.stream_batch_top_words, streams.STREAM_BATCH_TOP_WORDS_SQL),
    "stream_counter_compaction": (streams.stream_counter_compaction, streams.STREAM_COUNTER_COMPACTION_SQL),
    "stream_line_ingest": (streams.stream_line_ingest, streams.STREAM_LINE_INGEST_SQL),
    "stream_rising_words": (streams.stream_rising_words, streams.STREAM_RISING_WORDS_SQL),
    "stream_vocabulary_spans": (streams.stream_vocabulary_spans, streams.STREAM_VOCABULARY_SPANS_SQL),
    "stream_total_changes": (streams.stream_total_changes, streams.STREAM_TOTAL_CHANGES_SQL),
    "stream_closed_minutes": (streams.stream_closed_minutes, streams.STREAM_CLOSED_MINUTES_SQL),
    "stream_user_sql": (streams.stream_user_sql, streams.STREAM_USER_SQL),
    "stream_partition_writer": (streams.stream_partition_writer, streams.STREAM_PARTITION_WRITER_SQL),
}


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def canonical(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(value)
    if hasattr(value, "tolist") and not isinstance(value, str):
        return tuple(value.tolist())
    if value is pd.NaT or isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows(df):
    out = []
    for rec in df.to_dict("records"):
        out.append(tuple(canonical(rec[c]) for c in df.columns))
    return sorted(out, key=repr)


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def check(spark, fn, sql, tables_dir):
    got = fn(spark, tables_dir).toPandas()
    expected = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    g, e = rows(got), rows(expected)
    assert len(g) == len(e)
    for x, y in zip(g, e):
        assert all(same(a, b) or (a is None and b is None) for a, b in zip(x, y)), (x, y)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_query_matches_reference(spark, small_tables, name):
    check(spark, *STREAMS[name], small_tables)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_query_on_odd_rows(spark, odd_tables, name):
    check(spark, *STREAMS[name], odd_tables)


SPACE_COUNTS_SQL = text.WORD_COUNTS_SQL


@pytest.fixture(params=["sf0.01", "odd"])
def any_tables(request, tables, data_root):
    if request.param == "sf0.01":
        return tables
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


def test_heavy_hitters_meet_their_bounds(spark, any_tables):
    tables = any_tables
    exact = {r[0]: r[1] for r in duck(tables).execute(SPACE_COUNTS_SQL).fetchall()}
    n = sum(exact.values())
    phi = 0.001
    got = {r.word: r.cnt_est for r in text.approx_top_words(spark, tables, phi).collect()}
    assert {w for w, c in exact.items() if c >= phi * n} <= set(got)
    assert all(exact[w] >= 0.8 * phi * n and abs(est - exact[w]) <= 0.0002 * n for w, est in got.items())


def test_vocabulary_estimate_within_five_percent(spark, any_tables):
    tables = any_tables
    exact = duck(tables).execute(text.VOCABULARY_SIZE_SQL).fetchall()[0][0]
    est = text.approx_vocabulary_size(spark, tables).first().n_words_est
    assert abs(est - exact) <= 0.05 * exact


def test_count_percentiles_within_a_hundredth(spark, any_tables):
    sql = f"SELECT word, cnt, cume_dist() OVER (ORDER BY cnt) AS share FROM ({SPACE_COUNTS_SQL})"
    exact = {r[0]: r[1:] for r in duck(any_tables).execute(sql).fetchall()}
    got = text.word_count_percentiles(spark, any_tables).collect()
    assert len(got) == len(exact)
    assert all(exact[r.word][0] == r.cnt and abs(r.pct_est - exact[r.word][1]) <= 0.01 for r in got)
    by_count = sorted({(r.cnt, r.pct_est) for r in got})
    assert len(by_count) == len({cnt for cnt, _ in by_count})
    assert [pct for _, pct in by_count] == sorted(pct for _, pct in by_count)


def test_vocabulary_turnover_within_five_percent(spark, any_tables):
    sql = """
    SELECT date_trunc('hour', arrived_at) AS hour, list(DISTINCT word) FROM (
      SELECT arrived_at, unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM stream_lines WHERE value = '' OR rtrim(value, ' ') <> '')
    GROUP BY hour ORDER BY hour"""
    hours = [(h.timestamp(), set(words)) for h, words in duck(any_tables).execute(sql).fetchall()]
    got = {r.hour.timestamp(): r[1:] for r in streams.stream_vocabulary_turnover(spark, any_tables).collect()}
    pairs = [(t, new, old) for (s, old), (t, new) in zip(hours, hours[1:]) if t - s == 3600]
    assert pairs and len(got) == len(pairs)
    for hour, new, old in pairs:
        exact = (len(new & old), len(new - old), len(old - new))
        assert all(abs(a - b) <= 0.05 * len(new | old) for a, b in zip(got[hour], exact)), (hour, got[hour], exact)


def test_stream_distinct_estimates(spark, any_tables):
    tables = any_tables
    sql = """
    WITH l AS (SELECT date_trunc('minute', arrived_at) AS b, value FROM stream_lines),
    t AS (SELECT b, unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM l WHERE value = '' OR rtrim(value, ' ') <> ''),
    n AS (SELECT b, count(*) AS n_lines FROM l GROUP BY b),
    w AS (SELECT b, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM t GROUP BY b)
    SELECT epoch_ms(n.b) AS ms, n_lines, coalesce(n_tokens, 0), coalesce(n_words, 0) FROM n LEFT JOIN w USING (b)"""
    exact = {r[0]: r[1:] for r in duck(tables).execute(sql).fetchall()}
    got = streams.stream_batch_distinct_words_approx(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        lines, tokens, words = exact[int(r.batch_time.timestamp() * 1000)]
        assert (r.n_lines, r.n_tokens) == (lines, tokens)
        if words < 100:
            assert r.n_words_est == words, (r.batch_time, r.n_words_est, words)
        else:
            assert abs(r.n_words_est - words) <= 0.05 * words, (r.batch_time, r.n_words_est, words)
