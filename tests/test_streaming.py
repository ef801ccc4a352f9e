import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tally.plans import streams
from tally.streaming import batch_sql, counters, history, ingest, partition_writer, running, user_sql
from tally.streaming.source import read_line_stream, read_socket_lines
from tally.streaming.writes import run_to_end

T0 = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)
BATCHES = ["a b a", "b c", "   ", "a"]
MS = [int((T0 + dt.timedelta(minutes=i)).timestamp() * 1000) for i in range(4)]

PER_BATCH = {(MS[0], "a"): 2, (MS[0], "b"): 1, (MS[1], "b"): 1, (MS[1], "c"): 1, (MS[3], "a"): 1}


def land(folder, index, again=False):
    """Write arrival batch ``index`` as its own Parquet file (made-up stream rows)."""
    os.makedirs(folder, exist_ok=True)
    extra = f"-again{len(os.listdir(folder))}" if again else ""
    arrived = T0 + dt.timedelta(minutes=index, seconds=5)
    table = pa.table(
        {
            "msg_id": pa.array([index], pa.int64()),
            "source": ["sender:1"],
            "seq": pa.array([index], pa.int64()),
            "sent_at": pa.array([arrived], pa.timestamp("us", tz="UTC")),
            "arrived_at": pa.array([arrived], pa.timestamp("us", tz="UTC")),
            "value": [BATCHES[index]],
        }
    )
    path = os.path.join(folder, f"batch-{index}{extra}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + index, 1_000_000 + index))


def stream(spark, landing):
    return read_line_stream(spark, landing, max_files_per_trigger=1)


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def as_ms(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if ts.tzinfo is None else int(ts.timestamp() * 1000)


def test_history_text_and_batch_stats_survive_restart_and_replay(spark, scratch):
    landing, out, text, ck = (os.path.join(scratch, n) for n in ("in", "out", "text", "ck"))
    land(landing, 0)
    land(landing, 1)
    run_to_end(history.start_word_history(stream(spark, landing), out, ck, text))
    land(landing, 2)
    land(landing, 3)
    run_to_end(history.start_word_history(stream(spark, landing), out, ck, text, show_rows=10))
    drop_last_commit(ck)
    run_to_end(history.start_word_history(stream(spark, landing), out, ck, text))

    got = {(r.batch_time_ms, r.word): r.cnt for r in history.read_history(spark, out).collect()}
    assert got == PER_BATCH
    from_text = {(r.batch_time_ms, r.word): r.cnt for r in history.read_batch_text(spark, text).collect()}
    assert from_text == PER_BATCH
    folders = sorted(n for n in os.listdir(text) if n.startswith("batch_time_ms="))
    assert folders == [f"batch_time_ms={MS[i]}" for i in (0, 1, 3)]
    stats = {r.batch_time_ms: (r.n_lines, r.n_tokens, r.n_words_est) for r in history.read_batch_stats(spark, out).collect()}
    assert stats == {MS[0]: (1, 3, 2), MS[1]: (1, 2, 2), MS[2]: (1, 0, 0), MS[3]: (1, 1, 1)}

    wide = {r.batch_time_ms: dict(r.counts) for r in history.history_wide(history.read_history(spark, out)).collect()}
    assert wide == {MS[0]: {"a": 2, "b": 1}, MS[1]: {"b": 1, "c": 1}, MS[3]: {"a": 1}}
    top = [(as_ms(r.batch_time), r.rank, r.word, r.cnt) for r in history.batch_top_words(history.read_history(spark, out), 1).collect()]
    assert sorted(top) == [(MS[0], 1, "a", 2), (MS[1], 1, "b", 1), (MS[3], 1, "a", 1)]

    snaps = history.word_snapshots(history.read_history(spark, out), history.read_batch_stats(spark, out))
    got = sorted((as_ms(r.batch_time), r.word, r.total) for r in snaps.collect())
    assert got == sorted(
        [(MS[0], "a", 2), (MS[0], "b", 1)]
        + [(MS[1], "a", 2), (MS[1], "b", 2), (MS[1], "c", 1)]
        + [(MS[2], "a", 2), (MS[2], "b", 2), (MS[2], "c", 1)]
        + [(MS[3], "a", 3), (MS[3], "b", 2), (MS[3], "c", 1)]
    )


def test_running_totals_per_occurrence_and_per_update(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    land(landing, 0)
    land(landing, 1)
    run_to_end(running.start_running_totals(stream(spark, landing), out, ck))
    drop_last_commit(ck)
    land(landing, 2)
    land(landing, 3)
    run_to_end(running.start_running_totals(stream(spark, landing), out, ck))

    occ = sorted((as_ms(r.batch_time), r.word, r.total) for r in running.read_running_counts(spark, out).collect())
    assert occ == sorted([(MS[0], "a", 1), (MS[0], "a", 2), (MS[0], "b", 1), (MS[1], "b", 2), (MS[1], "c", 1), (MS[3], "a", 3)])
    upd = sorted((as_ms(r.batch_time), r.word, r.total) for r in running.read_update_counts(spark, out).collect())
    assert upd == sorted([(MS[0], "a", 2), (MS[0], "b", 1), (MS[1], "b", 2), (MS[1], "c", 1), (MS[3], "a", 3)])
    state = {r.word: r.total for r in running.read_state_totals(spark, ck).collect()}
    assert state == {"a": 3, "b": 2, "c": 1}


def test_running_totals_in_one_micro_batch(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    for i in range(4):
        land(landing, i)
    run_to_end(running.start_running_totals(read_line_stream(spark, landing), out, ck))
    occ = sorted((as_ms(r.batch_time), r.word, r.total) for r in running.read_running_counts(spark, out).collect())
    assert occ == sorted([(MS[0], "a", 1), (MS[0], "a", 2), (MS[0], "b", 1), (MS[1], "b", 2), (MS[1], "c", 1), (MS[3], "a", 3)])


def test_counter_store_is_replay_safe(spark, scratch):
    landing, store, ck = (os.path.join(scratch, n) for n in ("in", "store", "ck"))
    initial = spark.createDataFrame([("a", 10), ("z", 1)], "word STRING, total BIGINT")
    for i in range(4):
        land(landing, i)
    run_to_end(counters.start_counter_stream(spark, stream(spark, landing), store, ck, initial))
    drop_last_commit(ck)
    run_to_end(counters.start_counter_stream(spark, stream(spark, landing), store, ck, initial))
    got = {r.word: r.total for r in counters.read_counters(spark, store).collect()}
    assert got == {"a": 13, "b": 2, "c": 1, "z": 1}
    packed = os.path.join(scratch, "packed")
    counters.compact_store(spark, store, packed)
    assert {r.word: r.total for r in counters.read_counters(spark, packed).collect()} == got
    drop_last_commit(ck)  # the stream goes on with a replay of a batch that is already folded in
    run_to_end(counters.start_counter_stream(spark, stream(spark, landing), packed, ck))
    for _ in range(2):
        land(landing, 1, again=True)
        run_to_end(counters.start_counter_stream(spark, stream(spark, landing), packed, ck))
    assert {r.word: r.total for r in counters.read_counters(spark, packed).collect()} == {"a": 13, "b": 4, "c": 3, "z": 1}
    other = os.path.join(scratch, "other-ck")
    try:
        counters.start_counter_stream(spark, stream(spark, landing), store, other, initial)
        raise AssertionError("a second checkpoint must be refused")
    except ValueError:
        pass


def test_batch_sql_per_arrival_batch(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    for i in range(4):
        land(landing, i)
    run_to_end(batch_sql.start_batch_sql(read_line_stream(spark, landing), out, ck, show_rows=2))
    got = {(as_ms(r.batch_time), r.word): r.total for r in batch_sql.read_batch_sql(spark, out).collect()}
    assert got == PER_BATCH
    tokens = spark.createDataFrame([(MS[0], "a"), (MS[0], "a"), (MS[1], "b")], "batch_time_ms BIGINT, word STRING")
    custom = "WITH c AS (SELECT word, COUNT(*) AS n FROM words GROUP BY word) SELECT max(n) AS top FROM c"
    res = sorted((as_ms(r.batch_time), r.top) for r in batch_sql.run_batch_sql(tokens, custom).collect())
    assert res == [(MS[0], 2), (MS[1], 1)]


def test_user_sql_results_are_stored_per_batch(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    for i in range(4):
        land(landing, i)
    run_to_end(user_sql.start_user_sql(read_line_stream(spark, landing), out, ck))
    got = {(as_ms(r.batch_time), r.word): r.total for r in user_sql.read_user_sql(spark, out).collect()}
    assert got == PER_BATCH


@pytest.mark.parametrize(
    "sql, expected",
    [
        ("WITH c AS (SELECT word, COUNT(*) AS n FROM words GROUP BY word) SELECT max(n) FROM c", [[(2,)], [(1,)]]),
        ("SELECT COUNT(*) FROM words -- all tokens", [[(3,)], [(1,)]]),
        ("/* most */ WITH c AS (SELECT max(word) AS w FROM words) SELECT w FROM c", [[("b",)], [("b",)]]),
        ("SELECT word, COUNT(*) / (SELECT COUNT(*) FROM words) FROM words WHERE word = 'b' GROUP BY word", [[("b", 1 / 3)], [("b", 1.0)]]),
        ("SELECT word, COUNT(*) FROM words GROUP BY ROLLUP(word) ORDER BY 2 DESC, 1 DESC", [[(None, 3), ("a", 2), ("b", 1)], [("b", 1), (None, 1)]]),
        ("SELECT word FROM words WHERE word IN (SELECT max(word) FROM words)", [[("b",)], [("b",)]]),
    ],
)
def test_any_sql_runs_on_the_words_of_each_batch(spark, sql, expected):
    lines = spark.createDataFrame([(MS[0], "a b a"), (MS[1], "b")], "batch_time_ms BIGINT, value STRING")
    assert [[tuple(r) for r in result.collect()] for _, result in user_sql.run_user_sql(lines, sql)] == expected
    assert not spark.catalog.tableExists("words")


def test_batches_without_words_are_answered_too(spark, scratch, capsys):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    land_rows(landing, "rows.parquet", [(0, 0, "a b a"), (1, 1, "  ")], 0)
    sql = "SELECT COUNT(*) AS n, MAX(word) AS word FROM words -- of one batch"
    run_to_end(user_sql.start_user_sql(stream(spark, landing), out, ck, sql))
    stored = user_sql.read_user_sql(spark, out, "batch_time TIMESTAMP, n BIGINT, word STRING")
    assert sorted((as_ms(r.batch_time), r.n, r.word) for r in stored.collect()) == [(MS[0], 3, "b"), (MS[1], 0, None)]
    assert f"Batch time: {MS[0]} ms\nn=3, word=b\n" in capsys.readouterr().out


def test_words_keep_line_feeds(spark, scratch):
    landing = os.path.join(scratch, "stream_lines.parquet")
    land_rows(landing, "rows.parquet", [(0, 0, "a\nb c"), (0, 1, "a\nb")], 0)
    got = sorted((r.word, r.cnt) for r in streams.stream_batch_word_counts(spark, scratch).collect())
    assert got == [("a\nb", 2), ("c", 1)]


def test_running_totals_follow_time_when_files_come_late(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    land_rows(landing, "first.parquet", [(1, 0, "a a")], 0)
    land_rows(landing, "second.parquet", [(0, 0, "a b")], 1)
    run_to_end(running.start_running_totals(stream(spark, landing), out, ck))
    occ = sorted((as_ms(r.batch_time), r.word, r.total) for r in running.read_running_counts(spark, out).collect())
    assert occ == [(MS[0], "a", 1), (MS[0], "b", 1), (MS[1], "a", 2), (MS[1], "a", 3)]
    upd = sorted((as_ms(r.batch_time), r.word, r.total) for r in running.read_update_counts(spark, out).collect())
    assert upd == [(MS[0], "a", 1), (MS[0], "b", 1), (MS[1], "a", 3)]


def test_running_totals_are_read_with_one_shuffle(spark, scratch):
    # Made-up output of two micro-batches that share a minute.
    rows = [("a", 60_000, 1, 2, 0), ("b", 60_000, 1, 1, 0), ("a", 60_000, 3, 3, 1), ("a", 120_000, 4, 4, 1)]
    spark.createDataFrame(rows, running.STORED_SCHEMA).write.partitionBy("batch_id").parquet(f"{scratch}/out")
    for read, n_rows in ((running.read_running_counts, 5), (running.read_update_counts, 3)):
        totals = read(spark, f"{scratch}/out")
        assert totals.count() == n_rows
        assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_message_is_landed_once(spark, scratch):
    landing, table, ck = (os.path.join(scratch, n) for n in ("in", "table", "ck"))
    land(landing, 0)
    land(landing, 1)
    land(landing, 0, again=True)
    run_to_end(ingest.start_line_ingest(stream(spark, landing), table, ck))
    drop_last_commit(ck)
    land(landing, 2)
    run_to_end(ingest.start_line_ingest(stream(spark, landing), table, ck))
    assert spark.read.parquet(table).count() == 3
    assert sorted((r.msg_id, r.value) for r in ingest.read_lines_once(spark, table).collect()) == list(enumerate(BATCHES[:3]))


def test_partition_writer_one_client_per_partition(spark, scratch):
    landing, folder, ck = (os.path.join(scratch, n) for n in ("in", "store", "ck"))
    for i in range(4):
        land(landing, i)
    factory = partition_writer.json_lines_factory(folder)
    run_to_end(partition_writer.start_partition_writer(stream(spark, landing), factory, ck))
    drop_last_commit(ck)
    run_to_end(partition_writer.start_partition_writer(stream(spark, landing), factory, ck))
    rows = partition_writer.read_json_lines(spark, folder)
    got = rows.groupBy("batch_time_ms", "word").agg(F.sum("cnt").alias("cnt"))
    assert {(r.batch_time_ms, r.word): r.cnt for r in got.collect()} == PER_BATCH


def test_failed_partition_leaves_no_rows(spark, scratch):
    client = partition_writer.json_lines_factory(scratch)(0, 0)
    client.write(1, "kept back", 1)
    client.discard()
    assert os.listdir(os.path.join(scratch, "batch_id=0")) == []
    with pytest.raises(Exception):
        partition_writer.json_lines_factory("nowhere://host/store")(0, 0)


def test_socket_source_is_declared_without_connecting(spark):
    df = read_socket_lines(spark, "localhost", 9999)
    assert df.isStreaming and df.columns == ["arrived_at", "value"]


def test_output_refuses_a_second_checkpoint(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    land(landing, 0)
    run_to_end(history.start_word_history(stream(spark, landing), out, os.path.join(scratch, "ck1")))
    try:
        history.start_word_history(stream(spark, landing), out, os.path.join(scratch, "ck2"))
        raise AssertionError("a second checkpoint must be refused")
    except ValueError:
        pass


def test_compacted_history_reads_the_same(spark, scratch):
    landing, out, ck, packed = (os.path.join(scratch, n) for n in ("in", "out", "ck", "packed"))
    for i in range(4):
        land(landing, i)
    run_to_end(history.start_word_history(stream(spark, landing), out, ck))
    history.compact_history(spark, out, packed)
    assert sorted(history.read_history(spark, packed).collect()) == sorted(history.read_history(spark, out).collect())
    assert sorted(history.read_batch_stats(spark, packed).collect()) == sorted(history.read_batch_stats(spark, out).collect())
    assert len([n for n in os.listdir(os.path.join(packed, "history")) if n.startswith("batch_id=")]) == 1
    drop_last_commit(ck)
    run_to_end(history.start_word_history(stream(spark, landing), packed, ck))
    for _ in range(6):  # more micro-batches than were folded
        land(landing, 1, again=True)
        run_to_end(history.start_word_history(stream(spark, landing), packed, ck))
    got = {(r.batch_time_ms, r.word): r.cnt for r in history.read_history(spark, packed).collect()}
    assert got == PER_BATCH | {(MS[1], "b"): 7, (MS[1], "c"): 7}


def test_processing_time_trigger_picks_up_new_files(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    land(landing, 0)
    query = history.start_word_history(stream(spark, landing), out, ck, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        land(landing, 1)
        land(landing, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.batch_time_ms, r.word): r.cnt for r in history.read_history(spark, out).collect()}
    assert got == {k: v for k, v in PER_BATCH.items()}


def land_rows(folder, name, rows, order):
    """Write made-up stream rows ``(minute offset, seconds, value)`` as one Parquet file."""
    os.makedirs(folder, exist_ok=True)
    times = [T0 + dt.timedelta(minutes=m, seconds=s) for m, s, _ in rows]
    table = pa.table(
        {
            "msg_id": pa.array(range(len(rows)), pa.int64()),
            "source": ["sender:1"] * len(rows),
            "seq": pa.array(range(len(rows)), pa.int64()),
            "sent_at": pa.array(times, pa.timestamp("us", tz="UTC")),
            "arrived_at": pa.array(times, pa.timestamp("us", tz="UTC")),
            "value": [v for _, _, v in rows],
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (2_000_000 + order, 2_000_000 + order))


def test_minute_split_across_micro_batches(spark, scratch):
    landing, out, text, ck = (os.path.join(scratch, n) for n in ("in", "out", "text", "ck"))
    run_out, run_ck = os.path.join(scratch, "run"), os.path.join(scratch, "run-ck")
    land_rows(landing, "first.parquet", [(0, 10, "a b")], 0)
    land_rows(landing, "second.parquet", [(0, 50, "a"), (1, 5, "c a")], 1)
    run_to_end(history.start_word_history(stream(spark, landing), out, ck, text))
    run_to_end(running.start_running_totals(stream(spark, landing), run_out, run_ck))

    expected = {(MS[0], "a"): 2, (MS[0], "b"): 1, (MS[1], "c"): 1, (MS[1], "a"): 1}
    assert {(r.batch_time_ms, r.word): r.cnt for r in history.read_batch_text(spark, text).collect()} == expected
    assert {(r.batch_time_ms, r.word): r.cnt for r in history.read_history(spark, out).collect()} == expected
    occ = sorted((as_ms(r.batch_time), r.word, r.total) for r in running.read_running_counts(spark, run_out).collect())
    assert occ == sorted([(MS[0], "a", 1), (MS[0], "b", 1), (MS[0], "a", 2), (MS[1], "c", 1), (MS[1], "a", 3)])
    upd = sorted((as_ms(r.batch_time), r.word, r.total) for r in running.read_update_counts(spark, run_out).collect())
    assert upd == sorted([(MS[0], "a", 2), (MS[0], "b", 1), (MS[1], "c", 1), (MS[1], "a", 3)])
    stats = {r.batch_time_ms: (r.n_lines, r.n_tokens, r.n_words_est) for r in history.read_batch_stats(spark, out).collect()}
    assert stats == {MS[0]: (2, 3, 2), MS[1]: (1, 2, 2)}


def test_text_file_stream_uses_file_times(spark, scratch):
    from tally.streaming.source import read_text_line_stream

    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    os.makedirs(landing)
    for i, body in enumerate(["a b a\n", "b c\n"]):
        path = os.path.join(landing, f"part-{i}.txt")
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        stamp = (T0 + dt.timedelta(minutes=i, seconds=30)).timestamp()
        os.utime(path, (stamp, stamp))
    run_to_end(history.start_word_history(read_text_line_stream(spark, landing, 1), out, ck))
    got = {(r.batch_time_ms, r.word): r.cnt for r in history.read_history(spark, out).collect()}
    assert got == {(MS[0], "a"): 2, (MS[0], "b"): 1, (MS[1], "b"): 1, (MS[1], "c"): 1}
