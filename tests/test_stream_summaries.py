"""Streams that keep summaries: restarts, replays and lines that come late or out of order."""

import datetime as dt

from tally.sources.tables import STREAM_LINES
from tally.streaming import closed_minutes, totals, vocabulary
from tally.streaming.source import read_line_stream
from tally.streaming.writes import run_to_end

T0 = dt.datetime(2026, 3, 2, 6, 0)


def land(spark, folder, *lines):
    """Add one file of made-up lines: minute sent (or None), minute arrived, text."""
    at = lambda minute: None if minute is None else T0 + dt.timedelta(minutes=minute)
    rows = [(n, "sender:1", n, at(sent), at(arrived), value) for n, (sent, arrived, value) in enumerate(lines)]
    spark.createDataFrame(rows, STREAM_LINES).coalesce(1).write.mode("append").parquet(folder)


def minute_of(row):
    return (row.minute.replace(tzinfo=None) - T0).total_seconds() / 60


def test_minutes_are_written_once_when_they_close(spark, scratch):
    landing, closed, late = f"{scratch}/in", f"{scratch}/closed", f"{scratch}/late"

    def play(*lines):
        land(spark, landing, *lines)
        run_to_end(closed_minutes.start_closed_minutes(read_line_stream(spark, landing), closed, f"{scratch}/ck"))
        run_to_end(closed_minutes.start_late_lines(read_line_stream(spark, landing), late, f"{scratch}/late-ck"))
        stored = spark.read.schema(closed_minutes.COUNTS_SCHEMA).parquet(closed).collect()
        return sorted((minute_of(r), r.word, r.cnt) for r in stored)

    assert play((0, 0, "a b"), (None, 1, "a")) == []
    # Ten minutes after its end, minute 0 closes with what all runs counted.
    assert play((0, 10.9, "a"), (11, 11, "c")) == [(0, "a", 2), (0, "b", 1)]
    # Late by its own times; and a clock that runs ahead closes nothing early.
    assert play((0, 11, "a  late"), (600, 11, "ahead")) == [(0, "a", 2), (0, "b", 1)]
    assert play((40, 40, "d")) == [(0, "a", 2), (0, "b", 1), (1, "a", 1), (11, "c", 1), (600, "ahead", 1)]
    assert [r.value for r in closed_minutes.read_late_lines(spark, late).collect()] == ["a  late"]
    both = closed_minutes.read_minutes(spark, closed, late).where("late_cnt > 0").collect()
    assert sorted((minute_of(r), r.word, r.cnt, r.late_cnt) for r in both) == [(0, "", 0, 1), (0, "a", 2, 1), (0, "late", 0, 1)]


def test_vocabulary_of_hours_read_in_any_order(spark, scratch):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    for lines in ([(0, 125, "c a")], [(0, 1, "a b a"), (0, 61, "   ")], [(0, 2, "b  d"), (0, 300, "a")]):
        land(spark, landing, *lines)
        run_to_end(vocabulary.start_hourly_vocabulary(read_line_stream(spark, landing), out, f"{scratch}/ck"))
    hour = lambda t: (t.replace(tzinfo=None) - T0).total_seconds() / 3600
    spans = {(hour(r.from_hour), hour(r.to_hour)): (r.n_tokens, r.n_words) for r in vocabulary.vocabulary_spans(spark, out).collect()}
    assert spans == {
        (0, 0): (6, 4), (0, 1): (6, 4), (0, 2): (8, 5), (0, 5): (9, 5),
        (1, 1): (0, 0), (1, 2): (2, 2), (1, 5): (3, 2),
        (2, 2): (2, 2), (2, 5): (3, 2), (5, 5): (1, 1),
    }
    turnover = {hour(r.hour): r[1:] for r in vocabulary.vocabulary_turnover(spark, out).collect()}
    assert turnover == {1: (0, 0, 4), 2: (0, 2, 0)}


def test_changes_between_any_two_batches_equal_the_totals_apart(spark, scratch):
    landing, checkpoint = f"{scratch}/in", f"{scratch}/ck"
    ids = []
    for text in ("a b a", "b  c", "   ", "a c d"):
        land(spark, landing, (0, 0, text))
        run_to_end(totals.start_word_totals(read_line_stream(spark, landing), checkpoint))
        ids.append(totals.last_batch(spark, checkpoint))
    stored = [dict(totals.read_totals(spark, checkpoint, i).collect()) for i in ids]
    assert stored[-1] == {"a": 3, "b": 2, "": 1, "c": 2, "d": 1}
    for i, old in enumerate(stored):
        for j in range(i + 1, len(stored)):
            expected = {(w, old.get(w, 0), n) for w, n in stored[j].items() if n != old.get(w, 0)}
            assert {tuple(r) for r in totals.total_changes(spark, checkpoint, ids[i], ids[j]).collect()} == expected
