import os

from tally.__main__ import main


def test_cli_runs_a_table_job_and_a_file_job(spark, small_tables, scratch, capsys):
    out = os.path.join(scratch, "summary")
    main(["table", "number_summary", small_tables, "--out", out])
    assert spark.read.parquet(out).count() == 1
    src = os.path.join(scratch, "in.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("b a b\n")
    main(["word-count", src, "--report", os.path.join(scratch, "report")])
    assert [r.value for r in spark.read.text(os.path.join(scratch, "report")).collect()] == ["2", "b:2", "a:1"]


def test_stream_commands_start_their_jobs(spark, scratch, monkeypatch):
    from pyspark.sql.streaming.query import StreamingQuery

    from tally.streaming import counters, history

    def finish(self, timeout=None):
        self.processAllAvailable()
        self.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", finish)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("a b a\n")
    base = ["--master", "local[2]"]
    fast = ["--trigger-seconds", "1"]
    main(base + ["stream-history", "--text-files", landing, "--out", os.path.join(scratch, "h"), "--checkpoint", os.path.join(scratch, "c1"), "--show", "0"] + fast)
    assert {r.word: r.cnt for r in history.read_history(spark, os.path.join(scratch, "h")).collect()} == {"a": 2, "b": 1}
    main(base + ["stream-sql", "--text-files", landing, "--out", os.path.join(scratch, "q"), "--checkpoint", os.path.join(scratch, "c2"), "--show", "0"] + fast)
    main(base + ["stream-running", "--text-files", landing, "--out", os.path.join(scratch, "r"), "--checkpoint", os.path.join(scratch, "c3")] + fast)
    main(base + ["stream-counters", "--text-files", landing, "--store", os.path.join(scratch, "k"), "--checkpoint", os.path.join(scratch, "c4")] + fast)
    assert {r.word: r.total for r in counters.read_counters(spark, os.path.join(scratch, "k")).collect()} == {"a": 2, "b": 1}
