"""Command line: run a job over a folder of tables, a text-file job, or a live stream.

Examples::

    python -m tally table top_content_words /data/tables --show 10
    python -m tally table word_counts /data/tables --out /data/out/word_counts
    python -m tally word-count /data/book.txt --report /data/out/report
    python -m tally content-words /data/stop.txt /data/book.txt --report /data/out/report
    python -m tally log-status /data/access.log --report /data/out/status
    python -m tally measures /data/measures.csv --report /data/out/measures
    python -m tally stream-history --socket localhost:9999 --out /data/hist --checkpoint /data/ck
    python -m tally stream-running --text-files /data/landing --out /data/running --checkpoint /data/ck2
    python -m tally stream-counters --socket localhost:9999 --store /data/counters --checkpoint /data/ck3
"""

from __future__ import annotations

import argparse
import inspect

from tally.plans import logs, measures, numbers, streams, text
from tally.session import build_session

TABLE_MODULES = (text, logs, measures, numbers, streams)


def table_jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the plan modules, by name."""
    jobs = {}
    for module in TABLE_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tally", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)

    t = sub.add_parser("table", help="run a job over a folder of <name>.parquet tables")
    t.add_argument("job", choices=sorted(table_jobs()))
    t.add_argument("tables_dir")
    t.add_argument("--out", help="write the result as Parquet here")
    t.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    w = sub.add_parser("word-count", help="vocabulary size and top words of a text file")
    w.add_argument("text")
    w.add_argument("--report")
    w.add_argument("-k", type=int, default=5)

    c = sub.add_parser("content-words", help="stop-word totals and top content words of a text file")
    c.add_argument("stopwords")
    c.add_argument("text")
    c.add_argument("--report")
    c.add_argument("-k", type=int, default=10)

    lg = sub.add_parser("log-status", help="strict status counts of a log file")
    lg.add_argument("log")
    lg.add_argument("--report")

    m = sub.add_parser("measures", help="strict per-id statistics of an id,x,y,z file")
    m.add_argument("path")
    m.add_argument("--report")

    def stream_command(name: str, help_text: str) -> argparse.ArgumentParser:
        cmd = sub.add_parser(name, help=help_text)
        src = cmd.add_mutually_exclusive_group(required=True)
        src.add_argument("--socket", help="host:port")
        src.add_argument("--files", help="folder of Parquet line files (with arrived_at)")
        src.add_argument("--text-files", help="folder of text files; a line arrives at its file's modification time")
        cmd.add_argument("--checkpoint", required=True)
        cmd.add_argument("--trigger-seconds", type=int, default=60)
        return cmd

    s = stream_command("stream-history", "per-minute word counts of a live stream")
    s.add_argument("--out", required=True)
    s.add_argument("--text", help="also write word<TAB>cnt folders per minute")
    s.add_argument("--show", type=int, default=10, help="rows printed per minute")

    q = stream_command("stream-sql", "run SQL over each minute's tokens, exposed as words(word)")
    q.add_argument("--out", required=True)
    q.add_argument("--sql", default=None, help="SQL text over the relation words (default: word totals)")
    q.add_argument("--show", type=int, default=20)

    r = stream_command("stream-running", "running totals per word occurrence, with keyed state")
    r.add_argument("--out", required=True)

    k = stream_command("stream-counters", "add each batch's word counts to a counter store")
    k.add_argument("--store", required=True)
    k.add_argument("--initial", help="Parquet table word, total to seed a new store")

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "table":
        result = table_jobs()[args.job](spark, args.tables_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "word-count":
        text.word_count_job(spark, args.text, args.report, args.k).show(truncate=False)
    elif args.command == "content-words":
        text.content_word_job(spark, args.stopwords, args.text, args.report, args.k).show(truncate=False)
    elif args.command == "log-status":
        logs.log_status_job(spark, args.log, args.report).show()
    elif args.command == "measures":
        measures.measure_stats_job(spark, args.path, args.report).show(truncate=False)
    elif args.command.startswith("stream-"):
        run_stream(spark, args)


def run_stream(spark, args) -> None:
    """Start one of the stream commands and wait for it."""
    from tally.streaming import batch_sql, counters, history, running
    from tally.streaming.source import read_line_stream, read_socket_lines, read_text_line_stream

    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        source = read_socket_lines(spark, host, int(port))
    elif args.text_files:
        source = read_text_line_stream(spark, args.text_files)
    else:
        source = read_line_stream(spark, args.files)
    trigger = {"processingTime": f"{args.trigger_seconds} seconds"}
    if args.command == "stream-history":
        query = history.start_word_history(source, args.out, args.checkpoint, args.text, trigger, show_rows=args.show)
    elif args.command == "stream-sql":
        query = batch_sql.start_batch_sql(
            source, args.out, args.checkpoint, args.sql or batch_sql.WORD_TOTALS_SQL, args.show, trigger
        )
    elif args.command == "stream-running":
        query = running.start_running_totals(source, args.out, args.checkpoint, trigger)
    else:
        initial = spark.read.parquet(args.initial) if args.initial else None
        query = counters.start_counter_stream(spark, source, args.store, args.checkpoint, initial, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
