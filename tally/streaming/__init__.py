"""Structured Streaming jobs over line streams cut into arrival-time batches.

A stream row carries the time it arrived (``arrived_at``).  Batches are
tumbling windows over that time - one minute by default - so every job
produces the same batches whether the lines come live from a socket or are
replayed from a recorded table.  Jobs write through ``foreachBatch`` into
folders keyed by the micro-batch id, overwriting on replay, so a batch that
is re-run after a failure replaces its own output instead of adding a copy.

Micro-batches must deliver arrivals in time order (a receiver stamps the
arrival time as it reads, so this holds for live sources and for replays of
files written in arrival order).  Within one micro-batch, order is free.

Jobs and their readers:

* ``history.start_word_history`` - per-minute counts, batch index and optional
  ``word<TAB>cnt`` folders; read with ``read_history``, ``read_batch_stats``,
  ``read_batch_text``, ``history_wide``, ``batch_top_words``,
  ``cumulative_counts`` and ``word_snapshots``; fold with ``compact_history``.
* ``running.start_running_totals`` - keyed per-word state; read with
  ``read_running_counts``, ``read_update_counts`` and ``read_state_totals``.
* ``batch_sql.start_batch_sql`` - a SQL text per arrival batch; read with
  ``read_batch_sql``.
* ``counters.start_counter_stream`` - a replay-safe counter store; read with
  ``read_counters``.
* ``vocabulary.start_hourly_vocabulary`` - hourly summaries of the words; read with
  ``vocabulary_spans`` and ``vocabulary_turnover``.
* ``totals.start_word_totals`` - totals kept in Spark's aggregation state; read with
  ``read_totals`` and ``total_changes``.
* ``closed_minutes.start_closed_minutes`` and ``start_late_lines`` - counts by the
  minute of sending, settled once; read with ``read_minutes``.
* ``partition_writer.start_partition_writer`` - one store client per partition.

Sources are in ``source``: ``read_socket_lines``, ``read_line_stream`` and
``read_text_line_stream``.
"""
