"""Per-batch word counts: the stateless stream and the views built on its output.

``start_word_history`` runs a stream that, for every micro-batch, counts the
space tokens of each arrival batch (minute) it holds and stores

* ``<output>/history`` - ``batch_time_ms, word, cnt`` partitioned by
  ``batch_id`` (sorted by minute inside): the micro-batch's share of each
  minute's counts;
* ``<output>/batches`` - per minute and micro-batch: lines, tokens and an HLL
  sketch of the distinct tokens (sketches merge across micro-batches);
* optionally ``<text_output>/batch_time_ms=<ms>/`` - one folder per minute
  with ``word<TAB>cnt`` lines, rewritten whole whenever the minute changes.

All parts are written with dynamic partition overwrite keyed by the
micro-batch id, so a replayed micro-batch replaces its earlier attempt.  A
minute spread over several micro-batches is summed by the readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.tokens import space_tokens
from tally.operators.ranking import top_k_per_group
from tally.operators.words import count_order
from tally.streaming.source import batch_time_ms, with_batch_time
from tally.streaming.writes import check_owner, folded_through, overwrite_batch, preview, start_query

HISTORY_SCHEMA = "batch_time_ms BIGINT, word STRING, cnt BIGINT, batch_id BIGINT"
BATCHES_SCHEMA = "batch_time_ms BIGINT, n_lines BIGINT, n_tokens BIGINT, sketch BINARY, batch_id BIGINT"
DEFAULT_LG_K = 14
# The batch id of compacted rows; micro-batches count from 0.
COMPACTED = -1
HOUR_MS = 3_600_000
# Tokens of a minute whose counts go into one text file.
TEXT_FILE_TOKENS = 1_000_000


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def batch_lines(stream: DataFrame) -> DataFrame:
    """``batch_time_ms, value`` for every stream row."""
    return with_batch_time(stream).select(batch_time_ms().alias("batch_time_ms"), "value")


def count_batch(lines: DataFrame) -> DataFrame:
    """Word counts per minute of one micro-batch: ``batch_time_ms, word, cnt``."""
    tokens = lines.select("batch_time_ms", F.explode(space_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("batch_time_ms", "word").agg(F.count(F.lit(1)).alias("cnt"))


def summarize_batch(lines: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per minute of one micro-batch: lines, tokens and a distinct-token sketch.

    Tokens are prefixed before sketching because the sketch ignores empty
    strings and the empty token must count.
    """
    toks = space_tokens(F.col("value"))
    per_line = lines.groupBy("batch_time_ms").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.size(toks)).cast("bigint").alias("n_tokens")
    )
    sketches = (
        lines.select("batch_time_ms", F.explode(toks).alias("word"))
        .groupBy("batch_time_ms")
        .agg(F.hll_sketch_agg(F.concat(F.lit("."), "word"), lg_k).alias("sketch"))
    )
    return per_line.join(sketches, "batch_time_ms", "left")


def render_minutes(output: str, counts: DataFrame, batch_id: int, text_output: str) -> None:
    """Rewrite the ``word<TAB>cnt`` folder of every minute in this micro-batch.

    ``counts`` are this micro-batch's per-minute counts.  Earlier micro-batches
    can hold the same minutes only at the seam between them; the batch index
    names those micro-batches (a handful of ids), and only their history
    folders are read and added.
    """
    spark = counts.sparkSession
    minutes = counts.select("batch_time_ms").distinct()
    index = spark.read.schema(BATCHES_SCHEMA).parquet(f"{output}/batches")
    earlier = (
        index.where(F.col("batch_id") != batch_id)
        .join(minutes, "batch_time_ms", "left_semi")
        .select("batch_id")
        .distinct()
        .collect()
    )
    parts = counts.select("batch_time_ms", "word", "cnt")
    if earlier:
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(f"{output}/history")
        prior = stored.where(F.col("batch_id").isin([r[0] for r in earlier])).join(minutes, "batch_time_ms", "left_semi")
        parts = parts.unionByName(prior.select("batch_time_ms", "word", "cnt"))
    totals = parts.groupBy("batch_time_ms", "word").agg(F.sum("cnt").alias("cnt"))
    # A minute's text is written by one task, or by several if it has very many words.
    sizes = index.groupBy("batch_time_ms").agg(F.ceil(F.sum("n_tokens") / TEXT_FILE_TOKENS).alias("files"))
    totals = totals.join(sizes, "batch_time_ms").repartition("batch_time_ms", F.pmod(F.xxhash64("word"), F.greatest("files", F.lit(1))))
    text = totals.select("batch_time_ms", F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("value"))
    (
        text.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy("batch_time_ms")
        .text(text_output)
    )


def start_word_history(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    text_output: str | None = None,
    trigger: dict | None = None,
    lg_k: int = DEFAULT_LG_K,
    show_rows: int = 0,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the per-batch word-count stream (see the module docstring).

    With ``show_rows`` set, the first rows of each arrival batch's counts are
    also printed to the console as the batch completes.  ``partitions`` sets
    the micro-batch shuffle width (see ``writes.start_query``).
    """
    history, batches = f"{output}/history", f"{output}/batches"
    check_owner(stream.sparkSession, batches, checkpoint)
    folded = folded_through(stream.sparkSession, output)

    def write(micro: DataFrame, batch_id: int) -> None:
        if batch_id <= folded:  # a replay of what compaction has already taken in
            return
        micro = micro.persist()
        counts = count_batch(micro).persist()
        overwrite_batch(counts.sortWithinPartitions("batch_time_ms", "word"), history, batch_id)
        overwrite_batch(summarize_batch(micro, lg_k), batches, batch_id, owner=checkpoint)
        if text_output:
            render_minutes(output, counts, batch_id, text_output)
        if show_rows:
            shown = counts.select(F.timestamp_millis("batch_time_ms").alias("batch_time"), "word", "cnt")
            preview(shown, show_rows, [F.desc("cnt"), F.asc("word")])
        counts.unpersist()
        micro.unpersist()

    writer = batch_lines(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(_trigger(writer, trigger), stream.sparkSession, partitions)


# --- readers over the stored output ---------------------------------------------------------------

def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Counts per minute and word: ``batch_time_ms, word, cnt``."""
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(f"{output}/history")
    return stored.groupBy("batch_time_ms", "word").agg(F.sum("cnt").alias("cnt"))


def read_batch_stats(spark: SparkSession, output: str) -> DataFrame:
    """Per minute: ``batch_time_ms, n_lines, n_tokens, n_words_est``."""
    stored = spark.read.schema(BATCHES_SCHEMA).parquet(f"{output}/batches")
    merged = stored.groupBy("batch_time_ms").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_tokens").alias("n_tokens"),
        F.hll_union_agg("sketch", True).alias("sketch"),
    )
    est = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint")
    return merged.select("batch_time_ms", "n_lines", "n_tokens", est.alias("n_words_est"))


def read_batch_text(spark: SparkSession, text_output: str) -> DataFrame:
    """Read the per-minute text folders back: ``batch_time_ms, word, cnt``.

    A word may itself contain tabs, so each line is split at its last tab.  Words
    that hold a line feed take several lines and can't be read back; take those
    from ``read_history``.
    """
    raw = spark.read.schema("value STRING, batch_time_ms BIGINT").option("lineSep", "\n").text(text_output)
    cut = F.length("value") - F.locate("\t", F.reverse("value"))
    return raw.select(
        "batch_time_ms",
        F.substring("value", F.lit(1), cut).alias("word"),
        F.substring("value", cut + 2, F.lit(1 << 30)).cast("bigint").alias("cnt"),
    )


def compact_history(spark: SparkSession, output: str, into: str) -> None:
    """Fold a stream's per-micro-batch history and batch index into ``into``.

    A long run adds one folder per micro-batch; the compacted copy holds one
    row per (minute, word) and one index row per minute (sketches merged, not
    re-estimated), stored under an id that no micro-batch has.  Readers give the
    same results on both folders.  ``into`` must be new.  To go on, stop the
    stream first and then start it on ``into`` with the same checkpoint; a replay
    of a folded micro-batch is skipped.
    """
    index = spark.read.schema(f"{BATCHES_SCHEMA}, owner STRING").parquet(f"{output}/batches")
    last = index.agg(F.greatest(F.max("batch_id"), F.lit(folded_through(spark, output))).alias("batch_id"))
    folded = read_history(spark, output).withColumn("batch_id", F.lit(COMPACTED).cast("bigint"))
    folded.sortWithinPartitions("batch_time_ms", "word").write.mode("errorifexists").partitionBy("batch_id").parquet(f"{into}/history")
    merged = index.groupBy("batch_time_ms").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_tokens").alias("n_tokens"),
        F.hll_union_agg("sketch", True).alias("sketch"),
        F.max("owner").alias("owner"),
    )
    merged = merged.withColumn("batch_id", F.lit(COMPACTED).cast("bigint"))
    merged.write.mode("errorifexists").partitionBy("batch_id").parquet(f"{into}/batches")
    last.write.mode("errorifexists").parquet(f"{into}/folded")


def history_wide(history: DataFrame) -> DataFrame:
    """One row per minute: ``batch_time_ms, counts`` (map word -> count)."""
    return history.groupBy("batch_time_ms").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "cnt"))).alias("counts")
    )


def batch_top_words(history: DataFrame, k: int = 5) -> DataFrame:
    """Per minute, its ``k`` most frequent words: ``batch_time, rank, word, cnt``."""
    ranked = top_k_per_group(history, ["batch_time_ms"], k, count_order())
    return ranked.select(F.timestamp_millis("batch_time_ms").alias("batch_time"), "rank", "word", "cnt")


def cumulative_counts(history: DataFrame) -> DataFrame:
    """Per minute and word that occurred in it, the word's total up to that minute.

    ``history`` is ``batch_time_ms, word, cnt``.  A running sum per word over its
    own minutes (at most one row per minute) replaces keyed streaming state, so
    no Python runs per word; the result is ``batch_time, word, total``.
    """
    from pyspark.sql import Window

    per_word = Window.partitionBy("word").orderBy("batch_time_ms").rowsBetween(Window.unboundedPreceding, 0)
    return history.select(
        F.timestamp_millis("batch_time_ms").alias("batch_time"), "word", F.sum("cnt").over(per_word).alias("total")
    )


def rising_words(history: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC hour, the ``k`` words whose share of all tokens grew most against the hour before.

    ``hour, rank, word, cnt, prev_cnt, gain``.  Only words with a gain above 0 are
    ranked, and only hours that follow an hour with tokens.  Gains are compared as
    exact fractions; ties go to the smaller word.
    """
    hour = F.col("batch_time_ms") - F.pmod("batch_time_ms", F.lit(HOUR_MS))
    none = F.lit(0).cast("bigint")

    def row(hour_ms, cnt, prev_cnt):
        return F.struct(hour_ms.alias("hour_ms"), F.col("word"), cnt.alias("cnt"), prev_cnt.alias("prev_cnt"))

    # Each count serves its own hour and, as the earlier count, the next one.
    both = history.select(F.inline(F.array(row(hour, F.col("cnt"), none), row(hour + HOUR_MS, none, F.col("cnt")))))
    words = both.groupBy("hour_ms", "word").agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
    sizes = both.groupBy("hour_ms").agg(F.sum("cnt").alias("size"), F.sum("prev_cnt").alias("prev_size"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("cnt", "prev_cnt", "size", "prev_size")}
    grown = words.join(sizes.where("size > 0 and prev_size > 0"), "hour_ms").withColumn(
        "grown", exact["cnt"] * exact["prev_size"] - exact["prev_cnt"] * exact["size"]
    )
    ranked = top_k_per_group(grown.where("grown > 0"), ["hour_ms"], k, [F.desc("grown"), F.asc("word")])
    gain = F.col("grown").cast("double") / (F.col("size").cast("double") * F.col("prev_size"))
    return ranked.select(F.timestamp_millis("hour_ms").alias("hour"), "rank", "word", "cnt", "prev_cnt", gain.alias("gain"))


def word_snapshots(history: DataFrame, batches: DataFrame) -> DataFrame:
    """After every minute, each word seen so far with its cumulative count.

    ``history`` is ``batch_time_ms, word, cnt`` (one row per minute and word) and
    ``batches`` lists every minute with rows, including minutes without tokens.
    Running totals are taken per word over its own minutes (at most one row
    per minute), then carried forward to every later minute until the word's
    next change.  The minute list is a small dimension (one row per minute of
    the stream), which Spark broadcasts where its bytes allow.
    """
    from pyspark.sql import Window

    minutes = batches.select("batch_time_ms").distinct()
    index = minutes.select("batch_time_ms", F.row_number().over(Window.orderBy("batch_time_ms")).alias("idx"))
    last_idx = index.select(F.max("idx")).scalar()
    per_word = Window.partitionBy("word").orderBy("batch_time_ms")
    updates = history.select(
        "word",
        "batch_time_ms",
        F.sum("cnt").over(per_word.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lead("batch_time_ms").over(per_word).alias("next_ms"),
    )
    idx = index
    nxt = idx.select(F.col("batch_time_ms").alias("next_ms"), F.col("idx").alias("next_idx"))
    spans = updates.join(idx, "batch_time_ms").join(nxt, "next_ms", "left")
    stop = F.coalesce(F.col("next_idx") - 1, last_idx)
    expanded = spans.select("word", "total", F.explode(F.sequence("idx", stop)).alias("idx"))
    return expanded.join(idx, "idx").select(
        F.timestamp_millis("batch_time_ms").alias("batch_time"), "word", "total"
    )
