"""Word-frequency and stop-word jobs over text lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.tokens import clean_tokens as clean
from tally.operators import sketches, word_index as index
from tally.operators import words as W
from tally.operators.layout import by_file, counting_tasks, file_block, one_block_files
from tally.plans.reports import header_and_rows, write_report
from tally.session import run_folder
from tally.sources.tables import read_table
from tally.sources.text import read_lines, read_stopword_file


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").select(*cols)


def _lines_by_file(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """``path``, ``value`` and ``cols`` of all lines, with the lines of a file side by side."""
    return by_file(_lines(spark, tables_dir, "path", "line_no", "value")).select("path", *cols, "value")


def _counts_by_file(
    spark: SparkSession,
    tables_dir: str,
    words: Column,
    together: tuple[str, ...] = ("path", "word"),
    trim: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``path, word, cnt``: how often each of ``words``, a generator over a line's ``value``, occurs per file.

    Words are counted within a block of a file first, then in the file, both in
    as many tasks as the number of lines asks for.  Counts that agree in the
    columns ``together`` end up in one task.  ``trim`` can drop counts of blocks
    (``path, block, word, cnt``) that the caller has no use for before they are shuffled.
    """
    lines = _lines(spark, tables_dir, "path", "line_no", "value")
    width = counting_tasks(lines)
    if trim:  # it takes memory of its own, so each task gets fewer lines
        width += -(-width // 4)
    tokens = by_file(lines, width).select("path", file_block().alias("block"), "value").select("path", "block", words.alias("word"))
    blocks = W.word_counts(tokens, by=("path", "block"))
    if trim:
        blocks = trim(blocks)
    return blocks.repartition(width, *together).groupBy("path", "word").agg(F.sum("cnt").alias("cnt"))


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


# --- composed cores (DataFrame in, DataFrame out) -------------------------------------------

def word_count_summary(lines: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` space tokens with the vocabulary size on every row.

    ``rank, word, cnt, n_distinct``.  Word counts are computed once; the
    vocabulary size is a scalar subquery over the same counts.
    """
    return _word_count_summary(W.word_counts(W.words(lines, "space")), k)


def _word_count_summary(counts: DataFrame, k: int) -> DataFrame:
    # Counting over ``cnt`` keeps both uses of the aggregation alike, so Spark runs it once.
    n_distinct = counts.select(F.count_if(F.col("cnt") > 0)).scalar()
    return W.top_words(counts, k).select("rank", "word", "cnt", n_distinct.alias("n_distinct"))


def _stop_counts(lines: DataFrame, stop: DataFrame) -> DataFrame:
    return W.flag_stopwords(W.word_counts(W.words(lines, "clean")), stop)


def _stop_totals(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("total_words"),
        F.coalesce(F.sum(F.when(F.col("is_stop"), F.col("cnt"))), F.lit(0)).cast("bigint").alias("stop_words"),
    )


def content_word_summary(lines: DataFrame, stop: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` non-stop clean tokens with true token and stop-token totals.

    ``rank, word, cnt, total_words, stop_words``.  Tokens are counted per
    (word, is_stop) once; the totals are scalar subqueries over those counts.
    """
    return _content_word_summary(_stop_counts(lines, stop), k)


def _content_word_summary(counts: DataFrame, k: int) -> DataFrame:
    totals = _stop_totals(counts)
    # Stop words sort after every content word, so the first k rows hold the
    # top content words; filtering after the limit keeps the ranking and the
    # totals on one shared aggregation instead of two.
    head = counts.orderBy(F.asc("is_stop"), *W.count_order()).limit(k).where(~F.col("is_stop"))
    top = head.withColumn("rank", F.row_number().over(Window.orderBy(*W.count_order())))
    return top.select(
        "rank",
        "word",
        "cnt",
        totals.select("total_words").scalar().alias("total_words"),
        totals.select("stop_words").scalar().alias("stop_words"),
    )


# --- jobs over text files --------------------------------------------------------------------

def _word_count_lines(counts: DataFrame, summary: DataFrame) -> DataFrame:
    header = counts.agg(F.format_string("%d", F.count_if(F.col("cnt") > 0)).alias("value"), F.lit(0).alias("ord"))
    rows = summary.select(F.format_string("%s:%d", "word", "cnt").alias("value"), F.col("rank").alias("ord"))
    return header_and_rows([header], rows)


def _content_word_lines(counts: DataFrame, summary: DataFrame) -> DataFrame:
    totals = _stop_totals(counts)
    h1 = totals.select(F.format_string("Total words:%d", "total_words").alias("value"), F.lit(0).alias("ord"))
    h2 = totals.select(F.format_string("Stop words:%d", "stop_words").alias("value"), F.lit(0).alias("ord"))
    rows = summary.select(F.format_string("word: %s,count: %d", "word", "cnt").alias("value"), F.col("rank").alias("ord"))
    return header_and_rows([h1, h2], rows)


def word_count_job(spark: SparkSession, text_path: str, report_path: str | None = None, k: int = 5) -> DataFrame:
    """Count space tokens of a text file; report vocabulary size and top ``k``.

    Reads ``text_path`` as one-column text (``value STRING``), writes the report
    lines (``%d`` with the vocabulary size, then ``%s:%d`` per rank) to
    ``report_path`` when given, and returns the summary.
    """
    counts = W.word_counts(W.words(read_lines(spark, text_path), "space"))
    summary = _word_count_summary(counts, k)
    if report_path:
        write_report(_word_count_lines(counts, summary), report_path)
    return summary


def content_word_job(spark: SparkSession, stop_path: str, text_path: str, report_path: str | None = None, k: int = 10) -> DataFrame:
    """Stop-word statistics of a text file; report totals and top ``k`` content words.

    Both files are read as one-column text; the report has ``Total words:%d``,
    ``Stop words:%d`` and ``word: %s,count: %d`` per rank.
    """
    counts = _stop_counts(read_lines(spark, text_path), read_stopword_file(spark, stop_path))
    summary = _content_word_summary(counts, k)
    if report_path:
        write_report(_content_word_lines(counts, summary), report_path)
    return summary


# --- jobs over the table folder -----------------------------------------------------------------

def word_count_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Vocabulary size and the ``k`` most frequent space tokens of all text lines."""
    return word_count_summary(_lines(spark, tables_dir, "value"), k)


def content_word_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Clean-token totals, stop-word totals and the ``k`` top non-stop tokens."""
    return content_word_summary(_lines(spark, tables_dir, "value"), _stop(spark, tables_dir), k)


def word_count_report_lines(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The word-count report as ordered text: ``line_no, value``."""
    counts = W.word_counts(W.words(_lines(spark, tables_dir, "value"), "space"))
    return _word_count_lines(counts, _word_count_summary(counts, k))


def content_word_report_lines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The stop-word report as ordered text: ``line_no, value``."""
    counts = _stop_counts(_lines(spark, tables_dir, "value"), _stop(spark, tables_dir))
    return _content_word_lines(counts, _content_word_summary(counts, k))


def top_content_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent clean tokens that are not stop words."""
    return W.top_words(W.remove_stopwords(clean_word_counts(spark, tables_dir), _stop(spark, tables_dir)), k)


def space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space token with its line id and position."""
    return W.token_rows(_lines(spark, tables_dir, "line_id", "value"), "space")


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean token with its line id and position."""
    return W.token_rows(_lines(spark, tables_dir, "line_id", "value"), "clean")


def stopword_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word list de-duplicated, entries as written."""
    return W.stopword_set(_stop(spark, tables_dir))


def stopword_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean token flagged as stop word or not."""
    tokens = W.token_rows(_lines(spark, tables_dir, "line_id", "value"), "clean")
    return W.flag_stopwords(tokens, _stop(spark, tables_dir)).select("line_id", "pos", "word", "is_stop")


def non_stop_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tokens that are not stop words, positions counted before removal."""
    tokens = W.token_rows(_lines(spark, tables_dir, "line_id", "value"), "clean")
    return W.remove_stopwords(tokens, _stop(spark, tables_dir)).select("line_id", "pos", "word")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space token."""
    return W.word_counts(W.words(_lines(spark, tables_dir, "value"), "space"))


def clean_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every clean token, stop words included."""
    return W.word_counts(W.words(_lines(spark, tables_dir, "value"), "clean"))


def ranked_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All space-token counts with their 1-based position in count order."""
    return W.ranked_counts(word_counts(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent space tokens."""
    return W.top_words(word_counts(spark, tables_dir), k)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct space tokens."""
    return W.vocabulary_size(W.words(_lines(spark, tables_dir, "value"), "space"))


def stopword_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clean tokens, stop-word tokens and the rest."""
    return W.token_audit(W.flag_stopwords(clean_word_counts(spark, tables_dir), _stop(spark, tables_dir)))


def word_counts_by_file(
    spark: SparkSession,
    tables_dir: str,
    together: tuple[str, ...] = ("path", "word"),
    trim: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean-token counts per file path; for ``together`` and ``trim`` see ``_counts_by_file``."""
    return _counts_by_file(spark, tables_dir, F.explode(clean(F.col("value"))), together, trim)


def top_words_by_file(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per file path, the ``k`` most frequent non-stop clean tokens.

    The counts of a file that is one block are final at once, so only its first
    ``k`` words are shuffled.
    """
    whole = one_block_files(_lines(spark, tables_dir, "path", "line_no")).withColumn("whole", F.lit(True))
    place = F.row_number().over(Window.partitionBy("path", "block").orderBy(*W.count_order()))

    def leading(blocks: DataFrame) -> DataFrame:
        kept = W.remove_stopwords(blocks, _stop(spark, tables_dir))
        # A task has no more files than lines, so their list is small there.
        placed = kept.join(whole.hint("shuffle_hash"), ["path", "block"], "left").withColumn("place", place)
        return placed.where(F.col("whole").isNull() | (F.col("place") <= k))

    return W.top_words_per_group(word_counts_by_file(spark, tables_dir, trim=leading), "path", k)


def stopword_share_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file path: clean tokens, stop-word tokens and their share.

    Lines without tokens still produce their file's row (with zero counts).
    """
    counts = _counts_by_file(spark, tables_dir, F.explode_outer(clean(F.col("value"))))
    flagged = W.flag_stopwords(counts, _stop(spark, tables_dir))
    total = lambda test: F.sum(F.when(test, F.col("cnt")).otherwise(0))
    agg = flagged.groupBy("path").agg(
        total(F.col("word").isNotNull()).alias("total_words"), total(F.col("is_stop")).alias("stop_words")
    )
    share = F.when(F.col("total_words") > 0, F.col("stop_words") / F.col("total_words"))
    return agg.select("path", "total_words", "stop_words", share.alias("share"))


def stopword_list_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stop word occurs, and which words of most files the list lacks.

    ``word, listed, cnt, n_files``: every entry of the list, and every other clean
    token that occurs in more than half of all files.
    """
    used = word_counts_by_file(spark, tables_dir).groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("n_files")
    )
    n_all = _lines(spark, tables_dir, "path").distinct().select(F.count(F.lit(1))).scalar()
    entries = W.stopword_set(_stop(spark, tables_dir)).withColumn("listed", F.lit(True))
    found = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    reviewed = used.join(entries, "word", "full").where(F.col("listed") | (2 * F.col("n_files") > n_all))
    return reviewed.select("word", F.coalesce("listed", F.lit(False)).alias("listed"), found("cnt"), found("n_files"))


def vocabulary_size_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file path: lines, space tokens, distinct space tokens.

    One pass: ``posexplode_outer`` gives every line exactly one row at
    position 0 (or a null position when the line has no token), so lines,
    tokens and distinct words come from a single aggregation.
    """
    from tally.functions.tokens import space_tokens as split

    lines = _lines_by_file(spark, tables_dir)
    tokens = lines.select("path", F.posexplode_outer(split(F.col("value"))).alias("pos", "word"))
    return tokens.groupBy("path").agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("n_lines"),
        F.count("word").alias("n_tokens"),
        F.count_distinct("word").alias("n_words"),
    )


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct space tokens, in bounded memory."""
    return sketches.approx_distinct(W.words(_lines(spark, tables_dir, "value"), "space"), "word")


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Heavy-hitter space tokens (share about ``phi`` or more) with estimated counts."""
    return sketches.heavy_hitters(W.words(_lines(spark, tables_dir, "value"), "space"), phi=phi)


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the content words of all files in a lasting table, and return it."""
    tokens = W.token_rows(_lines_by_file(spark, tables_dir, "line_no"), "clean", keep=("path", "line_no"), with_pos=False)
    folder = run_folder(spark, "word-index")
    # Stop words have by far the longest line lists, so they go before the shuffle.
    index.write_index(index.word_places(W.remove_stopwords(tokens, _stop(spark, tables_dir))), folder)
    return index.read_index(spark, folder)


def keywords_by_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per file, the ``k`` words that set it apart from the other files."""
    n_files = _lines(spark, tables_dir, "path").select(F.count_distinct("path")).scalar()
    # The files of a word are counted where its counts are, so these are shuffled once.
    return W.keywords(word_counts_by_file(spark, tables_dir, together=("word",)), n_files, k)


def word_count_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space token with the estimated share of the vocabulary that occurs no more often."""
    return sketches.count_percentiles(word_counts(spark, tables_dir))


# --- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------
# Space tokens: split on ' ' after dropping trailing spaces; '' is one empty token and an
# all-space line has none.  Clean tokens: delete the punctuation, then extract the trimmed,
# non-empty whitespace-separated pieces.

SPACE_TOKENS_CTE = """
space_tok AS (
  SELECT line_id, path, t.pos - 1 AS pos, t.word
  FROM text_lines,
       LATERAL (SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word,
                       generate_subscripts(string_split(rtrim(value, ' '), ' '), 1) AS pos) t
  WHERE value = '' OR rtrim(value, ' ') <> ''
)"""

CLEAN_TOKENS_CTE = r"""
clean_tok AS (
  SELECT line_id, path, t.pos - 1 AS pos, t.word
  FROM text_lines,
       LATERAL (SELECT unnest(m) AS word, generate_subscripts(m, 1) AS pos
                FROM (SELECT regexp_extract_all(translate(value, '''.,:?!-', ''),
                       '[^\x00-\x20](?:[^ \t\n\x0B\f\r]*[^\x00-\x20])?') AS m)) t
),
stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL)"""

WORD_COUNTS_SQL = f"WITH {SPACE_TOKENS_CTE} SELECT word, count(*) AS cnt FROM space_tok GROUP BY word"

CLEAN_WORD_COUNTS_SQL = f"WITH {CLEAN_TOKENS_CTE} SELECT word, count(*) AS cnt FROM clean_tok GROUP BY word"

SPACE_TOKENS_SQL = f"WITH {SPACE_TOKENS_CTE} SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM space_tok"

CLEAN_TOKENS_SQL = f"WITH {CLEAN_TOKENS_CTE} SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM clean_tok"

TOP_WORDS_SQL = f"""WITH {SPACE_TOKENS_CTE},
c AS (SELECT word, count(*) AS cnt FROM space_tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM c ORDER BY cnt DESC, word LIMIT 5"""

RANKED_WORD_COUNTS_SQL = f"""WITH {SPACE_TOKENS_CTE},
c AS (SELECT word, count(*) AS cnt FROM space_tok GROUP BY word)
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank FROM c"""

VOCABULARY_SIZE_SQL = f"WITH {SPACE_TOKENS_CTE} SELECT count(DISTINCT word) AS n_words FROM space_tok"

WORD_COUNT_REPORT_SQL = f"""WITH {SPACE_TOKENS_CTE},
c AS (SELECT word, count(*) AS cnt FROM space_tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt,
       (SELECT count(*) FROM c) AS n_distinct
FROM c ORDER BY cnt DESC, word LIMIT 5"""

TOP_CONTENT_WORDS_SQL = f"""WITH {CLEAN_TOKENS_CTE},
c AS (SELECT word, count(*) AS cnt FROM clean_tok WHERE word NOT IN (SELECT word FROM stop) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM c ORDER BY cnt DESC, word LIMIT 10"""

CONTENT_WORD_REPORT_SQL = f"""WITH {CLEAN_TOKENS_CTE},
f AS (SELECT word, word IN (SELECT word FROM stop) AS is_stop FROM clean_tok),
c AS (SELECT word, count(*) AS cnt FROM f WHERE NOT is_stop GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt,
       (SELECT count(*) FROM f) AS total_words,
       (SELECT count(*) FILTER (WHERE is_stop) FROM f) AS stop_words
FROM c ORDER BY cnt DESC, word LIMIT 10"""

STOPWORD_LIST_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

STOPWORD_FLAGS_SQL = f"""WITH {CLEAN_TOKENS_CTE}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word, word IN (SELECT word FROM stop) AS is_stop FROM clean_tok"""

NON_STOP_TOKENS_SQL = f"""WITH {CLEAN_TOKENS_CTE}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM clean_tok WHERE word NOT IN (SELECT word FROM stop)"""

STOPWORD_TOKEN_AUDIT_SQL = f"""WITH {CLEAN_TOKENS_CTE},
f AS (SELECT word IN (SELECT word FROM stop) AS is_stop FROM clean_tok)
SELECT count(*) AS total_words, count(*) FILTER (WHERE is_stop) AS stop_words,
       count(*) FILTER (WHERE NOT is_stop) AS kept_words FROM f"""

WORD_COUNTS_BY_FILE_SQL = f"WITH {CLEAN_TOKENS_CTE} SELECT path, word, count(*) AS cnt FROM clean_tok GROUP BY path, word"

TOP_WORDS_BY_FILE_SQL = f"""WITH {CLEAN_TOKENS_CTE},
c AS (SELECT path, word, count(*) AS cnt FROM clean_tok WHERE word NOT IN (SELECT word FROM stop) GROUP BY path, word),
r AS (SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM c)
SELECT * FROM r WHERE rank <= 5"""

STOPWORD_SHARE_BY_FILE_SQL = f"""WITH {CLEAN_TOKENS_CTE},
f AS (SELECT path, word IN (SELECT word FROM stop) AS is_stop FROM clean_tok),
p AS (SELECT DISTINCT path FROM text_lines),
a AS (SELECT path, count(*) AS total_words, count(*) FILTER (WHERE is_stop) AS stop_words FROM f GROUP BY path)
SELECT p.path, coalesce(total_words, 0) AS total_words, coalesce(stop_words, 0) AS stop_words,
       CASE WHEN coalesce(total_words, 0) > 0 THEN stop_words / total_words END AS share
FROM p LEFT JOIN a USING (path)"""

STOPWORD_LIST_REVIEW_SQL = f"""WITH {CLEAN_TOKENS_CTE},
u AS (SELECT word, count(*) AS cnt, count(DISTINCT coalesce('p' || path, '')) AS n_files FROM clean_tok GROUP BY word),
f AS (SELECT count(*) AS n_all FROM (SELECT DISTINCT path FROM text_lines))
SELECT stop.word, true AS listed, coalesce(cnt, 0) AS cnt, coalesce(n_files, 0) AS n_files FROM stop LEFT JOIN u USING (word)
UNION ALL SELECT word, false, cnt, n_files FROM u, f WHERE 2 * n_files > n_all AND word NOT IN (SELECT word FROM stop)"""

VOCABULARY_SIZE_BY_FILE_SQL = f"""WITH {SPACE_TOKENS_CTE},
l AS (SELECT path, count(*) AS n_lines FROM text_lines GROUP BY path),
t AS (SELECT path, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM space_tok GROUP BY path)
SELECT l.path, n_lines, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_words, 0) AS n_words
FROM l LEFT JOIN t USING (path)"""

WORD_COUNT_REPORT_LINES_SQL = f"""WITH {SPACE_TOKENS_CTE},
c AS (SELECT word, count(*) AS cnt FROM space_tok GROUP BY word),
t AS (SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank FROM c ORDER BY cnt DESC, word LIMIT 5)
SELECT 1 AS line_no, CAST((SELECT count(*) FROM c) AS VARCHAR) AS value
UNION ALL SELECT CAST(rank + 1 AS INTEGER), word || ':' || cnt FROM t"""

CONTENT_WORD_REPORT_LINES_SQL = f"""WITH {CLEAN_TOKENS_CTE},
f AS (SELECT word, word IN (SELECT word FROM stop) AS is_stop FROM clean_tok),
c AS (SELECT word, count(*) AS cnt FROM f WHERE NOT is_stop GROUP BY word),
t AS (SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank FROM c ORDER BY cnt DESC, word LIMIT 10)
SELECT 1 AS line_no, 'Total words:' || (SELECT count(*) FROM f) AS value
UNION ALL SELECT 2, 'Stop words:' || (SELECT count(*) FILTER (WHERE is_stop) FROM f)
UNION ALL SELECT CAST(rank + 2 AS INTEGER), 'word: ' || word || ',count: ' || cnt FROM t"""

WORD_INDEX_SQL = f"""WITH {CLEAN_TOKENS_CTE}
SELECT word, l.path, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos
FROM clean_tok JOIN text_lines l USING (line_id) WHERE word NOT IN (SELECT word FROM stop) GROUP BY word, l.path"""

KEYWORDS_BY_FILE_SQL = f"""WITH {CLEAN_TOKENS_CTE},
c AS (SELECT path, word, count(*) AS cnt FROM clean_tok GROUP BY path, word),
f AS (SELECT word, count(*) AS n_files FROM c GROUP BY word),
n AS (SELECT count(DISTINCT path) AS n FROM text_lines),
s AS (SELECT path, word, cnt, n_files, round(cnt * ln(n / n_files), 6) AS score FROM c JOIN f USING (word), n WHERE n_files < n),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank FROM s)
SELECT path, rank, word, cnt, n_files, score FROM r WHERE rank <= 10"""
