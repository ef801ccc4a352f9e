"""Word-frequency operators: tokens, stop words, counts, rankings, vocabulary.

All operators are DataFrame -> DataFrame and stay in JVM expressions.  Counts
use partial (map-side) aggregation, so a very frequent word is combined inside
each task before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.tokens import clean_tokens, space_tokens
from tally.operators.ranking import global_positions, top_k, top_k_per_group

TOKENIZERS = {"space": space_tokens, "clean": clean_tokens}


def _tokenizer(kind: str):
    try:
        return TOKENIZERS[kind]
    except KeyError:
        raise ValueError(f"unknown tokenizer {kind!r}; use one of {sorted(TOKENIZERS)}") from None


def token_rows(
    lines: DataFrame,
    kind: str = "space",
    line_col: str = "value",
    keep: tuple[str, ...] = ("line_id",),
    with_pos: bool = True,
) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based, INT) and ``word``.

    ``kind`` is ``"space"`` or ``"clean"`` (see ``tally.functions.tokens``).
    """
    toks = _tokenizer(kind)(F.col(line_col))
    if with_pos:
        return lines.select(*keep, F.posexplode(toks).alias("pos", "word"))
    return lines.select(*keep, F.explode(toks).alias("word"))


def words(lines: DataFrame, kind: str = "space", line_col: str = "value") -> DataFrame:
    """Just the ``word`` column of every token (no positions)."""
    return token_rows(lines, kind, line_col, keep=(), with_pos=False)


def stopword_set(stop: DataFrame, col: str = "word") -> DataFrame:
    """Distinct stop words as written: no trimming, folding or normalization."""
    return stop.select(F.col(col).alias("word")).where(F.col("word").isNotNull()).distinct()


def flag_stopwords(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Add ``is_stop``: whether ``word`` equals a stop word exactly.

    Works on tokens and on word counts; where only counts are needed, count
    first, so that the join sees each word once.

    The stop list is de-duplicated first, so every token stays exactly once
    however often its word is listed.
    """
    marked = stopword_set(stop).withColumn("_stop", F.lit(True))
    return tokens.join(marked, "word", "left").select(
        *[c for c in tokens.columns], F.col("_stop").isNotNull().alias("is_stop")
    )


def remove_stopwords(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Tokens (or word counts) whose word is not a stop word (exact, case-sensitive anti-join)."""
    return tokens.join(stopword_set(stop), "word", "left_anti").select(*tokens.columns)


def word_counts(tokens: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each distinct word (per ``by`` group): ``*by, word, cnt``."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def count_order() -> list[Column]:
    """Most frequent first; ties by word in code-point (UTF-8 byte) order."""
    return [F.desc("cnt"), F.asc("word")]


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words: ``rank`` (INT, 1..k), ``word``, ``cnt``."""
    return top_k(counts, k, count_order()).select("rank", "word", "cnt")


def top_words_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """Per ``group`` value, its ``k`` most frequent words with ``rank``."""
    return top_k_per_group(counts, [group], k, count_order()).select(group, "rank", "word", "cnt")


def vocabulary_size(tokens: DataFrame) -> DataFrame:
    """Exact number of distinct words, one row ``n_words``."""
    return tokens.agg(F.count_distinct("word").alias("n_words"))


def token_audit(flagged_counts: DataFrame) -> DataFrame:
    """Totals of flagged word counts: all tokens, stop-word tokens, the rest."""
    total = lambda cnt: F.coalesce(F.sum(cnt), F.lit(0)).cast("bigint")
    return flagged_counts.agg(
        total(F.col("cnt")).alias("total_words"), total(F.when(F.col("is_stop"), F.col("cnt"))).alias("stop_words")
    ).withColumn("kept_words", F.col("total_words") - F.col("stop_words"))


def keywords(counts: DataFrame, n_files: Column, k: int = 10) -> DataFrame:
    """Per file, the ``k`` words that set it apart: ``path, rank, word, cnt, n_files, score``.

    ``counts`` is ``path, word, cnt`` and ``n_files`` the number of all files.  A
    word's score is ``cnt * ln(n_files / files that hold it)``, rounded to six
    decimals; ties go to the smaller word.  Words of every file set none apart.
    """
    # Counting over ``cnt`` keeps both uses of the counts alike, so Spark makes them once.
    spread = counts.groupBy("word").agg(F.count("cnt").alias("n_files")).where(F.col("n_files") < n_files)
    score = F.round(F.col("cnt") * F.log(n_files / F.col("n_files")), 6)
    # ``spread`` names each word once, so its part in a task is small and the counts needn't be sorted.
    scored = counts.join(spread.hint("shuffle_hash"), "word").withColumn("score", score)
    ranked = top_k_per_group(scored, ["path"], k, [F.desc("score"), F.asc("word")])
    return ranked.select("path", "rank", "word", "cnt", "n_files", "score")


def ranked_counts(counts: DataFrame) -> DataFrame:
    """All word counts with their 1-based position in count order: ``word, cnt, rank``."""
    return global_positions(counts, count_order(), "rank").select("word", "cnt", "rank")


__all__ = [
    "count_order",
    "flag_stopwords",
    "keywords",
    "ranked_counts",
    "remove_stopwords",
    "stopword_set",
    "token_audit",
    "token_rows",
    "top_words",
    "top_words_per_group",
    "vocabulary_size",
    "word_counts",
    "words",
]
