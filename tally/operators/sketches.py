"""Bounded-memory estimates: distinct counts (HLL), heavy hitters and ranks (KLL).

* Distinct counts use Spark's HLL sketch aggregate (Apache DataSketches).  A
  sketch has a fixed size set by ``lg_k``; its relative standard error is about
  ``1.04 / sqrt(2 ** lg_k)`` (0.8% at the default 14), and small sets are
  counted exactly.  Sketches merge across partitions and across batches.
* Heavy hitters use mergeable Misra-Gries summaries: every task keeps at most
  ``capacity`` counters, reading its tokens in Arrow batches, and the task
  summaries are summed with an ordinary aggregation.  A word's estimate is
  never above its true count and at most ``N / (capacity + 1)`` below it, where
  ``N`` is the number of tokens.
* Ranks use Spark's KLL quantile sketch, which tells the share of values up to a
  given one without sorting them.  Its error shrinks with ``k``: about 0.0015 of
  all values at the default.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The summary functions run in Python tasks; ship them by value so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_LG_K = 14
DEFAULT_RANK_K = 2048


def approx_distinct(df: DataFrame, col: str, by: tuple[str, ...] = (), lg_k: int = DEFAULT_LG_K, name: str = "n_words_est") -> DataFrame:
    """Estimated number of distinct values of ``col`` (per ``by`` group).

    The sketch ignores empty strings, so every value gets a one-character
    prefix first; the mapping is one-to-one, and the empty value is counted.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("."), F.col(col)), lg_k)
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(sketch.alias("_sketch")).select(*by, F.hll_sketch_estimate("_sketch").alias(name))


def _merge_summary(summary: pd.Series, counts: pd.Series, capacity: int) -> pd.Series:
    """Add ``counts`` to a Misra-Gries summary and shrink it back to ``capacity``."""
    merged = summary.add(counts, fill_value=0) if len(summary) else counts
    if len(merged) > capacity:
        cut = merged.nlargest(capacity + 1).iloc[-1]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged


def _summarize(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if len(batch):
                summary = _merge_summary(summary, batch["word"].value_counts(sort=False), capacity)
        yield pd.DataFrame({"word": summary.index.astype(object), "cnt": summary.to_numpy().astype("int64")})

    return run


def heavy_hitters(tokens: DataFrame, phi: float = 0.001, error: float | None = None) -> DataFrame:
    """Words whose share of all tokens is about ``phi`` or more: ``word, cnt_est``.

    ``error`` is at most a tenth of ``phi`` unless given.  With ``capacity = ceil(1 / error)`` counters per task, every estimate is
    within ``error * N`` below the true count.  Reported are words with estimate
    at least ``(phi - error) * N``: every word with true count ``>= phi * N`` is
    reported, and none with true count below ``(phi - error) * N``.
    ``cnt_est`` is the estimate plus half the error bound, which puts it within
    ``error * N / 2`` of the true count on either side.
    """
    error = error or min(0.0001, phi / 10)
    capacity = math.ceil(1 / error)
    summaries = tokens.select("word").mapInPandas(_summarize(capacity), "word STRING, cnt BIGINT")
    merged = summaries.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    n_total = tokens.select(F.count(F.lit(1))).scalar()
    slack = F.floor(n_total / (capacity + 1) / 2).cast("bigint")
    return merged.where(F.col("cnt") >= (phi - error) * n_total).select(
        "word", (F.col("cnt") + slack).alias("cnt_est")
    )


def count_percentiles(counts: DataFrame, k: int = DEFAULT_RANK_K, steps: int = 250) -> DataFrame:
    """Each word with the estimated share of all words that occur no more often.

    ``word, cnt, pct_est``.  The sketch gives the counts that stand at ``steps`` evenly
    spaced ranks, and a word's share is the part of them that its count reaches.  So
    equal counts get equal shares and a higher count never a lower one; the error is
    half a step beside the sketch's own.
    """
    ranks = F.array(*(F.lit((i + 0.5) / steps) for i in range(steps)))
    sketch = counts.agg(F.kll_sketch_agg_bigint("cnt", k).alias("sketch"))
    marks = sketch.select(F.kll_sketch_get_quantile_bigint("sketch", ranks)).scalar()
    reached = F.size(F.filter("marks", lambda mark: mark <= F.col("cnt"))) / steps
    return counts.withColumn("marks", marks).select("word", "cnt", reached.alias("pct_est"))
