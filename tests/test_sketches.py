import random
from collections import Counter

from tally.operators import sketches


def test_heavy_hitters_guarantees(spark):
    rng = random.Random(7)
    # Made-up skewed vocabulary: a few very frequent words and a long tail.
    words = ["hot"] * 3000 + ["warm"] * 400 + ["mild"] * 120
    words += [f"t{rng.randint(0, 20000)}" for _ in range(40000)]
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word STRING").repartition(6)
    exact = Counter(words)
    n = len(words)
    phi = 0.002
    got = {r.word: r.cnt_est for r in sketches.heavy_hitters(df, phi=phi, error=0.0002).collect()}
    for word, count in exact.items():
        if count >= phi * n:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.8 * phi * n
        assert abs(est - exact[word]) <= 0.0002 * n


def test_misra_gries_merge_bound():
    import pandas as pd

    summary = pd.Series(dtype="int64")
    stream = ["a"] * 50 + ["b"] * 30 + [f"x{i}" for i in range(100)]
    for chunk in range(0, len(stream), 17):
        summary = sketches._merge_summary(summary, pd.Series(stream[chunk:chunk + 17]).value_counts(), 5)
    assert len(summary) <= 5
    assert 50 - len(stream) / 6 <= summary.get("a", 0) <= 50


def test_approx_distinct_within_bound(spark):
    df = spark.createDataFrame([(f"w{i % 30000}",) for i in range(90000)] + [("",)], "word STRING")
    est = sketches.approx_distinct(df, "word").first().n_words_est
    assert abs(est - 30001) <= 0.05 * 30001
    small = spark.createDataFrame([(f"s{i}",) for i in range(98)] + [("",), ("",)], "word STRING")
    assert sketches.approx_distinct(small, "word").first().n_words_est == 99
