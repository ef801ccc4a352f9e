import os

import pytest
from pyspark.sql import functions as F

from tally.operators import layout
from tally.plans import numbers as plans

PAIRS = [("reed", 7), ("lamp", 10), ("reed", 8), ("moss", -4), ("lamp", 20)]


def test_partition_layout_steps(spark):
    a = spark.range(1, 7, 1, 3).withColumnRenamed("id", "value")
    b = spark.range(7, 12, 1, 2).withColumnRenamed("id", "value")
    union = a.unionByName(b)
    assert union.rdd.getNumPartitions() == 5
    profile = layout.partition_profile(union, 5, values="value").collect()
    assert [list(r["values"]) for r in profile] == [[1, 2], [3, 4], [5, 6], [7, 8], [9, 10, 11]]
    compacted = layout.compact(union, 3)
    assert compacted.rdd.getNumPartitions() == 3
    rebalanced = layout.rebalance(compacted, 10)
    prof = layout.partition_profile(rebalanced, 10).collect()
    assert [r.partition_id for r in prof] == list(range(10))
    assert sum(r.n_rows for r in prof) == 11
    assert sorted(r.value for r in rebalanced.collect()) == list(range(1, 12))


def test_partition_profile_query_counts_all_rows(spark, tables):
    prof = plans.partition_profile(spark, tables, 16).collect()
    total = spark.read.parquet(os.path.join(tables, "number_lists.parquet")).count()
    assert [r.partition_id for r in prof] == list(range(16))
    assert sum(r.n_rows for r in prof) == total


def test_integer_range_report(spark, scratch):
    out = os.path.join(scratch, "report")
    summary = plans.integer_range_job(spark, 100, 1000, 7, out).first()
    assert (summary.n, summary.total, summary.mean, summary.n_even) == (901, 495550, 550.0, 451)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == [
        "head 5 elements are:[100, 101, 102, 103, 104]",
        "sum is:495550",
        "avg is:550.0",
        "count of even number is:451",
        "head 5 of even number is:[100, 102, 104, 106, 108]",
    ]


def test_layout_report_lines(spark):
    a = spark.range(1, 7, 1, 3).withColumnRenamed("id", "value")
    b = spark.range(7, 12, 1, 2).withColumnRenamed("id", "value")
    lines = [r.value for r in plans.layout_report_lines(a.unionByName(b), "union", 5).orderBy("line_no").collect()]
    assert lines == [
        "union has 5 partitions",
        "Partition 0 is:[1, 2]",
        "Partition 1 is:[3, 4]",
        "Partition 2 is:[5, 6]",
        "Partition 3 is:[7, 8]",
        "Partition 4 is:[9, 10, 11]",
    ]


def test_number_report_lines_follow_the_summary(spark, tables):
    summary = {r.list_id: r for r in plans.number_summary_by_list(spark, tables).collect()}
    lines = {}
    for r in plans.number_report_lines(spark, tables).collect():
        lines.setdefault(r.list_id, {})[r.line_no] = r.value
    assert set(lines) == set(summary)
    for list_id, s in summary.items():
        got = lines[list_id]
        assert sorted(got) == [0, 1, 2, 3, 4]
        assert got[0] == "head 5 elements are:[" + ", ".join(map(str, s.first5)) + "]"
        assert got[1] == ("sum is:%d" % s.total if s.total is not None else "sum is:null")
        assert got[3] == f"count of even number is:{s.n_even}"
        assert got[4] == "head 5 of even number is:[" + ", ".join(map(str, s.first5_even)) + "]"


def test_spread_only_splits_under_partitioned_inputs(spark):
    one = spark.range(0, 1000, 1, 1)
    spread = layout.spread(one, 4)
    assert spread.rdd.getNumPartitions() == 4 and spread.count() == 1000
    many = spark.range(0, 1000, 1, 6)
    assert layout.spread(many, 4) is many


def test_partition_layout_report_keeps_every_row(spark, small_tables):
    rows = plans.partition_layout_report(spark, small_tables).collect()
    table = spark.read.parquet(f"{small_tables}/number_lists.parquet")
    held = {}
    for r in rows:
        held.setdefault(r.step, {})[r.partition_id] = r.n_rows
    assert {k: sorted(v) for k, v in held.items()} == {"union": list(range(5)), "compact": [0, 1, 2], "rebalance": list(range(10))}
    assert {sum(v.values()) for v in held.values()} == {table.count()}
    assert sum(held["union"][i] for i in range(3)) == table.where("pos % 2 = 0").count()


def test_six_decimal_text_at_the_smallest_sum(spark):
    from tally.functions.formatting import fixed6

    row = spark.range(1).select(fixed6(F.lit(-(2**63)).cast("bigint"), F.lit(1).cast("bigint")).alias("text")).first()
    assert row.text == "-9223372036854775808.000000"


def test_exported_keys_may_hold_line_feeds(spark, scratch):
    pairs = [("a\nb", 1), ("a\nb", 2), (" a,b)", 4)]
    spark.createDataFrame(pairs, "key STRING, value BIGINT").write.parquet(f"{scratch}/key_values.parquet")
    assert {r.key: r["mean"] for r in plans.key_means_text_export(spark, scratch).collect()} == {"a\nb": 1.5, " a,b)": 4.0}
