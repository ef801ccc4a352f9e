import os

from tally.sources.tables import SCHEMAS, read_table
from tally.sources.text import int_range, read_lines, read_stopword_file


def test_read_lines_splits_on_every_terminator(spark, scratch):
    path = os.path.join(scratch, "mixed.txt")
    with open(path, "wb") as f:
        f.write(b"a b\r\n\r\nc\rd\n\nlast\n")
    assert [r.value for r in read_lines(spark, path).collect()] == ["a b", "", "c", "d", "", "last"]


def test_stopword_file_keeps_entries_as_written(spark, scratch):
    path = os.path.join(scratch, "stop.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("the\nThe\nthe \n\nthe")
    rows = [r.word for r in read_stopword_file(spark, path).collect()]
    assert rows == ["the", "The", "the ", "", "the"]


def test_int_range_is_inclusive(spark):
    df = int_range(spark, 100, 1000, 7)
    assert df.count() == 901 and df.rdd.getNumPartitions() == 7
    assert df.agg({"value": "min"}).first()[0] == 100 and df.agg({"value": "max"}).first()[0] == 1000


def test_tables_read_with_declared_schemas(spark, small_tables):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, small_tables, name)
        assert ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in df.schema.fields) == schema
        assert df.count() > 0
