import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.tokens import clean_tokens, space_tokens

CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("", [""], []),
    ("   ", [], []),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("a\x0bb", ["a\x0bb"], ["a", "b"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("\x01a\x01", ["\x01a\x01"], ["a"]),
    ("Who's there?", ["Who's", "there?"], ["Whos", "there"]),
    ("well-met; [Exit]", ["well-met;", "[Exit]"], ["wellmet;", "[Exit]"]),
    ("-- ...", ["--", "..."], []),
    ("été жук 漢字", ["été", "жук", "漢字"], ["été", "жук", "漢字"]),
]


def reference_space(line):
    """Split on single spaces and drop trailing empty pieces."""
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def reference_clean(line):
    """Delete punctuation, split on ASCII whitespace, strip <= U+0020, drop empties."""
    for ch in "'.,:?!-":
        line = line.replace(ch, "")
    out, piece = [], []
    for ch in line + " ":
        if ch in " \t\n\x0b\f\r":
            word = "".join(piece).strip("".join(chr(i) for i in range(33)))
            if word:
                out.append(word)
            piece = []
        else:
            piece.append(ch)
    return out


def tokenize(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i INT, v STRING")
    rows = df.select("i", space_tokens("v").alias("s"), clean_tokens("v").alias("c")).orderBy("i").collect()
    return [(list(r.s) if r.s is not None else None, list(r.c) if r.c is not None else None) for r in rows]


def test_fixed_cases(spark):
    got = tokenize(spark, [c[0] for c in CASES])
    for (line, space, clean), (s, c) in zip(CASES, got):
        assert s == space, line
        assert c == clean, line


def test_reference_agrees_with_cases():
    for line, space, clean in CASES:
        assert reference_space(line) == space
        assert reference_clean(line) == clean


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "v STRING")
    assert df.select(F.explode(space_tokens("v"))).count() == 0
    assert df.select(F.explode(clean_tokens("v"))).count() == 0


ALPHABET = string.ascii_letters[:6] + " \t\x0b\x01\xa0'.-,!é́Ж"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=16), min_size=1, max_size=40))
def test_tokenizers_match_brute_force(spark, lines):
    got = tokenize(spark, lines)
    for line, (s, c) in zip(lines, got):
        assert s == reference_space(line), repr(line)
        assert c == reference_clean(line), repr(line)
