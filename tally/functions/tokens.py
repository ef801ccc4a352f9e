"""Tokenizers as pure Column expressions (JVM side, inside whole-stage codegen).

Two tokenizations are supported:

* space tokens - split on U+0020 only, the way a line reader's ``split(" ")``
  behaves: trailing empty tokens are dropped, leading and inner ones kept.  An
  empty line is one empty token, an all-space line has no token.
* clean tokens - delete a small set of punctuation characters, split on ASCII
  whitespace, strip U+0000..U+0020 from both ends of each piece and drop empty
  pieces.  No case folding.

Both return ``ARRAY<STRING>``; callers ``explode``/``posexplode`` them.  A null
line has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted before clean tokenization: apostrophe, full stop, comma,
# colon, question mark, exclamation mark, hyphen-minus.
CLEAN_DELETE_CHARS = "'.,:?!-"

# A clean token is a run of non-whitespace characters (whitespace = space, tab,
# LF, VT, FF, CR) with every character <= U+0020 stripped from both ends.  The
# pattern matches exactly that: it starts and ends on a character above U+0020
# and only spans non-whitespace in between, so a global scan yields the trimmed,
# non-empty pieces in order.
CLEAN_TOKEN_PATTERN = r"[^\x00-\x20](?:[^ \t\n\x0B\f\r]*[^\x00-\x20])?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens."""
    c = _col(line)
    stripped = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def clean_tokens(line: Column | str) -> Column:
    """Punctuation-deleted, whitespace-split, control-trimmed tokens of a line."""
    c = _col(line)
    return F.regexp_extract_all(
        F.translate(c, CLEAN_DELETE_CHARS, ""), F.lit(CLEAN_TOKEN_PATTERN), 0
    )
