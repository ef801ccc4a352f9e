"""Exact token counts of long texts, from overlapping chunks.

A long text is encoded in chunks that overlap.  Both encodings give each token's
offset; they are spliced at a token boundary that both share and where no token
could ever span the two characters, so the count equals that of encoding the
text at once.  Where the overlap has no such place, it is widened.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_bpe import SPLIT_PATTERN
from tally.llm.column_maps import append_columns
from tally.sources.tables import table_path

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 400


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _vocabulary(text: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and special tokens, of a tokenizer's JSON description."""
    described = json.loads(text)
    if described["model"]["type"] not in (None, "BPE") or described["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("only byte-level BPE vocabularies are supported")
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    byte = _printable_bytes()
    plain = {bytes(byte[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return plain, special


@lru_cache(maxsize=2)
def load_encoding(text: str) -> tiktoken.Encoding:
    """An encoder for the JSON description of a byte-level BPE tokenizer."""
    ranks, special = _vocabulary(text)
    return tiktoken.Encoding("described", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _boundaries(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Character offsets at which the tokens of ``text`` begin."""
    ids = encoding.encode(text, allowed_special="all")
    return np.asarray(encoding.decode_with_offsets(ids)[1], np.int64)


def _is_stable(text: str, at: int) -> bool:
    """Whether a token always ends before ``text[at]``, whatever surrounds the two characters."""
    before, after = text[at - 1], text[at]
    return not before.isspace() and after.isspace() or before.isalpha() and after.isascii() and not after.isalpha()


def count_tokens(encoding: tiktoken.Encoding, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of the whole text; special tokens in it count as one each."""
    if len(text) <= chunk + overlap:
        return len(encoding.encode(text, allowed_special="all"))
    # A cut end can change the tokens near it, up to the length of a special token.
    guard = 2 + max(map(len, encoding.special_tokens_set), default=0)
    total = begin = 0
    while begin + chunk + overlap < len(text):
        middle, width = begin + chunk, overlap
        while True:
            end = min(middle + width, len(text))
            left = begin + _boundaries(encoding, text[begin:end])
            right = middle + _boundaries(encoding, text[middle:end])
            shared = np.intersect1d(left, right)
            shared = shared[(shared > middle + guard) & (shared < end - guard)]
            splice = next((int(p) for p in shared if _is_stable(text, int(p))), None)
            if splice or end == len(text):
                break
            width *= 2
        if not splice:
            break
        total += int((left < splice).sum())
        begin = splice
    return total + len(encoding.encode(text[begin:], allowed_special="all"))


def count_document_tokens(documents: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, the count of each whole text; null and empty texts have 0.

    ``tokenizer_json`` is the JSON description of a byte-level BPE tokenizer.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = load_encoding(shared.value)
        return [pa.array([count_tokens(encoding, t or "") for t in texts.to_pylist()], pa.int64())]

    return append_columns(documents, text_col, "n_tokens bigint", compute)


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``doc_id, n_bytes, n_tokens, over_limit``.  The tokenizer defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        described = file.read()
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return count_document_tokens(documents, described).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
