"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks.  Each chunk is split into
pre-tokens on its own; two neighbours are stitched where their pre-tokens fall
into step, and the stretches between the stitches are encoded separately.  The
ids equal those of encoding the text at once, since BPE never joins bytes of
two pre-tokens.  Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.column_maps import append_columns
from tally.sources.tables import table_path

# How a text is split into pre-tokens before BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of ``<base64> <id>`` lines."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file) if token}


@lru_cache(maxsize=4)
def _encoding(ranks: tuple[tuple[bytes, int], ...], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=dict(ranks), special_tokens={})


def _starts(pattern: regex.Pattern, text: str, begin: int, end: int) -> list[int]:
    """Starts of the pre-tokens of ``text[begin:end]``, but not those that a cut end may have moved."""
    found = [begin + m.start() for m in pattern.finditer(text[begin:end])]
    return found if end >= len(text) else found[:-2]


def stretches(text: str, pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[str]:
    """Cut ``text`` at places where splitting it whole also starts a pre-token.

    Where the pre-tokens of two chunks don't fall into step within the overlap,
    the overlap is doubled until they do or the text ends.
    """
    if len(text) <= chunk + overlap:
        yield text
        return
    compiled = regex.compile(pattern)
    begin = 0
    while begin + chunk + overlap < len(text):
        middle, width = begin + chunk, overlap
        while True:
            end = min(middle + width, len(text))
            # The first pre-token of the right chunk may begin inside one of the left.
            # After white space there is no cut, as its split depends on what follows.
            right = {p for p in _starts(compiled, text, middle, end)[1:] if not text[p - 1].isspace()}
            common = [p for p in _starts(compiled, text, begin, end) if p in right]
            if common or end == len(text):
                break
            width *= 2
        if not common:
            break
        yield text[begin : common[0]]
        begin = common[0]
    yield text[begin:]


def encode_documents(
    documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, text_col: str = "text"
) -> DataFrame:
    """``documents`` with ``token_ids``, the BPE ids of each whole text.

    Null and empty texts have no ids.  Strings that look like special tokens
    are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = _encoding(shared.value, pattern)
        ids, sizes = [], [0]
        for text in texts.to_pylist():
            own = [np.asarray(encoding.encode_ordinary(s), np.int32) for s in stretches(text or "", pattern)]
            ids += own
            sizes.append(sum(map(len, own)))
        offsets = pa.array(np.cumsum(sizes), pa.int32())
        return [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))]

    return append_columns(documents, text_col, "token_ids array<int>", compute)


@lru_cache(maxsize=4)
def _byte_table(shared: Broadcast) -> pa.Array:
    return pa.array(shared.value, pa.binary())


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the concatenated bytes of each row's tokens; null ids give no bytes."""
    # Place i of the table holds the bytes of id i; unused ids have none.
    tokens = {rank: token for token, rank in ranks.items()}
    shared = encoded.sparkSession.sparkContext.broadcast([tokens.get(i) for i in range(max(tokens) + 1)])

    def compute(rows: pa.Array) -> list[pa.Array]:
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).fill_null(0))])
        pieces = _byte_table(shared).take(rows.flatten())
        return [pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces), b"")]

    return append_columns(encoded, ids_col, "decoded binary", compute)


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``.  The ranks default to
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    decoded = decode_documents(encode_documents(documents, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
