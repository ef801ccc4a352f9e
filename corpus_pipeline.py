"""Clean a document corpus and encode it for training, stage by stage.

``run`` applies the stages in order.  Each stage works on all documents that the
one before it kept, and its result is written as Parquet before the next begins,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import byte_bpe, decontamination, line_dedup, ngram_join, toxicity
from tally.session import run_folder
from tally.sources.tables import table_path


def _nested(docs: DataFrame) -> DataFrame:
    """``document, text``: all columns in one, so that a stage's own columns can't clash with them."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text")


def _text_apart(docs: DataFrame) -> DataFrame:
    """``document, text``: as ``_nested``, but the text is there only once, beside the other columns."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"), "text")


def _joined_up(apart: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``_text_apart`` took apart, in their order."""
    return apart.select(*(F.col("text" if c == "text" else f"document.`{c}`").alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the ``labels`` table, does not find toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.learn(docs, labels, toxicity.fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(_text_apart(docs), model)
    return _joined_up(scored.where("predicted = 0"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; ``n_chars`` follows the text.

    A document whose every line is repeated elsewhere goes.
    """
    had_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    # The text stands beside the other columns, so it is shuffled once.
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    whole = docs.select("text", "doc_id", others.alias("document"), had_words.alias("had_words"))
    left = line_dedup.without_lines(whole, line_dedup.repeated_lines(docs))
    left = left.where(~F.col("had_words") | F.col("text").rlike(r"\S"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*((new[c] if c in new else F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Groups share four fifths of their five-word shingles.  Rows with the same id
    count as one document and stay together; rows without an id stay.
    """
    gone = ngram_join.link_documents(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table.

    Rows are told apart by their text, so rows without an id are searched too.
    """
    keyed = _nested(docs).withColumn("text_key", F.xxhash64("text"))
    found = decontamination.benchmark_overlaps(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")), "text_key")
    return keyed.join(found.select(F.col("doc_id").alias("text_key")), "text_key", "left_anti").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, token_ids``, and ``n_bytes`` that the ids decode to.

    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names.  The ids are written before they are decoded, so that no
    task holds texts and ids in two Python processes at once.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    folder = run_folder(spark, "token-ids")
    byte_bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text").write.parquet(folder)
    decoded = byte_bpe.decode_documents(spark.read.parquet(folder), ranks)
    return decoded.select("doc_id", "lang", "source", "token_ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_documents),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
