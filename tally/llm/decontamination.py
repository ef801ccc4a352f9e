"""Documents that hold benchmark passages, also with some words replaced.

Spaced seeds hash a few words at fixed distances and ignore the words between.
A passage with replaced words still shares a seed wherever the replaced ones are
ignored.  Short items are cut into more pieces than may hold a replaced word, so
one piece is whole.  Where a document and an item share a seed or a piece, they
are laid over each other at that place, and their words are compared one by one.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import run_folder
from tally.sources.tables import table_path

# Word distances that each seed looks at.
SEEDS = ((0, 1, 3, 4, 6), (0, 2, 3, 5, 6))
# Items of fewer words are short.
SHORT = 15
# Benchmark words searched at a time; their seeds are copied to every task.
BLOCK_WORDS = 200_000
# Words of an item that must be laid over the document, and the share that must agree.
WINDOW = 25
AGREE = 0.8


def word_hashes(text: Column) -> Column:
    """Hashes of the words of ``text``: lower case, split at ASCII white space; none if it is null."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r")), r"[ \t\n\x0B\f\r]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _seeds(words: str, patterns: dict[int, tuple[int, ...]], starts: Column | None = None) -> Column:
    """``at, seed`` of every whole seed of an array of word hashes, or only of those at ``starts``.

    A pattern's number goes into its seeds, so they differ by pattern.
    """

    def one(number: int, places: tuple[int, ...]) -> Column:
        last = F.size(words) - places[-1]
        seed = lambda i: F.xxhash64(F.lit(number), *[F.get(words, i + p) for p in places])
        all_starts = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(all_starts if starts is None else starts, lambda i: F.struct(i.alias("at"), seed(i).alias("seed")))

    return F.concat(*[one(*pattern) for pattern in patterns.items()])


def _document_seeds(words: DataFrame, patterns: dict[int, tuple[int, ...]]) -> DataFrame:
    """``doc_id, at, seed``: the same seeds for all documents.

    The words are zipped with those that follow them, so that each row holds what
    its seeds need and Spark compiles the hashing.
    """
    places = sorted({p for pattern in patterns.values() for p in pattern})
    shifted = [F.slice("words", p + 1, F.size("words")) for p in places]
    rows = words.select("doc_id", F.posexplode(F.arrays_zip(*shifted)).alias("at", "near"))
    word = {p: F.col("near").getField(str(i)) for i, p in enumerate(places)}
    # A seed that runs past the end of the text lacks its last word.
    seeds = [F.when(word[p[-1]].isNotNull(), F.xxhash64(F.lit(number), *(word[q] for q in p))) for number, p in patterns.items()]
    return rows.select("doc_id", "at", F.explode(F.array(*seeds)).alias("seed"))


def _pieces(n: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a short item of ``n`` words: one more than words that may be replaced."""
    count = int(n * (1 - AGREE) + 1e-9) + 1
    cuts = [n * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


SPACED = dict(enumerate(SEEDS))


def _whole(length: int) -> dict[int, tuple[int, ...]]:
    """The pattern of a whole piece."""
    return {len(SEEDS) + length: tuple(range(length))}


def _item_seeds(items: DataFrame, short_sizes: list[int]) -> DataFrame:
    """``item_id, at, seed``: the seeds of long items, and the pieces of short ones."""
    n = F.size("item_words")
    seeds = F.when(n >= SHORT, _seeds("item_words", SPACED))
    for size in short_sizes:
        pieces = [_seeds("item_words", _whole(length), F.array(F.lit(start))) for start, length in _pieces(size)]
        seeds = seeds.when(n == size, F.concat(*pieces))
    return items.select("item_id", F.inline(seeds))


def _agreement(text: Column) -> Column:
    """``held, n_equal`` in one row: how ``item_words`` agree with the text when laid over it at ``start_word``.

    Whatever is used for every word of the item is bound to an array first, since
    Spark computes a column anew wherever a lambda names it.
    """
    before = F.array_repeat(F.lit(None).cast("bigint"), F.greatest(-F.col("start_word"), F.lit(0)))
    length = F.size("item_words") + F.least("start_word", F.lit(0))
    under = F.concat(before, F.slice(word_hashes(text), F.greatest("start_word", F.lit(0)) + 1, length))
    count = lambda values: F.aggregate(values, F.lit(0), lambda a, x: a + x)

    def judge(equal: Column) -> Column:
        width = F.least(F.size(equal), F.lit(WINDOW))
        starts = F.sequence(F.lit(1), F.size(equal) - width + 1)
        held = F.exists(starts, lambda i: count(F.slice(equal, i, width)) >= AGREE * width)
        return F.struct(held.alias("held"), count(equal).alias("n_equal"))

    equal = F.zip_with("item_words", under, lambda w, u: F.when(w == u, 1).otherwise(0))
    return F.transform(F.array(equal), judge)


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, start_word, n_equal`` for every item that a document holds.

    An item is held if, somewhere in the document, ``AGREE`` of ``WINDOW``
    consecutive words of the item (of all its words, if it has fewer) stand in
    place.  ``n_equal`` counts the item's words that do, and ``start_word`` is
    where the item's first word would stand; it can be negative where the
    document begins inside the item.  Items of up to four words must stand in the
    document as they are.  Texts without words match nothing.  Repeated rows give
    one result.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), word_hashes(F.col(item_text_col)).alias("item_words"))
    items = items.where(F.size("item_words") > 0).distinct()
    size = F.size("item_words")
    sizes = items.groupBy(F.when(size < SHORT, size).alias("short")).agg(F.sum(size)).collect()  # SHORT rows at most
    short_sizes = [n for n, _ in sizes if n is not None]
    lengths = {length for n in short_sizes for _, length in _pieces(n)}
    blocks = max(1, -(-sum(total for _, total in sizes) // BLOCK_WORDS))
    patterns = SPACED if len(short_sizes) < len(sizes) else {}
    for length in sorted(lengths):
        patterns = patterns | _whole(length)
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    words = source.select("doc_id", word_hashes(F.col("text")).alias("words"))
    seeded = _document_seeds(words, patterns or SPACED)

    def hits(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        # About BLOCK_WORDS words, however large the benchmark is.
        seeds = F.broadcast(_item_seeds(own, short_sizes).withColumnRenamed("at", "item_at"))
        return seeded.join(seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start_word")).distinct()

    # Once written, the hits have a known size: few ones go to the documents, which then needn't be shuffled.
    folder = run_folder(documents.sparkSession, "benchmark-hits")
    reduce(DataFrame.unionByName, [hits(b) for b in range(blocks)]).write.parquet(folder)
    found = documents.sparkSession.read.parquet(folder).join(items, "item_id")
    laid = source.join(found, "doc_id").select("doc_id", "item_id", "start_word", F.inline(_agreement(F.col("text"))))
    best = F.max(F.struct("n_equal", "start_word")).alias("best")
    return laid.where("held").groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.start_word", "best.n_equal")


def document_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return benchmark_overlaps(documents, spark.read.parquet(table_path(tables_dir, "benchmark")))
