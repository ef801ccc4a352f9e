"""Long passages that occur more than once, found with a sparse suffix array.

A suffix of the corpus is kept only where the text itself selects it: at the
word run with the smallest hash of its window (a minimiser).  Equal passages
select the same places, so every repeated passage holds a kept suffix in all its
copies.  The suffixes are sorted, neighbours are compared, and each match is
extended to the right and to the left.  Where three or more suffixes begin alike,
others can sort between two copies of a passage; there, every stretch around the
kept place is looked up by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.column_maps import SLICE_ROWS, slices
from tally.llm.word_hashes import combine, hash_words, mix
from tally.session import run_folder
from tally.sources.tables import table_path

RUN_WORDS = 8
# Suffixes that begin alike and are compared at once; of more, the distinct stretches are joined.
GROUP_ROWS = 20_000

_u64 = np.uint64


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, in log(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def selected_places(runs: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the smallest of some ``window`` neighbouring runs; all smallest ones on ties."""
    if not len(runs):
        return np.zeros(0, np.int64)
    window = min(window, len(runs))
    least = _slide(runs, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(_slide(np.concatenate([edge, least, edge]), window, np.maximum) == runs)


def _suffixes(documents: DataFrame, least: int) -> DataFrame:
    """The kept suffixes: their first words' hash, position, and the words around it.

    ``after`` and ``before`` hold two bytes per word, going away from the
    position; zeros stand beyond the text.  Together they reach ``least`` words.
    """
    reach = least - RUN_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, end in slices([len(t or "") for t in texts]):
                words, offsets = hash_words(texts[start:end])
                short = np.maximum(words.astype(np.uint16), 1)
                doc, place, key, after, before = [], [], [], [], []
                for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                    runs = combine(words[a:b], RUN_WORDS)
                    at = selected_places(runs, reach + 1)
                    if b - a < least or not len(at):
                        continue
                    padded = np.zeros(b - a + reach + least, np.uint16)
                    padded[reach : reach + b - a] = short[a:b]
                    around = np.lib.stride_tricks.sliding_window_view(padded, reach + least)[at]
                    doc.append(np.full(len(at), start + i))
                    place.append(at)
                    key.append(runs[at])
                    after.append(around[:, reach:])
                    before.append(around[:, :reach][:, ::-1])
                if not doc:
                    continue
                fixed = lambda parts: pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(2 * parts[0].shape[1]), sum(map(len, parts)), [None, pa.py_buffer(np.concatenate(parts).tobytes())]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(np.concatenate(doc))),
                        pa.array(np.concatenate(place), pa.int32()),
                        pa.array(np.concatenate(key).view(np.int64)),
                        fixed(after),
                        fixed(before),
                    ],
                    names=["doc_id", "place", "key", "after", "before"],
                )

    return documents.mapInArrow(run, "doc_id bigint, place int, key bigint, after binary, before binary")


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words two tables of rows share, row by row."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _stretches(around: np.ndarray, key: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all stretches of ``least`` words in each row, and whether they lie within the text."""
    columns = mix(np.arange(1, around.shape[1] + 1, dtype=np.uint64)) | _u64(1)

    def sums(values: np.ndarray) -> np.ndarray:
        total = np.zeros((len(values), values.shape[1] + 1), values.dtype)
        np.cumsum(values, axis=1, out=total[:, 1:])
        return total[:, least:] - total[:, :-least]

    hashes = sums(mix(around.astype(np.uint64)) * columns)
    return hashes + mix(key.view(np.uint64))[:, None], sums((around == 0).astype(np.int32)) == 0


def _repeats(hashes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last stretch of each row that another row has in the same place (-1: none), and such a row."""
    n, places = hashes.shape
    first, last, other = np.full(n, -1), np.full(n, -1), np.zeros(n, np.int64)
    for c in range(places):
        rows = np.flatnonzero(inside[:, c])
        order = rows[np.argsort(hashes[rows, c])]
        same = np.flatnonzero(hashes[order[1:], c] == hashes[order[:-1], c])
        one, two = order[same], order[same + 1]
        other[one], last[one], last[two] = two, c, c
        other[two] = one
        for rows in (one, two):
            first[rows] = np.where(first[rows] < 0, c, first[rows])
    return first, last, other


def _matches(suffixes: DataFrame, least: int) -> DataFrame:
    """Spans of ``least`` words or more that a suffix shares with another one of its key.

    Where a key has very many suffixes, they are compared in portions; the distinct
    stretches of a portion are rows with their hash in ``stretch``, still to be
    matched with those of the others.
    """
    reach = least - RUN_WORDS
    names = ["doc_id", "start_word", "end_word", "other_doc_id", "stretch"]

    def table(column: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)

    def spans(rows: pa.Table, own, start, end, other=None, stretch=None) -> pa.RecordBatch:
        doc = rows.column("doc_id").combine_chunks()
        return pa.RecordBatch.from_arrays(
            [
                doc.take(pa.array(own)),
                pa.array(start, pa.int32()),
                pa.array(end, pa.int32()),
                pa.nulls(len(own), pa.int64()) if other is None else doc.take(pa.array(other)),
                pa.nulls(len(own), pa.int64()) if stretch is None else pa.array(stretch.view(np.int64)),
            ],
            names=names,
        )

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """The matches within whole keys."""
        key = rows.column("key").to_numpy()
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(begins, len(key)))
        place = rows.column("place").to_numpy()
        one = begins[size == 2]
        if len(one):
            pair = rows.take(pa.array(np.concatenate([one, one + 1])))
            after, before = table(pair.column("after")), table(pair.column("before"))
            right, left = _shared(after[: len(one)], after[len(one) :]), _shared(before[: len(one)], before[len(one) :])
            long = right + left >= least
            one, right, left = one[long], right[long], left[long]
            for own, other in ((one, one + 1), (one + 1, one)):
                yield spans(rows, own, place[own] - left, place[own] + right, other)
        many = np.flatnonzero(np.repeat(size > 2, size))
        if len(many):
            group = rows.take(pa.array(many))
            yield repeats(group, *stretches(group))

    def stretches(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        around = np.concatenate([table(rows.column("before"))[:, ::-1], table(rows.column("after"))], axis=1)
        return _stretches(around, rows.column("key").to_numpy(), least)

    def repeats(rows: pa.Table, hashes: np.ndarray, inside: np.ndarray) -> pa.RecordBatch:
        first, last, other = _repeats(hashes, inside)
        own = np.flatnonzero(first >= 0)
        start = rows.column("place").to_numpy()[own] - reach
        return spans(rows, own, start + first[own], start + last[own] + least, other[own])

    def deal_out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """The matches within some rows of a key, and one row for each of their stretches to match with other rows."""
        hashes, inside = stretches(rows)
        yield repeats(rows, hashes, inside)
        place = rows.column("place").to_numpy()
        for c in range(hashes.shape[1]):
            own = np.flatnonzero(inside[:, c])
            own = own[np.unique(hashes[own, c], return_index=True)[1]]
            start = place[own] - reach + c
            yield spans(rows, own, start, start + least, stretch=hashes[own, c])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, dealt = None, None  # rows of the last key, which may go on; the last key that was dealt out
        for whole in batches:
            for at in range(0, len(whole), SLICE_ROWS):
                rows = pa.Table.from_batches([whole.slice(at, SLICE_ROWS)])
                rows = rows if held is None else pa.concat_tables([held, rows])
                key = rows.column("key").to_numpy()
                cut = int(np.searchsorted(key, key[-1]))
                done, held = rows.slice(0, cut), rows.slice(cut)
                if cut and dealt == key[0]:
                    more = int(np.searchsorted(key, key[0], "right"))
                    yield from deal_out(done.slice(0, more))
                    done = done.slice(more)
                if len(done):
                    yield from compare(done)
                if len(held) > GROUP_ROWS:
                    yield from deal_out(held)
                    held, dealt = None, key[-1]
        if held is not None:
            yield from (deal_out if dealt == held.column("key")[0].as_py() else compare)(held)

    order = suffixes.repartition("key").sortWithinPartitions("key", "after", "doc_id", "place")
    return order.mapInArrow(run, "doc_id bigint, start_word int, end_word int, other_doc_id bigint, stretch bigint")


def repeated_passages(documents: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every maximal stretch of words that lie in a repeated passage of ``least`` words or more.

    ``doc_id, start_word, end_word`` (exclusive), ``other_doc_id``: a document
    with another copy of one of the stretch's passages; it can be the same one.  Words are stretches without ASCII white space, A-Z
    folded.  Documents without a repeated passage, and null or shorter texts,
    have no row.  A repeated row repeats its passages.  Beyond a suffix's first
    words, words are compared by 16 bits of their hashes.
    """
    if least < 2 * RUN_WORDS:
        raise ValueError(f"a passage needs at least {2 * RUN_WORDS} words")
    source = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    folder = run_folder(documents.sparkSession, "passages")
    _matches(_suffixes(source, least), least).write.parquet(folder)
    matches = documents.sparkSession.read.parquet(folder)
    open_ones = matches.where("stretch is not null").drop("other_doc_id")
    # Its smallest and largest document tell another place, or it is repeated within one.
    held = open_ones.groupBy("stretch").agg(F.min("doc_id").alias("least_id"), F.max("doc_id").alias("largest_id"), F.count(F.lit(1)).alias("n"))
    other = F.when(F.col("doc_id") == F.col("least_id"), F.col("largest_id")).otherwise(F.col("least_id"))
    joined = open_ones.join(held.where("n > 1"), "stretch").withColumn("other_doc_id", other)
    found = matches.where("stretch is null").drop("stretch").unionByName(joined.select("doc_id", "start_word", "end_word", "other_doc_id"))
    found = found.groupBy("doc_id", "start_word", "end_word").agg(F.min("other_doc_id").alias("other_doc_id"))
    # Overlapping spans of a document are one stretch.
    earlier = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = found.withColumn("begins", (F.coalesce(reached, F.lit(-1)) < F.col("start_word")).cast("int"))
    stretch = begins.withColumn("stretch", F.sum("begins").over(earlier))
    return stretch.groupBy("doc_id", "stretch").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("other_doc_id").alias("other_doc_id")
    ).drop("stretch")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
