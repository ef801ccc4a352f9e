"""Documents linked by the Jaccard similarity of their word shingles.

The join is exact.  Equal shingle sets count once.  Each other set is cut by
hash range into more parts than two similar sets can differ in, so any two
similar sets agree on some whole parts, and it is known on how many at least.
A set that agrees with others on fewer parts has no similar one.  Of the rest,
the parts that most sets share needn't be looked at, as one of the others must
agree too; so a passage that many documents quote brings nothing together.  Sets
that agree on one of the rarer parts, directly or through others, form a
candidate group.  Signature trees then find the similar pairs within each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.column_maps import append_columns
from tally.llm.components import connected_components
from tally.llm.signature_tree import similar_groups
from tally.llm.word_hashes import combine, hash_words, mix
from tally.session import run_folder
from tally.sources.tables import table_path

# Shingles compared in one task; a larger candidate group is dealt out as pairs of blocks.
BLOCK = 1 << 20
# The low bits of a part's key tell the size class that it was cut for.
CLASS_BITS = 6

_u64 = np.uint64


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, offsets = hash_words(texts)
    own = (words[a:b] for a, b in zip(offsets, offsets[1:]))
    return [np.unique(combine(w, min(width, len(w)))) if len(w) else w for w in own]


def set_id(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(mix(shingles ^ _u64(0x5DEECE66D)).sum(keepdims=True) + _u64(len(shingles))).view(np.int64)[0])


def _size_classes() -> np.ndarray:
    """Upper bounds of the set sizes that are cut into the same number of parts."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 8 // 5))
    return np.array(bounds)


CLASSES = _size_classes()


def part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that different sets of ``percent`` similarity or more share, and how many at least.

    Two sets of a and b members differ in at most (a + b)(100 - p) / (100 + p)
    of them.  Cut into more parts than that, they agree on the rest.  A pair is cut
    by the size class of its larger set, so a set is also cut for the larger sets
    that it can be similar to.  The second array holds a number for each class:
    the least number of shared keys, shifted left, and the class.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    differ = lambda total: total * (100 - percent) // (100 + percent)
    largest = n * 100 // percent
    keys, needs = [], []
    for j in range(int(np.searchsorted(CLASSES, n)), int(np.searchsorted(CLASSES, largest)) + 1):
        bound = int(CLASSES[j])
        parts = differ(2 * bound) + 1
        parts += -(-parts // 12) if parts > 1 else 0
        part = ((shingles >> _u64(32)) * _u64(parts) >> _u64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        seed = mix(_u64(j * 1_000_003) + part[first].astype(np.uint64))
        own = [mix(np.add.reduceat(mix(shingles), first) ^ seed)]
        # Two sets also agree on a part that is empty in both.  That matters only
        # where so many are empty that all agreement could lie in them.
        agreed, empty = parts - differ(n + min(bound, largest)), parts - len(first)
        if empty >= agreed:
            places = np.setdiff1d(np.arange(parts), part[first]).astype(np.uint64)
            own.append(mix(mix(_u64(j * 1_000_003) + places) + _u64(1)))
        marks = _u64((1 << CLASS_BITS) - 1)
        keys += [k & ~marks | _u64(j) & marks for k in own]
        needs.append(max(1, agreed - empty) << CLASS_BITS | j & int(marks))
    return np.concatenate(keys).view(np.int64), np.array(needs, np.int64)


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select("key", "set_id").repartition("key").sortWithinPartitions("key")


def _repeated(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key stands in other rows too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the next batch; ``matched`` tells whether it equals the one before.
        key, sets, matched = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in batches:
            if not len(batch):
                continue
            key = np.concatenate([key[-1:], batch.column(0).to_numpy()])
            sets = np.concatenate([sets[-1:], batch.column(1).to_numpy()])
            same = key[1:] == key[:-1]
            before = np.concatenate([[matched], same])
            keep = np.flatnonzero(before[:-1] | same)
            yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(sets[keep])], names=["key", "set_id"])
            matched = bool(before[-1])
        if matched:
            yield pa.RecordBatch.from_arrays([pa.array(key[-1:]), pa.array(sets[-1:])], names=["key", "set_id"])

    return _by_key(keyed).mapInArrow(run, "key bigint, set_id bigint")


def _rarest(repeated: DataFrame, needs: DataFrame) -> DataFrame:
    """The rarest keys of each set that any similar set must share one of."""
    holders = repeated.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    size_class = F.col("key").bitwiseAND((1 << CLASS_BITS) - 1)
    counted = repeated.join(holders, "key").withColumn("size_class", size_class).join(needs, ["set_id", "size_class"])
    own = Window.partitionBy("set_id", "size_class")
    placed = counted.withColumn("place", F.row_number().over(own.orderBy("holders", "key"))).withColumn("keys", F.count(F.lit(1)).over(own))
    return placed.where("place <= keys - need + 1")


def _neighbours(keyed: DataFrame) -> DataFrame:
    """Edges between sets that follow each other under one key, once each task has sorted its keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_set = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([last_key, batch.column(0).to_numpy()])
            sets = np.concatenate([last_set, batch.column(1).to_numpy()])
            at = np.flatnonzero((key[1:] == key[:-1]) & (sets[1:] != sets[:-1]))
            pairs = np.unique(np.sort(np.stack([sets[at], sets[at + 1]]), axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])
            last_key, last_set = key[-1:], sets[-1:]

    return _by_key(keyed).mapInArrow(run, "a bigint, b bigint")


def _links(grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect the similar sets of every block or pair of blocks."""

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        ids = table.column("set_id").to_numpy()
        sets = shingle_sets(table.column("text").to_pylist(), width)
        # Where an id stands for several rows, only the one with this set counts.
        right = [i for i, s in enumerate(sets) if set_id(s) == ids[i]]
        side = (table.column("own").to_numpy() == table.column("high").to_numpy())[right].astype(int)
        own = ids[right]
        group = similar_groups([sets[i] for i in right], side, percent) if right else np.zeros(0, np.int64)
        first = np.unique(group, return_index=True)[1]
        head = np.zeros(len(own), np.int64)
        head[group[first]] = first
        return pa.RecordBatch.from_arrays([pa.array(own[head[group]] if len(own) else own), pa.array(own)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("component", "low", "high")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and tuple(keys[start]) != last:
                    yield compare(held)
                    held = []
                last = tuple(keys[start])
                held.append(batch.slice(start, end - start))
        if held:
            yield compare(held)

    group = ("component", "low", "high")
    return grouped.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a bigint, b bigint")


def link_documents(
    documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The link group of every document: ``<id>, n_shingles, component_id``.

    Words are stretches without ASCII white space, A-Z folded.  A document's set
    holds its distinct shingles of ``width`` words; shorter texts are one
    shingle.  Documents whose sets have a Jaccard similarity of ``percent`` or
    more are linked, and ``component_id`` is the smallest id reachable over
    links.  Texts without words (null, empty) have 0 shingles and no links.
    Repeated rows stay, with the same group.  Rows without an id can be linked
    only through an equal set.  Other columns are ignored.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def describe(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts.to_pylist(), width)
        keys, needs = zip(*(part_keys(s, percent) for s in sets))
        lists = lambda own: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(k) for k in own])]), pa.int32()), pa.array(np.concatenate(own)))
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()), lists(keys), lists(needs)]

    folder = run_folder(spark, "shingle-sets")
    described = append_columns(source, "text", "n_shingles bigint, set_id bigint, keys array<bigint>, needs array<bigint>", describe)
    described.drop("text").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    filled = sets.where("n_shingles > 0").groupBy("set_id")
    _repeated(filled.agg(F.first("keys").alias("keys")).select(F.explode("keys").alias("key"), "set_id")).write.parquet(f"{folder}/repeated")
    needs = filled.agg(F.first("needs").alias("needs")).select("set_id", F.explode("needs").alias("need"))
    needs = needs.select("set_id", F.col("need").bitwiseAND((1 << CLASS_BITS) - 1).alias("size_class"), F.shiftright("need", CLASS_BITS).alias("need"))
    near = connected_components(_neighbours(_rarest(spark.read.parquet(f"{folder}/repeated"), needs)))

    # Deal large candidate groups out in blocks: every two blocks meet in one task.
    firsts = filled.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    sized = near.join(firsts, F.col("id") == F.col("set_id")).select("component", "set_id", "doc_id", "n_shingles")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    dealt = sized.join(blocks, "component").select("doc_id", "set_id", "component", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("own"), "blocks")
    texts = source.join(dealt, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = texts.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "set_id", "text")
    linked = connected_components(_links(paired, width, percent))

    member = sets.join(linked.withColumnRenamed("id", "set_id"), "set_id", "left")
    member = member.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    smallest = member.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    alone = F.col("n_shingles") == 0
    return member.join(smallest, "component", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def document_links(spark: SparkSession, tables_dir: str, width: int = 4, percent: int = 85) -> DataFrame:
    """Link groups of all documents by shingles of four words: ``doc_id, n_shingles, component_id``."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return link_documents(documents, width, percent)
