"""Write each micro-batch's word counts through a caller-supplied store client.

Per micro-batch and partition, one client is opened, the partition's rows
are written, and the client is closed - one connection per partition, not
per row.  ``client_factory(batch_id, partition_id)`` returns an object with
``write(batch_time_ms, word, cnt)`` and ``close()``, and optionally
``discard()``, which is called instead of ``close()`` after an error.  The
factory is pickled to the executors.  Because replays repeat the batch id, a client that keys its
writes by ``(batch_id, partition_id)`` makes the sink idempotent.

``JsonLinesClient`` is a small client for shared file systems, writing one
JSON-lines file per batch and partition.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.tokens import space_tokens

# Partition functions run in Python tasks; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class JsonLinesClient:
    """Store client writing ``<folder>/batch_id=<b>/part-<p>.jsonl`` (replaced on replay).

    ``folder`` is a path or URI that all executors share; a scheme that can't be
    opened raises an error.  Each attempt writes its own hidden temporary file and
    moves it into place on ``close``, so neither a failed nor a second attempt
    leaves rows among the results.
    """

    def __init__(self, folder: str, batch_id: int, partition_id: int):
        self._files, root = FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))
        target = f"{root}/batch_id={batch_id}"
        self._files.create_dir(target)
        self.path = f"{target}/part-{partition_id:05d}.jsonl"
        self._attempt = f"{target}/.part-{partition_id:05d}-{uuid.uuid4().hex}.jsonl.tmp"
        self._out = self._files.open_output_stream(self._attempt)

    def write(self, batch_time_ms: int, word: str, cnt: int) -> None:
        line = json.dumps({"batch_time_ms": batch_time_ms, "word": word, "cnt": cnt}, ensure_ascii=False)
        self._out.write(f"{line}\n".encode())

    def close(self) -> None:
        self._out.close()
        self._files.move(self._attempt, self.path)

    def discard(self) -> None:
        """Give up this attempt and its file."""
        self._out.close()
        self._files.delete_file(self._attempt)


def json_lines_factory(folder: str) -> Callable[[int, int], JsonLinesClient]:
    """A client factory for ``JsonLinesClient`` under ``folder``."""

    def make(batch_id: int, partition_id: int) -> JsonLinesClient:
        return JsonLinesClient(folder, batch_id, partition_id)

    return make


def write_partitions(counts: DataFrame, batch_id: int, client_factory: Callable) -> None:
    """Write ``batch_time_ms, word, cnt`` rows through one client per partition."""

    def write_partition(rows) -> None:
        client = client_factory(batch_id, TaskContext.get().partitionId())
        try:
            for r in rows:
                client.write(r["batch_time_ms"], r["word"], r["cnt"])
        except BaseException:
            getattr(client, "discard", client.close)()
            raise
        client.close()

    counts.foreachPartition(write_partition)


def start_partition_writer(
    stream: DataFrame,
    client_factory: Callable,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream writing per-minute word counts through ``client_factory``."""
    from tally.streaming.history import batch_lines
    from tally.streaming.writes import start_query

    def write(micro: DataFrame, batch_id: int) -> None:
        tokens = micro.select("batch_time_ms", F.explode(space_tokens(F.col("value"))).alias("word"))
        counts = tokens.groupBy("batch_time_ms", "word").agg(F.count(F.lit(1)).alias("cnt"))
        write_partitions(counts, batch_id, client_factory)

    writer = batch_lines(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), stream.sparkSession, partitions)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by ``JsonLinesClient``: ``batch_time_ms, word, cnt, batch_id``."""
    return spark.read.schema("batch_time_ms BIGINT, word STRING, cnt BIGINT, batch_id BIGINT").json(folder)
