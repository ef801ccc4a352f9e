"""Language identification with a byte-level convolutional network.

Texts are cut into windows of a fixed number of UTF-8 bytes.  Each byte is
embedded, filters of several widths slide over the window, each filter's
maximum is kept, and a softmax layer turns the maxima into a probability per
language.  A text's language is the one with the highest mean probability over
all its windows.  The network is trained here, in numpy, on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.adam import Adam
from tally.llm.column_maps import append_columns
from tally.llm.toxicity import fold
from tally.sources.tables import table_path

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
# The training sample: at most so many texts of each language, and windows of each text.
MAX_TEXTS = 1_500
MAX_WINDOWS = 8

UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def windows(text: str | None) -> np.ndarray:
    """The text's bytes as rows of ``WINDOW``; the last row ends in zero bytes."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    rows = -(-len(data) // WINDOW)
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(data)] = data
    return out.reshape(rows, WINDOW)


class ByteNetwork:
    """Parameters and passes of the network; ``languages`` names its outputs."""

    def __init__(self, languages: list[str], seed: int = 1):
        self.languages = languages
        rng = np.random.default_rng(seed)
        n = len(WIDTHS) * FILTERS
        # Filters of every width share one matrix; places beyond a filter's width stay zero.
        self.mask = np.zeros((max(WIDTHS) * EMBEDDING, n), np.float32)
        for i, width in enumerate(WIDTHS):
            self.mask[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
        self.params = {
            "embed": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": (rng.normal(0, 0.3, self.mask.shape) * self.mask).astype(np.float32),
            "bias": np.zeros(n, np.float32),
            "out": rng.normal(0, 0.3, (n, len(languages))).astype(np.float32),
            "out_bias": np.zeros(len(languages), np.float32),
        }

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probabilities per window, and what the backward pass needs."""
        p = self.params
        rows, width = len(x), max(WIDTHS)
        embedded = p["embed"][np.pad(x, ((0, 0), (0, width - 1)))].reshape(rows, -1)
        steps = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
        steps = steps.reshape(rows * WINDOW, -1)
        signal = (steps @ p["filters"]).reshape(rows, WINDOW, -1)
        best = signal.max(axis=1) + p["bias"]
        pooled = np.maximum(best, 0)
        logits = pooled @ p["out"] + p["out_bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), (steps, signal, pooled)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy against class numbers ``y``."""
        p = self.params
        rows, width = len(x), max(WIDTHS)
        prob, (steps, signal, pooled) = self.forward(x)
        slope = prob.copy()
        slope[np.arange(rows), y] -= 1
        slope /= rows
        back = (slope @ p["out"].T) * (pooled > 0)
        # Only the place of each filter's maximum passes its gradient on.
        place = signal.argmax(axis=1) + np.arange(rows)[:, None] * WINDOW
        taken = steps[place]
        filters = np.einsum("rf,rfd->df", back, taken) * self.mask
        flow = (back[:, :, None] * p["filters"].T[None]).reshape(-1, width, EMBEDDING)
        padded = np.pad(x, ((0, 0), (0, width - 1)))
        start = (place % WINDOW)[:, :, None] + np.arange(width)
        byte = np.take_along_axis(padded, start.reshape(rows, -1), axis=1).ravel()
        embed = np.zeros_like(p["embed"])
        np.add.at(embed, byte, flow.reshape(-1, EMBEDDING))
        return {"embed": embed, "filters": filters, "bias": back.sum(0), "out": pooled.T @ slope, "out_bias": slope.sum(0)}

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and mean probability of every text, over all its windows.

        A text without a letter, or null, is ``und`` with score 0.
        """
        parts = [windows(t if has_letter(t) else None) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        total = np.zeros((len(texts), len(self.languages)))
        if len(owner) and self.languages:
            rows = np.concatenate(parts)
            filled = (rows != 0).sum(axis=1) + 1e-6
            for at in range(0, len(rows), 64):  # small blocks stay in the processor's cache
                prob, _ = self.forward(rows[at : at + 64])
                np.add.at(total, owner[at : at + 64], prob * filled[at : at + 64, None])
        mass = total.sum(axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), mass * 0.0
        best = total.argmax(axis=1)
        score = np.where(mass > 0, total.max(axis=1) / np.maximum(mass, 1e-9), 0.0)
        return [self.languages[b] if m > 0 else UNKNOWN for b, m in zip(best, mass)], np.clip(score, 0, 1)


def train(labelled: Iterable[tuple[str, str]], epochs: int = 8, batch: int = 128, seed: int = 1) -> ByteNetwork:
    """Fit a network to pairs of text and language.

    Each text gives up to ``MAX_WINDOWS`` windows, drawn from its whole length;
    texts without a letter give none.
    """
    rng = np.random.default_rng(seed)
    rows, languages = [], []
    for text, language in labelled:
        if has_letter(text):
            own = windows(text)
            if len(own) > MAX_WINDOWS:
                own = own[rng.choice(len(own), MAX_WINDOWS, replace=False)]
            rows.append(own)
            languages += [language] * len(own)
    names = sorted(set(languages))
    network = ByteNetwork(names, seed)
    if not names:
        return network
    x, y = np.concatenate(rows), np.searchsorted(names, languages)
    adam = Adam(network.params, 0.004)
    for _ in range(max(epochs, 500 * batch // len(x))):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            take = order[at : at + batch]
            adam.step(network.gradients(x[take], y[take]))
    return network


def learn(documents: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork:
    """Train on at most ``MAX_TEXTS`` texts of each language among the ``usable`` rows.

    The sample is chosen by a hash of the id, so it doesn't depend on how the
    rows are partitioned.
    """
    known = documents.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    ids = known.select(id_col, lang_col).distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= MAX_TEXTS)
    # The sample is bounded for each language, so it fits a broadcast.
    sample = known.join(F.broadcast(ids.select(id_col, lang_col)), [id_col, lang_col], "left_semi")
    return train(sample.select(text_col, lang_col).toLocalIterator())


def identify_language(documents: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), read from whole texts."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def compute(texts: pa.Array) -> list[pa.Array]:
        names, score = shared.value.classify(texts.to_pylist())
        return [pa.array(names, pa.string()), pa.array(score, pa.float64())]

    return append_columns(documents, text_col, "lang_pred string, score double", compute)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; one part in four is held out of training.

    ``doc_id, held_out, lang_pred, score``.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    network = learn(documents, fold("doc_id", 4) != 2)
    found = identify_language(documents.select("doc_id", "text"), network)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
