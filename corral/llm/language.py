"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the largest response of each
filter goes through a softmax layer. The network is trained with numpy on windows of
labelled texts and applied to all windows of every text, whose probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corral.llm.fingerprints import pieces, text_bytes

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
EMBEDDING = 4
# Training reads at most this many texts of each language, and windows of each text.
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 8
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


class Network(NamedTuple):
    languages: list[str]
    bytes: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # max(WIDTHS) * EMBEDDING x all filters; a narrower filter is 0 at the end
    bias: np.ndarray
    weights: np.ndarray  # all filters x languages
    offset: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """For each place of each window the embedded bytes that the filters see there."""
        view = np.lib.stride_tricks.sliding_window_view(self.bytes[windows], max(WIDTHS), axis=1)
        return view.transpose(0, 1, 3, 2).reshape(len(windows), -1, max(WIDTHS) * EMBEDDING)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        patches = self.patches(windows)
        responses = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(len(windows), -1, len(self.bias))
        return _softmax(np.maximum(responses.max(axis=1) + self.bias, 0) @ self.weights + self.offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as rows of WINDOW bytes, filled up with spaces, and each row's text."""
    data, ends = text_bytes(texts)
    counts = -(-np.diff(ends) // WINDOW)
    text = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (ends[text] + within * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < ends[text + 1][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 32) if len(text) else np.empty((0, WINDOW), np.uint8), text


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12) -> Network:
    """Fit a network to windows and the index of each one's language with Adam."""
    rng, widest, n = np.random.default_rng(7), max(WIDTHS), FILTERS * len(WIDTHS)
    seen = np.repeat(np.repeat(np.array(WIDTHS), FILTERS)[None] > np.arange(widest)[:, None], EMBEDDING, axis=0)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    values = [normal(256, EMBEDDING), normal(widest * EMBEDDING, n) * seen, normal(n) * 0, normal(n, len(languages)), normal(len(languages)) * 0]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            net = Network(languages, *values)
            patches = net.patches(windows[rows])
            responses = patches @ net.filters
            best = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            error = _softmax(active @ net.weights + net.offset)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (pooled > 0)
            chosen = np.take_along_axis(patches, best[:, :, None], axis=1)  # what each filter responded to most
            to_patches = (back[:, :, None] * net.filters.T).reshape(len(rows), n, widest, EMBEDDING)
            to_bytes = np.zeros_like(net.bytes)
            byte = np.take_along_axis(windows[rows], (best[:, :, None] + np.arange(widest)).reshape(len(rows), -1), axis=1)
            np.add.at(to_bytes, byte.ravel(), to_patches.reshape(-1, EMBEDDING))
            slopes = [to_bytes, np.einsum("bf,bfk->kf", back, chosen) * seen, back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(languages, *values)


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for b in batches for piece in pieces(b)):
        windows, text = cut_windows(batch["text"])
        order = np.random.default_rng(len(windows)).permutation(len(windows))
        taken = order[np.argsort(text[order], kind="stable")]
        place = np.arange(len(taken)) - np.searchsorted(text[taken], text[taken])
        taken = taken[place < WINDOWS_PER_TEXT]
        yield pa.RecordBatch.from_arrays(
            [batch["lang"].take(pa.array(text[taken])), pa.array([w.tobytes() for w in windows[taken]], pa.binary())],
            names=["lang", "window"],
        )


def learn_languages(labelled: DataFrame) -> Network:
    """Train on ``labelled`` (text, lang); rows without either are left out.

    TEXTS_PER_LANGUAGE texts of each language, chosen by a hash, and WINDOWS_PER_TEXT random
    windows of each bound what reaches the driver.
    """
    known = labelled.where("lang is not null and text is not null and text != ''").select("lang", "text")
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    sample = known.withColumn("rank", F.row_number().over(chosen)).where(F.col("rank") <= TEXTS_PER_LANGUAGE)
    rows = sample.select("lang", "text").mapInArrow(_sampled_windows, "lang string, window binary").toArrow().sort_by([("lang", "ascending"), ("window", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    windows = np.frombuffer(b"".join(rows["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, rows["lang"].to_pylist()), languages)


def predict_languages(docs: DataFrame, network: Network) -> DataFrame:
    """Add lang_pred and score (which replace columns of these names) for the whole of each text.

    The score is the mean probability of the language over the text's windows. A text that is
    NULL or has no letter is "und" with score 0, as is every text if no language was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for b in batches for piece in pieces(b)):
            windows, text = cut_windows(batch["text"])
            total = np.zeros((len(batch), max(1, len(network.languages))))
            for i in range(0, len(windows) if network.languages else 0, 64):
                np.add.at(total, text[i : i + 64], network.probabilities(windows[i : i + 64]))
            mean = total / np.maximum(np.bincount(text, minlength=len(batch)), 1)[:, None]
            known = [bool(network.languages and t and _LETTER.search(t)) for t in batch["text"].to_pylist()]
            best = mean.argmax(axis=1)
            labels = [network.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores = np.where(known, np.clip(mean.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(labels, pa.string()), pa.array(scores)], names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"
    columns = [f"row.`{c}`" for c in docs.columns if c not in ("lang_pred", "score")]
    return rows.mapInArrow(run, schema).select(*columns, "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), network).drop("text")
