"""Substring dedup: remove passages of whole words that occur more than once in a corpus.

Windows are found level by level. On the first level stand stretches of about nine words: of
each full window, the stretch with the smallest fingerprint, which depends on its words alone,
so equal windows are found by equal stretches. Only windows whose stretch occurs twice go on
to the next level, where stretches are twice as long, until no window is left or the stretch
is the whole window. Where all that surrounds a stretch recurs too, its windows are settled at
once, however many copies there are; one of the copies then stands for all on the next level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.llm.fingerprints import Stretches, Words, pieces
from corral.operators.joins import join_lookup
from corral.session import cut_lineage

WINDOW = 35
SHORTEST = 8  # words of a stretch on the first level, at least


def levels(window: int) -> list[int]:
    """Lengths of stretches, each at most twice the one before, up to the window."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _runs(window: int, length: int):
    """Runs of consecutive windows with the same stretch: its fingerprint, that of all words of the run, and their place.

    Takes the windows that lie in the word ranges ``open`` of a text, or all of them if that is NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for b in batches for piece in pieces(b)):
            words = Words(batch["text"])
            stretches, n = Stretches(words.hashes), len(words.hashes)
            start = seed = np.empty(0, np.uint64)
            if n >= window:
                begin = np.arange(n - length + 1)
                hashes = stretches.of(begin, begin + length)
                least = _least(hashes, window - length + 1)
                # The next window has another stretch if it lacks this one's, which may recur further on.
                leaves = hashes[: len(least)] == least
                start = np.concatenate([np.empty(0, np.int64), *_open_windows(words.first, batch["open"], window)])
                seed = least[start]
            if not len(start):
                continue
            new = np.ones(len(start), bool)
            new[1:] = (start[1:] != start[:-1] + 1) | (seed[1:] != seed[:-1]) | leaves[start[:-1]]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start)) - 1
            seed, first, stop = seed[first], start[first], start[last] + window
            text = np.searchsorted(words.first, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(seed.view(np.int64)),
                    pa.array(stretches.of(first, stop).view(np.int64)),
                    batch["row_key"].take(pa.array(text)),
                    pa.array((first - words.first[text]).astype(np.int32)),
                    pa.array((stop - words.first[text]).astype(np.int32)),
                ],
                names=["seed", "around", "row_key", "start", "stop"],
            )

    return run


def _open_windows(first: np.ndarray, ranges: pa.Array, window: int) -> Iterator[np.ndarray]:
    """Where the windows begin that lie in the open ranges of each text."""
    for i, of in enumerate(ranges.to_pylist()):
        places = [(0, int(first[i + 1] - first[i]))] if of is None else sorted((r["start"], r["stop"]) for r in of)
        for start, stop in places:
            yield first[i] + np.arange(start, stop - window + 1)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, stretches in zip(batch["text"], batch["stretches"]):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for s in stretches.as_py() or ():
                keep[s["start"] : s["stop"]] = False
            n_words.append(len(words))
            n_removed.append(int(len(words) - keep.sum()))
            kept.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode())
        columns = {"text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        yield pa.RecordBatch.from_arrays([batch["row"], *columns.values()], names=["row", *columns])


def repeated_stretches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row_key, start, stop): words [start, stop) of a text that lie in repeated windows.

    ``docs`` has row_key and text. Windows are compared by 64-bit fingerprints. Rows of a stretch
    with very many copies stay where they are when they are joined, so no task has to hold them all.
    """
    open_ = docs.withColumn("open", F.lit(None).cast("array<struct<start:int,stop:int>>"))
    found = []
    for length in levels(window):
        runs = open_.mapInArrow(_runs(window, length), "seed long, around long, row_key long, start int, stop int")
        runs = cut_lineage(runs, f"{length}-word-stretches")  # so that texts are read once a level
        twice = runs.groupBy("seed").count().where("count > 1").select("seed")
        repeated = cut_lineage(join_lookup(runs, twice, "seed"), f"repeated-{length}-words")
        if length == window:
            found.append(repeated)
            break
        by_surroundings = repeated.groupBy("around").agg(
            F.min("seed").alias("seed"), F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "stop")).alias("example")
        )
        found.append(join_lookup(repeated, by_surroundings.where("copies > 1").select("around"), "around"))
        several = repeated.groupBy("seed").agg((F.min("around") != F.max("around")).alias("differ")).where("differ")
        examples = by_surroundings.join(several.select("seed"), "seed", "left_semi").select("example.*")
        ranges = cut_lineage(examples.groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("open")), "open-windows")
        if ranges.isEmpty():
            break
        open_ = docs.join(ranges, "row_key").select("row_key", "text", "open")
    places = [runs.select("row_key", "start", "stop") for runs in found]
    return reduce(DataFrame.unionByName, places)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts anywhere else.

    All copies go, the first one too; windows are judged on the texts as given. ``docs``
    needs doc_id and text. Returns its rows with the kept words joined by single spaces as
    text, and n_words and n_removed (which replace columns of these names). A NULL text has
    no words and becomes empty. Rows that repeat an id and text are copies of each other.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    stretches = repeated_stretches(keyed.select("row_key", "text"), window)
    by_row = stretches.groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("stretches"))
    rest = F.struct(*[F.col(f"row.`{c}`") for c in docs.columns if c != "text"]).alias("row")
    joined = keyed.join(by_row, "row_key", "left").select(rest, "text", "stretches")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, text string, n_words long, n_removed long"
    result = joined.mapInArrow(_remove, schema)
    columns = [f"row.`{c}`" if c != "text" else "text" for c in docs.columns if c not in ("n_words", "n_removed")]
    return result.select(*columns, "n_words", "n_removed")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
