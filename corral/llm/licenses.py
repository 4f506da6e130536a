"""License scan: find known license notices in documents.

MinHash bands over overlapping windows of five-word shingles retrieve the notices a document
may hold. A notice's own windows are taken at every place.

* Long notices have windows of 16 shingles, in a document one at every eighth place. A window
  inside a whole copy equals one of the notice's and all four bands agree; a window of which a
  quarter differs still agrees in one of them with a probability of 98 %.
* Shorter notices have the longest window of 8, 4, 2 or 1 shingles that any copy with four fifths
  of them must hold unchanged. Documents have such windows at every place, so one band always
  agrees. A notice of fewer than five words is one shingle of its own length, and its least hash.

The shingles that a notice shares with the words around are then counted exactly. All of it
is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.llm.text import PUNCTUATION, bind, words

SHINGLE = 5
WINDOW, STEP = 16, 8  # shingles
BANDS = 4
SHORT_WINDOWS = (1, 2, 4, 8)  # shingles
LEAST_SHARED = 0.8

# Notices by which texts and source files state their license.
NOTICES = {
    "All-rights-reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0-or-later": "it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3 of the License, or (at your option) any later version",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# Tags of source files. One that others begin with, as GPL-3.0 does GPL-3.0-or-later, is found in those too.
_TAGGED = (
    "AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause CC-BY-4.0 CC-BY-NC-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 "
    "GPL-2.0-or-later GPL-3.0 GPL-3.0-or-later ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense"
)
NOTICES |= {f"{name}-tag": f"SPDX-License-Identifier: {name}" for name in _TAGGED.split()}


def _word_hashes(text: Column) -> Column:
    """A fingerprint for every word, letter case ignored."""
    return F.transform(words(text, PUNCTUATION), lambda w: F.xxhash64(F.lower(w)))


def _short_shingles(hashes: Column, n: int) -> Column:
    """A fingerprint for every n consecutive words, n being less than five."""
    all_ = F.transform(hashes, lambda h, i: F.xxhash64(F.lit(n), h, *[F.get(hashes, i + k) for k in range(1, n)]))
    return F.slice(all_, F.lit(1), F.greatest(F.size(hashes) - (n - 1), F.lit(0)))


def _is_one_of(keys: list[int]):
    return lambda key: key.isin(keys)


def _shingles(hashes: Column) -> Column:
    """A fingerprint for every five consecutive words."""

    def widen(by: int):
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + by)))

    def five(hashes: Column) -> Column:
        four = bind(bind(hashes, widen(1)), widen(2))
        all_ = F.transform(four, lambda h, i: F.xxhash64(h, F.get(hashes, i + 4)))
        return F.slice(all_, F.lit(1), F.greatest(F.size(hashes) - (SHINGLE - 1), F.lit(0)))

    return bind(hashes, five)


def _min_hashes(shingles: Column, band: int, step: int) -> Column:
    """The least hash of each full window, a window starting every ``step`` shingles."""
    blocks = F.greatest(F.floor((F.size(shingles) - WINDOW) / step) + 1, F.lit(0)).cast("int")
    hashes = F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band)))
    return bind(
        hashes,
        lambda h: F.transform(
            F.slice(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0))), F.lit(1), blocks),
            lambda i: F.array_min(F.slice(h, i * step + 1, WINDOW)),
        ),
    )


def _with_short_windows(texts: DataFrame, sizes: Sequence[int] = SHORT_WINDOWS) -> DataFrame:
    """Add ``w1``, ``w2``, ...: the least hash of the window that starts at each shingle, from two of half the size."""
    texts = texts.withColumn("w1", F.transform("shingles", lambda s: F.xxhash64(s, F.lit(0))))
    for size in sizes[1:]:
        half = size // 2
        texts = texts.withColumn(f"w{size}", F.transform(f"w{half}", lambda h, i: F.least(h, F.get(f"w{half}", i + half))))
    return texts


def _notice_keys(notices: DataFrame, least_shared: float) -> DataFrame:
    """Each notice's shingles with the keys that retrieve it and the place each key stands for.

    ``window`` is the size of the windows behind the keys, 0 for a notice of fewer than five words.
    """
    hashes, shingles = F.col("words"), _shingles(F.col("words"))
    for n in range(1, SHINGLE):
        shingles = F.when(F.size(hashes) == n, _short_shingles(hashes, n)).otherwise(shingles)
    read = notices.select("license", _word_hashes(F.col("text")).alias("words"))
    read = read.select("license", F.least(F.size(hashes), F.lit(SHINGLE)).alias("width"), shingles.alias("shingles")).where(F.size("shingles") > 0)
    size = F.size("shingles")
    at = lambda keys: F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("offset")))
    window, keys = F.lit(1), at(F.col("w1"))
    for w in SHORT_WINDOWS[1:]:
        fits = F.ceil(size * least_shared) >= w
        window, keys = F.when(fits, w).otherwise(window), F.when(fits, at(F.slice(f"w{w}", F.lit(1), F.greatest(size - (w - 1), F.lit(0))))).otherwise(keys)
    long, few_words = size >= WINDOW + STEP - 1, F.col("width") < SHINGLE
    bands = F.concat(*[at(_min_hashes(F.col("shingles"), band, 1)) for band in range(BANDS)])
    window = F.when(few_words, 0).when(long, WINDOW).otherwise(window)
    keys = F.when(few_words, at(F.col("shingles"))).when(long, bands).otherwise(keys)
    columns = ["license", F.col("shingles").alias("notice"), "width"]
    return _with_short_windows(read).select(*columns, window.alias("window"), F.explode(keys).alias("k")).select("license", "notice", "width", "window", "k.*")


def find_notices(docs: DataFrame, notices: DataFrame, least_shared: float = LEAST_SHARED) -> DataFrame:
    """(doc_id, license, shared) for every document that holds a notice.

    ``notices`` (license, text) is a reference list that fits on the driver. shared is the
    largest part of a notice's distinct shingles found in one place, ``least_shared`` or more;
    a notice of fewer than five words is found whole or not at all. NULL texts hold none.
    """
    listed = _notice_keys(notices, least_shared).distinct().collect()
    known = docs.sparkSession.createDataFrame(listed, "license string, notice array<bigint>, width int, window int, key bigint, offset int")
    longest = max((len(r.notice) for r in listed), default=0)
    wanted = {window: sorted({r.key for r in listed if r.window == window}) for window in {r.window for r in listed}}
    shingles = F.col("shingles")

    def hits(keys: Column, window: int, step: int) -> Column:
        def hit(key: Column, i: Column) -> Column:
            first = F.greatest(i * step - 2 * longest, F.lit(0))
            around = F.slice(shingles, first + 1, F.lit(4 * longest))
            return F.struct(key.alias("key"), (i * step - first).alias("at"), around.alias("around"))

        return F.array_compact(F.transform(keys, lambda k, i: F.when(k.isin(wanted[window]), hit(k, i))))

    short = [w for w in SHORT_WINDOWS if w in wanted]
    found = [hits(F.col(f"w{w}"), w, 1) for w in short]
    if WINDOW in wanted:
        found += [hits(_min_hashes(shingles, band, STEP), WINDOW, STEP) for band in range(BANDS)]
    for n in sorted({r.width for r in listed} - {SHINGLE}):
        short_keys = [r.key for r in listed if r.width == n]
        whole = F.filter(_short_shingles(F.col("words"), n), _is_one_of(short_keys))
        found.append(F.transform(whole, lambda k: F.struct(k.alias("key"), F.lit(0).alias("at"), F.array(k).alias("around"))))
    if not found:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("shared")).limit(0)
    read = docs.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    read = read.select("doc_id", "words", _shingles(F.col("words")).alias("shingles"))
    if short:
        read = _with_short_windows(read, [w for w in SHORT_WINDOWS if w <= max(short)])
    places = read.select("doc_id", F.explode(F.concat(*found)).alias("hit"))
    # A copy may have a few words more than the notice.
    size = F.size("notice")
    first = F.greatest(F.col("at") - F.col("offset") - F.floor(size / 4).cast("int"), F.lit(0))
    region = F.slice("around", first + 1, size + 2 * F.floor(size / 4).cast("int"))
    shared = F.size(F.array_intersect("notice", region)) / F.size(F.array_distinct("notice"))
    return (
        places.select("doc_id", "hit.*")
        .join(F.broadcast(known), "key")
        .select("doc_id", "license", shared.alias("shared"))
        .where(F.col("shared") >= least_shared)
        .groupBy("doc_id", "license")
        .agg(F.max("shared").alias("shared"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices that each document holds."""
    notices = spark.createDataFrame(list(NOTICES.items()), "license string, text string")
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"), notices)
