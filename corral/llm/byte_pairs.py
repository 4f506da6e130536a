"""Byte-pair encoding and decoding with an index of pair occurrences.

The distinct words of a batch are laid out in one sequence, and every pair of neighbouring
symbols is mapped to all its positions. Merge ranks are then applied in ascending order,
each at all its positions at once, and the lists of the pairs this makes are updated. Texts
are put together from encoded words, which each worker remembers up to a bound.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.llm.text import sha256_of_list

# How byte-level vocabularies of this kind split a text into words.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORDS_REMEMBERED = 400_000
# Two symbols in one integer: the left one is shifted by this many bits.
_PAIR_SHIFT = 32


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairEncoder:
    """Encoder for a byte-level vocabulary given as the text of a tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocabulary = spec["model"]["vocab"]
        self._byte_ids = [vocabulary[c] for c in byte_characters()]
        self._merges: dict[int, tuple[int, int]] = {}  # pair: its rank and the symbol it becomes
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self._merges[vocabulary[left] << _PAIR_SHIFT | vocabulary[right]] = rank, vocabulary[left + right]
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self._split = regex.compile("|".join(map(regex.escape, self._special))) if self._special else None
        self._known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if self._split is None or not self._split.search(text):
            return WORD.findall(text)
        words, begin = [], 0
        for special in self._split.finditer(text):
            words += [*WORD.findall(text[begin : special.start()]), special[0]]
            begin = special.end()
        return words + WORD.findall(text[begin:])

    def _encode_words(self, words: list[str]) -> None:
        """Encode distinct words together and remember their ids as packed 32-bit integers."""
        symbols, ends = [], []
        for word in words:
            symbols += map(self._byte_ids.__getitem__, word.encode())
            ends.append(len(symbols))
            symbols.append(-1)  # no pair crosses it
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        neighbours = np.array(symbols, np.int64)
        pairs = neighbours[:-1] << _PAIR_SHIFT | neighbours[1:]
        order = np.argsort(pairs, kind="stable")
        found, first = np.unique(pairs[order], return_index=True)
        stops = [*first[1:].tolist(), len(order)]
        merges, places = self._merges, {}
        for pair, start, stop in zip(found.tolist(), first.tolist(), stops):
            if pair in merges:
                places[pair] = order[start:stop].tolist()
        active = [(*merges[pair], pair) for pair in places]
        heapq.heapify(active)
        while active:
            _, merged, pair = heapq.heappop(active)
            one, two = pair >> _PAIR_SHIFT, pair & (1 << _PAIR_SHIFT) - 1
            for i in sorted(places.pop(pair)):
                j = after[i]
                if symbols[i] != one or symbols[j] != two:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = merged, -2
                left, right = before[i], after[j]
                after[i], before[right] = right, i
                # Before the first symbol stands, as index -1, the last one, which ends a word.
                for place, new in (left, symbols[left] << _PAIR_SHIFT | merged), (i, merged << _PAIR_SHIFT | symbols[right]):
                    if new in places:
                        places[new].append(place)
                    elif new in merges:
                        places[new] = [place]
                        heapq.heappush(active, (*merges[new], new))
        ids = np.array(symbols, np.int32)
        left_over = ids >= 0
        packed, begin = ids[left_over].tobytes(), 0
        for word, end in zip(words, (4 * np.cumsum(left_over)[ends]).tolist()):
            self._known[word] = packed[begin:end]
            begin = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed as 32-bit integers; none for None."""
        split = [self._words(t) if t else [] for t in texts]
        if len(self._known) > WORDS_REMEMBERED:
            self._known.clear()
        self._known |= {content: np.int32(i).tobytes() for content, i in self._special.items()}
        new = set().union(*split).difference(self._known)
        if new:
            self._encode_words(list(new))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PairEncoder:
    return PairEncoder(tokenizer)


@lru_cache(maxsize=1)
def _token_bytes(tokenizer: str) -> dict[int, bytes]:
    """The bytes of each token; a special token stands for its own name."""
    spec, byte_of = json.loads(tokenizer), {c: b for b, c in enumerate(byte_characters())}
    special = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", ())}
    return {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in special} | special


def _slices(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, len(batch), rows))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``ids`` (array<int>), the token ids of the whole text; none for a NULL or empty one.

    ``tokenizer`` is the content of a byte-level tokenizer file. Strings of its special
    tokens become those tokens. A column named ids is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in (piece for b in batches for piece in _slices(b)):
            packed = encoder.encode(pc.struct_field(batch["row"], "text").to_pylist())
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch["row"], ids], names=["row", "ids"])

    rows = docs.select(F.struct("*").alias("row"))
    encoded = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")
    return encoded.select(*[f"row.`{c}`" for c in docs.columns if c != "ids"], "ids")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, special tokens included; empty for NULL ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(tokenizer).__getitem__
        for batch in (piece for b in batches for piece in _slices(b)):
            ids = pc.fill_null(pc.struct_field(batch["row"], "ids"), [])
            ends = np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)).tolist()
            tokens = list(map(token, ids.flatten().to_numpy().tolist()))
            texts = [b"".join(tokens[i:j]).decode(errors="replace") for i, j in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "decoded"])

    rows = encoded.select(F.struct("*").alias("row"))
    decoded = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, decoded string")
    return decoded.select(*[f"row.`{c}`" for c in encoded.columns if c != "decoded"], "decoded")


def round_trip_digests(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    tokenizer = Path(tokenizer_dir, "byte_bpe_50k.json").read_text()
    both = decode(encode(docs.select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_of_list(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
