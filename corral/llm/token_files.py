"""Token ids in binary shard files with constant-time access by document.

A shard file holds the raw ids of its documents one after another, then an index, then the
index's length. The index is a minimal perfect hash: it maps each of the shard's keys to a
slot of its own without searching; the slot has a fingerprint that tells other keys apart,
and the document's place in the payload. The keys are listed too, for reading a whole shard.
"""

from __future__ import annotations

import io
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corral.llm.fingerprints import mix
from corral.session import cut_lineage, scratch_path

END_OF_DOCUMENT = 2
WORDS_REMEMBERED = 400_000
PARTS_REMEMBERED = 600_000
MARK = "<|"  # in every special token
_SHARD = "shard int, path string, n_documents long, n_ids long"


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.

    On each level a key takes the bit that its hash names if no other key names it; the rest
    go to the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = [np.cumsum(bits) - bits for bits in levels]
        self._offsets = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, keys = [], keys.astype(np.uint64)
        while len(keys):
            places = cls._places(keys, len(levels), 2 * len(keys))
            named = np.bincount(places, minlength=2 * len(keys))
            levels.append(named == 1)
            keys = keys[named[places] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for a key that was not in the set."""
        keys, slots = keys.astype(np.uint64), np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = self._places(keys[left], level, len(bits))
            hit = bits[places]
            slots[left[hit]] = self._offsets[level] + self._before[level][places[hit]]
            left = left[~hit]
        return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0x5DEECE66D)) >> np.uint64(32)).astype(np.uint32)


def write_index(keys: list[int | None], starts: np.ndarray, lengths: np.ndarray, id_type: str) -> bytes:
    """The index of a shard. Of a key that occurs twice, the first document is found.

    Further documents of a key, and those without one, are listed beside the hash.
    """
    known = np.array([i for i, key in enumerate(keys) if key is not None], np.int64)
    distinct, first = np.unique(np.array([keys[i] for i in known], np.int64), return_index=True)
    first = known[first]
    function = PerfectHash.build(distinct)
    slots, out = function.slots(distinct), io.BytesIO()
    columns = {"fingerprint": _fingerprints(distinct), "start": starts[first], "length": lengths[first]}
    for name, column in columns.items():
        columns[name] = np.empty_like(column)
        columns[name][slots] = column
    rest = np.setdiff1d(np.arange(len(keys)), first)
    columns |= {"rest_start": starts[rest], "rest_length": lengths[rest]}
    columns |= {"rest_key": np.array([keys[i] or 0 for i in rest], np.int64), "rest_no_key": np.array([keys[i] is None for i in rest], bool)}
    levels = {f"level{i}": np.packbits(bits) for i, bits in enumerate(function.levels)}
    sizes = np.array([len(bits) for bits in function.levels], np.int64)
    np.savez(out, id_type=np.array(id_type), sizes=sizes, keys=distinct, **columns, **levels)
    return out.getvalue()


class ShardReader:
    """Reads documents of one shard file by key."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        length = int(np.frombuffer(self._file.read_at(8, size - 8), np.int64)[0])
        index = np.load(io.BytesIO(self._file.read_at(length, size - 8 - length)))
        self.keys = index["keys"]
        self._type = np.dtype(str(index["id_type"]))
        levels = [np.unpackbits(index[f"level{i}"], count=n).astype(bool) for i, n in enumerate(index["sizes"])]
        self._hash = PerfectHash(levels)
        self._columns = [index[c] for c in ("fingerprint", "start", "length")]
        self._rest = [index[f"rest_{c}"] for c in ("key", "no_key", "start", "length")]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of each key's document; -1 and 0 for keys that the shard lacks."""
        fingerprint, start, length = self._columns
        slots = self._hash.slots(keys)
        if not len(start):
            return slots, np.zeros_like(slots)
        known = (slots >= 0) & (fingerprint[slots] == _fingerprints(keys))
        return np.where(known, start[slots], -1), np.where(known, length[slots], 0)

    def documents(self, most: int = 1000) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Key, first id and number of ids of every document, up to ``most`` at a time."""
        for keys in np.array_split(self.keys, len(self.keys) // most + 1):
            yield pa.array(keys), *self.find(keys)
        keys, no_key, start, length = self._rest
        for i in range(0, len(keys), most):
            part = slice(i, i + most)
            yield pa.array(keys[part], mask=no_key[part]), start[part], length[part]

    def ids(self, start: int, length: int) -> np.ndarray:
        width = self._type.itemsize
        return np.frombuffer(self._file.read_at(length * width, start * width), self._type)


def _ascii_parts(tokenizer: str) -> regex.Pattern | None:
    """The pattern by which a byte-level tokenizer that ignores letter case cuts words; None for any other."""
    content = json.loads(tokenizer)
    changes = [step["type"] for step in (content["normalizer"] or {}).get("normalizers", ())]
    cuts = (content["pre_tokenizer"] or {}).get("pretokenizers", ())
    if changes != ["NFC", "Replace", "Lowercase"] or [cut["type"] for cut in cuts] != ["Split", "ByteLevel"]:
        return None
    split, whole_words = cuts[0], not cuts[1]["add_prefix_space"] and not cuts[1]["use_regex"]
    matches_are_parts = split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]
    marked = all(MARK in token["content"] for token in content["added_tokens"])
    return regex.compile(split["pattern"]["Regex"]) if whole_words and matches_are_parts and marked else None


class WordEncoder:
    """Encodes texts with a tokenizer that splits at white space, one distinct word at a time.

    A new word of printable ASCII is cut where the tokenizer cuts it, so that "Word," and "word"
    share the ids of "word", and only new parts go to the model, which takes such characters as
    they are. Parts outlast words, which are quickly put together again.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._parts_of = _ascii_parts(tokenizer)
        self._model, self._code = self._tokenizer.model, "H" if self.id_type == "<u2" else "I"
        self._known: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _ids_of_parts(self, word: str) -> bytes:
        """The ids of a word of ASCII letters, digits and marks, part by part."""
        ids = b""
        for part in (word,) if word.isalpha() else self._parts_of.findall(word):
            known = self._parts.get(part)
            if known is None:
                known = self._parts[part] = array(self._code, [t.id for t in self._model.tokenize(part)]).tobytes()
            ids += known
        return ids

    def _learn(self, words: list[bytes]) -> None:
        if len(self._parts) > PARTS_REMEMBERED:
            self._parts.clear()
        whole = words
        if self._parts_of is not None:
            whole = []
            for word in words:
                if word.isascii() and MARK.encode() not in word and word.decode().isprintable():
                    self._known[word] = self._ids_of_parts(word.decode().lower())
                else:
                    whole.append(word)
        for word, encoding in zip(whole, self._tokenizer.encode_batch([w.decode() for w in whole], add_special_tokens=False)):
            self._known[word] = array(self._code, encoding.ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode().split()
        if len(self._known) > WORDS_REMEMBERED:
            self._known.clear()
        if new := list(set(words).difference(self._known)):
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id bigint, text) to shard files in ``folder``, in order of doc_id.

    ``tokenizer`` is the content of a tokenizer file that drops white space. Each document
    ends with the id 2; one without text has that id alone. Returns the list of shards: a
    task that runs again writes a file of another name, and the list names the file of the
    task that counted. Ids take two bytes if the vocabulary allows it. Documents without an
    id are written first and have no key to find them by.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, context = _encoder(tokenizer), TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        name = f"ids-{context.partitionId():06d}-{context.taskAttemptId()}.bin"
        end = np.array([END_OF_DOCUMENT], encoder.id_type).tobytes()
        keys, lengths = [], []
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                keys += batch["doc_id"].to_pylist()
                for text in batch["text"]:
                    ids = encoder.encode(text.as_py()) + end
                    lengths.append(len(ids) // len(end))
                    out.write(ids)
            n = np.array(lengths, np.int64)
            index = write_index(keys, np.cumsum(n) - n, n, encoder.id_type)
            out.write(index + np.array([len(index)], np.int64).tobytes())
        row = {"shard": context.partitionId(), "path": f"{folder}/{name}", "n_documents": len(n), "n_ids": int(n.sum())}
        yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(run, _SHARD), "token-shards")


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document of the shards: (doc_id, start, ids).

    start counts the ids of all documents before it; ids are little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                reader = ShardReader(path)
                for keys, start, length in reader.documents():
                    ids = [reader.ids(*place).astype("<u4").tobytes() for place in zip(start.tolist(), length.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(start + before), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"]
                    )

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = shards.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    spread = placed.where("n_documents > 0").repartitionByRange(max(1, shards.count()), "shard").select("path", "before")
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and tell from the files what each document has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    shards = write_token_files(docs, tokenizer, scratch_path(spark, "token-files"))
    n_tokens = (F.length("ids") / 4).cast("long")
    return read_documents(shards).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
