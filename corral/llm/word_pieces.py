"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie with failure links. When no piece continues with the next byte, the
automaton leaves the pieces matched so far and goes on where their rest stands in the trie;
how many pieces that pops is stored beforehand. So words are counted in one pass, without
backtracking and without building the pieces.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corral.llm.byte_pairs import byte_characters

WORDS_REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces of words for a vocabulary of byte strings; a word without a match is one unknown piece."""

    def __init__(self, vocabulary: list[bytes]):
        self._next: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self._next[node]:
                    self._next[node][byte] = len(self._next)
                    ends[len(self._next)] = False
                    self._next.append({})
                node = self._next[node][byte]
            ends[node] = node != 0
        # Where to go on when a node has no next byte (-1: nowhere), and the pieces left behind.
        self._link, self._popped = [-1] * len(self._next), [0] * len(self._next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self._next[parent].items():
                queue.append(node)
                if ends[node]:
                    self._link[node], self._popped[node] = 0, 1
                    continue
                link, popped = self._link[parent], self._popped[parent]
                while link >= 0 and byte not in self._next[link]:
                    link, popped = self._link[link], popped + self._popped[link]
                if link >= 0:
                    self._link[node], self._popped[node] = self._next[link][byte], popped

    def count(self, word: bytes) -> int:
        node, pieces = 0, 0
        for byte in word:
            while byte not in self._next[node]:
                if self._link[node] < 0:
                    return 1
                pieces, node = pieces + self._popped[node], self._link[node]
            node = self._next[node][byte]
        while node:
            if self._link[node] < 0:
                return 1
            pieces, node = pieces + self._popped[node], self._link[node]
        return pieces


@lru_cache(maxsize=2)
def _counter(tokenizer: str) -> tuple[PieceCounter, dict[bytes, int]]:
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    tokens = json.loads(tokenizer)["model"]["vocab"]
    return PieceCounter([bytes(map(byte_of.__getitem__, t)) for t in tokens if all(c in byte_of for c in t)]), {}


def count_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_words, n_pieces) for each row of ``docs`` (doc_id, text).

    Words stand between ASCII white space; each is matched with the space before it, as the
    vocabulary of a byte-level tokenizer file (given as its content) has them. A NULL text
    has no words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(tokenizer)
        for batch in batches:
            n_words, n_pieces = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                if len(known) > WORDS_REMEMBERED:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.count(b" " + word)
                n_words.append(len(words))
                n_pieces.append(sum(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())],
                names=["doc_id", "n_words", "n_pieces"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, n_pieces long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words and word pieces each document has."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return count_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
