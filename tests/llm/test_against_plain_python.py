"""The registered single-text queries, digests included, against plain Python over small made-up tables."""

import hashlib
import json
import os
import random
import re
from pathlib import Path

from corral.llm.byte_pairs import byte_characters
from corral.llm.decontaminate import benchmark_contamination
from corral.llm.licenses import NOTICES, document_licenses, find_notices
from corral.llm.quality import document_quality
from corral.llm.word_pieces import document_token_counts
from tests.llm.corpus import frame, rows


def alike(window, words):
    return [i for i in range(len(words) - len(window) + 1) if words[i : i + len(window)] == window]


def test_benchmark_contamination(spark, scratch):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = [(i, text) for i, text, *_ in rows()[:-1] if text is None or len(text) < 5000]
    long = max((text for _, text in texts if text), key=len)
    items = [(1, texts[0][1]), (2, "ONE"), (3, None), (4, " ".join(long.split()[5:30])), (5, "two, words!"), (6, "..."), (10, "one")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    expected = set()
    for doc_id, text in texts:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            for start in range(max(len(item) - 9, min(len(item), 1))):
                window = item[start : start + 10]
                for i in alike(window, words):
                    hit.update(range(i, i + len(window)))
                    found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.add((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    assert {tuple(r) for r in benchmark_contamination(spark, scratch).collect()} == expected


def test_document_quality_measures(spark, scratch):
    texts = [(i, text) for i, text, *_ in rows()[:-1]] + [(900, "a b\n\na b\n \nc # <x> " + "p q r s t u v w " * 3)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_quality(spark, scratch).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts:
        split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
        text = text or ""
        words, lines, repeated, seen = split(text), text.split("\n"), set(), {}
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i : i + 8]), []).append(i)
        for places in seen.values():
            if len(places) > 1:
                repeated.update(i + k for i in places for k in range(8))
        duplicates = sum(bool(split(line)) and line in lines[:i] for i, line in enumerate(lines))
        r = got[doc_id]
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert measured == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)), doc_id
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_document_token_counts(spark, scratch):
    file = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    pieces = {bytes(map(byte_of.get, t)) for t in json.loads(file)["model"]["vocab"] if set(t) <= byte_of.keys()}

    def count(word):
        n = 0
        while word:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in pieces) :]
            n += 1
        return n

    frame(spark).write.parquet(f"{scratch}/documents.parquet")
    expected = []
    for doc_id, text, *_ in rows():
        words = (text or "").encode().split()
        expected.append((doc_id, len(words), sum(count(b" " + word) for word in words)))
    assert sorted(map(tuple, document_token_counts(spark, scratch).collect()), key=str) == sorted(expected, key=str)


def test_notices_in_altered_copies(spark):
    rng = random.Random(3)
    split = lambda text: re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ", text).lower().split()
    noise = lambda n: rng.choices("lorem ipsum dolor sit amet magna under the license".split(), k=n)
    docs = []
    for text in NOTICES.values():
        for change in range(6):
            words = split(text)
            if change == 1:
                words[0] = "changed"
            if change == 2:
                words[-1] = "changed"
            if change == 3:
                words.insert(len(words) // 2, "added")
            if change == 4:
                words[rng.randrange(len(words))] = "changed"
            if change == 5:
                words = words[: len(words) // 2]
            docs.append((len(docs), " ".join(noise(rng.randrange(40)) + words + noise(rng.randrange(40)))))
    expected = set()
    for license, notice in NOTICES.items():
        notice = split(notice)
        width = min(5, len(notice))
        shingles = lambda words: [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        parts = set(shingles(notice))
        reach = len(shingles(notice)) + 2 * (len(shingles(notice)) // 4)
        for doc_id, text in docs:
            found = shingles(text.split())
            if any(len(parts & set(found[i : i + reach])) >= 0.8 * len(parts) for i in range(len(found))):
                expected.add((doc_id, license))
    notices = spark.createDataFrame(list(NOTICES.items()), "license string, text string")
    got = find_notices(spark.createDataFrame(docs, "doc_id long, text string"), notices)
    assert {(r.doc_id, r.license) for r in got.collect()} == expected


def test_empty_tables(spark, scratch):
    frame(spark).limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "one")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for query in (benchmark_contamination, document_quality, document_token_counts, document_licenses):
        assert query(spark, scratch).isEmpty()
