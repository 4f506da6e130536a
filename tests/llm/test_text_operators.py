"""Operators on single texts against plain Python, the tokenizers library and held-out labels."""

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import encode_and_decode
from corral.llm.byte_pairs import decode, encode
from corral.llm.decontaminate import contamination, drop_contaminated
from corral.llm.language import document_languages
from corral.llm.licenses import NOTICES, find_notices
from corral.llm.quality import keep_good_documents, measure_text
from corral.llm.token_files import read_documents, write_token_files
from corral.llm.word_pieces import PieceCounter, count_pieces
from tests.llm.corpus import frame, rows

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])


def test_benchmark_windows(spark):
    docs = [(1, "x Alpha. y"), (2, None), (3, ""), (4, "one two three ÉT four"), (4, "one two three ÉT four"), (5, "Ét four one two")]
    items = [(1, "alpha"), (2, None), (None, "Three ÉT"), (3, "..."), (4, "one two"), (4, "one two")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, items).collect()}
    assert got == {1: (3, 1, ["1"]), 2: (0, 0, []), 3: (0, 0, []), 4: (5, 4, ["4"]), 5: (4, 2, ["4"])}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {2, 3}
    assert contamination(docs, items.limit(0)).where("n_hit > 0").isEmpty()


def test_long_benchmark_item_is_found_in_part(spark):
    item = " ".join(f"w{i}" for i in range(30))
    text = "before " + " ".join(f"W{i}," for i in range(7, 21)) + " after w1 w2 w3"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = contamination(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).first()
    assert (found.n_words, found.n_hit, found.item_ids) == (19, 14, ["9"])


def test_text_measures(spark):
    text = "a b c d e f g h\nx\n a b c d e f g h i\nx\n\n##"
    docs = spark.createDataFrame([(1, text), (2, None), (3, " \n ")], "doc_id long, text string")
    got = {r.doc_id: r.measures for r in measure_text(docs).collect()}
    m = got[1]
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (20, 21, 2, 1, 16)
    assert got[2] == got[3] and got[2].n_words == 0 and got[2].mean_word_chars is None
    assert keep_good_documents(docs).isEmpty() and keep_good_documents(docs).columns == docs.columns


def test_encoding_equals_the_library(spark):
    content = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(content)
    for r in decode(encode(frame(spark), content), content).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_token_files_read_back(spark, scratch):
    content = (TOKENIZERS / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(content)
    odd = ["It's WE'LL x' 'S don't!!'re", "A<|startoftext|>b", "ÀB,c 12ab-3--' K\x00b \x7f", "Twice", "twice,"]
    texts = [(None, "row without an id"), *((i, text) for i, text, *_ in rows()[:-1]), *((1000 + i // 4, text) for i, text in enumerate(odd))]
    docs = spark.createDataFrame([*texts, (1001, "again")], "doc_id long, text string")
    got = {(r.doc_id, r.start): r.ids for r in read_documents(write_token_files(docs, content, f"file://{scratch}")).collect()}
    at = 0
    assert len(got) == len(texts) + 1
    for (key, start), ids in sorted(got.items(), key=lambda found: found[0][1]):
        assert start == at
        at += len(ids) // 4
    by_key = {key: np.frombuffer(ids, "<u4").tolist() for (key, _), ids in got.items() if key is None or key < 1000}
    assert by_key == {i: [*library.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts if i is None or i < 1000}
    repeated = [np.frombuffer(ids, "<u4").tolist() for (key, _), ids in got.items() if key in (1000, 1001)]
    assert sorted(repeated) == sorted([*library.encode(text, add_special_tokens=False).ids, 2] for text in [*odd, "again"])


def test_token_files_of_an_empty_table(spark, scratch):
    content = (TOKENIZERS / "word_bpe_49k.json").read_text()
    assert read_documents(write_token_files(frame(spark).limit(0), content, f"file://{scratch}")).isEmpty()


def test_longest_match_goes_back(spark):
    counter = PieceCounter([b"a", b"ab", b"abcd", b"bc", b"c", b"e"])
    assert [counter.count(w) for w in (b"abcd", b"abce", b"abcabcd", b"abx", b"")] == [1, 3, 3, 1, 0]
    counts = {r.doc_id: r for r in count_pieces(frame(spark), (TOKENIZERS / "byte_bpe_50k.json").read_text()).collect()}
    assert all(r.n_pieces >= r.n_words for r in counts.values()) and len(counts) == len(rows())


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    held_out = document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right = [r.lang_pred == r.lang for r in held_out.collect()]
    assert sum(right) >= 0.95 * len(right)


def test_encoding_and_decoding_do_not_run_side_by_side(spark, data_root):
    docs = spark.createDataFrame([(1, "a few words"), (2, None), (3, "")], "doc_id long, text string")
    both = encode_and_decode(spark, docs, data_root)
    assert both._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {(r.doc_id, r.text, r.decoded) for r in both.collect()} == {(1, "a few words", "a few words"), (2, None, ""), (3, "", "")}


def test_notices(spark):
    text = NOTICES["MIT-text"].replace("restriction", "limits").upper()
    docs = [(1, f"{'x y z ' * 30}{text} end"), (2, text[:150]), (3, None), (4, "MIT"), (5, "It is released under the MIT license.")]
    notices = spark.createDataFrame(list(NOTICES.items()), "license string, text string")
    found = find_notices(spark.createDataFrame(docs, "doc_id long, text string"), notices)
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT-text"), (5, "MIT")}


def test_notices_of_a_few_words(spark):
    docs = [(1, "(c) Someone. ALL RIGHTS RESERVED."), (2, "all rights"), (3, "# SPDX-License-Identifier: MIT\nx = 1"), (4, "rights reserved all")]
    docs += [(5, "// SPDX-License-Identifier: Apache-2.0"), (6, "All rights reserved")]
    notices = spark.createDataFrame(list(NOTICES.items()), "license string, text string")
    found = find_notices(spark.createDataFrame(docs, "doc_id long, text string"), notices)
    expected = {(1, "All-rights-reserved"), (3, "MIT-tag"), (5, "Apache-2.0-tag"), (6, "All-rights-reserved")}
    assert {(r.doc_id, r.license) for r in found.where("shared = 1").collect()} == expected
