"""Duplicate passages, lines and documents against plain comparisons of every pair."""

import random
import re
from collections import Counter

from corral.llm.lines import _segments, edits_allowed, remove_repeated_lines, within_edits
from corral.llm.near_duplicates import keep_one_of_each, near_duplicate_groups
from corral.llm.passages import levels, remove_repeated_passages
from corral.session import cut_lineage
from tests.llm.corpus import SCHEMA, frame, rows


def test_repeated_passages(spark):
    words = {i: (t or "").encode().split() for i, t, *_ in rows()}
    starts = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark)).collect()}
    assert got.keys() == words.keys()
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if starts[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text.encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)
    assert got[0].row == "taken"


def test_passages_that_share_only_some_windows(spark):
    rng = random.Random(4)
    source = [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(400)]
    texts = []
    for _ in range(60):  # cuts of one source between other words, some changed within
        at, size = rng.randrange(330), rng.randint(9, 70)
        cut = source[at : at + size]
        if rng.random() < 0.4:
            cut[rng.randrange(size)] = "changed"
        texts.append([*rng.choices(source, k=rng.randint(0, 5)), *cut, *rng.choices(source, k=rng.randint(0, 5))])
    texts += [["x"] * 90, ["y", "z"] * 30, ["v"] * 35]  # windows that recur within one text, and one that does not
    starts = Counter(tuple(w[k : k + 35]) for w in texts for k in range(len(w) - 34))
    want = [len({j for k in range(len(w) - 34) if starts[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}) for w in texts]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == want
    assert levels(35) == [9, 18, 35] and levels(3) == [3]


def _shingles(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicate_groups(spark):
    sets = {i: _shingles(t, 4) for i, t, *_ in rows() if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame(spark), 4, 85).collect()}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert {r.doc_id for r in keep_one_of_each(frame(spark), 4, 85).collect()} == {None} | set(label.values())


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_banded_edit_distance():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = (bytes(rng.choices(b"ab", k=rng.randint(0, 8))) for _ in range(2))
        for most in (1, 2, 3):
            assert within_edits(a, b, most) == (_distance(a, b) <= most), (a, b, most)


def test_repeated_lines(spark):
    line = "a line that is long enough to be compared"
    texts = [line, f"{line}\nshort", f"x\n{line}!", line.replace("long", "lung"), "short\nshort", None, "", line + " with more"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = [r.text for r in remove_repeated_lines(docs, most_edits=1).orderBy("doc_id").collect()]
    # Of the line, the one with a mark added and the one with a letter changed, either the first or both others stay.
    near = (got[0], got[2].removeprefix("x").strip(), got[3])
    assert near in ((line, "", ""), ("", f"{line}!", texts[3]))
    assert [got[1], *got[4:]] == ["short", "", None, "", line + " with more"]


def test_short_lines_are_kept_once(spark):
    texts = ["Wh the.\n}\n" * 3 + "Wh then.", "é\n---\n\n7", "7\n}\nWh the.\n---\n\né\nnew"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.text, r.n_removed) for r in remove_repeated_lines(docs).orderBy("doc_id").collect()]
    assert got == [("Wh the.\n}\n}\n}\nWh then.", 2), (texts[1], 0), ("}\n---\n\nnew", 3)]


def _kept_lines(spark, lines):
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {lines[r.doc_id] for r in remove_repeated_lines(docs).where("n_removed = 0").collect()}


def _near(a, b):
    return within_edits(a, b, edits_allowed(min(len(a), len(b))))


def test_kept_lines_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    lines = ["une ligne de cet été", "une ligne de cet ete!"]  # two accents and a mark: too far apart
    lines += ["la même petite ligne", "la meme petite ligne"]
    for _ in range(60):
        line = "".join(rng.choices("abcdeé ", k=rng.choice((20, 39, 40, 70, 79, 119, 250, 600)))).strip()
        lines.append(line)
        for edits in (1, 2, 3, 4, 8):
            chars = list(line)
            for _ in range(edits):
                at = rng.choice((0, rng.randrange(len(chars)), len(chars) - 1))
                chars[at : at + rng.randint(0, 1)] = rng.choice(("", "x", "ü"))
            lines.append("".join(chars))
    lines = [x for x in dict.fromkeys(lines) if len(x) >= 20]
    kept = _kept_lines(spark, lines)
    assert set(lines[:2]) <= kept and len(kept & set(lines[2:4])) == 1
    assert not [(a, b) for a in kept for b in kept if a < b and _near(a, b)]
    assert all(any(_near(a, b) for b in kept) for a in lines if a not in kept)


def test_a_chain_of_near_lines_keeps_some(spark):
    lines = ["a line of the chain, with " + "x" * i for i in range(25)]
    kept = _kept_lines(spark, lines)
    assert 3 < len(kept) < 25 and all(any(_near(a, b) for b in kept) for a in lines)


def test_templated_lines_are_not_compared_pair_by_pair(spark, monkeypatch):
    from corral.llm import lines as module

    rng = random.Random(8)
    tail = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60))
    far = [f"the same beginning of every line, then {tail()}" for _ in range(2000)]
    near = [f"a line that counts the pages of the book: {i:04d}" for i in range(0, 2000)]
    sizes = {}

    def counted(df, purpose="stage"):
        stored = cut_lineage(df, purpose)
        sizes[purpose] = sizes.get(purpose, 0) + stored.count()
        return stored

    monkeypatch.setattr(module, "cut_lineage", counted)
    kept = _kept_lines(spark, far + near)
    assert set(far) <= kept and len(kept) < 2200
    assert sizes["line-pairs"] < 40 * 4000


def test_pairs_in_a_large_family_are_compared_at_once(spark, monkeypatch):
    from corral.llm import lines as module

    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)]

    def with_two_more(places):
        """The same letters in every line, at other places."""
        return " ".join(w for i, word in enumerate(words) for w in (["whatever", word] if i in places else [word]))

    family = list({with_two_more(rng.sample(range(60), 2)) for _ in range(300)})
    near = [family[0] + "!", family[1] + "?"]
    pairs = []

    def counted(df, purpose="stage"):
        stored = cut_lineage(df, purpose)
        pairs.extend([stored.count()] if purpose == "line-pairs" else [])
        return stored

    monkeypatch.setattr(module, "cut_lineage", counted)
    kept = _kept_lines(spark, family + near)
    assert len(kept) == len(family) and len(near) <= sum(pairs) < 8 * len(family)


def test_lines_are_looked_up_at_few_places(spark):
    docs = spark.createDataFrame([("abcdefghij" * size,) for size in (3, 5, 9)], "text string")
    entries = docs.mapInArrow(_segments(20, 3), "gram long, line_key long, indexed boolean")
    assert sorted(r["count"] for r in entries.groupBy("line_key").count().collect()) == [2, 5, 8]


def test_index_entries_are_shuffled_as_two_numbers(spark, monkeypatch):
    from corral.llm import lines as module

    plans = {}

    def explained(df, purpose="stage"):
        plans[purpose] = df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
        return cut_lineage(df, purpose)

    monkeypatch.setattr(module, "cut_lineage", explained)
    _kept_lines(spark, ["a line that is long enough to be compared"])
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]: \[gram#\w+, entry#", plans["shared-segments"]) == ["2"]


def test_a_segment_of_many_lines_is_spread(spark, monkeypatch):
    from corral.llm import lines as module

    rng = random.Random(5)
    lines = [f"every line begins with these very words, number {rng.randrange(10**6):06d}" for _ in range(300)]
    lines = list(dict.fromkeys(lines))
    together = _kept_lines(spark, lines)
    monkeypatch.setattr(module, "_TOGETHER", 20)
    assert len(together) < len(lines) and _kept_lines(spark, lines) == together


def test_empty_tables(spark):
    none = frame(spark).limit(0)
    assert remove_repeated_passages(none).count() == remove_repeated_lines(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
