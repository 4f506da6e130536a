"""Exact copies, vector clusters and source comparisons against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corral.llm.centroids import cluster_vectors, nearest, transform
from corral.llm.divergence import source_divergence
from corral.llm.exact_copies import find_exact_copies


@pytest.mark.parametrize("block_bytes", [3, 2048])
def test_exact_copies(spark, block_bytes):
    long = "".join(random.Random(2).choices("abcé \n", k=40))
    texts = ["a  b", "a\tb", "a b ", None, "", " ", "\n\n", long, long.replace("\n", " \r"), long + "x", long[:-1], "aaaaaa", "aaa", "aaaaaaaaa", "aaaaaa"]
    rows = [(i, t, "taken") for i, t in enumerate(texts)] + [(None, "a b", None), (None, "alone", None), (7, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(5)
    docs = docs.withColumns({"name": docs.text, "row": docs.keep_id})
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = find_exact_copies(docs, block_bytes)
    assert got.columns == ["doc_id", "name", "row", "keep_id", "group_size", "kept", "text_sha256"]
    got = got.collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_no_documents_have_no_copies(spark):
    assert find_exact_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def _vectors(count, seed=1):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 0.2, (7, 64))
    return (centers[rng.integers(0, 7, count)] + rng.normal(0, 0.05, (count, 64))).astype(np.float32)


def test_nearest_centroid_equals_a_full_search():
    whole = np.floor(256 * _vectors(500).astype(float)).astype(np.int64)
    for factor in (1, 2**15):  # the larger ones exceed 64-bit squares
        vectors, centroids = whole * factor, np.concatenate([whole[:30], whole[:5]]) * factor
        distances = ((vectors[:, None].astype(object) - centroids[None]) ** 2).sum(axis=2)
        best, distance = nearest(transform(vectors), transform(centroids))
        assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
    assert (transform(transform(whole)) == 64 * whole).all()


def test_clusters_equal_plain_rounds(spark):
    rows = [(i, [float(x) for x in v], "taken") for i, v in enumerate(_vectors(300))]
    odd = [(900, None, None), (901, [1.0] * 63, None), (902, [None] + [1.0] * 63, None), (903, [math.nan] * 64, None), (904, [math.inf] * 64, None), (5, rows[5][1], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string").repartition(4)
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows] + [(5, [math.floor(256 * x) for x in rows[5][1]])]
    by_hash = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:40]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(5):
        members = defaultdict(list)
        for (cluster, _), (_, v) in zip(assign(), kept):
            members[cluster].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[c])] if c in members else old for c, old in enumerate(centroids)]
    found, inertia = assign(), Counter()
    for cluster, distance in found:
        inertia[cluster] += distance
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    expected = Counter((i, c, d, inertia[c], sum(inertia.values()), digest(c)) for (i, _), (c, d) in zip(kept, found))
    assert Counter(map(tuple, cluster_vectors(vectors).collect())) == expected
    assert cluster_vectors(vectors.where("vec_id > 900")).isEmpty()


def test_source_divergence(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 3))) for _ in range(120)]
    rows = []
    for i in range(200):
        text = " ".join(rng.choice(words[: rng.choice((5, 40, 120))]).title() + rng.choice(("", "!", "7")) for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(("en", "fr", None)), rng.choice(("a", "b", "ü", None)), text, "taken"))
    rows += [("en", "no text", None, None), ("xx", "a", "rare", None), ("xx", "b", "7 !", None), ("yy", "only", "one one", None)]

    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    expected = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: [c[t] for t in kept] for (l, s), c in uses.items() if l == lang}
        share = lambda counts: [1 + 10**9 * (n + 1) // (sum(counts) + len(kept)) for n in counts]
        overall = share([sum(n) for n in zip(*groups.values())])
        for source, counts in groups.items():
            p = share(counts)
            pairs = [(sum((a - b) ** 2 // b for a, b in zip(p, share(c))), s) for s, c in groups.items() if s != source]
            terms = [((a - b) ** 2 // b, t) for a, b, t, n in zip(p, overall, kept, counts) if n and a > b]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda r: (-r[0], r[1].encode()))[: 20 if part == "term" else None]
                expected |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    frame = spark.createDataFrame(rows, "lang string, source string, text string, value string").repartition(6)
    got = source_divergence(frame, top_terms=20).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert source_divergence(frame.limit(0)).isEmpty()
