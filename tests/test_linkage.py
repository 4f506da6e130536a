import datetime as dt
import os
import random

from corral import jobs
from corral.operators.joins import split_by_lookup
from corral.plans import linkage
from corral.plans.linkage import link_reentered_animals


def union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sig = {}
    for a, n, b, br in rows:
        if None in (a, n, b, br):
            continue
        find(a)
        by_sig.setdefault((n, b, br), []).append(a)
    for ids in by_sig.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), set()).add(a)
    return {a: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for a in g}


def test_groups_follow_links_transitively(spark):
    d = dt.date(2020, 1, 1)
    # made-up animals and signatures
    rows = [
        ("A1", "Rex", d, "Beagle"), ("A2", "Rex", d, "Beagle"),  # A1-A2 share a signature
        ("A2", "Max", d, "Pug"), ("A3", "Max", d, "Pug"),  # A2-A3 share another: A1, A2, A3 one group
        ("A4", None, d, "Pug"), ("A5", None, d, "Pug"),  # NULL names never link
        ("A6", "Max", d, "pug"),  # case matters
        ("A7", "Rex", d, "Beagle"),
    ]
    rnd = random.Random(3)
    names = ["N%d" % i for i in range(30)]
    rows += [(f"B{i:03d}", rnd.choice(names), d, rnd.choice(["x", "y"])) for i in range(200)]
    df = spark.createDataFrame(rows, "animal_id string, name string, birth_date date, breed string")
    got = {r.animal_id: (r.group_id, r.group_size) for r in link_reentered_animals(df).collect()}
    assert got == union_find_groups(rows)
    assert got["A3"] == ("A1", 4) and "A6" not in got and "A4" not in got


def test_long_chain_is_one_group(spark):
    d = dt.date(2020, 1, 1)
    # made-up chain: each animal shares one name with the next
    rows = [(f"C{i + j:03d}", f"N{i}", d, "x") for i in range(499) for j in (0, 1)]
    df = spark.createDataFrame(rows, "animal_id string, name string, birth_date date, breed string")
    got = {tuple(r)[1:] for r in link_reentered_animals(df).collect()}
    assert got == {("C000", 500)}


def test_rows_without_an_entry_need_no_lookup(spark):
    rows = spark.createDataFrame([(f"A{i % 1000}", i) for i in range(3000)] + [(None, 3000)], "id string, n int")
    lookup = spark.createDataFrame([("A7",), ("A8",), ("other",), (None,)], "id string")
    found, others = (sorted(map(tuple, part.collect()), key=lambda r: r[1]) for part in split_by_lookup(rows, lookup, ["id"]))
    assert sorted(found + others, key=lambda r: r[1]) == [tuple(r) for r in rows.collect()]
    assert {r[0] for r in found} >= {"A7", "A8"} and not {r[0] for r in others} & {"A7", "A8"}
    assert len(others) > 2900


def test_merging_shuffles_only_rows_that_may_be_replaced(spark, data_root, monkeypatch):
    plans, write_star = [], linkage.write_star

    def note_plan(outcomes, run):
        plans.append(outcomes._jdf.queryExecution().executedPlan().toString().splitlines())
        write_star(outcomes, run)

    monkeypatch.setattr(linkage, "write_star", note_plan)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if many ids were replaced
    try:
        jobs.merge_linked_animals(spark, os.path.join(data_root, "sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    first = next(i for i, line in enumerate(plans[0]) if "Exchange hashpartitioning(animal_id" in line)
    assert "_marks" in " ".join(plans[0][first + 1: first + 4])
