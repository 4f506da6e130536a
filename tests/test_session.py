import os

from corral.session import checkpoint_root, cut_lineage, intermediate_tables, run_together


def test_block_removes_only_its_own_tables(spark):
    root = os.path.join(checkpoint_root(spark), "corral")
    kept = cut_lineage(spark.range(5), "kept-outside")
    with intermediate_tables(spark):
        inside = cut_lineage(spark.range(3), "inside")
        threaded = run_together([lambda: cut_lineage(spark.range(2), "threaded"), lambda: 7])
        assert inside.count() == 3 and threaded[1] == 7
        names_during = set(os.listdir(root))
    names_after = set(os.listdir(root))
    removed = names_during - names_after
    assert any(n.startswith("inside-") for n in removed) and any(n.startswith("threaded-") for n in removed)
    assert kept.count() == 5
    assert not any(n.startswith("kept-outside-") for n in removed)
