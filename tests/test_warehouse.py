import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corral.operators.joins import join_lookup
from corral.operators.keys import number_rows
from corral.plans import reports
from corral.plans.cleaning import clean_outcomes
from corral.plans.refresh import AuditFailure, audit_star, load_warehouse_from_files, refresh_warehouse, table_counts
from corral.plans.warehouse import build_warehouse, natural_keys, query, read_warehouse
from corral.sources.delimited import read_csv_by_header
from corral.sources.feed import FILE_HEADERS
from corral.sources.schemas import declared_types
from corral.sources.versions import VersionedTables
from tests.edge_feed import edge_feed


@pytest.fixture(scope="module")
def edge_wh(spark):
    return build_warehouse(clean_outcomes(edge_feed(spark)))


def test_edge_table_sizes(edge_wh):
    sizes = {n: df.count() for n, df in edge_wh.tables().items()}
    assert sizes == {
        "outcomes": 11, "dim_animal": 8, "dim_outcome_type": 5, "dim_outcome_date": 7,
        "dim_rp_status": 5, "dim_age_at_outcome": 8, "fct_outcome": 11,
    }


def test_surviving_animal_row(edge_wh):
    a1 = edge_wh.dim_animal.where("animal_id = 'A1'").first()
    assert a1.name == "Miso II"


def test_edge_reports(edge_wh):
    q1 = {r.animal_type: r.animal_count for r in reports.animals_by_type(edge_wh).collect()}
    assert q1 == {"Bird": 1, "Cat": 4, "Dog": 2}
    assert reports.repeat_animals(edge_wh).first().animal_count == 2
    q3 = [(r.outcome_month, r.outcome_count) for r in reports.top_months(edge_wh).collect()]
    assert q3 == [("May      ", 3), ("January  ", 2), ("March    ", 2), ("September", 2), ("December ", 1)]
    q4 = {r.age_category: r.outcome_count for r in reports.adopted_cats_by_age(edge_wh).collect()}
    assert q4 == {"Adult": 2, "Kitten": 2, "Senior": 1}
    q5 = [r.cumulative_count for r in reports.cumulative_outcomes(edge_wh).collect()]
    assert q5 == [2, 4, 5, 6, 8, 9, 11]


def test_histogram_sums_to_repeats(edge_wh):
    hist = {r.outcomes_per_animal: r.animal_count for r in reports.outcome_count_histogram(edge_wh).collect()}
    assert sum(v for k, v in hist.items() if k >= 2) == reports.repeat_animals(edge_wh).first().animal_count


def test_null_animal_type_stays_out_of_fact(spark):
    from tests.edge_feed import FEED_SCHEMA, edge_rows

    rows = edge_rows()
    rows[0] = rows[0][:7] + (None,) + rows[0][8:]
    wh = build_warehouse(clean_outcomes(spark.createDataFrame(rows, FEED_SCHEMA)))
    assert wh.outcomes.count() == 11
    assert wh.fct_outcome.count() == 10


def test_dense_numbering_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 5), rnd.choice(["a", "b", "c", None]), rnd.randint(0, 3)) for _ in range(3000)]
    rows += [(1, "a", 0)] * 500  # one heavy key
    df = spark.createDataFrame(rows, "d int, s string, k int").repartition(13)
    order = ["d", "s", "k"]
    numbered = number_rows(df, "id", order, partitions=7)
    ids = [r.id for r in numbered.collect()]
    assert sorted(ids) == list(range(1, len(rows) + 1))
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    brute = df.select(F.row_number().over(w).alias("id"), *order)
    # equal rows may swap numbers, so compare the multiset of (row, number range) per distinct row
    def spans(frame):
        return {
            tuple(r[:3]): (r.lo, r.hi)
            for r in frame.groupBy(*order).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).select(*order, "lo", "hi").collect()
        }
    assert spans(numbered) == spans(brute)


def test_small_numbering_orders_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",)], "s string")
    got = [(r.id, r.s) for r in number_rows(df, "id", ["s"]).orderBy("id").collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b"), (4, None)]


def test_refresh_is_repeatable(spark, scratch):
    feed = edge_feed(spark)
    first = {r.table_name: r.row_count for r in refresh_warehouse(feed, scratch).collect()}
    snap = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_warehouse(spark, scratch).tables().items()}
    second = {r.table_name: r.row_count for r in refresh_warehouse(feed, scratch).collect()}
    again = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_warehouse(spark, scratch).tables().items()}
    assert first == second and snap == again
    assert first["fct_outcome"] == 11 and first["dim_animal"] == 8
    assert VersionedTables(spark, scratch).read("top_months").count() == 5
    assert {r.table_name for r in table_counts(spark, scratch).collect()} == set(first)


def test_audit_catches_repeated_and_dangling_keys(edge_wh):
    tables = edge_wh.tables()
    assert not any(audit_star(tables).values())
    broken = dict(tables)
    broken["dim_rp_status"] = tables["dim_rp_status"].unionByName(tables["dim_rp_status"].limit(1))
    broken["fct_outcome"] = tables["fct_outcome"].withColumn("age_id", F.col("age_id") + 100)
    found = audit_star(broken)
    assert found["dim_rp_status.natural_key_repeats"] == 1
    assert found["dim_rp_status.rp_status_id_repeats"] == 1
    assert found["fct_outcome.age_id_unmatched"] == 11


def test_audit_counts_repeated_and_missing_fact_numbers(edge_wh):
    tables = dict(edge_wh.tables())
    number = F.col("outcome_id")
    changed = F.when(number == 2, 1).when(number == 3, None).otherwise(number).cast("long")
    tables["fct_outcome"] = tables["fct_outcome"].withColumn("outcome_id", changed)
    found = audit_star(tables)
    assert found["fct_outcome.outcome_id_repeats"] == 2  # NULL is no number of its own
    assert found["fct_outcome.outcome_id_nulls"] == 1
    assert found["fct_outcome.outcome_id_not_dense"] == 0


def test_a_stopped_refresh_leaves_the_last_tables(spark, scratch, monkeypatch):
    import corral.plans.refresh as refresh

    refresh_warehouse(edge_feed(spark), scratch)
    before = table_counts(spark, scratch).collect()
    runs = set(os.listdir(f"{scratch}/runs"))
    monkeypatch.setattr(refresh, "audit_star", lambda tables: {"made_up_rule": 1})
    with pytest.raises(AuditFailure):
        refresh_warehouse(edge_feed(spark).limit(3), scratch)
    assert table_counts(spark, scratch).collect() == before and set(os.listdir(f"{scratch}/runs")) == runs
    with open(f"{scratch}/_versions/2", "w") as f:
        f.write('{"outcomes": "runs')  # as if a run had been stopped while publishing
    assert table_counts(spark, scratch).collect() == before
    monkeypatch.undo()
    refresh_warehouse(edge_feed(spark).limit(3), scratch)
    assert read_warehouse(spark, scratch).outcomes.count() == 3


def test_two_runs_cannot_publish_the_same_version(spark, scratch):
    tables = VersionedTables(spark, scratch)
    with pytest.raises(Exception, match="exist"), tables.start_run() as late:
        late.write("numbers", spark.range(1))
        with tables.start_run() as first:
            first.write("numbers", spark.range(2))
    assert tables.read("numbers").count() == 2
    with pytest.raises(ValueError, match="unknown"):
        tables.read("unknown")


def test_natural_keys_are_one_row_for_each_value(spark):
    outcomes = clean_outcomes(edge_feed(spark).union(edge_feed(spark)))
    assert natural_keys(outcomes).groupBy("dimension").count().where("count > 8").isEmpty()


def test_a_feed_without_lines_gives_typed_tables(spark, scratch):
    counts = refresh_warehouse(edge_feed(spark).limit(0), scratch).collect()
    assert len(counts) == 7 and not any(r.row_count for r in counts)
    for name, df in read_warehouse(spark, scratch).tables().items():
        assert dict(df.dtypes) == declared_types(name)


def test_sql_sees_only_the_stored_tables(spark, scratch):
    refresh_warehouse(edge_feed(spark), scratch)
    spark.range(1).createOrReplaceTempView("outcomes")  # the analyst's own view of that name
    counted = query(spark, scratch, "SELECT count(*) AS n FROM outcomes JOIN DIM_ANIMAL USING (animal_id)")
    assert counted.first().n == 11
    assert {path.rsplit("/", 2)[1] for path in counted.inputFiles()} <= {"outcomes", "dim_animal"}
    assert spark.table("outcomes").columns == ["id"] and not spark.catalog.tableExists("dim_animal")
    spark.catalog.dropTempView("outcomes")


def test_a_hot_key_is_joined_where_its_rows_lie(spark):
    rows = [("A0", i) for i in range(2000)] + [(f"A{i}", i) for i in range(1, 300)] + [(None, 1), ("not listed", 1)]
    rows = spark.createDataFrame(rows, "animal_id string, n long").repartition(8)
    lookup = spark.createDataFrame([(f"A{i}", f"name {i}") for i in range(400)], "animal_id string, name string")
    joined = join_lookup(rows, lookup, "animal_id")
    assert sorted(joined.collect()) == sorted(rows.join(lookup, "animal_id").collect())
    of_hot_key = joined.where("animal_id = 'A0'").groupBy(F.spark_partition_id()).count().collect()
    assert len(of_hot_key) == 8 and max(r["count"] for r in of_hot_key) < 500


def test_files_are_read_by_their_headers(spark, scratch):
    write = lambda name, *lines: open(f"{scratch}/files/{name}", "w").write("\n".join(lines) + "\n")
    os.makedirs(f"{scratch}/files/later")
    headers = list(FILE_HEADERS)
    fields = ["A1", '"Mi""so, "', "2021-05-01", "", "2020-01-01", "Adoption", "", "Cat", "Spayed Female", "", '"two\nlines"', " Black "]
    write("one.csv", ",".join(headers), ",".join(fields))
    write("later/two.csv", ",".join(["Extra", *headers[::-1]]), ",".join(["x", *fields[::-1]]).replace("A1", "A2"))
    write("none.csv", ",".join(headers))
    profile = {(r.table_name, r.column_name): r for r in load_warehouse_from_files(spark, f"{scratch}/files", f"{scratch}/tables").collect()}
    assert len(profile) == sum(len(declared_types(t)) for t in read_warehouse(spark, f"{scratch}/tables").tables())
    assert tuple(profile["outcomes", "animal_id"])[2:] == ("string", 2, 0, 2)
    animals = read_warehouse(spark, f"{scratch}/tables").dim_animal.collect()
    assert {(r.animal_id, r.name, r.breed, r.color) for r in animals} == {(a, 'Mi"so, ', "two\nlines", " Black ") for a in ("A1", "A2")}
    write("bad.csv", ",".join(headers[1:]))
    with pytest.raises(ValueError, match="bad.csv.*Animal ID"):
        load_warehouse_from_files(spark, f"{scratch}/files", f"{scratch}/tables")


def test_refresh_leaves_no_intermediate_tables(spark, scratch):
    from corral.session import checkpoint_root

    root = os.path.join(checkpoint_root(spark), "corral")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    refresh_warehouse(edge_feed(spark), scratch)
    after = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert after == before


def test_files_with_other_column_orders_are_read_in_one_scan(spark, scratch):
    os.makedirs(f"{scratch}/files/later files")
    texts = {"a.csv": 'x,"say ""y"""\n1,2\n', "later files/b.csv": 'say "y",x\n4,3\n', "c.csv": 'x,"say ""y"""\n5,\n'}
    for name, text in texts.items():
        with open(f"{scratch}/files/{name}", "w") as file:
            file.write(text)
    columns = {"x": "x", 'say "y"': "y"}
    rows = read_csv_by_header(spark, f"{scratch}/files", columns)
    assert sorted(map(tuple, rows.collect()), key=str) == [("1", "2"), ("3", "4"), ("5", None)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [c0") == 1

    with open(f"{scratch}/files/later files/wide.csv", "w") as file:
        file.write('z,x,"say ""y"""\n0,6,7\n')
    assert read_csv_by_header(spark, f"{scratch}/files", columns).where("x = '6' AND y = '7' OR x = '3' AND y = '4'").count() == 2
    for text in ("", "x,z\n1,2\n"):
        with open(f"{scratch}/files/later files/wrong.csv", "w") as file:
            file.write(text)
        with pytest.raises(ValueError, match='later files/wrong.csv lacks required column.*say "y"'):
            read_csv_by_header(spark, f"{scratch}/files", columns)
