"""Table writes: replace, truncate-reload with a schema check, versioned publish, reruns."""

from __future__ import annotations

import pytest
from orderstar.sources.tables import SchemaMismatchError, TableStore


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, database="tables_test", root=scratch_dir)


def test_reload_refuses_other_schema_and_keeps_rows(spark, store):
    store.replace("t", spark.createDataFrame([(1, "a"), (2, "b")], "region_id long, market string"))
    with pytest.raises(SchemaMismatchError):
        store.reload("t", spark.createDataFrame([("x", "a")], "region_id string, market string"))
    with pytest.raises(SchemaMismatchError):
        store.reload("t", spark.createDataFrame([(1, "a", "z")], "region_id long, market string, r string"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]


def test_reload_keeps_definition_and_column_order(spark, store):
    store.replace("t", spark.createDataFrame([(1, "a")], "region_id long, market string"))
    got = store.reload("t", spark.createDataFrame([("c", 3)], "market string, region_id long"))
    assert got.columns == ["region_id", "market"]
    assert [tuple(r) for r in got.collect()] == [(3, "c")]


def test_reload_can_read_its_own_table(spark, store):
    store.replace("t", spark.createDataFrame([(1,), (2,)], "k long"))
    bumped = store.read("t").selectExpr("k + 10 AS k")
    got = store.reload("t", bumped)
    assert sorted(r.k for r in got.collect()) == [11, 12]


def test_replace_refuses_a_managed_table(spark, scratch_dir):
    store = TableStore(spark, database="managed_test", root=scratch_dir)
    spark.range(3).write.mode("overwrite").saveAsTable("managed_test.kept")
    with pytest.raises(ValueError):
        store.replace("kept", spark.range(1))
    assert spark.table("managed_test.kept").count() == 3


def test_replacing_rows_never_hides_the_table(spark, store):
    from threading import Event, Thread

    def rows(n):
        return spark.range(n).selectExpr("id AS k", "'x' AS name")

    store.replace("t", rows(5))
    done, missing = Event(), []

    def look():
        while not done.is_set():
            if not store.exists("t"):
                missing.append(True)

    reader = Thread(target=look)
    reader.start()
    try:
        for n in range(6, 12):
            assert store.replace("t", rows(n)).count() == n
    finally:
        done.set()
        reader.join()
    assert not missing
    # Other columns define the table anew.
    assert store.replace("t", spark.range(3)).columns == ["id"]
