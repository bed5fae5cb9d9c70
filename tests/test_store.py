"""Versioned tables: a new version replaces the old one for readers."""

from __future__ import annotations

import tempfile

from countyscope.sources import store


def test_newest_published_version_is_read(spark):
    root = tempfile.mkdtemp(prefix="table-") + "/t"
    assert store.find_latest_version(spark, root) is None
    first = store.write_table(spark.createDataFrame([(1,)], "x int"), root)
    second = store.write_table(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert sorted(r["x"] for r in store.read_table(spark, root).collect()) == [2, 3]
    assert [r["x"] for r in spark.read.parquet(first).collect()] == [1]
    assert second.endswith(store.latest_version(spark, root))


def test_source_roots_are_stable_and_distinct(spark):
    a = store.source_root(spark, "/data/landed/sf1")
    assert a == store.source_root(spark, "/data/landed/sf1/")
    assert a != store.source_root(spark, "/other/landed/sf1")
    assert a.rsplit("/", 1)[-1].startswith("sf1-")
