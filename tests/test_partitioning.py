"""Rows of a model fit: dealt evenly, over as many partitions as cores and rows need."""

from __future__ import annotations

import pytest

from faretrack.functions.partitioning import spread


@pytest.fixture
def many_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3000")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_fits_are_not_cut_finer_with_more_shuffle_partitions(spark, many_shuffle_partitions):
    rows = spread(spark.range(1000))
    assert rows.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    assert rows.count() == 1000


def test_partitions_of_a_fit_grow_with_its_rows(spark):
    sizes = spread(spark.range(0, 1000, 1, 1), most_rows=10).rdd.glom().map(len).collect()
    assert len(sizes) == 100 and sum(sizes) == 1000
    assert max(sizes) <= 20


def test_partitions_of_a_large_fit_fill_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spread(spark.range(0, 1000, 1, 1), most_rows=-(-1000 // (2 * cores + 1)))
    assert rows.rdd.getNumPartitions() == 3 * cores
    assert rows.count() == 1000


def test_an_empty_table_can_be_spread(spark):
    assert spread(spark.range(0)).count() == 0
