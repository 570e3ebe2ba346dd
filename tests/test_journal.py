"""Append-only tables: whole commits, each key once, compaction without a change of rows."""

from __future__ import annotations

from pyspark.sql import types as T

from faretrack.sources.journal import JournalTable
from tests.conftest import assert_rows_equal

SCHEMA = T.StructType().add("arrival_seq", "long").add("word", "string")


def _rows(table):
    return [tuple(row) for row in table.read().collect()]


def test_keys_are_stored_once_whatever_the_order_of_batches(spark, scratch_dir):
    table = JournalTable(spark, scratch_dir + "/t", SCHEMA)
    assert _rows(table) == [] and table.read().schema == SCHEMA
    assert table.append(spark.createDataFrame([(5, "e"), (7, "g")], SCHEMA)) == 2
    assert table.append(spark.createDataFrame([(5, "other"), (6, "f"), (7, "g")], SCHEMA)) == 1
    assert table.append(spark.createDataFrame([(1, "a"), (2, None)], SCHEMA)) == 2
    assert table.append(spark.createDataFrame([(1, "a"), (7, "g")], SCHEMA)) == 0
    assert table.append(spark.createDataFrame([], SCHEMA)) == 0
    expected = [(1, "a"), (2, None), (5, "e"), (6, "f"), (7, "g")]
    assert_rows_equal(_rows(table), expected)
    before = table.read()
    table.compact()
    assert len(table.commits()) == 1
    assert_rows_equal(_rows(table), expected)
    assert table.append(spark.createDataFrame([(6, "f"), (8, "h")], SCHEMA)) == 1
    assert_rows_equal([tuple(row) for row in before.collect()], expected)


def test_rows_without_a_key_come_in_once_per_origin(spark, scratch_dir):
    table = JournalTable(spark, scratch_dir + "/t", SCHEMA)
    given = spark.createDataFrame([(None, "x"), (None, "x"), (None, None)], SCHEMA)
    assert table.append(given, origin="given") == 3
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    table.compact()
    assert table.append(given, origin="given") == 0
    assert_rows_equal(_rows(table), [(None, "x"), (None, "x"), (None, None), (1, "a")])


def test_data_without_a_journal_entry_is_not_seen(spark, scratch_dir):
    table = JournalTable(spark, scratch_dir + "/t", SCHEMA)
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    # What a job leaves that stopped between writing its data and naming it in the journal.
    spark.createDataFrame([(2, "b")], SCHEMA).write.parquet(f"{table.root}/data/left-behind")
    assert _rows(table) == [(1, "a")]


def test_sql_view_shows_all_commits(spark, scratch_dir):
    table = JournalTable(spark, scratch_dir + "/t", SCHEMA)
    table.publish("default.journal_view")
    assert spark.table("default.journal_view").count() == 0
    for row in [(1, "a"), (2, "b")]:
        table.append(spark.createDataFrame([row], SCHEMA))
    table.publish("default.journal_view")
    assert_rows_equal([tuple(row) for row in spark.table("default.journal_view").collect()], [(1, "a"), (2, "b")])
