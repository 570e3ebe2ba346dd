"""Table store: versioned replace, atomic compaction, create-or-truncate; size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from faretrack import schemas
from faretrack.sources.store import TableStore
from tests.conftest import assert_rows_equal


def test_replace_publishes_a_new_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/tables", "store_replace_test")
    first = store.replace(spark.range(3).withColumn("d", F.lit("a")), "t", partition_by=("d",))
    loc1 = store.location("t")
    assert first.count() == 3
    second = store.replace(spark.range(5).withColumn("d", F.col("id").cast("string")), "t", partition_by=("d",))
    assert second.count() == 5 and store.location("t") != loc1


def test_compaction_keeps_every_row_and_swaps_location(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/tables", "store_compact_test")
    rows = [("r1", None, "A", None, None, None, 1.0, None, None, None, None)] * 3 + [
        (None, None, None, None, None, None, None, None, None, None, "")]
    df = spark.createDataFrame(rows, schemas.LIVE_RIDES).repartition(4)
    store.replace(df, "live")
    before = store.location("live")
    after = store.compact("live", rows_per_file=2)
    assert store.location("live") != before
    assert_rows_equal([tuple(r) for r in after.collect()], rows)
    assert after.schema == schemas.LIVE_RIDES or [f.name for f in after.schema] == list(schemas.LIVE_RIDES.names)


def test_create_or_truncate_twice(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/tables", "store_reset_test")
    empty = store.create_or_truncate("live", schemas.LIVE_RIDES)
    assert empty.count() == 0 and empty.columns == list(schemas.LIVE_RIDES.names)
    store.append(spark.createDataFrame([("x",) + (None,) * 10], schemas.LIVE_RIDES), "live")
    assert store.read("live").count() == 1
    again = store.create_or_truncate("live", schemas.LIVE_RIDES)
    assert again.count() == 0 and [f.dataType for f in again.schema] == [f.dataType for f in schemas.LIVE_RIDES]
