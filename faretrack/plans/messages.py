"""Jobs over the ride-message archive: batch replay, dead letters, outbox, reconciliation,
late arrivals and alert delivery."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrack import config as C
from faretrack.functions.timeparts import utc_floor
from faretrack.operators import alerts, ingest
from faretrack.plans import artifacts
from faretrack.plans.streams import WEBHOOK_SETTING, feed_tables
from faretrack.session import dataset_store
from faretrack.sources import tables
from faretrack.streaming.delivery import deliver
from faretrack.streaming.ingest import RideTables, store_messages

# The key of a ride and the two fields without which the serving view cannot show it.
ESSENTIAL_FIELDS = ("ride_id", "timestamp", "source")


def replay_archive(spark: SparkSession, data_dir: str, required: Sequence[str] = ()) -> RideTables:
    """Backfills the live table, dead letters and outbox from the archive, by the rules of the stream.

    The tables are those of the stream. A delivery that one of them has already is not stored
    again, whether the stream or an earlier replay brought it.
    """
    stored = feed_tables(spark, data_dir, required)
    store_messages(tables.ride_messages(spark, data_dir), stored, required)
    return stored


def replayed(spark: SparkSession, data_dir: str) -> RideTables:
    """The feed's tables, filled from the archive once per session."""
    return artifacts.once(spark, data_dir, ("replay",), lambda: replay_archive(spark, data_dir))


def replay_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the backfill and returns the live rides that came as messages."""
    stored = replay_archive(spark, data_dir)
    artifacts.remember(spark, data_dir, ("replay",), stored)
    return stored.streamed_rides().select("arrival_seq", *C.LIVE_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected delivery with its raw body and the reason."""
    return replayed(spark, data_dir).dead_letters.read().select("arrival_seq", "message_id", "raw", "reject_reason")


def gate_required_fields(spark: SparkSession, data_dir: str, required: Sequence[str] = ESSENTIAL_FIELDS) -> DataFrame:
    """Deliveries that are sound but lack a required field, with the names of what they lack.

    They go to the dead letters, and only deliveries that pass are stored as live rides. The
    gated feed has tables of its own; ``ingest_ride_messages`` fills the same ones if it is given
    the same list.
    """
    stored = replay_archive(spark, data_dir, required)
    return stored.dead_letters.read().where("missing_fields is not null").select(
        "arrival_seq", "message_id", "missing_fields")


def build_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the stored rides with severity, title, colour and message fields."""
    return replayed(spark, data_dir).outbox.read().select(*alerts.OUTBOX_COLUMNS)


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, stored rides, dead letters, alerts and redeliveries.

    Deliveries are first counted per message id (partial aggregation absorbs a
    much-redelivered id), then summed; a redelivery is every delivery of an id
    after its first.
    """
    parsed = ingest.parse_messages(tables.ride_messages(spark, data_dir))
    ok = F.col("reject_reason").isNull()
    per_id = parsed.groupBy(F.col("message.message_id").alias("message_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("ok"),
        F.count_if(ok & alerts.should_alert_expr()).alias("alerts"))
    return per_id.agg(
        F.sum("n").cast("long").alias("messages"),
        F.sum("ok").cast("long").alias("stored"),
        (F.sum("n") - F.sum("ok")).cast("long").alias("dead_letters"),
        F.sum("alerts").cast("long").alias("alerts"),
        F.coalesce(F.sum(F.when(F.col("message_id").isNotNull(), F.col("n") - 1)), F.lit(0))
        .cast("long").alias("redeliveries"))


def late_ride_report(spark: SparkSession, data_dir: str, lag_seconds: int = 3600) -> DataFrame:
    """Accepted timed deliveries per UTC hour of publication, the late ones, and the worst lag."""
    parsed = ingest.parse_messages(tables.ride_messages(spark, data_dir))
    rides = parsed.where(F.col("reject_reason").isNull() & F.col("timestamp").isNotNull())
    lag_us = F.unix_micros(F.col("message.publish_time")) - F.unix_micros(F.col("timestamp"))
    return (rides.select(utc_floor(F.col("message.publish_time"), 3600).alias("arrival_hour"),
                         lag_us.alias("lag_us"))
            .groupBy("arrival_hour")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(F.col("lag_us") > lag_seconds * 1_000_000).alias("late_rides"),
                 F.floor(F.max("lag_us") / 1_000_000).cast("long").alias("max_lag_seconds")))


def deliver_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts the outbox to the webhook named in the session settings (skipped when unset).

    Returns one delivery record per alert; a failed post is recorded, never raised.
    """
    outbox = replayed(spark, data_dir).outbox.read()
    url = spark.conf.get(WEBHOOK_SETTING, None)
    log = f"{dataset_store(spark, data_dir)}/deliveries/{uuid.uuid4().hex}"
    deliver(outbox, url).write.parquet(log)
    return spark.read.parquet(log)


def profile_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that message bodies carry and their kinds of value, to notice a producer's change early."""
    return ingest.field_profile(tables.ride_messages(spark, data_dir))


def dead_letter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected deliveries per reject reason and UTC hour of publication, to watch producer faults."""
    parsed = ingest.parse_messages(tables.ride_messages(spark, data_dir))
    return (parsed.where(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason", utc_floor(F.col("message.publish_time"), 3600).alias("publish_hour"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("delivery_attempt") > 1).alias("redelivered")))
