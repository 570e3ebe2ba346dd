"""Ingestion of ride messages: the live table, the dead letters and the alert outbox.

A stream and a replay of an archive run the same steps on each batch, and write to the same
three tables: first the accepted rides, then the rejected deliveries, then the alerts of the
rides that are stored by now. Every table holds a delivery at most once, whoever brings it, so
a batch that runs again after a failure adds only what was missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrack import schemas
from faretrack.operators import alerts, ingest
from faretrack.sources.journal import JournalTable

STORED_RIDES = T.StructType([T.StructField("arrival_seq", T.LongType()), *schemas.LIVE_RIDES.fields,
                             T.StructField("publish_time", T.TimestampType())])
DEAD_LETTERS = (T.StructType().add("arrival_seq", "long").add("message_id", "string").add("raw", "string")
                .add("reject_reason", "string").add("missing_fields", "string"))
OUTBOX = (T.StructType().add("arrival_seq", "long").add("ride_id", "string").add("title", "string").add("color", "integer")
          .add("trigger_text", "string").add("surge_text", "string").add("ride_ref", "string").add("payload", "string"))
DELIVERIES = (T.StructType().add("arrival_seq", "long").add("ride_id", "string").add("status", "string")
              .add("detail", "string"))


class RideTables:
    """The tables that one feed of ride messages fills, under one folder.

    ``rides`` is the live table. Rides that were there before the feed have no arrival_seq.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.rides = JournalTable(spark, f"{self.root}/rides", STORED_RIDES)
        self.dead_letters = JournalTable(spark, f"{self.root}/dead_letters", DEAD_LETTERS)
        self.outbox = JournalTable(spark, f"{self.root}/outbox", OUTBOX)
        self.deliveries = JournalTable(spark, f"{self.root}/deliveries", DELIVERIES)

    def start_with(self, rides: DataFrame) -> int:
        """Puts the rides stored before the feed into the live table, once."""
        added = rides.withColumn("arrival_seq", F.lit(None).cast("long")).withColumn(
            "publish_time", F.lit(None).cast("timestamp"))
        return self.rides.append(added, origin="before the feed")

    def streamed_rides(self) -> DataFrame:
        """The live rides that came as messages."""
        return self.rides.read().where(F.col("arrival_seq").isNotNull())


def store_messages(messages: DataFrame, tables: RideTables, required: Sequence[str] = ()) -> int:
    """Files a batch of deliveries into the tables and returns the number of new live rides.

    A delivery that lacks one of the ``required`` fields goes to the dead letters.
    """
    timed = messages.withColumn("publish_time", F.col("message.publish_time"))
    parsed = ingest.parse_messages(timed, required).persist()
    try:
        rides = ingest.accepted_rides(parsed, keep=("arrival_seq", "publish_time"))
        added = tables.rides.append(rides)
        tables.dead_letters.append(ingest.dead_letters(parsed))
        tables.outbox.append(alerts.alert_payload(alerts.alert_outbox(rides)))
    finally:
        parsed.unpersist()
    return added


def start_ingest(messages: DataFrame, tables: RideTables, required: Sequence[str] = (), available_now: bool = True,
                 processing_time: str = "10 seconds", feed: str = "feed") -> StreamingQuery:
    """Starts the ingest stream over a streaming frame of deliveries.

    ``feed`` names the source: its progress is kept under that name.
    """
    writer = (messages.writeStream.foreachBatch(lambda batch, _: store_messages(batch, tables, required) and None)
              .option("checkpointLocation", f"{tables.root}/_checkpoint/{feed}"))
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": processing_time})).start()
