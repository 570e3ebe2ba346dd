"""Stream monitors over accepted rides: dedupe, alert counts, surge windows, scoring, KPIs.

Each takes the streaming frame of deliveries and returns a started query. All
keep their progress and state in a checkpoint folder, so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrack import schemas
from faretrack.functions.money import cents
from faretrack.functions.timeparts import utc_floor
from faretrack.operators import alerts, ingest, serving


def accepted_stream(messages: DataFrame) -> DataFrame:
    """Accepted rides with arrival_seq and publish_time, parsed per row (no state)."""
    parsed = ingest.parse_messages(messages.withColumn("publish_time", F.col("message.publish_time")))
    return ingest.accepted_rides(parsed, keep=("arrival_seq", "publish_time"))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _result_per_batch(result: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Complete-mode result written whole per batch into ``batch_id=<n>`` (results here are
    small: hours or windows). A replayed batch rewrites only its own folder; readers take
    the newest batch with ``latest_result``."""
    def write(df, batch_id):
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def latest_result(spark, path: str) -> DataFrame:
    """The newest complete result written by ``_result_per_batch``."""
    df = spark.read.parquet(path)
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == newest).drop("batch_id")


def _append_files(result: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append to a Parquet folder through the file sink, whose log makes each batch land once."""
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# --- first delivery per ride id ------------------------------------------------------------

DEDUPED = T.StructType([T.StructField("arrival_seq", T.LongType()), *schemas.LIVE_RIDES.fields])


def marked_for_dedupe(rides: DataFrame) -> DataFrame:
    """Each micro-batch's rides, plus one marker row per ride id first seen in this batch.

    The markers come from Spark's streaming dropDuplicates, whose state holds
    every ride id seen so far, with no watermark: late deliveries are still
    recognised and nothing is dropped for lateness. Rows with a null id or time
    are marked to pass unchanged.
    """
    rows = rides.select(*DEDUPED.fieldNames())
    keyed = F.col("ride_id").isNotNull() & F.col("timestamp").isNotNull()
    new_ids = (rows.where(keyed).dropDuplicates(["ride_id"]).select("ride_id")
               .withColumn("_mark", F.lit("new")))
    data = rows.withColumn("_mark", F.when(keyed, F.lit("ride")).otherwise(F.lit("pass")))
    return data.unionByName(new_ids, allowMissingColumns=True)


def first_deliveries(batch: DataFrame) -> DataFrame:
    """From one marked micro-batch: the earliest-arriving row of each newly seen ride id,
    and the pass-through rows. A batch-local aggregate, merged map-side."""
    cols = list(DEDUPED.fieldNames())
    new_ids = batch.where(F.col("_mark") == "new").select("ride_id")
    rides = batch.where(F.col("_mark") == "ride")
    firsts = (rides.join(new_ids, "ride_id", "left_semi").groupBy("ride_id")
              .agg(F.min_by(F.struct(*cols), F.col("arrival_seq")).alias("_r")).select("_r.*"))
    return firsts.unionByName(batch.where(F.col("_mark") == "pass").select(*cols))


def start_dedupe(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the first delivery (smallest arrival_seq) of each ride id across the stream.

    Streaming dropDuplicates alone keeps whichever copy reaches it first inside
    a micro-batch; here it only names the ids that are new, and the batch's own
    rows decide which copy came first. Each batch writes its ``batch_id=<n>``
    folder, so a replayed batch rewrites the same rows.
    """
    def write(batch, batch_id):
        batch = batch.persist()
        try:
            first_deliveries(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    writer = (marked_for_dedupe(accepted_stream(messages)).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# --- aggregates -----------------------------------------------------------------------------


def alert_counts(rides: DataFrame) -> DataFrame:
    """Alerts per UTC hour of publication and severity title; redeliveries count again."""
    titled = rides.where(alerts.should_alert_expr()).select(
        utc_floor(F.col("publish_time"), 3600).alias("publish_hour"), alerts.title_expr().alias("title"))
    return titled.groupBy("publish_hour", "title").agg(F.count(F.lit(1)).alias("alerts"))


def windowed_surge(rides: DataFrame, minutes: int = 15) -> DataFrame:
    """Rides, mean and max surge per tumbling event-time window; late rides still count."""
    timed = rides.where(F.col("timestamp").isNotNull())
    return (timed.groupBy(F.window("timestamp", f"{minutes} minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("rides"), F.avg("surge_multiplier").alias("avg_surge"),
                 F.max("surge_multiplier").alias("max_surge"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "rides", "avg_surge", "max_surge"))


def running_kpis(priced: DataFrame) -> DataFrame:
    """Running revenue (exact cents), mean surge and ride count."""
    return priced.agg((F.coalesce(F.sum(cents(F.col("actual_price"))), F.lit(0)) / 100).alias("revenue"),
                      F.avg("surge_multiplier").alias("avg_surge"), F.count(F.lit(1)).alias("rides"))


def start_alert_counts(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    return _result_per_batch(alert_counts(accepted_stream(messages)), path, checkpoint, available_now)


def start_alert_log(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends every alert once to a log of files, as it arrives and however late."""
    return _append_files(alerts.published_alerts(accepted_stream(messages)), path, checkpoint, available_now)


def start_windowed_surge(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    return _result_per_batch(windowed_surge(accepted_stream(messages)), path, checkpoint, available_now)


def score_stream(messages: DataFrame, zones: DataFrame, rules: DataFrame, fare_model) -> DataFrame:
    """The serving view over arriving rides, with arrival_seq; stream-static lookups only."""
    rides = accepted_stream(messages).drop("publish_time")
    return serving.score_live_rides(rides, zones, rules, fare_model, keep=("arrival_seq",))


def start_score_stream(messages: DataFrame, zones: DataFrame, rules: DataFrame, fare_model, path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _append_files(score_stream(messages, zones, rules, fare_model), path, checkpoint, available_now)


def start_stream_kpis(messages: DataFrame, zones: DataFrame, rules: DataFrame, path: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    priced = serving.enrich_live_rides(accepted_stream(messages), zones, rules)
    return _result_per_batch(running_kpis(priced), path, checkpoint, available_now)
