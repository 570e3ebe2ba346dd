"""Stream jobs over the ride-message archive, each run until no delivery is left.

Every job reads the archive as a stream (one file, or a folder that receives
new files), processes the deliveries it has not seen and stops. Its results and
checkpoint stay in one folder per job and data folder, so a later run, also in
another session, adds only what new files hold. As with any file stream, a file
must not change once it is there. The returned frame is the job's whole result
as stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from faretrack import config as C
from faretrack.operators import alerts, serving
from faretrack.plans import artifacts
from faretrack.plans.releases import build_release, current_release
from faretrack.session import dataset_store
from faretrack.sources import tables
from faretrack.sources.tables import table_path
from faretrack.streaming import monitors
from faretrack.streaming.delivery import deliver, webhook_configured
from faretrack.streaming.ingest import DELIVERIES, RideTables, start_ingest
from faretrack.streaming.sources import archive_state, read_message_stream, single_file_glob

# Setting holding the operations webhook address; unset means alerts are not posted.
WEBHOOK_SETTING = "faretrack.alerts.webhook_url"
# A live table of more commits than this is rewritten into few large files.
MOST_COMMITS = 64
# Setting that bounds the input of one micro-batch in bytes, and its default.
BATCH_SETTING, BATCH_BYTES = "faretrack.stream.max_batch_bytes", 64 * 1024 ** 3


def _job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    return f"{dataset_store(spark, data_dir)}/streams/{job}"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, single_file_glob(table_path(data_dir, "ride_messages")),
                               max_bytes_per_trigger=int(spark.conf.get(BATCH_SETTING, str(BATCH_BYTES))))


def feed_tables(spark: SparkSession, data_dir: str, required: Sequence[str] = ()) -> RideTables:
    """The tables that the messages of a data folder fill, with separate ones for each list of required fields."""
    return RideTables(spark, _job_dir(spark, data_dir, "-".join(["feed", *required])))


def run_ingest(spark: SparkSession, data_dir: str, required: Sequence[str] = ()) -> RideTables:
    """Streams all messages that are new since the last run into the tables."""
    stored = feed_tables(spark, data_dir, required)
    state = archive_state(spark, table_path(data_dir, "ride_messages"))
    start_ingest(_messages(spark, data_dir), stored, required, feed=state).awaitTermination()
    if len(stored.rides.commits()) > MOST_COMMITS:
        stored.rides.compact()
    return stored


def ingest_ride_messages(spark: SparkSession, data_dir: str, required: Sequence[str] = ()) -> DataFrame:
    """Streams the messages into the live table, the dead letters and the alert outbox.

    Returns the live rides that came as messages. A delivery that lacks one of the ``required``
    fields is kept out of the live table.
    """
    return run_ingest(spark, data_dir, required).streamed_rides().select(*C.LIVE_COLUMNS)


def post_new_alerts(spark: SparkSession, stored: RideTables) -> int:
    """Posts the alerts that were not sent yet, and returns how many now are.

    Without an address, or with a placeholder for one, nothing is posted; a failed post is
    tried again next time.
    """
    url = spark.conf.get(WEBHOOK_SETTING, None)
    if not webhook_configured(url):
        return 0
    waiting = stored.outbox.read().join(stored.deliveries.read().select("arrival_seq"), "arrival_seq", "left_anti")
    log = f"{stored.root}/attempts/{uuid4().hex}"
    deliver(waiting, url).write.parquet(log)
    return stored.deliveries.append(spark.read.schema(DELIVERIES).parquet(log).where("status = 'sent'"))


def refresh_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes new messages into the live table and returns the serving view over the whole table.

    The table starts with the stored live rides. Prices come from the rules and models of the
    current release; only where there is none yet, one is built. The view is also registered
    as ``view_ride_dashboard``.
    """
    feed_tables(spark, data_dir).start_with(tables.live_rides(spark, data_dir))
    stored = run_ingest(spark, data_dir)
    post_new_alerts(spark, stored)
    release = current_release(spark, data_dir) or build_release(spark, data_dir)
    view = serving.score_live_rides(stored.rides.read(), release.table("zoned_locations"),
                                    release.table("pricing_rules"), release.fare_model())
    view.createOrReplaceTempView("view_ride_dashboard")
    return view


def dedupe_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming first delivery (smallest arrival sequence) of each ride id."""
    run = _job_dir(spark, data_dir, "dedupe")
    monitors.start_dedupe(_messages(spark, data_dir), f"{run}/out", f"{run}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out").select("arrival_seq", *C.LIVE_COLUMNS)


def alert_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of alerts per UTC hour of publication and severity title."""
    run = _job_dir(spark, data_dir, "alert_counts")
    monitors.start_alert_counts(_messages(spark, data_dir), f"{run}/out", f"{run}/_checkpoint").awaitTermination()
    return monitors.latest_result(spark, f"{run}/out")


def group_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of alerts that follow one another per severity and pickup, so that each trouble is seen once.

    The stream logs the alerts; incidents are told from the whole log, as a late alert can join two of them.
    """
    run = _job_dir(spark, data_dir, "incidents")
    monitors.start_alert_log(_messages(spark, data_dir), f"{run}/out", f"{run}/_checkpoint").awaitTermination()
    return alerts.group_incidents(spark.read.parquet(f"{run}/out"))


def windowed_surge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming rides, mean and max surge per fifteen-minute event-time window."""
    run = _job_dir(spark, data_dir, "windowed_surge")
    monitors.start_windowed_surge(_messages(spark, data_dir), f"{run}/out",
                                  f"{run}/_checkpoint").awaitTermination()
    return monitors.latest_result(spark, f"{run}/out")


def score_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving view computed on rides as they arrive, with their arrival sequence."""
    run = _job_dir(spark, data_dir, "score")
    monitors.start_score_stream(_messages(spark, data_dir), artifacts.zoned_locations(spark, data_dir),
                                artifacts.rules(spark, data_dir), artifacts.fare_model(spark, data_dir),
                                f"{run}/out", f"{run}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out")


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue, mean surge and ride count over the priced stream."""
    run = _job_dir(spark, data_dir, "kpis")
    monitors.start_stream_kpis(_messages(spark, data_dir), artifacts.zoned_locations(spark, data_dir),
                               artifacts.rules(spark, data_dir), f"{run}/out", f"{run}/_checkpoint").awaitTermination()
    return monitors.latest_result(spark, f"{run}/out")
