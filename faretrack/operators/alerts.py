"""Alert decisions, severity and the outbox of messages for the operations webhook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrack import config as C


def should_alert_expr(surge_threshold: float = C.ALERT_SURGE) -> Column:
    """High surge, or a tag naming a data-quality problem, a storm or a freeze (case-sensitive)."""
    tag = F.col("alert_trigger")
    keyword = None
    for word in C.ALERT_KEYWORDS:
        cond = tag.contains(word)
        keyword = cond if keyword is None else (keyword | cond)
    return F.coalesce(F.col("surge_multiplier") >= surge_threshold, F.lit(False)) | F.coalesce(
        keyword, F.lit(False))


def _severity(pick: int) -> Column:
    tag = F.coalesce(F.col("alert_trigger"), F.lit(""))
    expr = None
    for word, title, color in C.ALERT_SEVERITY:
        value = F.lit(title) if pick == 0 else F.lit(color)
        expr = F.when(tag.contains(word), value) if expr is None else expr.when(tag.contains(word), value)
    fallback = F.lit(C.ALERT_SURGE_TITLE) if pick == 0 else F.lit(C.ALERT_SURGE_COLOR)
    return expr.otherwise(fallback)


def title_expr() -> Column:
    """Alert title by the first severity keyword in the tag, else the surge title."""
    return _severity(0)


def color_expr() -> Column:
    return _severity(1).cast("int")


def surge_text_expr() -> Column:
    """'x' and the surge as its shortest decimal with a fraction digit (x2.0, x2.15), or 'Unknown'.

    Spark writes very small or large doubles in scientific notation; their digits and
    exponent are spelled out as a plain decimal.
    """
    s = F.col("surge_multiplier")
    text = s.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]", ""), r"(?<=.)0+\z", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0")), F.lit("."),
                     F.when(F.length(digits) > exponent + 1, F.substring(digits, exponent + 2, F.length(digits))).otherwise("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    spelled = F.concat(sign, F.when(exponent >= 0, large).otherwise(small))
    text = F.when(text.contains("E"), spelled).otherwise(text)
    return F.when(s.isNull(), F.lit("Unknown")).otherwise(F.concat(F.lit("x"), text))


def alert_outbox(rides: DataFrame, surge_threshold: float = C.ALERT_SURGE) -> DataFrame:
    """Stored rides that alert, with title, colour and message fields; ride id kept as delivery key."""
    return rides.where(should_alert_expr(surge_threshold)).select(
        "arrival_seq", "ride_id",
        title_expr().alias("title"),
        color_expr().alias("color"),
        F.coalesce(F.col("alert_trigger"), F.lit("None")).alias("trigger_text"),
        surge_text_expr().alias("surge_text"),
        F.coalesce(F.substring("ride_id", 1, 8), F.lit("N/A")).alias("ride_ref"),
        *[F.col(c).alias(f"_ride_{c}") for c in ("timestamp", "source", "destination", "cab_type",
                                                  "name", "distance", "temperature", "precipIntensity")],
    )


def published_alerts(rides: DataFrame) -> DataFrame:
    """Rides that alert and whose time of publication is known, with what incidents are made of."""
    return rides.where(should_alert_expr() & F.col("publish_time").isNotNull()).select(
        "arrival_seq", "publish_time", title_expr().alias("title"), "source", "ride_id", "surge_multiplier")


def group_incidents(published: DataFrame, gap_minutes: int = C.INCIDENT_GAP_MINUTES) -> DataFrame:
    """Incidents: alerts of one title and pickup, each published less than the gap after the one before.

    Alerts within one slot of the gap's length always belong together. So only the first and last
    alert of each slot are put in order, and a pickup with very many alerts is no large group.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("publish_time")
    alerts = published.withColumn("slot", F.floor(at / gap))
    slots = alerts.groupBy("title", "source", "slot").agg(F.min("publish_time").alias("first"), F.max("publish_time").alias("last"))
    in_order = Window.partitionBy("title", "source").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    started = slots.withColumn("opens", F.when(F.coalesce(pause >= gap, F.lit(True)), F.col("first"))).select(
        F.col("title").alias("_title"), F.col("source").alias("_source"), F.col("slot").alias("_slot"),
        F.last("opens", ignorenulls=True).over(in_order).alias("started_at"))
    same = ((F.col("title") == F.col("_title")) & F.col("source").eqNullSafe(F.col("_source"))
            & (F.col("slot") == F.col("_slot")))
    return alerts.join(started, same).groupBy("title", "source", "started_at").agg(
        F.max("publish_time").alias("last_alert_at"), F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("ride_id").alias("rides"), F.max("surge_multiplier").alias("peak_surge"))


OUTBOX_COLUMNS = ("arrival_seq", "ride_id", "title", "color", "trigger_text", "surge_text", "ride_ref")


def _shown(column: str, unit: str = "") -> Column:
    return F.coalesce(F.concat(F.col(f"_ride_{column}").cast("string"), F.lit(unit)), F.lit("not reported"))


def alert_payload(outbox: DataFrame) -> DataFrame:
    """The webhook body of each alert as JSON: one card that names the cause and lists the ride's facts."""
    facts = {
        "Pickup": _shown("source"), "Drop-off": _shown("destination"), "Distance": _shown("distance", " mi"),
        "Provider": _shown("cab_type"), "Class": _shown("name"), "Surge": F.col("surge_text"),
        "Temperature": _shown("temperature", " F"), "Rain": _shown("precipIntensity"), "Ride time (UTC)": _shown("timestamp"),
    }
    card = F.struct(
        F.col("title").alias("title"),
        F.concat(F.lit("Ride "), F.col("ride_ref"), F.lit(" was flagged: "), F.col("trigger_text")).alias("description"),
        F.col("color").alias("color"),
        F.array(*[F.struct(F.lit(name).alias("name"), value.alias("value"), F.lit(True).alias("inline"))
                  for name, value in facts.items()]).alias("fields"))
    return outbox.select(*OUTBOX_COLUMNS, F.to_json(F.struct(F.array(card).alias("embeds"))).alias("payload"))
