"""Declared schemas for every table boundary."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP_POINTS = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("traffic_level", T.StringType()),
])

CAR_CLASSES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("cab_type", T.StringType()),
    T.StructField("service_tier", T.StringType()),
    T.StructField("product_id", T.StringType()),
])

# The columns of the raw ride export that cleaning needs, with their raw types.
RAW_HISTORY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("cab_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("surge_multiplier", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipIntensity", T.DoubleType()),
])

# Pickup position columns of the raw export, used by the demand-zone jobs.
RAW_POSITIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

HISTORY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("cab_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("surge_multiplier", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipIntensity", T.DoubleType()),
])

LIVE_RIDES = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("cab_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("surge_multiplier", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipIntensity", T.DoubleType()),
    T.StructField("alert_trigger", T.StringType()),
])

# One delivery of the ride stream: a base64 body in a message envelope.
RIDE_MESSAGES = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("subscription", T.StringType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("message", T.StructType([
        T.StructField("data", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
    ])),
])

SOURCE_TABLES = {
    "pickup_points": PICKUP_POINTS,
    "car_classes": CAR_CLASSES,
    "live_rides": LIVE_RIDES,
    "ride_messages": RIDE_MESSAGES,
}
