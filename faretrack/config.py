"""Fixed vocabulary and default parameters shared by all jobs.

Text values here must match producer labels exactly: several emoji carry the
invisible variation selector U+FE0F, so each label is defined once and reused.
"""

from __future__ import annotations

import datetime as _dt

# Columns kept from the raw ride export, in output order.
HISTORY_COLUMNS = (
    "id", "timestamp", "cab_type", "name", "price", "distance", "surge_multiplier",
    "source", "destination", "temperature", "precipIntensity",
)

# Columns of the live ride table, in table order.
LIVE_COLUMNS = (
    "ride_id", "timestamp", "source", "destination", "cab_type", "name", "distance",
    "surge_multiplier", "temperature", "precipIntensity", "alert_trigger",
)

# Numeric fields of a ride message body.
MESSAGE_NUMERIC_FIELDS = ("distance", "surge_multiplier", "temperature", "precipIntensity")
# Text fields of a ride message body.
MESSAGE_TEXT_FIELDS = ("ride_id", "source", "destination", "cab_type", "name")

# Fare-model features, in vector order.
FARE_FEATURES = (
    "distance", "surge_multiplier", "cab_type", "name", "temperature", "precipIntensity",
    "cluster_id", "hour_of_day", "day_of_week",
)

# Rule fare used when a car class has no fitted rule.
DEFAULT_BASE_FARE = 10.34
DEFAULT_RATE_PER_MILE = 2.83

# Train / hold-out split of the ride history.
DEFAULT_CUTOFF = _dt.datetime(2026, 2, 23, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Weekly cutoffs at which the fare model is tested on the week that follows.
BACKTEST_CUTOFFS = (DEFAULT_CUTOFF - _dt.timedelta(weeks=2), DEFAULT_CUTOFF - _dt.timedelta(weeks=1), DEFAULT_CUTOFF)
# Hours that the revenue forecast covers, from the cutoff on.
FORECAST_HOURS = 144

# Zone count used by the zone dimension and sweep range for choosing it.
DEFAULT_ZONES = 6
ZONE_SWEEP = (3, 4, 5, 6, 7)

# Boosted-tree settings of the fare model.
GBT_ITERATIONS = 50
GBT_LEARNING_RATE = 0.3
GBT_MAX_DEPTH = 5
GBT_SEED = 42

# Alert tags written by the ride producer, grouped by kind.
TAG_STORM_STARTED = "🌧️ STORM STARTED"
TAG_FREEZE_STARTED = "❄️ FREEZE STARTED"
TAG_WEATHER = "☔ WEATHER"
TAG_RUSH_HOUR = "🚗 RUSH HOUR"
TAG_HOT_ZONE = "🔥 HOT ZONE"
TAG_LONG = "🛣️ LONG"
TAG_MISSING_DATA = "🚫 DQ: MISSING DATA"
TAG_SHORT = "⚠️ DQ: SHORT"

# Thresholds of the producer's quality tags (miles).
SHORT_TRIP_MILES = 0.2
LONG_TRIP_MILES = 6.0

# Data-quality status labels of the serving view.
DQ_MISSING = "Error: Missing Data 🚫"
DQ_ZERO_DISTANCE = "Error: Zero Distance 🚫"
DQ_MAX_SURGE = "Warning: Max Surge 📈"
DQ_WARNING = "Warning: Data Quality ⚠️"
DQ_PASS = "Pass"
MAX_SURGE = 3.0

# Accuracy grades of the serving view and their MAPE thresholds (fractions).
ACCURACY_CRITICAL = "CRITICAL 🔴"
ACCURACY_WARNING = "WARNING 🟡"
ACCURACY_NORMAL = "NORMAL 🟢"
CRITICAL_MAPE = 0.5
WARNING_MAPE = 0.2

# Alert severity, highest priority first: (keyword in the tag, title, colour).
ALERT_SEVERITY = (
    ("FREEZE", "❄️ WEATHER ALERT: FREEZING", 3447003),
    ("STORM", "⛈️ WEATHER ALERT: STORM", 15105570),
    ("DQ", "🚫 DATA QUALITY ISSUE", 16776960),
)
# A pause of so many minutes without an alert of its kind ends an incident.
INCIDENT_GAP_MINUTES = 30
# Title and colour of an alert raised by surge alone.
ALERT_SURGE_TITLE = "🚨 HIGH SURGE DETECTED"
ALERT_SURGE_COLOR = 15158332
# Keywords that make a tagged ride alert, and the surge that alerts by itself.
ALERT_KEYWORDS = ("DQ", "STORM", "FREEZE")
ALERT_SURGE = 2.0

# Label shown in the live feed for an untagged ride.
NORMAL_LABEL = "✅ Normal"

# Weather states.
CLEAR = "CLEAR"
RAINING = "RAINING"
FREEZING = "FREEZING"
FREEZING_POINT_F = 32.0

# Calendar windows of the producer: rush hours (inclusive, Monday-Friday) and daytime.
RUSH_HOURS = ((7, 9), (17, 19))
DAYTIME_HOURS = (6, 18)

# Distance histogram of the producer, in miles.
HISTOGRAM_START = 0.02
HISTOGRAM_WIDTH = 0.5
HISTOGRAM_BINS = 16
