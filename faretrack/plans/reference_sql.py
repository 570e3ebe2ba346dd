"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state exactly.

Each constant computes one job's result over views named as the input tables.
The test suite runs them in DuckDB and compares with the Spark jobs. Times are
returned as UTC wall-clock timestamps. Labels come from ``faretrack.config``
so both engines use the very same text.
"""

from __future__ import annotations

from faretrack import config as C

_BLANKS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_PRICE = f"trim(price, {_BLANKS})"
_PLAIN_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _no_nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


CLEANED_HISTORY_CTE = f"""
cleaned_history AS (
  SELECT id,
         CASE WHEN timestamp IS NULL OR isnan(timestamp) THEN NULL
              ELSE to_timestamp(floor(timestamp)) AT TIME ZONE 'UTC' END AS timestamp,
         cab_type, name,
         CAST({_PRICE} AS DOUBLE) AS price,
         {_no_nan('distance')}, {_no_nan('surge_multiplier')}, source, destination,
         {_no_nan('temperature')}, {_no_nan('precipIntensity')}
  FROM ride_history_raw
  WHERE regexp_full_match({_PRICE}, {_PLAIN_DECIMAL})
)"""

PRICING_RULES_CTE = """
pricing_rules AS (
  SELECT name,
         round(covar_pop(price, distance) / nullif(var_pop(distance), 0) * 100) / 100 AS rate_per_mile,
         round((avg(price) - covar_pop(price, distance) / nullif(var_pop(distance), 0) * avg(distance))
               * 100) / 100 AS base_fare
  FROM cleaned_history
  WHERE distance > 0 AND price > 0
  GROUP BY name
)"""

_WEATHER_STATE = f"""CASE WHEN precipIntensity IS NULL OR isnan(precipIntensity) THEN NULL
     WHEN precipIntensity <= 0 THEN '{C.CLEAR}'
     WHEN temperature IS NULL OR isnan(temperature) THEN NULL
     WHEN temperature <= {C.FREEZING_POINT_F} THEN '{C.FREEZING}'
     ELSE '{C.RAINING}' END"""

_LIVE_UTC = """
live AS (
  SELECT ride_id, timestamp AT TIME ZONE 'UTC' AS timestamp, source, destination, cab_type, name,
         distance, surge_multiplier, temperature, precipIntensity, alert_trigger
  FROM live_rides
)"""

_RULE_FARE = f"""CASE WHEN r.distance IS NULL OR r.distance = 0 OR r.surge_multiplier IS NULL THEN NULL
     ELSE round((coalesce(q.base_fare, {C.DEFAULT_BASE_FARE}e0)
                 + r.distance * coalesce(q.rate_per_mile, {C.DEFAULT_RATE_PER_MILE}e0) * r.surge_multiplier)
                * 100) / 100 END"""

ENRICHED_RIDES_CTE = f"""
enriched_rides AS (
  SELECT r.ride_id, r.timestamp, r.source, r.destination, r.cab_type, r.name, r.surge_multiplier,
         r.distance, r.temperature, r.precipIntensity, r.alert_trigger, p.lat, p.lon,
         CAST(p.lat AS VARCHAR) || ',' || CAST(p.lon AS VARCHAR) AS Coordinates,
         q.base_fare, q.rate_per_mile,
         hour(r.timestamp) AS hour_of_day, dayofweek(r.timestamp) + 1 AS day_of_week,
         {_RULE_FARE} AS actual_price,
         CASE WHEN r.distance IS NULL OR r.surge_multiplier IS NULL THEN '{C.DQ_MISSING}'
              WHEN r.alert_trigger LIKE '%DQ%' THEN '{C.DQ_WARNING}'
              ELSE '{C.DQ_PASS}' END AS dq_status
  FROM live r
  JOIN pickup_points p ON r.source = p.location_name
  LEFT JOIN pricing_rules q ON r.name = q.name
  WHERE r.timestamp IS NOT NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ENRICHED = _with(CLEANED_HISTORY_CTE, PRICING_RULES_CTE, _LIVE_UTC, ENRICHED_RIDES_CTE)
_CENTS_SUM = "CAST(coalesce(sum(CAST(round(actual_price * 100) AS BIGINT)), 0) AS DOUBLE) / 100"

CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS rows_loaded,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match({_PRICE}, {_PLAIN_DECIMAL}), false)) AS rows_dropped,
       count(*) FILTER (WHERE coalesce(regexp_full_match({_PRICE}, {_PLAIN_DECIMAL}), false)) AS rows_kept
FROM ride_history_raw"""

CLEANED_HISTORY_SQL = _with(CLEANED_HISTORY_CTE) + "SELECT * FROM cleaned_history"

EARLIEST_RIDES_SQL = _with(CLEANED_HISTORY_CTE) + """
SELECT id, timestamp, price, source FROM cleaned_history
ORDER BY timestamp ASC NULLS LAST, id ASC NULLS LAST, price ASC NULLS LAST LIMIT 5"""

DISTANCE_HISTOGRAM_SQL = _with(CLEANED_HISTORY_CTE) + f"""
, hundredths AS (SELECT CAST(round(distance * 100) AS BIGINT) AS c FROM cleaned_history WHERE distance IS NOT NULL),
binned AS (
  SELECT CAST(floor((c - 2) / 50) AS INTEGER) + 1 AS bin, count(*) AS rides
  FROM hundredths WHERE c >= 2 AND c < 2 + 50 * {C.HISTOGRAM_BINS} GROUP BY 1)
SELECT CAST(g.range AS INTEGER) AS bin, CAST(2 + 50 * (g.range - 1) AS DOUBLE) / 100 AS lower,
       CAST(2 + 50 * g.range AS DOUBLE) / 100 AS upper, coalesce(b.rides, 0) AS rides
FROM range(1, {C.HISTOGRAM_BINS + 1}) g LEFT JOIN binned b ON b.bin = g.range"""

CATEGORY_MIX_SQL = _with(CLEANED_HISTORY_CTE) + """
, pairs AS (SELECT 'name' AS column_name, name AS value FROM cleaned_history
            UNION ALL SELECT 'source', source FROM cleaned_history),
counted AS (SELECT column_name, value, count(*) AS rides FROM pairs GROUP BY ALL)
SELECT column_name, value, rides, rides / sum(rides) OVER (PARTITION BY column_name) AS share FROM counted"""

SURGE_BY_HOUR_WEEKDAY_SQL = _with(CLEANED_HISTORY_CTE) + """
SELECT dayofweek(timestamp) + 1 AS day_of_week, hour(timestamp) AS hour_of_day, count(*) AS rides,
       avg(surge_multiplier) AS avg_surge
FROM cleaned_history WHERE timestamp IS NOT NULL GROUP BY ALL"""

WEATHER_FARE_EFFECT_SQL = _with(CLEANED_HISTORY_CTE) + f"""
SELECT name, {_WEATHER_STATE} AS weather_state, count(*) AS rides, avg(price) AS avg_price,
       avg(distance) AS avg_distance
FROM cleaned_history WHERE price > 0 GROUP BY ALL"""

PRICING_RULES_SQL = _with(CLEANED_HISTORY_CTE, PRICING_RULES_CTE) + "SELECT * FROM pricing_rules"

CALENDAR_FLAGS_SQL = _with(_LIVE_UTC) + """
SELECT ride_id, timestamp,
       CASE WHEN timestamp IS NULL THEN NULL
            ELSE isodow(timestamp) <= 5 AND (hour(timestamp) BETWEEN 7 AND 9 OR hour(timestamp) BETWEEN 17 AND 19)
       END AS is_rush_hour,
       CASE WHEN timestamp IS NULL THEN NULL ELSE hour(timestamp) BETWEEN 6 AND 18 END AS is_daytime
FROM live"""

TRAFFIC_TIER_SQL = """
SELECT r.ride_id, r.source, p.traffic_level, coalesce(p.traffic_level = 'high', false) AS is_hot_zone
FROM live_rides r LEFT JOIN pickup_points p ON r.source = p.location_name"""

WEATHER_STATE_SQL = _with(_LIVE_UTC) + f"""
SELECT ride_id, timestamp, temperature, precipIntensity, {_WEATHER_STATE} AS weather_state FROM live"""

_QUALITY_TAG = f"""CASE WHEN distance IS NULL OR surge_multiplier IS NULL THEN '{C.TAG_MISSING_DATA}'
     WHEN distance <= {C.SHORT_TRIP_MILES} THEN '{C.TAG_SHORT}'
     WHEN distance >= {C.LONG_TRIP_MILES} THEN '{C.TAG_LONG}' END"""

QUALITY_TAG_SQL = f"""
SELECT ride_id, distance, surge_multiplier, {_QUALITY_TAG} AS quality_tag FROM live_rides"""

SERVICE_TIERS_SQL = """
SELECT r.ride_id, r.timestamp AT TIME ZONE 'UTC' AS timestamp, r.name, c.service_tier
FROM live_rides r LEFT JOIN car_classes c ON r.name = c.name"""

TAG_BREAKDOWN_SQL = """
WITH t AS (SELECT list_distinct(list_filter(string_split(coalesce(alert_trigger, ''), ', '), lambda x: x <> '')) AS tags
           FROM live_rides),
u AS (SELECT unnest(CASE WHEN len(tags) > 0 THEN tags ELSE ['Normal'] END) AS tag FROM t)
SELECT CASE WHEN contains(tag, 'STORM') OR contains(tag, 'FREEZE') OR contains(tag, 'WEATHER') THEN 'weather'
            WHEN contains(tag, 'DQ') THEN 'quality'
            WHEN contains(tag, 'RUSH HOUR') OR contains(tag, 'HOT ZONE') OR contains(tag, 'LONG') THEN 'business'
            WHEN tag = 'Normal' THEN 'normal' ELSE 'other' END AS tag_group,
       tag, count(*) AS rides
FROM u GROUP BY ALL"""

_LIVE_ORDER_REST = ("source ASC NULLS LAST, destination ASC NULLS LAST, cab_type ASC NULLS LAST, "
                    "name ASC NULLS LAST, distance ASC NULLS LAST, surge_multiplier ASC NULLS LAST, "
                    "temperature ASC NULLS LAST, precipIntensity ASC NULLS LAST, alert_trigger ASC NULLS LAST")

LATEST_RIDES_SQL = _with(_LIVE_UTC) + f"""
SELECT * FROM live WHERE timestamp IS NOT NULL
ORDER BY timestamp DESC, ride_id ASC NULLS LAST, {_LIVE_ORDER_REST} LIMIT 10"""

DUPLICATE_RIDES_SQL = _with(_LIVE_UTC) + """
, keyed AS (SELECT * FROM live WHERE ride_id IS NOT NULL),
versions AS (SELECT ride_id, count(*) AS versions FROM (SELECT DISTINCT * FROM keyed) GROUP BY ride_id)
SELECT k.ride_id, count(*) AS copies, any_value(v.versions) AS versions,
       min(k.timestamp) AS first_seen, max(k.timestamp) AS last_seen
FROM keyed k JOIN versions v ON k.ride_id = v.ride_id
GROUP BY k.ride_id HAVING count(*) > 1"""

DEDUPED_LIVE_RIDES_SQL = _with(_LIVE_UTC) + f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY timestamp, {_LIVE_ORDER_REST}) AS rn
  FROM live WHERE ride_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM live WHERE ride_id IS NULL OR timestamp IS NULL"""

_ONSETS_CTE = f"""
stated AS (SELECT *, {_WEATHER_STATE} AS weather_state FROM live),
ordered AS (
  SELECT *, lag(weather_state) OVER (ORDER BY timestamp, ride_id ASC NULLS LAST, {_LIVE_ORDER_REST}) AS prev
  FROM stated WHERE timestamp IS NOT NULL AND weather_state IS NOT NULL),
onsets AS (
  SELECT * EXCLUDE (prev),
         CASE WHEN weather_state = '{C.RAINING}' AND coalesce(prev, '{C.CLEAR}') <> '{C.RAINING}'
                   THEN '{C.TAG_STORM_STARTED}'
              WHEN weather_state = '{C.FREEZING}' AND coalesce(prev, '{C.CLEAR}') <> '{C.FREEZING}'
                   THEN '{C.TAG_FREEZE_STARTED}' END AS onset_tag
  FROM ordered
  UNION ALL
  SELECT *, CAST(NULL AS VARCHAR) AS onset_tag FROM stated WHERE timestamp IS NULL OR weather_state IS NULL)"""

WEATHER_ONSETS_SQL = _with(_LIVE_UTC, _ONSETS_CTE) + """
SELECT ride_id, timestamp, weather_state, onset_tag FROM onsets"""

COMPOSED_TAGS_SQL = _with(_LIVE_UTC, _ONSETS_CTE) + f"""
, flagged AS (
  SELECT o.*, coalesce(p.traffic_level = 'high', false) AS hot,
         coalesce(isodow(o.timestamp) <= 5 AND (hour(o.timestamp) BETWEEN 7 AND 9
                  OR hour(o.timestamp) BETWEEN 17 AND 19), false) AS rush,
         coalesce(o.surge_multiplier > 1, false) AS surged
  FROM onsets o LEFT JOIN pickup_points p ON o.source = p.location_name)
SELECT ride_id, timestamp,
       nullif(concat_ws(', ',
         CASE WHEN rush AND surged THEN '{C.TAG_RUSH_HOUR}' END,
         CASE WHEN weather_state IN ('{C.RAINING}', '{C.FREEZING}') AND surged THEN '{C.TAG_WEATHER}' END,
         CASE WHEN hot AND surged THEN '{C.TAG_HOT_ZONE}' END,
         {_QUALITY_TAG},
         onset_tag), '') AS computed_tags
FROM flagged"""

KPIS_SQL = _ENRICHED + f"""
SELECT {_CENTS_SUM} AS revenue, avg(surge_multiplier) AS avg_surge, count(*) AS rides FROM enriched_rides"""

REVENUE_BY_SOURCE_SQL = _ENRICHED + f"""
SELECT source, {_CENTS_SUM} AS revenue, count(*) AS rides FROM enriched_rides GROUP BY source"""

SURGE_TREND_SQL = _ENRICHED + """
SELECT date_trunc('hour', timestamp) AS bucket_start, avg(surge_multiplier) AS avg_surge, count(*) AS rides
FROM enriched_rides GROUP BY 1"""

DQ_BREAKDOWN_SQL = _ENRICHED + """
, counted AS (SELECT dq_status, count(*) AS rides FROM enriched_rides GROUP BY 1)
SELECT dq_status, rides, rides / sum(rides) OVER () AS share FROM counted"""

PRICE_BY_TIER_SQL = _ENRICHED + """
SELECT c.service_tier, e.name, avg(e.actual_price) AS avg_fare, count(*) AS rides
FROM enriched_rides e LEFT JOIN car_classes c ON e.name = c.name GROUP BY ALL"""

LATEST_ALERTS_SQL = _ENRICHED + """
SELECT timestamp, ride_id, source, alert_trigger FROM enriched_rides
WHERE alert_trigger IS NOT NULL AND alert_trigger <> ''
ORDER BY timestamp DESC, ride_id ASC NULLS LAST, source ASC NULLS LAST, alert_trigger ASC NULLS LAST LIMIT 5"""

LIVE_FEED_SQL = _ENRICHED + f"""
SELECT timestamp, ride_id, source, name, surge_multiplier, distance, actual_price, dq_status,
       coalesce(alert_trigger, '{C.NORMAL_LABEL}') AS alert_label
FROM enriched_rides
ORDER BY timestamp DESC, ride_id ASC NULLS LAST, distance ASC NULLS LAST LIMIT 50"""

CURRENT_CONDITIONS_SQL = _ENRICHED + f"""
SELECT timestamp, ride_id, {_WEATHER_STATE} AS weather_state, alert_trigger FROM enriched_rides
ORDER BY timestamp DESC, ride_id DESC NULLS LAST, alert_trigger DESC NULLS LAST LIMIT 1"""

DASHBOARD_SLICE_SQL = _ENRICHED + """
SELECT e.ride_id, e.timestamp, e.source, e.name, c.service_tier, e.actual_price, e.dq_status
FROM enriched_rides e LEFT JOIN car_classes c ON e.name = c.name
WHERE CAST(e.timestamp AS DATE) BETWEEN DATE '2026-03-03' AND DATE '2026-03-03'
  AND c.service_tier IN ('Luxury Sedan', 'Super Luxury')
  AND e.source IN ('Old Exchange', 'Glassworks')"""

DQ_STATUS_EXTENDED_SQL = _ENRICHED + f"""
SELECT ride_id, timestamp, source, name, distance, surge_multiplier, alert_trigger,
       CASE WHEN distance IS NULL OR surge_multiplier IS NULL THEN '{C.DQ_MISSING}'
            WHEN distance <= 0 THEN '{C.DQ_ZERO_DISTANCE}'
            WHEN surge_multiplier >= {C.MAX_SURGE} THEN '{C.DQ_MAX_SURGE}'
            WHEN alert_trigger LIKE '%DQ: SHORT%' THEN '{C.DQ_WARNING}'
            ELSE '{C.DQ_PASS}' END AS dq_status
FROM enriched_rides"""

RULE_FARE_HOLDOUT_ERROR_SQL = _with(CLEANED_HISTORY_CTE, PRICING_RULES_CTE) + f"""
, r AS (SELECT h.* FROM cleaned_history h JOIN pickup_points p ON h.source = p.location_name
        WHERE h.timestamp >= TIMESTAMP '{C.DEFAULT_CUTOFF:%Y-%m-%d %H:%M:%S}'),
priced AS (SELECT r.name, r.price, {_RULE_FARE} AS rule_fare FROM r LEFT JOIN pricing_rules q ON r.name = q.name)
SELECT name, count(*) AS rides, avg(abs(price - rule_fare)) AS mae,
       100 * avg(CASE WHEN price <> 0 THEN abs(price - rule_fare) / abs(price) END) AS mape
FROM priced WHERE rule_fare IS NOT NULL GROUP BY name"""

LIVE_TABLE_SQL = _with(_LIVE_UTC) + "SELECT * FROM live"

EMPTY_LIVE_TABLE_SQL = _with(_LIVE_UTC) + "SELECT * FROM live WHERE false"

RULE_FARE_COVERAGE_SQL = _ENRICHED + """
SELECT name, count(*) AS rides,
       count(*) FILTER (WHERE base_fare IS NOT NULL AND rate_per_mile IS NOT NULL) AS fitted_rule_rides,
       count(*) FILTER (WHERE NOT (base_fare IS NOT NULL AND rate_per_mile IS NOT NULL)
                         AND actual_price IS NOT NULL) AS default_rule_rides,
       count(*) FILTER (WHERE base_fare IS NOT NULL AND rate_per_mile IS NOT NULL) / count(*) AS fitted_share
FROM enriched_rides GROUP BY name"""

PROVIDER_COMPARISON_SQL = _with(CLEANED_HISTORY_CTE) + """
, fares AS (
  SELECT h.source, h.destination, c.service_tier, h.cab_type, count(*) AS rides, avg(h.price) AS avg_price,
         sum(h.price) / sum(h.distance) AS price_per_mile
  FROM cleaned_history h JOIN car_classes c ON h.name = c.name
  WHERE h.price > 0 AND h.distance > 0 AND h.source IS NOT NULL AND h.destination IS NOT NULL
    AND c.service_tier IS NOT NULL
  GROUP BY ALL)
SELECT f.*, f.avg_price / t.lowest AS price_index
FROM fares f JOIN (SELECT source, destination, service_tier, min(avg_price) AS lowest FROM fares
                   GROUP BY ALL HAVING count(*) > 1) t USING (source, destination, service_tier)"""
