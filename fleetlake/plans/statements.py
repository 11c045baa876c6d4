"""Plain-SQL statements of what several queries return, in DuckDB's dialect.

They restate the cleaning rules and reports independently of the Spark plans,
over the raw tables registered as views under their own names, and are used
to test those plans. Each constant is named for the query it states; the
default dates are the plans' defaults.
"""

from __future__ import annotations

from fleetlake.operators.summaries import risk_story_sql

# Plain or exponent decimal numbers (no separators, symbols or words).
_DEC = r"'[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'"
# Timestamp text forms accepted by the feeds, all UTC.
_TS = r"'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?'"


def _txt(c: str) -> str:
    return f"nullif(trim({c}), '')"


def _ts(c: str) -> str:
    t = _txt(c)
    return f"CASE WHEN regexp_full_match({t}, {_TS}) THEN try_cast(regexp_replace(replace({t}, 'T', ' '), 'Z$', '') AS TIMESTAMP) END"


def _num(c: str) -> str:
    t = _txt(c)
    return f"CASE WHEN regexp_full_match({t}, {_DEC}) AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END"


def _bad(c: str, parsed: str) -> str:
    return f"({_txt(c)} IS NOT NULL AND {parsed} IS NULL)"


_SENSORS = [
    "odometer_km", "battery_voltage", "engine_temp_c", "oil_pressure_kpa",
    "tire_pressure_fl", "tire_pressure_fr", "tire_pressure_rl", "tire_pressure_rr",
]

# Every raw reading with cleaned fields and the first failing rule (NULL if valid), all dates.
_TAGGED_TELEMETRY = f"""
tel_typed AS (
  SELECT business_date, source_file, upper({_txt('vin')}) AS vin, {_ts('event_timestamp')} AS event_timestamp,
         {', '.join(f'{_num(s)} AS {s}' for s in _SENSORS)},
         {' OR '.join(_bad(s, _num(s)) for s in _SENSORS)} AS _bad_number,
         upper({_txt('dtc_code')}) AS dtc_code, upper({_txt('severity')}) AS severity, upper({_txt('country')}) AS country
  FROM telemetry_readings
),
tel_rules AS (
  SELECT *, CASE
      WHEN vin IS NULL THEN 'missing_key'
      WHEN event_timestamp IS NULL THEN 'invalid_timestamp'
      WHEN _bad_number OR (severity IS NOT NULL AND severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'))
           OR (country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{{2}}')) THEN 'invalid_value'
      WHEN odometer_km < 0 THEN 'out_of_range' END AS rule_reason
  FROM tel_typed
),
tel_tagged AS (
  SELECT *, CASE WHEN rule_reason IS NOT NULL THEN rule_reason
                 WHEN row_number() OVER (PARTITION BY rule_reason IS NULL, business_date, vin, event_timestamp, dtc_code
                      ORDER BY source_file NULLS LAST, {', '.join(f'{s} NULLS LAST' for s in _SENSORS)},
                               severity NULLS LAST, country NULLS LAST) > 1 THEN 'duplicate' END AS reject_reason
  FROM tel_rules
),
tel_kept AS (
  SELECT source_file, vin, event_timestamp, CAST(event_timestamp AS DATE) AS event_date, {', '.join(_SENSORS)},
         dtc_code, severity, business_date, country
  FROM tel_tagged WHERE reject_reason IS NULL
)"""

FLEET_READINGS = f"""
WITH {_TAGGED_TELEMETRY},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vin, event_timestamp, dtc_code ORDER BY business_date,
           source_file NULLS LAST, {', '.join(f'{s} NULLS LAST' for s in _SENSORS)}, severity NULLS LAST, country NULLS LAST) AS rn
  FROM tel_kept
)
SELECT source_file, vin, event_timestamp, event_date, {', '.join(_SENSORS)}, dtc_code, severity, business_date, country
FROM ranked WHERE rn = 1
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {_TAGGED_TELEMETRY}
SELECT business_date, CAST(CAST(business_date AS DATE) - event_date AS INTEGER) AS lag_days,
       count(*) AS reading_count, count(DISTINCT vin) AS vehicle_count
FROM tel_kept GROUP BY ALL
"""

RESENT_READINGS = f"""
WITH {_TAGGED_TELEMETRY}
SELECT vin, event_timestamp, dtc_code, count(DISTINCT business_date) AS batch_count,
       min(business_date) AS first_business_date, max(business_date) AS last_business_date
FROM tel_kept GROUP BY vin, event_timestamp, dtc_code HAVING count(DISTINCT business_date) >= 2
"""

VEHICLE_DAILY_SENSOR_PROFILE = f"""
WITH {_TAGGED_TELEMETRY},
fleet AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin, event_timestamp, dtc_code ORDER BY business_date,
           source_file NULLS LAST, {', '.join(f'{s} NULLS LAST' for s in _SENSORS)}, severity NULLS LAST, country NULLS LAST) AS rn
  FROM tel_kept) WHERE rn = 1
)
SELECT vin, event_date, count(*) AS reading_count, min(battery_voltage) AS min_battery_voltage,
       avg(battery_voltage) AS avg_battery_voltage, max(engine_temp_c) AS max_engine_temp_c,
       avg(engine_temp_c) AS avg_engine_temp_c, min(oil_pressure_kpa) AS min_oil_pressure_kpa,
       least(min(tire_pressure_fl), min(tire_pressure_fr), min(tire_pressure_rl), min(tire_pressure_rr)) AS min_tire_pressure_kpa,
       max(odometer_km) AS max_odometer_km
FROM fleet GROUP BY vin, event_date
"""

_SERVICE_TAGGED = f"""
srv_typed AS (
  SELECT business_date, source_file, {_txt('service_id')} AS service_id, upper({_txt('vin')}) AS vin,
         upper({_txt('dealer_id')}) AS dealer_id,
         {_ts('service_open_timestamp')} AS service_open_timestamp, {_ts('service_close_timestamp')} AS service_close_timestamp,
         {_txt('service_close_timestamp')} AS _close_text,
         upper({_txt('service_type')}) AS service_type,
         CASE WHEN lower({_txt('warranty_flag')}) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
              WHEN lower({_txt('warranty_flag')}) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS warranty_flag,
         {_txt('warranty_flag')} AS _flag_text,
         {_num('labor_hours')} AS labor_hours, {_txt('labor_hours')} AS _labor_text,
         CASE WHEN regexp_full_match({_txt('parts_cost')}, {_DEC}) THEN try_cast({_txt('parts_cost')} AS DECIMAL(12,2)) END AS parts_cost,
         {_txt('parts_cost')} AS _cost_text,
         upper({_txt('service_status')}) AS service_status
  FROM service_visits
),
srv_rules AS (
  SELECT *, CASE
      WHEN service_id IS NULL OR vin IS NULL THEN 'missing_key'
      WHEN service_open_timestamp IS NULL OR (_close_text IS NOT NULL AND service_close_timestamp IS NULL) THEN 'invalid_timestamp'
      WHEN (_flag_text IS NOT NULL AND warranty_flag IS NULL) OR (_labor_text IS NOT NULL AND labor_hours IS NULL)
           OR (_cost_text IS NOT NULL AND parts_cost IS NULL) THEN 'invalid_value'
      WHEN labor_hours < 0 OR parts_cost < 0 THEN 'out_of_range'
      WHEN service_close_timestamp < service_open_timestamp THEN 'close_before_open' END AS rule_reason
  FROM srv_typed
),
srv_tagged AS (
  SELECT *, CASE WHEN rule_reason IS NOT NULL THEN rule_reason
                 WHEN row_number() OVER (PARTITION BY rule_reason IS NULL, business_date, service_id
                      ORDER BY source_file NULLS LAST, vin NULLS LAST, dealer_id NULLS LAST,
                               service_open_timestamp NULLS LAST, service_close_timestamp NULLS LAST,
                               service_type NULLS LAST, warranty_flag NULLS LAST, labor_hours NULLS LAST,
                               parts_cost NULLS LAST, service_status NULLS LAST) > 1 THEN 'duplicate' END AS reject_reason
  FROM srv_rules
)"""

CLEAN_SERVICE_EVENTS = f"""
WITH {_SERVICE_TAGGED}
SELECT source_file, service_id, vin, dealer_id, service_open_timestamp, service_close_timestamp,
       CAST(service_open_timestamp AS DATE) AS service_date, service_type, warranty_flag, labor_hours, parts_cost,
       (epoch_us(service_close_timestamp) - epoch_us(service_open_timestamp)) / 3600000000.0 AS service_duration_hours,
       service_status, 'vehicle_health_2026_03_15.zip' AS source_zip, 'vehicle_health_2026-03-15' AS pipeline_run_id,
       TIMESTAMP '2026-03-16 00:00:00' AS ingested_at, business_date
FROM srv_tagged WHERE reject_reason IS NULL AND business_date = '2026-03-15'
"""

SERVICE_VISIT_CURRENT_STATE = f"""
WITH {_SERVICE_TAGGED},
kept AS (SELECT * FROM srv_tagged WHERE reject_reason IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY business_date DESC) AS rn,
                  min(business_date) OVER (PARTITION BY service_id) AS first_business_date FROM kept)
SELECT service_id, vin, dealer_id, service_open_timestamp, service_close_timestamp, service_type, warranty_flag,
       labor_hours, parts_cost,
       (epoch_us(service_close_timestamp) - epoch_us(service_open_timestamp)) / 3600000000.0 AS service_duration_hours,
       service_status, first_business_date, business_date AS last_business_date
FROM ranked WHERE rn = 1
"""

_VEHICLES_TAGGED = f"""
veh_typed AS (
  SELECT business_date, source_file, upper({_txt('vin')}) AS vin, {_txt('model')} AS model,
         CASE WHEN regexp_full_match({_txt('model_year')}, '[+-]?\\d+') THEN try_cast({_txt('model_year')} AS INTEGER) END AS model_year,
         {_txt('model_year')} AS _year_text,
         upper({_txt('powertrain')}) AS powertrain, {_txt('production_plant')} AS production_plant,
         CASE WHEN regexp_full_match({_txt('warranty_start_date')}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({_txt('warranty_start_date')} AS DATE) END AS warranty_start_date,
         {_txt('warranty_start_date')} AS _date_text,
         upper({_txt('customer_region')}) AS customer_region
  FROM vehicle_registry
),
veh_rules AS (
  SELECT *, CASE WHEN vin IS NULL THEN 'missing_key'
                 WHEN _date_text IS NOT NULL AND warranty_start_date IS NULL THEN 'invalid_timestamp'
                 WHEN _year_text IS NOT NULL AND model_year IS NULL THEN 'invalid_value' END AS rule_reason
  FROM veh_typed
)"""

CLEAN_VEHICLE_REGISTRY = f"""
WITH {_VEHICLES_TAGGED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vin ORDER BY business_date DESC, source_file NULLS LAST, model NULLS LAST,
            model_year NULLS LAST, powertrain NULLS LAST, production_plant NULLS LAST, warranty_start_date NULLS LAST,
            customer_region NULLS LAST) AS rn
  FROM veh_rules WHERE rule_reason IS NULL AND business_date <= '2026-03-15'
)
SELECT vin, model, model_year, powertrain, production_plant, warranty_start_date, customer_region, business_date, source_file
FROM ranked WHERE rn = 1
"""

CLEAN_DEALER_DIRECTORY = f"""
WITH d AS (
  SELECT upper({_txt('dealer_id')}) AS dealer_id, {_txt('dealer_name')} AS dealer_name, upper({_txt('country')}) AS country,
         upper({_txt('region')}) AS region, upper({_txt('dealer_tier')}) AS dealer_tier
  FROM dealer_directory
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dealer_id ORDER BY dealer_name NULLS LAST, country NULLS LAST,
            region NULLS LAST, dealer_tier NULLS LAST) AS rn
  FROM d WHERE dealer_id IS NOT NULL
)
SELECT dealer_id, dealer_name, country, region, dealer_tier FROM ranked WHERE rn = 1
"""

_SALES_TAGGED = f"""
s_typed AS (
  SELECT source_file, order_id AS raw_order_id, customer_id AS raw_customer_id, product_name AS raw_product_name,
         quantity AS raw_quantity, unit_price AS raw_unit_price, order_date AS raw_order_date,
         {_txt('order_id')} AS order_id, {_txt('customer_id')} AS customer_id, {_txt('product_name')} AS product_name,
         {_txt('quantity')} AS q_text, {_txt('unit_price')} AS p_text,
         CASE WHEN regexp_full_match({_txt('order_date')}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({_txt('order_date')} AS DATE) END AS order_date,
         CASE WHEN regexp_full_match({_txt('quantity')}, {_DEC}) THEN try_cast({_txt('quantity')} AS DECIMAL(38,6)) END AS q_dec,
         {_num('unit_price')} AS unit_price,
         CASE WHEN regexp_full_match({_txt('unit_price')}, {_DEC}) THEN try_cast({_txt('unit_price')} AS DECIMAL(30,12)) END AS p_dec
  FROM sales_order_lines
),
s_q AS (SELECT *, CASE WHEN q_dec = floor(q_dec) THEN try_cast(q_dec AS INTEGER) END AS quantity FROM s_typed),
s_tagged AS (
  SELECT *, CASE
      WHEN order_id IS NULL THEN 'missing_key'
      WHEN order_date IS NULL THEN 'invalid_timestamp'
      WHEN (q_text IS NOT NULL AND quantity IS NULL) OR (p_text IS NOT NULL AND unit_price IS NULL) THEN 'invalid_value'
      WHEN quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price < 0 THEN 'out_of_range' END AS reject_reason,
      CAST(round(CAST(quantity AS DECIMAL(10,0)) * p_dec, 2) AS DOUBLE) AS total_amount
  FROM s_q
),
clean AS (
  SELECT order_id, customer_id, product_name, quantity, unit_price, total_amount, order_date FROM s_tagged
  WHERE reject_reason IS NULL
)"""

CLEAN_SALES = f"""
WITH {_SALES_TAGGED}
SELECT * FROM clean
"""

SALES_REJECTED_LINES = f"""
WITH {_SALES_TAGGED}
SELECT source_file, raw_order_id AS order_id, raw_customer_id AS customer_id, raw_product_name AS product_name,
       raw_quantity AS quantity, raw_unit_price AS unit_price, raw_order_date AS order_date, reject_reason
FROM s_tagged WHERE reject_reason IS NOT NULL
"""

_MONEY = "CAST(round(sum(CAST(total_amount AS DECIMAL(38,2))), 2) AS DOUBLE)"

SALES_REVENUE_BY_ORDER_DATE = f"""
WITH {_SALES_TAGGED}
SELECT order_date, count(DISTINCT order_id) AS order_count, sum(quantity) AS units_sold, {_MONEY} AS total_revenue
FROM clean GROUP BY order_date
"""

SALES_ORDER_TOTALS = f"""
WITH {_SALES_TAGGED}
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS first_order_date, count(*) AS line_count,
       sum(quantity) AS units, {_MONEY} AS order_total
FROM clean GROUP BY order_id
"""

SALES_CUSTOMER_SUMMARY = f"""
WITH {_SALES_TAGGED}
SELECT customer_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count, sum(quantity) AS units,
       {_MONEY} AS revenue, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean GROUP BY customer_id
"""

SALES_MONTHLY_REVENUE = f"""
WITH {_SALES_TAGGED},
m AS (SELECT date_trunc('month', order_date) AS month, count(DISTINCT order_id) AS order_count,
             round(sum(CAST(total_amount AS DECIMAL(38,2))), 2) AS revenue FROM clean GROUP BY 1)
SELECT CAST(month AS DATE) AS month, order_count, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY month) AS DOUBLE) AS cumulative_revenue
FROM m
"""

SALES_TOP_PRODUCTS_BY_MONTH = f"""
WITH {_SALES_TAGGED},
p AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_name, {_MONEY} AS revenue,
             sum(quantity) AS units FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_name ASC NULLS LAST) AS rank FROM p)
SELECT month, product_name, revenue, units, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

VEHICLE_HEALTH_RISK_STORY = risk_story_sql("published_health_summary")

RISK_RANKING = f"""
SELECT business_date, model, customer_region, country, telemetry_events, warning_or_critical_events,
       critical_dtc_events, risk_band
FROM ({VEHICLE_HEALTH_RISK_STORY}) s
WHERE business_date = '2026-03-15'
ORDER BY critical_dtc_events DESC NULLS LAST, warning_or_critical_events DESC NULLS LAST,
         telemetry_events DESC NULLS LAST, model NULLS LAST, customer_region NULLS LAST, country NULLS LAST
"""

RISK_BAND_TREND = f"""
SELECT model, customer_region, country,
       count(*) FILTER (WHERE risk_band = 'CRITICAL_ATTENTION') AS dates_critical,
       count(*) FILTER (WHERE risk_band = 'WATCHLIST') AS dates_watchlist,
       count(*) FILTER (WHERE risk_band = 'NORMAL') AS dates_normal,
       min(business_date) FILTER (WHERE risk_band = 'CRITICAL_ATTENTION') AS first_critical_date,
       max(business_date) FILTER (WHERE risk_band = 'CRITICAL_ATTENTION') AS last_critical_date,
       sum(telemetry_events) AS total_events
FROM ({VEHICLE_HEALTH_RISK_STORY}) s
GROUP BY model, customer_region, country
"""

PUBLISHED_SUMMARY_DUPLICATES = """
SELECT business_date, event_date, country, customer_region, model, model_year, powertrain, severity,
       count(*) AS copies,
       count(DISTINCT (telemetry_event_count, affected_vehicle_count, critical_dtc_count, avg_odometer_km,
                       max_odometer_km, avg_battery_voltage, avg_engine_temp_c, repeated_warning_vehicle_count)) = 1 AS identical
FROM published_health_summary
GROUP BY business_date, event_date, country, customer_region, model, model_year, powertrain, severity
HAVING count(*) > 1
"""

COUNT_DATE_ROWS = """
SELECT 'daily_vehicle_health_summary' AS table_name, '2026-03-11' AS business_date, count(*) AS iceberg_row_count
FROM published_health_summary WHERE business_date = '2026-03-11'
"""



# --- one business date: clean inputs, enrichment and summaries ------------------

_DAY = "2026-03-15"

_DAY_INPUTS = f"""
{_TAGGED_TELEMETRY},
{_SERVICE_TAGGED},
{_VEHICLES_TAGGED},
readings AS (SELECT * FROM tel_kept WHERE business_date = '{_DAY}'),
vehicles AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY business_date DESC, source_file NULLS LAST, model NULLS LAST,
              model_year NULLS LAST, powertrain NULLS LAST, production_plant NULLS LAST, warranty_start_date NULLS LAST,
              customer_region NULLS LAST) AS rn
    FROM veh_rules WHERE rule_reason IS NULL AND business_date <= '{_DAY}') WHERE rn = 1
),
visits AS (
  SELECT *, (epoch_us(service_close_timestamp) - epoch_us(service_open_timestamp)) / 3600000000.0 AS service_duration_hours
  FROM srv_tagged WHERE reject_reason IS NULL AND business_date = '{_DAY}'
),
latest_visit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin ORDER BY service_open_timestamp DESC, service_id DESC) AS rn
                 FROM visits) WHERE rn = 1
),
dealers AS (
  SELECT * FROM (
    SELECT upper({_txt('dealer_id')}) AS dealer_id, {_txt('dealer_name')} AS dealer_name, upper({_txt('country')}) AS country,
           upper({_txt('region')}) AS region, upper({_txt('dealer_tier')}) AS dealer_tier,
           row_number() OVER (PARTITION BY upper({_txt('dealer_id')}) ORDER BY {_txt('dealer_name')} NULLS LAST,
             upper({_txt('country')}) NULLS LAST, upper({_txt('region')}) NULLS LAST, upper({_txt('dealer_tier')}) NULLS LAST) AS rn
    FROM dealer_directory) WHERE rn = 1 AND dealer_id IS NOT NULL
),
enriched AS (
  SELECT r.source_file, r.vin, r.event_timestamp, r.event_date, {', '.join(f'r.{s}' for s in _SENSORS)}, r.dtc_code, r.severity,
         r.country, r.business_date, 'vehicle_health_2026_03_15.zip' AS source_zip, 'vehicle_health_2026-03-15' AS pipeline_run_id,
         TIMESTAMP '2026-03-16 00:00:00' AS ingested_at, v.model_year, v.powertrain, v.production_plant, v.warranty_start_date,
         v.customer_region, s.dealer_id, s.service_type, s.service_status, s.warranty_flag, s.service_duration_hours,
         d.dealer_name, d.region, d.dealer_tier,
         coalesce(r.severity = 'CRITICAL', FALSE) AS is_critical_event, coalesce(r.severity = 'HIGH', FALSE) AS is_warning_event,
         v.model, s.service_id
  FROM readings r
  LEFT JOIN vehicles v ON r.vin = v.vin
  LEFT JOIN latest_visit s ON r.vin = s.vin
  LEFT JOIN dealers d ON s.dealer_id = d.dealer_id
),
flagged_per_vin AS (
  SELECT vin, count(*) AS n FROM enriched WHERE is_critical_event OR is_warning_event GROUP BY vin
)"""

FLAG_SEVERITY = f"""
WITH {_DAY_INPUTS}
SELECT vin, event_timestamp, dtc_code, severity, is_critical_event, is_warning_event FROM enriched
"""

ENRICH_WITH_VEHICLE = f"""
WITH {_DAY_INPUTS}
SELECT vin, event_timestamp, dtc_code, country, model, model_year, powertrain, production_plant, warranty_start_date,
       customer_region
FROM enriched
"""

ENRICH_WITH_SERVICE = f"""
WITH {_DAY_INPUTS}
SELECT vin, event_timestamp, dtc_code, service_id, dealer_id, service_type, service_status, warranty_flag,
       service_duration_hours
FROM enriched
"""

ENRICH_WITH_DEALER = f"""
WITH {_DAY_INPUTS}
SELECT vin, event_timestamp, dtc_code, dealer_id, dealer_name, region, dealer_tier FROM enriched
"""

VEHICLE_HEALTH_ENRICHED = f"""
WITH {_DAY_INPUTS}
SELECT * EXCLUDE (service_id) FROM enriched
"""

DAILY_VEHICLE_HEALTH_SUMMARY = f"""
WITH {_DAY_INPUTS}
SELECT e.business_date, e.event_date, e.country, e.customer_region, e.model_year, e.powertrain, e.severity,
       count(*) AS telemetry_event_count, count(DISTINCT e.vin) AS affected_vehicle_count,
       count(*) FILTER (WHERE e.is_critical_event AND e.dtc_code IS NOT NULL) AS critical_dtc_count,
       avg(e.odometer_km) AS avg_odometer_km, max(e.odometer_km) AS max_odometer_km,
       avg(e.battery_voltage) AS avg_battery_voltage, avg(e.engine_temp_c) AS avg_engine_temp_c,
       count(DISTINCT e.vin) FILTER (WHERE (e.is_critical_event OR e.is_warning_event) AND f.n >= 2) AS repeated_warning_vehicle_count,
       e.model
FROM enriched e LEFT JOIN flagged_per_vin f ON e.vin = f.vin
GROUP BY e.business_date, e.event_date, e.country, e.customer_region, e.model, e.model_year, e.powertrain, e.severity
"""

REPEATED_WARNING_VEHICLES = f"""
WITH {_DAY_INPUTS}
SELECT '{_DAY}' AS business_date, vin, count(*) AS flagged_event_count,
       count(*) FILTER (WHERE is_critical_event) AS critical_event_count,
       count(*) FILTER (WHERE is_warning_event) AS warning_event_count
FROM enriched WHERE (is_critical_event OR is_warning_event) AND vin IS NOT NULL
GROUP BY vin HAVING count(*) >= 2
"""

SERVICE_KPI_SUMMARY = f"""
WITH {_DAY_INPUTS}
SELECT s.business_date, s.dealer_id, d.dealer_name, d.country, d.dealer_tier, v.model, v.model_year, v.powertrain,
       s.service_type, count(*) AS service_event_count, avg(s.service_duration_hours) AS avg_service_duration_hours,
       avg(s.labor_hours) AS avg_labor_hours, CAST(sum(s.parts_cost) AS DECIMAL(38,2)) AS total_parts_cost,
       count(*) FILTER (WHERE s.warranty_flag) / count(*) AS warranty_service_rate, d.region
FROM visits s LEFT JOIN vehicles v ON s.vin = v.vin LEFT JOIN dealers d ON s.dealer_id = d.dealer_id
GROUP BY s.business_date, d.region, s.dealer_id, d.dealer_name, d.country, d.dealer_tier, v.model, v.model_year,
         v.powertrain, s.service_type
"""

_DAY_COUNTS = f"""
{_TAGGED_TELEMETRY},
{_SERVICE_TAGGED},
{_VEHICLES_TAGGED},
veh_tagged AS (
  SELECT *, CASE WHEN rule_reason IS NOT NULL THEN rule_reason
                 WHEN row_number() OVER (PARTITION BY rule_reason IS NULL, business_date, vin ORDER BY source_file NULLS LAST,
                      model NULLS LAST, model_year NULLS LAST, powertrain NULLS LAST, production_plant NULLS LAST,
                      warranty_start_date NULLS LAST, customer_region NULLS LAST) > 1 THEN 'duplicate' END AS reject_reason
  FROM veh_rules
),
dlr_tagged AS (
  SELECT CASE WHEN dealer_id IS NULL THEN 'missing_key'
              WHEN row_number() OVER (PARTITION BY dealer_id IS NULL, dealer_id ORDER BY dealer_name NULLS LAST, country NULLS LAST,
                   region NULLS LAST, dealer_tier NULLS LAST) > 1 THEN 'duplicate' END AS reject_reason
  FROM (SELECT upper({_txt('dealer_id')}) AS dealer_id, {_txt('dealer_name')} AS dealer_name, upper({_txt('country')}) AS country,
               upper({_txt('region')}) AS region, upper({_txt('dealer_tier')}) AS dealer_tier FROM dealer_directory)
),
counts AS (
  SELECT 'telemetry' AS dataset_name, count(*) AS input_rows, count(reject_reason) AS rejected_rows,
         count(*) FILTER (WHERE reject_reason = 'duplicate') AS duplicate_rows FROM tel_tagged WHERE business_date = '{_DAY}'
  UNION ALL
  SELECT 'service_events', count(*), count(reject_reason), count(*) FILTER (WHERE reject_reason = 'duplicate')
  FROM srv_tagged WHERE business_date = '{_DAY}'
  UNION ALL
  SELECT 'vehicles', count(*), count(reject_reason), count(*) FILTER (WHERE reject_reason = 'duplicate')
  FROM veh_tagged WHERE business_date = '{_DAY}'
  UNION ALL
  SELECT 'dealers', count(*), count(reject_reason), count(*) FILTER (WHERE reject_reason = 'duplicate') FROM dlr_tagged
)"""

DATA_QUALITY_REPORT = f"""
WITH {_DAY_COUNTS},
status AS (
  SELECT *, CASE WHEN rejected_rows > 0.10 * input_rows THEN 'FAIL'
                 WHEN rejected_rows > 0 OR input_rows = 0 THEN 'WARN' ELSE 'PASS' END AS status
  FROM counts
)
SELECT dataset_name, metric_name, metric_value, status, '{_DAY}' AS business_date,
       'vehicle_health_2026-03-15' AS pipeline_run_id, TIMESTAMP '2026-03-16 00:00:00' AS reported_at
FROM (
  SELECT dataset_name, status, 'input_rows' AS metric_name, input_rows AS metric_value FROM status
  UNION ALL SELECT dataset_name, status, 'valid_rows', input_rows - rejected_rows FROM status
  UNION ALL SELECT dataset_name, status, 'rejected_rows', rejected_rows FROM status
  UNION ALL SELECT dataset_name, status, 'duplicate_rows', duplicate_rows FROM status
)
"""

REJECT_RATE_GATE = f"""
WITH {_DAY_COUNTS}
SELECT dataset_name, input_rows, rejected_rows,
       CASE WHEN input_rows > 0 THEN rejected_rows / input_rows END AS reject_rate,
       input_rows = 0 OR rejected_rows <= 0.10 * input_rows AS passed
FROM counts
"""

REJECT_REASON_BREAKDOWN = f"""
WITH {_DAY_COUNTS},
dates AS (SELECT DISTINCT business_date FROM telemetry_readings),
dated AS (
  SELECT business_date, 'telemetry' AS dataset_name, reject_reason FROM tel_tagged WHERE reject_reason IS NOT NULL
  UNION ALL SELECT business_date, 'service_events', reject_reason FROM srv_tagged WHERE reject_reason IS NOT NULL
  UNION ALL SELECT business_date, 'vehicles', reject_reason FROM veh_tagged WHERE reject_reason IS NOT NULL
)
SELECT business_date, dataset_name, reject_reason, count(*) AS reject_count
FROM dated WHERE business_date IN (SELECT business_date FROM dates) GROUP BY ALL
UNION ALL
SELECT d.business_date, 'dealers', t.reject_reason, count(*)
FROM dates d, dlr_tagged t WHERE t.reject_reason IS NOT NULL GROUP BY ALL
"""


# --- fleet analyses over every batch -------------------------------------------

_FLEET = f"""
{_TAGGED_TELEMETRY},
fleet AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY vin, event_timestamp, dtc_code ORDER BY business_date,
           source_file NULLS LAST, {', '.join(f'{s} NULLS LAST' for s in _SENSORS)}, severity NULLS LAST, country NULLS LAST) AS rn
  FROM tel_kept) WHERE rn = 1
)"""

_SNAPSHOT_MODELS = f"""
{_VEHICLES_TAGGED},
models AS (
  SELECT vin, model FROM (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY business_date DESC, source_file NULLS LAST, model NULLS LAST,
              model_year NULLS LAST, powertrain NULLS LAST, production_plant NULLS LAST, warranty_start_date NULLS LAST,
              customer_region NULLS LAST) AS rn
    FROM veh_rules WHERE rule_reason IS NULL AND business_date <= '2026-03-29') WHERE rn = 1
)"""

ODOMETER_REGRESSIONS = f"""
WITH {_FLEET},
per_time AS (SELECT vin, event_timestamp, max(odometer_km) AS odo FROM fleet WHERE odometer_km IS NOT NULL GROUP BY ALL),
prev AS (SELECT vin, event_timestamp, lag(event_timestamp) OVER w AS prev_t, lag(odo) OVER w AS prev_odo
         FROM per_time WINDOW w AS (PARTITION BY vin ORDER BY event_timestamp))
SELECT f.vin, f.event_timestamp, f.dtc_code, f.odometer_km, p.prev_t AS prev_event_timestamp, p.prev_odo AS prev_odometer_km,
       p.prev_odo - f.odometer_km AS drop_km
FROM fleet f JOIN prev p ON f.vin = p.vin AND f.event_timestamp = p.event_timestamp
WHERE f.odometer_km IS NOT NULL AND p.prev_t IS NOT NULL AND f.odometer_km < p.prev_odo
"""

TRIP_SESSIONS = f"""
WITH {_FLEET},
times AS (SELECT vin, event_timestamp, count(*) AS n, min(odometer_km) AS lo, max(odometer_km) AS hi FROM fleet GROUP BY ALL),
flagged AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                             OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
            FROM times WINDOW w AS (PARTITION BY vin ORDER BY event_timestamp)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY vin ORDER BY event_timestamp) AS trip FROM flagged)
SELECT vin, min(event_timestamp) AS trip_start, max(event_timestamp) AS trip_end, sum(n) AS reading_count,
       max(hi) - min(lo) AS distance_km
FROM numbered GROUP BY vin, trip
"""

TIME_SINCE_LAST_SERVICE = f"""
WITH {_FLEET},
{_SERVICE_TAGGED},
state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY business_date DESC) AS rn
                 FROM srv_tagged WHERE reject_reason IS NULL) WHERE rn = 1
),
closed AS (SELECT vin, service_id, service_close_timestamp FROM state WHERE service_close_timestamp IS NOT NULL),
ranked AS (
  SELECT f.vin, f.event_timestamp, f.dtc_code, c.service_id, c.service_close_timestamp,
         row_number() OVER (PARTITION BY f.vin, f.event_timestamp, f.dtc_code
                            ORDER BY c.service_close_timestamp DESC NULLS LAST, c.service_id DESC NULLS LAST) AS rn
  FROM fleet f LEFT JOIN closed c ON f.vin = c.vin AND c.service_close_timestamp <= f.event_timestamp
)
SELECT vin, event_timestamp, dtc_code, service_id, service_close_timestamp,
       (epoch_us(event_timestamp) - epoch_us(service_close_timestamp)) / 3600000000.0 AS hours_since_service
FROM ranked WHERE rn = 1
"""

TOP_DTC_CODES_BY_MODEL = f"""
WITH {_FLEET},
{_SNAPSHOT_MODELS},
counts AS (SELECT m.model, f.dtc_code, count(*) AS reading_count, count(DISTINCT f.vin) AS vehicle_count
           FROM fleet f LEFT JOIN models m ON f.vin = m.vin WHERE f.dtc_code IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY reading_count DESC, dtc_code) AS rank FROM counts)
SELECT model, dtc_code, reading_count, vehicle_count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""

UNKNOWN_VEHICLE_READINGS = f"""
WITH {_TAGGED_TELEMETRY},
{_VEHICLES_TAGGED},
first_valid AS (SELECT vin, min(business_date) AS first_bd FROM veh_rules WHERE rule_reason IS NULL GROUP BY vin)
SELECT k.business_date, k.vin, count(*) AS reading_count
FROM tel_kept k LEFT JOIN first_valid v ON k.vin = v.vin
WHERE v.first_bd IS NULL OR v.first_bd > k.business_date
GROUP BY ALL
"""

SILENT_VEHICLES = f"""
WITH {_FLEET},
{_VEHICLES_TAGGED},
current_reg AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY business_date DESC, source_file NULLS LAST, model NULLS LAST,
              model_year NULLS LAST, powertrain NULLS LAST, production_plant NULLS LAST, warranty_start_date NULLS LAST,
              customer_region NULLS LAST) AS rn
    FROM veh_rules WHERE rule_reason IS NULL AND business_date <= '2026-03-29') WHERE rn = 1
),
first_valid AS (SELECT vin, min(business_date) AS first_bd FROM veh_rules WHERE rule_reason IS NULL GROUP BY vin)
SELECT c.vin, c.model, c.powertrain, c.customer_region, CAST(v.first_bd AS DATE) AS registered_date
FROM current_reg c LEFT JOIN first_valid v ON c.vin = v.vin
WHERE c.vin NOT IN (SELECT vin FROM fleet)
"""

VEHICLE_REGISTRY_HISTORY = f"""
WITH {_VEHICLES_TAGGED},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_date, vin ORDER BY source_file NULLS LAST, model NULLS LAST,
              model_year NULLS LAST, powertrain NULLS LAST, production_plant NULLS LAST, warranty_start_date NULLS LAST,
              customer_region NULLS LAST) AS rn
    FROM veh_rules WHERE rule_reason IS NULL) WHERE rn = 1
),
marked AS (
  SELECT *, CASE WHEN lag(business_date) OVER w IS NULL
                   OR (model, model_year, powertrain, production_plant, warranty_start_date, customer_region)
                      IS DISTINCT FROM (lag(model) OVER w, lag(model_year) OVER w, lag(powertrain) OVER w,
                                        lag(production_plant) OVER w, lag(warranty_start_date) OVER w, lag(customer_region) OVER w)
                 THEN 1 ELSE 0 END AS opens
  FROM kept WINDOW w AS (PARTITION BY vin ORDER BY business_date)
),
versions AS (SELECT *, sum(opens) OVER (PARTITION BY vin ORDER BY business_date) AS version FROM marked),
firsts AS (SELECT * FROM versions WHERE opens = 1)
SELECT vin, model, model_year, powertrain, production_plant, warranty_start_date, customer_region,
       CAST(business_date AS DATE) AS valid_from,
       CAST(lead(business_date) OVER (PARTITION BY vin ORDER BY business_date) AS DATE) AS valid_to,
       lead(business_date) OVER (PARTITION BY vin ORDER BY business_date) IS NULL AS is_current
FROM firsts
"""

DEALER_VISIT_RANKING = f"""
WITH {_SERVICE_TAGGED},
state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY business_date DESC) AS rn
                 FROM srv_tagged WHERE reject_reason IS NULL) WHERE rn = 1
),
dealers AS ({CLEAN_DEALER_DIRECTORY}),
per AS (SELECT d.region, s.dealer_id, d.dealer_name, count(*) AS visit_count,
               count(*) FILTER (WHERE s.warranty_flag) AS warranty_visit_count
        FROM state s LEFT JOIN dealers d ON s.dealer_id = d.dealer_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY visit_count DESC, dealer_id NULLS LAST) AS rank FROM per)
SELECT region, dealer_id, dealer_name, visit_count, warranty_visit_count, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 5
"""

# --- storage listing and catalog -------------------------------------------------

_KEYS = """
keys(table_name, k1, k2) AS (VALUES
  ('vehicle_telemetry_clean', 'business_date', 'country'),
  ('service_events_clean', 'business_date', NULL),
  ('vehicle_health_enriched', 'business_date', 'model'),
  ('daily_vehicle_health_summary', 'business_date', 'model'),
  ('service_kpi_summary', 'business_date', 'region'),
  ('rejects', 'business_date', 'dataset_name'),
  ('data_quality_report', 'business_date', NULL)
),
objs AS (
  SELECT o.object_key, o.size_bytes, k.table_name, k.k1, k.k2,
         string_split(substr(o.object_key, length('curated/vehicle-health/') + 1), '/') AS parts
  FROM storage_listing o JOIN keys k ON split_part(substr(o.object_key, length('curated/vehicle-health/') + 1), '/', 1) = k.table_name
  WHERE starts_with(o.object_key, 'curated/vehicle-health/')
),
data_files AS (
  SELECT *, parts[2] AS f1, CASE WHEN k2 IS NOT NULL THEN parts[3] END AS f2 FROM objs
  WHERE len(parts) = CASE WHEN k2 IS NULL THEN 3 ELSE 4 END
    AND parts[len(parts)] <> '' AND NOT starts_with(parts[len(parts)], '_') AND NOT starts_with(parts[len(parts)], '.')
    AND starts_with(parts[2], k1 || '=') AND (k2 IS NULL OR starts_with(parts[3], k2 || '='))
),
decoded AS (
  SELECT *, CASE WHEN k2 IS NULL THEN [v1] ELSE [v1, v2] END AS partition_values FROM (
    SELECT *, CASE WHEN substr(f1, length(k1) + 2) = '__HIVE_DEFAULT_PARTITION__' THEN NULL
                   ELSE url_decode(substr(f1, length(k1) + 2)) END AS v1,
              CASE WHEN substr(f2, length(k2) + 2) = '__HIVE_DEFAULT_PARTITION__' THEN NULL
                   ELSE url_decode(substr(f2, length(k2) + 2)) END AS v2,
              'curated/vehicle-health/' || table_name || '/' || f1 || CASE WHEN k2 IS NULL THEN '' ELSE '/' || f2 END AS location
    FROM data_files)
),
registered AS (
  SELECT c.table_name, CASE WHEN k.k2 IS NULL THEN [c.partition_value_1] ELSE [c.partition_value_1, c.partition_value_2] END
         AS partition_values, c.location, c.registered_at
  FROM catalog_partitions c LEFT JOIN keys k ON c.table_name = k.table_name
)"""

DISCOVER_PARTITIONS = f"""
WITH {_KEYS}
SELECT table_name, partition_values, count(*) AS file_count, sum(size_bytes) AS total_bytes FROM decoded GROUP BY ALL
"""

FIND_NEW_PARTITIONS = f"""
WITH {_KEYS},
found AS (SELECT table_name, partition_values, min(location) AS location FROM decoded GROUP BY ALL)
SELECT f.table_name, f.partition_values, f.location FROM found f
WHERE NOT EXISTS (SELECT 1 FROM registered r WHERE r.table_name = f.table_name
                  AND r.partition_values IS NOT DISTINCT FROM f.partition_values)
"""

STALE_REGISTERED_PARTITIONS = f"""
WITH {_KEYS}
SELECT r.table_name, r.partition_values, r.location, r.registered_at FROM registered r
WHERE NOT EXISTS (SELECT 1 FROM decoded f WHERE r.table_name = f.table_name
                  AND r.partition_values IS NOT DISTINCT FROM f.partition_values)
"""


STORAGE_LAYOUT_ANOMALIES = f"""
WITH {_KEYS},
classified AS (
  SELECT o.object_key, o.table_name, o.size_bytes, o.parts[2:len(o.parts) - 1] AS folders, o.parts[len(o.parts)] AS file_name,
         CASE WHEN o.k2 IS NULL THEN [o.k1] ELSE [o.k1, o.k2] END AS keys
  FROM objs o
  WHERE o.object_key NOT IN (SELECT object_key FROM data_files)
),
named AS (
  SELECT *, list_transform(folders, lambda x: split_part(x, '=', 1)) AS names,
         list_bool_and(list_transform(folders, lambda x: contains(x, '='))) AS all_keyed
  FROM classified
)
SELECT object_key, table_name,
       CASE WHEN list_contains(folders, '_temporary') THEN 'temporary'
            WHEN starts_with(file_name, '_') THEN 'commit_marker'
            WHEN starts_with(file_name, '.') THEN 'checksum'
            WHEN coalesce(all_keyed, TRUE) AND len(folders) = len(keys) AND list_sort(names) = list_sort(keys) AND names <> keys
                 THEN 'wrong_key_order'
            WHEN coalesce(all_keyed, TRUE) AND len(folders) < len(keys) AND names = keys[1:len(folders)] THEN 'missing_level'
            ELSE 'stray_folder' END AS kind,
       size_bytes
FROM named
"""


OPEN_VISIT_BACKLOG = f"""
WITH {_SERVICE_TAGGED},
kept AS (SELECT * FROM srv_tagged WHERE reject_reason IS NULL),
state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY business_date DESC) AS rn FROM kept) WHERE rn = 1
),
as_of AS (SELECT CAST(CAST(max(business_date) AS DATE) + 1 AS TIMESTAMP) AS as_of FROM state),
dealers AS ({CLEAN_DEALER_DIRECTORY}),
open_visits AS (
  SELECT s.*, a.as_of, (epoch_us(a.as_of) - epoch_us(s.service_open_timestamp)) / 3600000000.0 AS age_hours
  FROM state s, as_of a WHERE s.service_status IN ('OPEN', 'IN_PROGRESS')
)
SELECT d.region, o.dealer_id, d.dealer_name, count(*) AS open_visit_count,
       count(*) FILTER (WHERE o.service_status = 'IN_PROGRESS') AS in_progress_count,
       min(o.service_open_timestamp) AS oldest_open_timestamp, avg(o.age_hours) AS avg_age_hours,
       max(o.age_hours) AS max_age_hours, max(o.as_of) AS as_of
FROM open_visits o LEFT JOIN dealers d ON o.dealer_id = d.dealer_id
GROUP BY d.region, o.dealer_id, d.dealer_name
"""

_SENSOR_VALUE_CHECKS = "\n  UNION ALL ".join(
    f"SELECT business_date, '{c}' AS field, {_txt(c)} AS value FROM invalid_rows "
    f"WHERE {_txt(c)} IS NOT NULL AND p_{c} IS NULL"
    for c in _SENSORS
)

INVALID_VALUE_PROFILE = f"""
WITH typed AS (
  SELECT *, upper({_txt('vin')}) AS p_vin, {_ts('event_timestamp')} AS p_ts,
         {', '.join(f'{_num(c)} AS p_{c}' for c in _SENSORS)},
         upper({_txt('severity')}) AS p_severity, upper({_txt('country')}) AS p_country
  FROM telemetry_readings
),
invalid_rows AS (
  SELECT * FROM typed
  WHERE p_vin IS NOT NULL AND p_ts IS NOT NULL AND (
        {' OR '.join(f'({_txt(c)} IS NOT NULL AND p_{c} IS NULL)' for c in _SENSORS)}
        OR (p_severity IS NOT NULL AND p_severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'))
        OR (p_country IS NOT NULL AND NOT regexp_full_match(p_country, '[A-Z]{{2}}')))
),
checks AS (
  {_SENSOR_VALUE_CHECKS}
  UNION ALL SELECT business_date, 'severity', {_txt('severity')} FROM invalid_rows
  WHERE p_severity IS NOT NULL AND p_severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
  UNION ALL SELECT business_date, 'country', {_txt('country')} FROM invalid_rows
  WHERE p_country IS NOT NULL AND NOT regexp_full_match(p_country, '[A-Z]{{2}}')
)
SELECT field, value, count(*) AS reading_count, min(business_date) AS first_business_date,
       max(business_date) AS last_business_date
FROM checks GROUP BY field, value
"""


# Oracle statements by query name.

_REGISTRY = f"registry AS ({CLEAN_VEHICLE_REGISTRY.replace(_DAY, '2026-03-29')})"
_VISITS = f"visits AS ({SERVICE_VISIT_CURRENT_STATE})"
_READINGS = f"fleet AS ({FLEET_READINGS})"

DEALER_REPEAT_VISITS = f"""
WITH {_VISITS},
closed AS (
  SELECT v.*, EXISTS (SELECT 1 FROM visits o WHERE o.vin = v.vin AND o.dealer_id = v.dealer_id AND o.service_id <> v.service_id
                      AND o.service_open_timestamp BETWEEN v.service_close_timestamp
                          AND v.service_close_timestamp + INTERVAL 720 HOUR) AS returned
  FROM visits v WHERE service_status = 'CLOSED' AND service_close_timestamp IS NOT NULL AND dealer_id IS NOT NULL
)
SELECT dealer_id, service_type, count(*) AS closed_visit_count, count(*) FILTER (returned) AS returned_visit_count,
       count(DISTINCT vin) FILTER (returned) AS returned_vehicle_count
FROM closed GROUP BY ALL
"""

WARRANTY_CLAIM_AUDIT = f"""
WITH {_VISITS}, {_REGISTRY},
dated AS (
  SELECT v.service_id, v.vin, v.dealer_id, CAST(v.service_open_timestamp AS DATE) AS service_date,
         r.warranty_start_date, v.parts_cost
  FROM visits v LEFT JOIN registry r ON v.vin = r.vin WHERE v.warranty_flag
)
SELECT *, CASE WHEN warranty_start_date IS NULL THEN 'no_start_date' WHEN service_date < warranty_start_date
               THEN 'before_start' ELSE 'after_end' END AS finding
FROM dated
WHERE warranty_start_date IS NULL OR service_date < warranty_start_date
   OR service_date >= warranty_start_date + INTERVAL 36 MONTH
"""

FAULT_CONCENTRATION_BY_BUILD = f"""
WITH {_READINGS}, {_REGISTRY},
known AS (SELECT DISTINCT r.model, r.model_year, r.production_plant, r.vin, f.dtc_code FROM fleet f JOIN registry r ON f.vin = r.vin),
sizes AS (SELECT model, model_year, production_plant, count(DISTINCT vin) AS vehicle_count FROM known GROUP BY ALL),
codes AS (SELECT dtc_code, count(*) / (SELECT count(DISTINCT vin) FROM known) AS fleet_share FROM known GROUP BY ALL),
hit AS (SELECT model, model_year, production_plant, dtc_code, count(*) AS affected_count FROM known WHERE dtc_code IS NOT NULL GROUP BY ALL)
SELECT h.model, h.model_year, h.production_plant, h.dtc_code, vehicle_count, affected_count,
       affected_count / vehicle_count AS affected_share, fleet_share, affected_count / vehicle_count / fleet_share AS lift
FROM hit h JOIN codes c ON h.dtc_code = c.dtc_code
JOIN sizes s ON h.model IS NOT DISTINCT FROM s.model AND h.model_year IS NOT DISTINCT FROM s.model_year
            AND h.production_plant IS NOT DISTINCT FROM s.production_plant
"""

FAULT_RECURRENCE_AFTER_SERVICE = f"""
WITH {_READINGS}, {_VISITS},
pairs AS (
  SELECT v.service_id, v.service_type, f.dtc_code,
         bool_or(f.event_timestamp >= v.service_open_timestamp - INTERVAL 7 DAY AND f.event_timestamp < v.service_open_timestamp) AS addressed,
         bool_or(f.event_timestamp > v.service_close_timestamp AND f.event_timestamp <= v.service_close_timestamp + INTERVAL 7 DAY) AS recurred
  FROM visits v JOIN fleet f ON v.vin = f.vin
  WHERE v.service_status = 'CLOSED' AND v.service_close_timestamp + INTERVAL 7 DAY <= TIMESTAMP '2026-03-30' AND f.dtc_code IS NOT NULL
  GROUP BY ALL
)
SELECT service_type, dtc_code, count(*) AS visit_count, count(*) FILTER (recurred) AS recurred_count,
       count(*) FILTER (recurred) / count(*) AS recurrence_rate
FROM pairs WHERE addressed GROUP BY ALL
"""

SENSOR_THRESHOLD_BREACHES = f"""
WITH {_READINGS}, {_REGISTRY},
long AS (UNPIVOT (SELECT f.event_date, f.vin, upper({_txt('r.model')}) AS of_model, {', '.join(f'f.{s}' for s in _SENSORS)}
                  FROM fleet f LEFT JOIN registry r ON f.vin = r.vin)
         ON {', '.join(_SENSORS)} INTO NAME sensor VALUE reading)
SELECT event_date, s.model, s.sensor_name, count(*) AS breach_count, count(DISTINCT vin) AS vehicle_count
FROM long JOIN sensor_safe_ranges s ON sensor = s.sensor_name AND of_model IS NOT DISTINCT FROM upper({_txt('s.model')})
WHERE (reading < min_value AND NOT isnan(min_value)) OR (reading > max_value AND NOT isnan(max_value))
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_SALES_TAGGED},
bought AS (SELECT DISTINCT order_id, product_name FROM clean WHERE product_name IS NOT NULL),
orders AS (SELECT product_name, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS order_count
          FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY ALL)
SELECT product_a, product_b, order_count, order_count / a.n AS confidence_a_to_b, order_count / b.n AS confidence_b_to_a,
       order_count * (SELECT count(DISTINCT order_id) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN orders a ON product_a = a.product_name JOIN orders b ON product_b = b.product_name
"""


STATEMENTS = {
    "fleet_readings": FLEET_READINGS,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "resent_readings": RESENT_READINGS,
    "vehicle_daily_sensor_profile": VEHICLE_DAILY_SENSOR_PROFILE,
    "clean_service_events": CLEAN_SERVICE_EVENTS,
    "service_visit_current_state": SERVICE_VISIT_CURRENT_STATE,
    "clean_vehicle_registry": CLEAN_VEHICLE_REGISTRY,
    "clean_dealer_directory": CLEAN_DEALER_DIRECTORY,
    "clean_sales": CLEAN_SALES,
    "sales_rejected_lines": SALES_REJECTED_LINES,
    "sales_revenue_by_order_date": SALES_REVENUE_BY_ORDER_DATE,
    "sales_order_totals": SALES_ORDER_TOTALS,
    "sales_customer_summary": SALES_CUSTOMER_SUMMARY,
    "sales_monthly_revenue": SALES_MONTHLY_REVENUE,
    "sales_top_products_by_month": SALES_TOP_PRODUCTS_BY_MONTH,
    "vehicle_health_risk_story": VEHICLE_HEALTH_RISK_STORY,
    "risk_ranking": RISK_RANKING,
    "risk_band_trend": RISK_BAND_TREND,
    "published_summary_duplicates": PUBLISHED_SUMMARY_DUPLICATES,
    "count_date_rows": COUNT_DATE_ROWS,
    "flag_severity": FLAG_SEVERITY,
    "enrich_with_vehicle": ENRICH_WITH_VEHICLE,
    "enrich_with_service": ENRICH_WITH_SERVICE,
    "enrich_with_dealer": ENRICH_WITH_DEALER,
    "vehicle_health_enriched": VEHICLE_HEALTH_ENRICHED,
    "daily_vehicle_health_summary": DAILY_VEHICLE_HEALTH_SUMMARY,
    "repeated_warning_vehicles": REPEATED_WARNING_VEHICLES,
    "service_kpi_summary": SERVICE_KPI_SUMMARY,
    "data_quality_report": DATA_QUALITY_REPORT,
    "reject_rate_gate": REJECT_RATE_GATE,
    "reject_reason_breakdown": REJECT_REASON_BREAKDOWN,
    "odometer_regressions": ODOMETER_REGRESSIONS,
    "trip_sessions": TRIP_SESSIONS,
    "time_since_last_service": TIME_SINCE_LAST_SERVICE,
    "top_dtc_codes_by_model": TOP_DTC_CODES_BY_MODEL,
    "unknown_vehicle_readings": UNKNOWN_VEHICLE_READINGS,
    "silent_vehicles": SILENT_VEHICLES,
    "vehicle_registry_history": VEHICLE_REGISTRY_HISTORY,
    "dealer_visit_ranking": DEALER_VISIT_RANKING,
    "discover_partitions": DISCOVER_PARTITIONS,
    "find_new_partitions": FIND_NEW_PARTITIONS,
    "stale_registered_partitions": STALE_REGISTERED_PARTITIONS,
    "storage_layout_anomalies": STORAGE_LAYOUT_ANOMALIES,
    "open_visit_backlog": OPEN_VISIT_BACKLOG,
    "invalid_value_profile": INVALID_VALUE_PROFILE,
    "dealer_repeat_visits": DEALER_REPEAT_VISITS,
    "warranty_claim_audit": WARRANTY_CLAIM_AUDIT,
    "fault_concentration_by_build": FAULT_CONCENTRATION_BY_BUILD,
    "fault_recurrence_after_service": FAULT_RECURRENCE_AFTER_SERVICE,
    "sensor_threshold_breaches": SENSOR_THRESHOLD_BREACHES,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
}
