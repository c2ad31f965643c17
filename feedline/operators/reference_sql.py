"""Reference SQL (DuckDB dialect) stating what the core queries return.

These are plain, row-by-row statements of the rules over views named
``deliveries`` and ``readings``; the test suite runs them in DuckDB and
compares with the Spark operators. They are not used by the pipeline.
"""

# Checked lines of processed deliveries: typed values, reason, validity.
CHECKED_LINES_SQL = r"""
WITH d AS (
  SELECT *,
         regexp_extract(file_path, '[^/]*$') AS base_name,
         row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, delivery_id DESC) AS upload_rank
  FROM deliveries
), named AS (
  SELECT *,
         regexp_full_match(base_name, 'network_metrics_[0-9]{8}\.csv') AS name_ok,
         string_split(header_line, ',') AS cols
  FROM d
), processed AS (
  SELECT delivery_id, base_name,
         substr(base_name, 17, 8) AS run_date_text,
         strptime(substr(base_name, 17, 8), '%Y%m%d')::DATE AS run_date
  FROM named
  WHERE upload_rank = 1 AND name_ok AND header_line IS NOT NULL
    AND list_contains(cols, 'tower_id') AND list_contains(cols, 'region')
    AND list_contains(cols, 'timestamp') AND list_contains(cols, 'signal_strength')
    AND list_contains(cols, 'data_volume_mb')
), typed AS (
  SELECT r.delivery_id, r.line_no, r.tower_id, r.region, r."timestamp", r.signal_strength, r.data_volume_mb,
         p.base_name AS _source_file, p.run_date_text AS _run_date, p.run_date,
         CASE WHEN regexp_full_match(r.tower_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.tower_id, ' ') AS INTEGER) END AS tower_id_t,
         CASE WHEN regexp_full_match(r."timestamp", ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r."timestamp", ' ') AS BIGINT) END AS timestamp_t,
         CASE WHEN regexp_full_match(r.signal_strength, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(r.signal_strength AS DOUBLE)
              WHEN lower(r.signal_strength) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE
              WHEN lower(r.signal_strength) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE
              WHEN lower(r.signal_strength) = '-infinity' THEN '-inf'::DOUBLE END AS signal_strength_t,
         CASE WHEN regexp_full_match(r.data_volume_mb, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(r.data_volume_mb AS DOUBLE)
              WHEN lower(r.data_volume_mb) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE
              WHEN lower(r.data_volume_mb) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE
              WHEN lower(r.data_volume_mb) = '-infinity' THEN '-inf'::DOUBLE END AS data_volume_mb_t
  FROM readings r JOIN processed p USING (delivery_id)
), checked AS (
  SELECT *,
    concat_ws(',',
      CASE WHEN tower_id IS NOT NULL AND tower_id_t IS NULL THEN 'tower_id_not_castable' END,
      CASE WHEN tower_id IS NULL THEN 'tower_id_null' END,
      CASE WHEN region IS NULL OR trim(region, ' ') = '' THEN 'region_null' END,
      CASE WHEN timestamp_t IS NULL OR timestamp_t < -62135596800 OR timestamp_t > 253402300799 THEN 'timestamp_invalid' END,
      CASE WHEN signal_strength_t IS NULL THEN 'signal_strength_null' END,
      CASE WHEN signal_strength_t IS NOT NULL AND (isnan(signal_strength_t) OR signal_strength_t < -120 OR signal_strength_t > -30) THEN 'signal_strength_out_of_range' END,
      CASE WHEN data_volume_mb_t IS NULL THEN 'data_volume_null' END,
      CASE WHEN data_volume_mb_t IS NOT NULL AND NOT isnan(data_volume_mb_t) AND data_volume_mb_t < 0 THEN 'data_volume_negative' END,
      CASE WHEN data_volume_mb_t IS NOT NULL AND (isnan(data_volume_mb_t) OR data_volume_mb_t = 'inf'::DOUBLE) THEN 'data_volume_not_finite' END
    ) AS reason
  FROM typed
)
"""

REJECT_REASONS_SQL = CHECKED_LINES_SQL + "SELECT delivery_id, line_no, reason FROM checked"

ROW_CHECK_SUMMARY_SQL = CHECKED_LINES_SQL.replace("), typed AS (", "), p_all AS (SELECT * FROM processed), typed AS (", 1) + r"""
SELECT p.delivery_id, p.run_date,
       count(c.line_no)::BIGINT AS total_rows,
       count(c.line_no) FILTER (WHERE c.reason <> '')::BIGINT AS rejected_rows,
       CASE WHEN count(c.line_no) FILTER (WHERE c.reason <> '') = 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM p_all p LEFT JOIN checked c USING (delivery_id)
GROUP BY p.delivery_id, p.run_date
"""

# Valid rows of accepted deliveries, flagged, then the surviving copy per key.
SILVER_SQL = CHECKED_LINES_SQL + r""", gate AS (
  SELECT delivery_id FROM checked GROUP BY delivery_id
  HAVING count(*) FILTER (WHERE reason <> '') / count(*) > 0.10
), valid AS (
  SELECT delivery_id, line_no, tower_id_t AS tower_id, trim(region, ' ') AS region, timestamp_t AS unix_timestamp,
         signal_strength_t AS signal_strength, data_volume_mb_t AS data_volume_mb, run_date, _source_file
  FROM checked WHERE reason = '' AND delivery_id NOT IN (SELECT delivery_id FROM gate)
), stats AS (
  SELECT delivery_id, region, avg(data_volume_mb) AS mu, stddev_samp(data_volume_mb) AS sigma
  FROM valid GROUP BY delivery_id, region
), flagged AS (
  SELECT v.*, coalesce(s.sigma > 0 AND abs((v.data_volume_mb - s.mu) / s.sigma) > 3.0, false) AS is_volume_anomaly
  FROM valid v JOIN stats s USING (delivery_id, region)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tower_id, region, unix_timestamp
           ORDER BY run_date DESC, signal_strength, data_volume_mb, delivery_id, line_no) AS rk
  FROM flagged
), silver AS (
  SELECT tower_id, region, unix_timestamp, signal_strength, data_volume_mb, is_volume_anomaly,
         make_timestamp(unix_timestamp * 1000000) AS event_ts,
         make_timestamp(unix_timestamp * 1000000)::DATE AS event_date,
         hour(make_timestamp(unix_timestamp * 1000000))::INTEGER AS event_hour,
         _source_file
  FROM ranked WHERE rk = 1
)
"""

SILVER_BUILD_SQL = SILVER_SQL + "SELECT * FROM silver"

_ROUNDED = r"""
       round(sum(data_volume_mb::DECIMAL(38,6)), 2)::DOUBLE AS total_data_volume_mb,
       (sign(sum(signal_strength::DECIMAL(38,6))) *
        ((2 * abs(sum(signal_strength::DECIMAL(38,6)) * 1000000)::HUGEINT + count(*) * 10000)
          // (2 * count(*) * 10000)))::DOUBLE / 100 AS avg_signal_strength,
       count(*)::BIGINT AS measurement_count,
       count(DISTINCT tower_id)::BIGINT AS active_towers"""

REGION_DAILY_SUMMARY_SQL = SILVER_SQL + r"""
SELECT event_date, region,""" + _ROUNDED + r""",
       count(*) FILTER (WHERE is_volume_anomaly)::BIGINT AS anomalous_measurements
FROM silver GROUP BY event_date, region
"""

REGION_HOURLY_METRICS_SQL = SILVER_SQL + r"""
SELECT event_date, event_hour, region,""" + _ROUNDED + r"""
FROM silver GROUP BY event_date, event_hour, region
"""

VALID_ROWS_SQL = SILVER_SQL + r"""
SELECT delivery_id, line_no, tower_id, region, unix_timestamp, signal_strength, data_volume_mb, run_date FROM valid
"""

REJECT_COUNTS_BY_REASON_SQL = CHECKED_LINES_SQL + r"""
SELECT delivery_id, run_date, reason, count(*)::BIGINT AS rows
FROM checked WHERE reason <> '' GROUP BY delivery_id, run_date, reason
"""

DEGRADED_SIGNAL_HOURS_SQL = (
    "SELECT event_date, event_hour, region, avg_signal_strength FROM ("
    + REGION_HOURLY_METRICS_SQL
    + ") WHERE avg_signal_strength < -85.0 ORDER BY avg_signal_strength"
)

HOURLY_PREVIEW_SQL = (
    "SELECT * FROM (" + REGION_HOURLY_METRICS_SQL + ") ORDER BY event_date, event_hour, region LIMIT 12"
)
