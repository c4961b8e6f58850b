"""Reference SQL (DuckDB dialect) for the payment and sensor line jobs."""

PAYMENTS_CTE = r"""
WITH split AS (
  SELECT line_id, ingest_ts, string_split(rtrim(line, ','), ',') AS f FROM payment_lines
), checked AS (
  SELECT line_id, ingest_ts, f,
    CASE WHEN len(f) <> 2 THEN 'field_count'
         WHEN f[1] = '' THEN 'empty_id'
         WHEN NOT regexp_full_match(f[2], '-?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'bad_money'
    END AS reason
  FROM split
), parsed AS (
  SELECT line_id, ingest_ts,
         CASE WHEN reason IS NULL THEN f[1] END AS id,
         CASE WHEN reason IS NULL THEN TRY_CAST(f[2] AS INTEGER) END AS money, reason
  FROM checked
), payments AS (SELECT line_id, ingest_ts, id, money FROM parsed WHERE reason IS NULL)"""

PAYMENT_PARSE_SQL = PAYMENTS_CTE + "\nSELECT * FROM parsed"

PAYMENTS_OVER_THRESHOLD_SQL = PAYMENTS_CTE + "\nSELECT line_id, id, money FROM payments WHERE money > 100"

PAYMENT_GRAND_TOTAL_SQL = PAYMENTS_CTE + """
SELECT sum(money)::BIGINT AS total, count(*) AS payments FROM payments"""

PAYMENT_MIN_MAX_SQL = PAYMENTS_CTE + """
SELECT id, sum(money)::BIGINT AS total, min(money) AS smallest, max(money) AS largest,
       count(*) AS payments
FROM payments GROUP BY id"""

TOP_ACCOUNTS_BY_SPEND_SQL = PAYMENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, id ASC) AS INTEGER) AS rank, id, total
FROM (SELECT id, sum(money)::BIGINT AS total FROM payments GROUP BY id)
ORDER BY total DESC, id ASC LIMIT 10"""

TOP_PAYMENTS_PER_ACCOUNT_SQL = PAYMENTS_CTE + """
SELECT id, CAST(rank AS INTEGER) AS rank, line_id, money FROM (
  SELECT id, line_id, money,
         row_number() OVER (PARTITION BY id ORDER BY money DESC, line_id ASC) AS rank
  FROM payments) WHERE rank <= 3"""

PAYMENT_LISTS_SQL = PAYMENTS_CTE + """
SELECT id, list(CAST(money AS VARCHAR) ORDER BY ingest_ts DESC, line_id DESC) AS amounts
FROM payments GROUP BY id"""

SENSORS_CTE = r"""
WITH split AS (
  SELECT line_id, ingest_ts, line, string_split(line, ',') AS f FROM sensor_lines
), checked AS (
  SELECT line_id, ingest_ts, line, f,
    CASE WHEN len(f) <> 2 THEN 'field_count'
         WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'bad_sensor'
         WHEN NOT regexp_full_match(f[2], '-?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'bad_count'
    END AS reason
  FROM split
), parsed AS (
  SELECT line_id, ingest_ts, line,
         CASE WHEN reason IS NULL THEN TRY_CAST(f[1] AS INTEGER) END AS sensor_id,
         CASE WHEN reason IS NULL THEN TRY_CAST(f[2] AS INTEGER) END AS car_count, reason
  FROM checked
), readings AS (
  SELECT line_id, ingest_ts, sensor_id, car_count FROM parsed WHERE reason IS NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ingest_ts, line_id) AS n,
         sum(car_count) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, line_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM readings
)"""

SENSOR_PARSE_SQL = SENSORS_CTE + "\nSELECT line_id, ingest_ts, sensor_id, car_count, reason FROM parsed"

SENSOR_TOTALS_SQL = SENSORS_CTE + """
SELECT sensor_id, sum(car_count)::BIGINT AS total, count(*) AS readings FROM readings GROUP BY sensor_id"""

SENSOR_EVEN_ODD_SUMS_SQL = SENSORS_CTE + """
SELECT sensor_id,
       coalesce(sum(car_count) FILTER (WHERE car_count % 2 = 0), 0)::BIGINT AS even_sum,
       coalesce(sum(car_count) FILTER (WHERE car_count % 2 <> 0), 0)::BIGINT AS odd_sum
FROM readings GROUP BY sensor_id"""

SENSOR_RUNNING_TOTALS_SQL = SENSORS_CTE + """
SELECT line_id, sensor_id, n, running::BIGINT AS running FROM numbered"""

SENSOR_COUNT_BLOCKS_SQL = SENSORS_CTE + """
SELECT sensor_id, (n - 1) // 100 + 1 AS block, sum(car_count)::BIGINT AS total,
       arg_max(line_id, n) AS last_line_id
FROM numbered GROUP BY sensor_id, (n - 1) // 100 + 1 HAVING count(*) = 100"""

SENSOR_COUNT_SLIDING_SQL = SENSORS_CTE + """
SELECT sensor_id, n, total::BIGINT AS total, readings FROM (
  SELECT sensor_id, n,
         sum(car_count) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS total,
         least(n, 100) AS readings
  FROM numbered) WHERE n % 10 = 0"""

SENSOR_CUMULATIVE_EVERY2_SQL = SENSORS_CTE + """
SELECT sensor_id, n, running::BIGINT AS total FROM numbered WHERE n % 2 = 0"""

SENSOR_PAIR_SUMS_SQL = SENSORS_CTE + """
SELECT sensor_id, (n + 1) // 2 AS pair, sum(car_count)::BIGINT AS total
FROM numbered GROUP BY sensor_id, (n + 1) // 2 HAVING count(*) = 2"""

SENSOR_PAIR_AVERAGE_SQL = SENSORS_CTE + """
SELECT sensor_id, (n + 1) // 2 AS pair, CAST(trunc(sum(car_count) / 2) AS BIGINT) AS average
FROM numbered GROUP BY sensor_id, (n + 1) // 2 HAVING count(*) = 2"""

SENSOR_TUMBLING_COUNTS_SQL = SENSORS_CTE + """
SELECT sensor_id, date_trunc('minute', ingest_ts) AS window_start,
       date_trunc('minute', ingest_ts) + INTERVAL 1 MINUTE AS window_end,
       sum(car_count)::BIGINT AS total, count(*) AS readings
FROM readings GROUP BY 1, 2, 3"""

SENSOR_SLIDING_COUNTS_SQL = SENSORS_CTE + """,
starts AS (
  SELECT sensor_id, car_count, time_bucket(INTERVAL 30 SECOND, ingest_ts) AS s FROM readings
), both_windows AS (
  SELECT sensor_id, car_count, s AS window_start FROM starts
  UNION ALL SELECT sensor_id, car_count, s - INTERVAL 30 SECOND FROM starts
)
SELECT sensor_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(car_count)::BIGINT AS total, count(*) AS readings
FROM both_windows GROUP BY 1, 2, 3"""

SENSOR_WINDOW_EVICT_SQL = SENSORS_CTE + """,
starts AS (
  SELECT *, time_bucket(INTERVAL 30 MINUTE, ingest_ts) AS s FROM readings
), both_windows AS (
  SELECT line_id, ingest_ts, sensor_id, car_count, s AS window_start FROM starts
  UNION ALL SELECT line_id, ingest_ts, sensor_id, car_count, s - INTERVAL 30 MINUTE FROM starts
), k AS (
  SELECT sensor_id, window_start,
         row_number() OVER w AS k,
         sum(car_count) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS total
  FROM both_windows
  WINDOW w AS (PARTITION BY sensor_id, window_start ORDER BY ingest_ts, line_id)
)
SELECT sensor_id, window_start, k, total::BIGINT AS total FROM k WHERE k % 100 = 0"""

SENSOR_KEYED_SUMMARY_SQL = SENSORS_CTE + """,
recent AS (
  SELECT sensor_id, list(car_count ORDER BY rn DESC) AS recent FROM (
    SELECT sensor_id, car_count,
           row_number() OVER (PARTITION BY sensor_id ORDER BY ingest_ts DESC, line_id DESC) AS rn
    FROM readings) WHERE rn <= 5 GROUP BY sensor_id
), hourly AS (
  SELECT sensor_id, map_from_entries(list((h, t))) AS hourly, max(m) AS largest FROM (
    SELECT sensor_id, strftime(timezone('UTC', ingest_ts), '%Y-%m-%d %H') AS h, sum(car_count)::BIGINT AS t,
           max(car_count) AS m
    FROM readings GROUP BY 1, 2) GROUP BY sensor_id
)
SELECT sensor_id, recent, largest, hourly FROM recent JOIN hourly USING (sensor_id)"""

SENSOR_QUEUE_MESSAGES_SQL = SENSORS_CTE + """
SELECT 'sensor_readings' AS queue, line AS body FROM parsed WHERE reason IS NULL"""

RAW_LINE_UNION_SQL = """
SELECT 'payment' AS source, line_id, ingest_ts, line FROM payment_lines
UNION ALL SELECT 'sensor', line_id, ingest_ts, line FROM sensor_lines"""

ACCOUNTS_CTE = r"""
WITH split AS (SELECT line_id, ingest_ts, string_split(line, ' ') AS f FROM account_lines),
accounts AS (
  SELECT line_id, ingest_ts, TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS username, f[3] AS password,
         TRY_CAST(f[4] AS INTEGER) AS age
  FROM split
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
)"""

JDBC_ROUNDTRIP_SQL = ACCOUNTS_CTE + "\nSELECT id, username, age FROM accounts WHERE age >= 18"

SPEND_BY_WINDOW_SQL = PAYMENTS_CTE + """
SELECT id, time_bucket(INTERVAL 10 SECOND, ingest_ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ingest_ts) + INTERVAL 10 SECOND AS window_end,
       sum(money)::BIGINT AS total, count(*) AS payments
FROM payments GROUP BY 1, 2, 3"""

LINE_STREAM_REPLAY_SQL = "SELECT line_id, line FROM sensor_lines"

COUNTER_SOURCE_SQL = """
SELECT CAST(i.instance AS INTEGER) AS instance, v.value
FROM range(2) AS i(instance), range(1, (SELECT count(*) FROM sensor_lines) + 1) AS v(value)"""

PAYMENT_REJECTS_BY_REASON_SQL = PAYMENTS_CTE + """
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, reason, count(*) AS lines
FROM parsed WHERE reason IS NOT NULL GROUP BY ALL"""
