"""Reference SQL (DuckDB dialect) for the detection-log and archive jobs."""

from streamlens.plans.audit_sql import AUDIT_PARSED_SQL

DIMENSION_CTE = r"""
WITH dim_codes AS (
  SELECT snapshot_ts, area, upper(regexp_replace(c, '^ +| +$', '', 'g')) AS code
  FROM area_snapshots, unnest(string_split(codes, ',')) AS t(c)
), mapping AS (
  SELECT snapshot_ts, code AS country_code, min(area) AS area,
         CAST(count(DISTINCT area) AS INTEGER) AS n_areas
  FROM dim_codes WHERE code <> '' GROUP BY 1, 2
), snaps AS (
  SELECT snapshot_ts, lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS valid_to,
         lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts
  FROM (SELECT DISTINCT snapshot_ts FROM mapping)
), validity AS (SELECT m.*, s.valid_to FROM mapping m JOIN snaps s USING (snapshot_ts))"""

LOGS_CTE = DIMENSION_CTE + r""",
lv AS (SELECT msg_id, ingest_ts, CASE WHEN json_valid(value) THEN value END AS j FROM country_logs),
lobj AS (SELECT msg_id, ingest_ts, j FROM lv WHERE json_type(j) = 'OBJECT'),
msgs AS (
  SELECT msg_id, ingest_ts,
    CASE WHEN json_type(j, '$.countryCode') = 'VARCHAR' THEN json_extract_string(j, '$.countryCode') END AS country,
    CASE WHEN json_type(j, '$.dt') = 'VARCHAR' THEN json_extract_string(j, '$.dt') END AS dt,
    CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data') END AS data
  FROM lobj
), positions AS (
  SELECT msg_id, ingest_ts, country, dt, data,
         CAST(unnest(range(CAST(json_array_length(data) AS BIGINT))) AS INTEGER) AS pos
  FROM msgs WHERE data IS NOT NULL
), elems AS (
  SELECT msg_id, ingest_ts, country, dt, pos, json_extract(data, '$[' || pos || ']') AS e
  FROM positions
), elements AS (
  SELECT msg_id, ingest_ts, country, dt, pos,
    CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type') END AS type,
    CASE WHEN json_type(e, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(e, '$.score') AS DOUBLE) END AS score,
    CASE WHEN json_type(e, '$.level') = 'VARCHAR' THEN json_extract_string(e, '$.level') END AS level
  FROM elems WHERE json_type(e) = 'OBJECT'
), cleaned AS (
  SELECT e.msg_id, e.pos, e.type, e.score, e.level, v.area, e.dt
  FROM elements e LEFT JOIN validity v
    ON v.country_code = e.country AND e.ingest_ts >= v.snapshot_ts
   AND (v.valid_to IS NULL OR e.ingest_ts < v.valid_to)
)"""

LOG_CLEAN_SQL = LOGS_CTE + "\nSELECT msg_id, pos, type, score, level, area, dt FROM cleaned"

CLEANED_LOG_RECORDS_SQL = LOGS_CTE + """
SELECT CAST(msg_id AS VARCHAR) || ':' || CAST(pos AS VARCHAR) AS key,
       json_object('type', type, 'score', score, 'level', level, 'area', area, 'dt', dt)::VARCHAR AS value
FROM cleaned"""

LOG_AREA_BACKFILL_SQL = LOGS_CTE + """
SELECT e.msg_id, e.pos, e.country AS country_code, m.area, m.snapshot_ts
FROM elements e LEFT JOIN validity v
  ON v.country_code = e.country AND e.ingest_ts >= v.snapshot_ts AND (v.valid_to IS NULL OR e.ingest_ts < v.valid_to)
JOIN mapping m ON m.country_code = e.country AND m.snapshot_ts > e.ingest_ts
WHERE v.area IS NULL
QUALIFY row_number() OVER (PARTITION BY e.msg_id, e.pos ORDER BY m.snapshot_ts) = 1"""

LOG_SCORE_PRODUCT_SQL = LOGS_CTE + """
SELECT area, count(*) AS elements, product(1 - score) AS product
FROM cleaned WHERE score IS NOT NULL GROUP BY area"""

COUNTRY_LOG_SCORES_SQL = LOGS_CTE + r""",
dated AS (
  SELECT *, CAST(try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM cleaned
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
    AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), per_level AS (
  SELECT day, area, type, level, count(*) AS n FROM dated GROUP BY ALL
)
SELECT d.day, d.area, d.type, count(*) AS elements, count(d.score) AS scored,
       avg(d.score) AS mean_score,
       (SELECT coalesce(map_from_entries(list((p.level, p.n))), MAP {})
        FROM per_level p
        WHERE p.day = d.day AND p.area IS NOT DISTINCT FROM d.area
          AND p.type IS NOT DISTINCT FROM d.type AND p.level IS NOT NULL) AS levels
FROM dated d GROUP BY d.day, d.area, d.type"""

AREA_CODE_MAPPING_SQL = DIMENSION_CTE + "\nSELECT snapshot_ts, country_code, area, n_areas FROM mapping"

AREA_MAPPING_CHANGES_SQL = DIMENSION_CTE + """,
cur AS (
  SELECT m.snapshot_ts, m.country_code, m.area FROM mapping m JOIN snaps s USING (snapshot_ts)
  WHERE s.previous_ts IS NOT NULL
), prev AS (
  SELECT s.valid_to AS snapshot_ts, m.country_code, m.area FROM mapping m JOIN snaps s USING (snapshot_ts)
  WHERE s.valid_to IS NOT NULL
)
SELECT coalesce(cur.snapshot_ts, prev.snapshot_ts) AS snapshot_ts,
       coalesce(cur.country_code, prev.country_code) AS country_code,
       prev.area AS old_area, cur.area AS new_area
FROM cur FULL JOIN prev ON cur.snapshot_ts = prev.snapshot_ts AND cur.country_code = prev.country_code
WHERE cur.area IS DISTINCT FROM prev.area"""

COUNTRY_CODE_COVERAGE_SQL = LOGS_CTE + """,
placed AS (
  SELECT s.snapshot_ts, m.msg_id, m.country, m.country IN (SELECT country_code FROM mapping d WHERE d.snapshot_ts = s.snapshot_ts) AS listed
  FROM snaps s LEFT JOIN msgs m ON m.ingest_ts >= s.snapshot_ts AND (s.valid_to IS NULL OR m.ingest_ts < s.valid_to)
)
SELECT snapshot_ts, count(msg_id) AS messages, count(*) FILTER (WHERE country IS NOT NULL AND NOT listed) AS unmapped,
       count(DISTINCT country) FILTER (WHERE NOT listed) AS unmapped_codes,
       count(msg_id) FILTER (WHERE country IS NULL) AS no_code
FROM placed GROUP BY snapshot_ts"""

COUNTRY_AREA_CURRENT_SQL = LOGS_CTE + """,
codes AS (SELECT country AS country_code, count(*) AS messages FROM msgs
          WHERE country IS NOT NULL GROUP BY 1),
newest AS (SELECT country_code, area FROM validity WHERE valid_to IS NULL)
SELECT c.country_code, c.messages, n.area FROM codes c LEFT JOIN newest n USING (country_code)"""

ALL_TOPIC_MESSAGES_SQL = """
SELECT 'audit' AS topic, msg_id, ingest_ts, value FROM audit_log
UNION ALL SELECT 'log', msg_id, ingest_ts, value FROM country_logs"""

ARCHIVE_CTE = r"""
WITH av AS (SELECT line_id, ingest_ts, line, CASE WHEN json_valid(line) THEN line END AS j FROM archive_lines),
ao AS (SELECT line_id, ingest_ts, line, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM av),
atyped AS (
  SELECT line_id, ingest_ts, line, j,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS DECIMAL(38, 9)) END AS s,
    CASE WHEN json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
    CASE WHEN json_type(j, '$.device') = 'VARCHAR' THEN json_extract_string(j, '$.device') END AS device
  FROM ao
), adated AS (
  SELECT line_id, ingest_ts, line, event, device,
         CASE WHEN s > 0 AND s < 253402300800 THEN s END AS s,
         CASE WHEN s > 0 AND s < 253402300800
              THEN strftime(DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER), '%Y%m%d')
              ELSE '00000000' END AS dt
  FROM atyped
)"""

TOPIC_ARCHIVE_SQL = ARCHIVE_CTE + "\nSELECT line_id, dt, line FROM adated"

ARCHIVE_COUNTERS_SQL = ARCHIVE_CTE + """
SELECT count(*) AS lines, count(*) FILTER (WHERE dt = '00000000') AS undated,
       coalesce(sum(length(line)), 0)::BIGINT AS chars,
       count(DISTINCT dt) FILTER (WHERE dt <> '00000000') AS days
FROM adated"""

ARCHIVE_DAY_COUNTS_SQL = ARCHIVE_CTE + """
SELECT dt, count(*) AS lines, count(DISTINCT device) AS devices FROM adated GROUP BY dt"""

#: The numbers of files before and after are left out, as they are open.
ARCHIVE_COMPACTION_SQL = ARCHIVE_CTE + """
SELECT dt, count(*) AS lines, sum(strlen(line))::BIGINT AS bytes FROM adated GROUP BY dt"""

#: A path is a JSON pointer, which DuckDB reads too.
ARCHIVE_FIELD_CATALOG_SQL = ARCHIVE_CTE + """
SELECT path, json_type, count(*) AS lines, min(nullif(dt, '00000000')) AS first_dt, max(nullif(dt, '00000000')) AS last_dt
FROM (WITH RECURSIVE nodes AS (
        SELECT line_id, dt, '' AS path, CAST(line AS JSON) AS node FROM adated
        WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
        UNION ALL
        SELECT line_id, dt, path || '/' || key, json_extract(node, '/' || key)
        FROM (SELECT line_id, dt, path, node, replace(replace(unnest(json_keys(node)), '~', '~0'), '/', '~1') AS key
              FROM nodes WHERE json_type(node) = 'OBJECT'))
      SELECT dt, path, CASE WHEN json_type(node) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
                            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type
      FROM nodes WHERE path <> '')
GROUP BY path, json_type"""

ARCHIVE_DOCUMENTS_SQL = """
SELECT CAST(line_id AS VARCHAR) AS doc_id, json_object('data', line)::VARCHAR AS source
FROM archive_lines WHERE line <> ''"""

ARCHIVE_WIDE_COLUMN_SQL = ARCHIVE_CTE + """
SELECT dt || '#' || lpad(CAST(line_id AS VARCHAR), 20, '0') AS row_key, 'f' AS family,
       'line' AS qualifier, encode(line) AS value
FROM adated"""

ARCHIVE_PUNCTUATED_WATERMARK_SQL = ARCHIVE_CTE + """,
marked AS (
  SELECT line_id, ingest_ts, CAST(floor(s * 1000000) AS BIGINT) AS us,
         coalesce(event = 'login', false) AS is_marker
  FROM adated WHERE s IS NOT NULL
)
SELECT line_id, make_timestamp(us) AS event_ts, is_marker,
       make_timestamp(max(CASE WHEN is_marker THEN us END)
                      OVER (ORDER BY ingest_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS watermark
FROM marked"""

LOG_QUARANTINE_SQL = r"""
WITH v AS (SELECT msg_id, value, CASE WHEN json_valid(value) THEN value END AS j FROM country_logs),
o AS (SELECT msg_id, value, j, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM v)
SELECT msg_id,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_obj THEN 'bad_json'
            WHEN json_type(CASE WHEN is_obj THEN j END, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data' END AS reason,
       value
FROM o
WHERE value IS NULL OR NOT is_obj
   OR json_type(CASE WHEN is_obj THEN j END, '$.data') IS DISTINCT FROM 'ARRAY'"""

AREA_DAILY_OVERVIEW_SQL = f"""
WITH detections AS (
  SELECT CAST(try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, area, score FROM ({LOG_CLEAN_SQL})
  WHERE regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]')
    AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), actions AS (
  SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, area, username FROM ({AUDIT_PARSED_SQL})
), both_sides AS (
  SELECT day, area, score, 1 AS detection, NULL AS action, NULL AS username FROM detections
  UNION ALL SELECT day, area, NULL, NULL, 1, username FROM actions
)
SELECT day, area, count(detection) AS detections, avg(score) AS mean_score, count(action) AS actions,
       count(DISTINCT username) AS moderators
FROM both_sides GROUP BY day, area"""
