"""Reference SQL (DuckDB dialect) for the audit jobs, over views named after
the tables. Each constant states the same rows as the job of the same name,
written as plainly as possible (global windows, no chunking) so it can serve
as an independent check."""

#: Accepted messages and reject reasons; shared prefix of the statements below.
AUDIT_MESSAGES_CTE = r"""
WITH valid AS (
  SELECT msg_id, ingest_ts, value, CASE WHEN json_valid(value) THEN value END AS j
  FROM audit_log
), checked AS (
  SELECT msg_id, ingest_ts, value,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j,
         coalesce(json_type(j) = 'OBJECT', false) AS is_obj
  FROM valid
), typed AS (
  SELECT msg_id, ingest_ts, value, is_obj,
    CASE WHEN json_type(j, '$.dt') = 'VARCHAR' THEN json_extract_string(j, '$.dt') END AS dt,
    CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
    CASE WHEN json_type(j, '$.area') = 'VARCHAR' THEN json_extract_string(j, '$.area') END AS area,
    CASE WHEN json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END AS username
  FROM checked
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                 THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS event_ts
  FROM typed
), audit_messages AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN NOT is_obj THEN 'bad_json'
                 WHEN event_ts IS NULL OR event_ts <= TIMESTAMP '1970-01-01 00:00:00' THEN 'bad_dt'
                 WHEN type IS NULL THEN 'null_type'
                 WHEN area IS NULL THEN 'null_area' END AS reason
  FROM timed
), accepted AS (
  SELECT msg_id, timezone('UTC', ingest_ts) AS ingest_ts, event_ts, epoch_ms(event_ts) AS event_ms,
         type, area, username
  FROM audit_messages WHERE reason IS NULL
)"""

#: Watermark and status per accepted row, for window size W seconds and
#: lateness L seconds (substituted below).
_STATUS_CTE = r""",
prior AS (
  SELECT *, max(event_ts) OVER (ORDER BY ingest_ts, msg_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECOND AS watermark,
         make_timestamp(epoch_us(event_ts) // ({W} * 1000000) * ({W} * 1000000)) AS window_start
  FROM accepted
), statuses AS (
  SELECT *, window_start + INTERVAL {W} SECOND AS window_end,
    CASE WHEN watermark IS NULL OR watermark < window_start + INTERVAL {W} SECOND - INTERVAL 1 MILLISECOND THEN 'on_time'
         WHEN watermark < window_start + INTERVAL {W} SECOND - INTERVAL 1 MILLISECOND + INTERVAL {L} SECOND THEN 'late'
         ELSE 'dropped' END AS status
  FROM prior
)"""

REPORT_STATUSES_CTE = AUDIT_MESSAGES_CTE + _STATUS_CTE.format(W=30, L=30)

AUDIT_PARSED_SQL = AUDIT_MESSAGES_CTE + """
SELECT msg_id, ingest_ts, event_ts, event_ms, type, area, username FROM accepted"""

AUDIT_REJECTS_SQL = AUDIT_MESSAGES_CTE + """
SELECT msg_id, reason, value FROM audit_messages WHERE reason IS NOT NULL"""

AUDIT_WATERMARKS_SQL = REPORT_STATUSES_CTE + """
SELECT msg_id, event_ts, watermark, window_start, status FROM statuses"""

AUDIT_REPORT_SQL = REPORT_STATUSES_CTE + """
SELECT window_start, window_end, type, area,
       strftime(max(event_ts), '%Y-%m-%d %H:%M:%S') AS time, count(*) AS count
FROM statuses WHERE status <> 'dropped'
GROUP BY window_start, window_end, type, area"""

AUDIT_LATE_ROWS_SQL = REPORT_STATUSES_CTE + """
SELECT msg_id, event_ms, type, area,
       CAST(event_ms AS VARCHAR) || chr(9) || type || chr(9) || area AS line
FROM statuses WHERE status = 'dropped'"""

AUDIT_LATE_REPAIR_SQL = REPORT_STATUSES_CTE + """
SELECT window_start, type, area, strftime(max(event_ts), '%Y-%m-%d %H:%M:%S') AS time,
       count(*) FILTER (status <> 'dropped') AS reported, count(*) FILTER (status = 'dropped') AS late, count(*) AS count
FROM statuses GROUP BY window_start, type, area HAVING count(*) FILTER (status = 'dropped') > 0"""

#: The report after each daily delivery; a delivery ends 15 seconds into the day.
AUDIT_REPORT_STREAM_SQL = REPORT_STATUSES_CTE + """,
gained AS (
  SELECT CAST(ingest_ts - INTERVAL 15 SECOND AS DATE) AS delivery, window_start, window_end, type, area,
         count(*) AS n, max(event_ts) AS latest
  FROM statuses WHERE status <> 'dropped' GROUP BY ALL
)
SELECT delivery, window_start, window_end, type, area, strftime(max(latest) OVER upto, '%Y-%m-%d %H:%M:%S') AS time,
       CAST(sum(n) OVER upto AS BIGINT) AS count
FROM gained WINDOW upto AS (PARTITION BY window_start, type, area ORDER BY delivery)"""

AUDIT_DOCUMENTS_SQL = REPORT_STATUSES_CTE + """,
report AS (
  SELECT window_start, type, area, strftime(max(event_ts), '%Y-%m-%d %H:%M:%S') AS time,
         count(*) AS count
  FROM statuses WHERE status <> 'dropped' GROUP BY window_start, type, area
)
SELECT strftime(window_start, '%Y-%m-%d_%H:%M:%S') || '-' || type || '-' || area AS doc_id,
       json_object('time', time, 'type', type, 'area', area, 'count', count)::VARCHAR AS source
FROM report"""

AUDIT_WINDOW_FIRINGS_SQL = REPORT_STATUSES_CTE + """,
counted AS (SELECT * FROM statuses WHERE status <> 'dropped'),
on_time AS (
  SELECT window_start, type, area, 0 AS phase, NULL::TIMESTAMP AS at_ts, NULL::BIGINT AS at_id,
         count(*) AS n, max(event_ts) AS latest
  FROM counted WHERE status = 'on_time' GROUP BY window_start, type, area
), late AS (
  SELECT c.window_start, c.type, c.area, 1 AS phase, c.ingest_ts AS at_ts, c.msg_id AS at_id,
         coalesce(o.n, 0) + count(*) OVER w AS n,
         greatest(o.latest, max(c.event_ts) OVER w) AS latest
  FROM counted c LEFT JOIN on_time o USING (window_start, type, area)
  WHERE c.status = 'late'
  WINDOW w AS (PARTITION BY c.window_start, c.type, c.area ORDER BY c.ingest_ts, c.msg_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), firings AS (SELECT * FROM on_time UNION ALL SELECT * FROM late)
SELECT window_start, type, area,
       CAST(row_number() OVER (PARTITION BY window_start, type, area ORDER BY phase, at_ts, at_id) AS INTEGER) AS seq,
       n AS count, strftime(latest, '%Y-%m-%d %H:%M:%S') AS time
FROM firings"""

AUDIT_LATENESS_BY_AREA_SQL = REPORT_STATUSES_CTE + """
SELECT area, CAST(event_ts AS DATE) AS day,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM statuses GROUP BY area, CAST(event_ts AS DATE)"""

AUDIT_HOURLY_AREA_TYPE_SQL = AUDIT_MESSAGES_CTE + """
SELECT date_trunc('hour', event_ts) AS hour, area, type, count(*) AS count,
       count(DISTINCT username) AS users,
       count(*) FILTER (WHERE ingest_ts > event_ts + INTERVAL 60 SECOND) AS delayed
FROM accepted GROUP BY ALL"""

AUDIT_DAILY_GRID_SQL = AUDIT_MESSAGES_CTE + """,
d AS (SELECT CAST(event_ts AS DATE) AS day, type, area FROM accepted)
SELECT dd.day, tt.type, aa.area, count(d.day) AS count
FROM (SELECT DISTINCT day FROM d) dd
  CROSS JOIN (SELECT DISTINCT type FROM d) tt
  CROSS JOIN (SELECT DISTINCT area FROM d) aa
  LEFT JOIN d ON d.day = dd.day AND d.type = tt.type AND d.area = aa.area
GROUP BY dd.day, tt.type, aa.area"""

AUDIT_USER_COUNTS_SQL = AUDIT_MESSAGES_CTE + """
SELECT username, type, area, count(*) AS count FROM accepted GROUP BY ALL"""

AUDIT_UNIQUE_MESSAGES_SQL = """
SELECT value, min(msg_id) AS first_msg_id, count(*) AS copies
FROM audit_log WHERE value IS NOT NULL GROUP BY value"""

AUDIT_FROM_TIMESTAMP_SQL = """
SELECT msg_id, ingest_ts, value FROM audit_log
WHERE ingest_ts >= TIMESTAMPTZ '2024-03-08 00:00:00+00'"""

AUDIT_ROUTE_BY_AREA_SQL = AUDIT_MESSAGES_CTE + """
SELECT msg_id, area AS branch FROM accepted"""

AUDIT_TOTAL_PER_WINDOW_SQL = AUDIT_MESSAGES_CTE + """
SELECT date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS count, count(DISTINCT username) AS users
FROM accepted GROUP BY 1, 2"""

AUDIT_WINDOW_BOUNDS_SQL = AUDIT_MESSAGES_CTE + """
SELECT area, date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS count
FROM accepted GROUP BY 1, 2, 3"""

AUDIT_KEY_WINDOW_SUMMARY_SQL = AUDIT_MESSAGES_CTE + _STATUS_CTE.format(W=3, L=0) + """
SELECT username, window_start, window_end, count(*) AS count,
       min(event_ts) AS earliest, max(event_ts) AS latest
FROM statuses WHERE status <> 'dropped' AND username IS NOT NULL
GROUP BY username, window_start, window_end"""

MODERATOR_DAILY_ACTIVITY_SQL = AUDIT_MESSAGES_CTE + """,
per_type AS (
  SELECT username, CAST(event_ts AS DATE) AS day, type, count(*) AS n,
         min(event_ts) AS f, max(event_ts) AS l
  FROM accepted WHERE username IS NOT NULL GROUP BY ALL
)
SELECT username, day, sum(n)::BIGINT AS actions, map_from_entries(list((type, n))) AS by_type,
       min(f) AS first_ts, max(l) AS last_ts
FROM per_type GROUP BY username, day"""

MODERATOR_SESSIONS_SQL = AUDIT_MESSAGES_CTE + """,
gaps AS (
  SELECT username, event_ts, type,
         CASE WHEN lag(event_ts) OVER (PARTITION BY username ORDER BY event_ts) IS NULL
                OR event_ts - lag(event_ts) OVER (PARTITION BY username ORDER BY event_ts) > INTERVAL 5 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM accepted WHERE username IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY username ORDER BY event_ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps
)
SELECT username, min(event_ts) AS session_start, max(event_ts) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS actions, count(DISTINCT type) AS types
FROM numbered GROUP BY username, session_no"""

FIRST_MESSAGES_PER_USER_SQL = AUDIT_MESSAGES_CTE + """
SELECT username, CAST(rank AS INTEGER) AS rank, msg_id, type, area FROM (
  SELECT username, msg_id, type, area,
         row_number() OVER (PARTITION BY username ORDER BY ingest_ts, msg_id) AS rank
  FROM accepted WHERE username IS NOT NULL) WHERE rank <= 3"""

RESUMABLE_AUDIT_COUNTS_SQL = AUDIT_MESSAGES_CTE + """
SELECT type, area, count(*) AS count FROM accepted GROUP BY type, area"""

AUDIT_COUNTRY_CONNECT_SQL = AUDIT_MESSAGES_CTE + """,
lv AS (SELECT msg_id, ingest_ts, CASE WHEN json_valid(value) THEN value END AS j FROM country_logs),
lobj AS (SELECT msg_id, ingest_ts, j FROM lv WHERE json_type(j) = 'OBJECT')
SELECT 'audit' AS source, msg_id, ingest_ts, type AS label FROM accepted
UNION ALL
SELECT 'log', msg_id, ingest_ts,
       CASE WHEN json_type(j, '$.countryCode') = 'VARCHAR' THEN json_extract_string(j, '$.countryCode') END
FROM lobj"""

MODERATOR_PACE_SQL = AUDIT_MESSAGES_CTE + """,
actions AS (
  SELECT DISTINCT a.username, timezone('UTC', a.event_ts) AS t, v.value
  FROM accepted a JOIN audit_log v USING (msg_id) WHERE a.username IS NOT NULL
), gaps AS (
  SELECT username, CAST(t AS DATE) AS day,
         date_diff('second', lag(t) OVER (PARTITION BY username, CAST(t AS DATE) ORDER BY t), t) AS gap
  FROM actions
)
SELECT username, day, count(*) AS actions, CAST(median(gap) AS DOUBLE) AS median_gap, max(gap) AS longest_gap
FROM gaps GROUP BY username, day"""

MODERATOR_ACTION_MIX_SQL = AUDIT_MESSAGES_CTE + """,
actions AS (SELECT DISTINCT value, username, type, area FROM audit_messages WHERE reason IS NULL AND username IS NOT NULL),
shares AS (SELECT area, type, count(*) / sum(count(*)) OVER (PARTITION BY area) AS share FROM actions GROUP BY area, type)
SELECT a.username, s.type, count(*) FILTER (WHERE a.type = s.type) AS actions, sum(s.share)::DOUBLE AS expected
FROM actions a JOIN shares s USING (area) GROUP BY a.username, s.type"""
