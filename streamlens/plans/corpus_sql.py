"""Reference SQL (DuckDB dialect) for the corpus jobs. ``split_java`` below
reproduces Java's ``String.split`` (trailing empty tokens dropped) on top of
DuckDB's regexp_split_to_array."""

_JAVA_SPLIT = r"""CASE WHEN {x} = '' THEN ['']
     WHEN regexp_replace({x}, '(?:{sep})+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace({x}, '(?:{sep})+$', ''), '{sep}') END"""

#: Java's \s: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]"
_NON_WORD = r"[^A-Za-z0-9_]+"

WS_TOKENS = _JAVA_SPLIT.format(x="line", sep=_WS)
LOWER_WORD_TOKENS = _JAVA_SPLIT.format(x="lower(line)", sep=_NON_WORD)
WORD_TOKENS = _JAVA_SPLIT.format(x="line", sep=_NON_WORD)

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({WS_TOKENS}) AS word FROM corpus_lines)
GROUP BY word HAVING count(*) > 5"""

WORD_COUNT_LOWER_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({LOWER_WORD_TOKENS}) AS word FROM corpus_lines)
GROUP BY word"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest({LOWER_WORD_TOKENS}) AS word FROM corpus_lines)
      WHERE word <> '' GROUP BY word)
ORDER BY count DESC, word ASC LIMIT 20"""

CORPUS_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {WS_TOKENS} AS t FROM corpus_lines)"""

CORPUS_SECOND_WORD_SQL = f"""
SELECT line_id, CAST(len(t) AS INTEGER) AS n_tokens, t[2] AS second,
       list_min(t) AS first_sorted, list_max(t) AS last_sorted
FROM (SELECT line_id, {WORD_TOKENS} AS t FROM corpus_lines)"""

CORPUS_WINDOW_CONCAT_SQL = """
SELECT file_name, date_trunc('minute', ingest_ts) AS window_start, count(*) AS lines,
       string_agg(line, ' ' ORDER BY ingest_ts, line_id) AS text
FROM corpus_lines GROUP BY 1, 2"""

SAMPLE_FIRST_LINES_SQL = """
SELECT line_id, line FROM corpus_lines ORDER BY line_id LIMIT 100"""

TEXT_ROUNDTRIP_SQL = r"""
SELECT line FROM corpus_lines WHERE NOT regexp_matches(line, '[\n\r]')"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH words AS (SELECT ingest_ts, unnest({WS_TOKENS}) AS word FROM corpus_lines),
starts AS (SELECT word, date_trunc('second', ingest_ts) - to_seconds(k) AS window_start
           FROM words, range(5) AS r(k))
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count
FROM starts GROUP BY window_start, word"""
