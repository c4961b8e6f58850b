"""Reference SQL (DuckDB dialect) for the merchant-matching jobs."""

MASK_SQL_EXPR = r"""regexp_replace(regexp_replace(regexp_replace(regexp_replace({x},
  '[0-9.,/#!$%^&*;:=_`~()\-]', ' ', 'g'), 'x{{4,}}', '', 'g'),
  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' {{2,}}', ' ', 'g')"""

KEYWORDS_CTE = r"""
WITH kw AS (
  SELECT DISTINCT regexp_replace(merchant_name, '^ +| +$', '', 'g') AS merchant,
         regexp_replace(k, '^ +| +$', '', 'g') AS keyword
  FROM merchant_rules, unnest(string_split(keywords, ',')) AS t(k)
), keywords AS (SELECT * FROM kw WHERE keyword <> ''),
rej AS (
  SELECT DISTINCT regexp_replace(merchant_name, '^ +| +$', '', 'g') AS merchant,
         regexp_replace(r, '^ +| +$', '', 'g') AS rejection
  FROM merchant_rules, unnest(string_split(rejection_list, ',')) AS t(r)
  WHERE rejection_list IS NOT NULL
), rejections AS (SELECT * FROM rej WHERE rejection <> ''),
tx AS (SELECT DISTINCT * FROM card_transactions)"""

MASKED_DESCRIPTIONS_SQL = f"""
SELECT description_unmasked, {MASK_SQL_EXPR.format(x='description_unmasked')} AS masked
FROM (SELECT DISTINCT description_unmasked FROM card_transactions
      WHERE description_unmasked IS NOT NULL)"""

MERCHANT_DESCRIPTION_COUNTS_SQL = f"""
SELECT merchant_name_v4, merchant_name_v2, description_unmasked,
       {MASK_SQL_EXPR.format(x='description_unmasked')} AS masked, count(*) AS count
FROM card_transactions GROUP BY merchant_name_v4, merchant_name_v2, description_unmasked"""

MERCHANT_KEYWORDS_SQL = KEYWORDS_CTE + "\nSELECT merchant, keyword FROM keywords"

MERCHANT_KEYWORD_RULES_SQL = KEYWORDS_CTE + """
SELECT DISTINCT k.merchant, k.keyword, r.rejection
FROM keywords k LEFT JOIN rejections r USING (merchant)"""

MERCHANT_SPEND_BY_HOUR_SQL = """
WITH names AS (SELECT unique_transaction_id, min(merchant_name_v4) AS merchant FROM card_transactions GROUP BY 1)
SELECT merchant, date_trunc('hour', charged_ts) AS window_start, date_trunc('hour', charged_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS charges, CAST(sum(amount_cents) AS BIGINT) AS spend_cents
FROM card_charges LEFT JOIN names USING (unique_transaction_id)
WHERE charged_ts IS NOT NULL AND amount_cents IS NOT NULL GROUP BY 1, 2, 3"""

MERCHANT_TAGGING_SQL = KEYWORDS_CTE + """,
hits AS (
  SELECT DISTINCT tx.unique_transaction_id, k.merchant, k.keyword
  FROM tx JOIN keywords k
    ON contains(' ' || tx.description_unmasked || ' ', ' ' || k.keyword || ' ')
)
SELECT tx.unique_transaction_id, tx.description_unmasked, tx.merchant_name_v4,
       tx.merchant_name_v2, hits.merchant, hits.keyword
FROM tx LEFT JOIN hits USING (unique_transaction_id)"""

MERCHANT_SUBSTRING_MATCHES_SQL = KEYWORDS_CTE + """
SELECT DISTINCT tx.unique_transaction_id, k.merchant, k.keyword
FROM tx JOIN keywords k ON contains(tx.description_unmasked, k.keyword)"""

DESCRIPTION_TOKENS_SQL = KEYWORDS_CTE + f""",
masked AS (
  SELECT unique_transaction_id, {MASK_SQL_EXPR.format(x='description_unmasked')} AS m
  FROM tx WHERE description_unmasked IS NOT NULL
)
SELECT unique_transaction_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos,
       unnest(t) AS token
FROM (SELECT unique_transaction_id, string_split(m, ' ') AS t FROM masked WHERE m <> '')"""

SQL_TRANSACTIONS_VIEW_SQL = """
SELECT unique_transaction_id, description_unmasked, city, state
FROM card_transactions WHERE state IS NOT NULL"""

TXN_RULE_INNER_SQL = """
SELECT t.unique_transaction_id, t.merchant_name_v4, r.keywords
FROM card_transactions t
JOIN merchant_rules r ON t.merchant_name_v4 = regexp_replace(r.merchant_name, '^ +| +$', '', 'g')"""

TXN_RULE_LEFT_SQL = """
SELECT t.unique_transaction_id, t.merchant_name_v4, r.keywords
FROM card_transactions t
LEFT JOIN merchant_rules r
  ON t.merchant_name_v4 = regexp_replace(r.merchant_name, '^ +| +$', '', 'g')"""

RULE_TXN_RIGHT_SQL = """
SELECT t.unique_transaction_id, regexp_replace(r.merchant_name, '^ +| +$', '', 'g') AS merchant,
       r.keywords
FROM card_transactions t
RIGHT JOIN merchant_rules r
  ON t.merchant_name_v4 = regexp_replace(r.merchant_name, '^ +| +$', '', 'g')"""

MERCHANT_COVERAGE_FULL_SQL = """
SELECT coalesce(a.merchant, b.merchant) AS merchant, a.n_rules, b.n_transactions
FROM (SELECT regexp_replace(merchant_name, '^ +| +$', '', 'g') AS merchant, count(*) AS n_rules
      FROM merchant_rules GROUP BY 1) a
FULL JOIN (SELECT merchant_name_v4 AS merchant, count(*) AS n_transactions
           FROM card_transactions WHERE merchant_name_v4 IS NOT NULL GROUP BY 1) b
  ON a.merchant = b.merchant"""

MERCHANT_COGROUP_SQL = KEYWORDS_CTE + """,
names AS (
  SELECT regexp_replace(merchant_name, '^ +| +$', '', 'g') AS merchant FROM merchant_rules
  UNION SELECT merchant_name_v4 FROM card_transactions WHERE merchant_name_v4 IS NOT NULL
)
SELECT n.merchant,
  coalesce((SELECT list(DISTINCT keyword ORDER BY keyword) FROM keywords k WHERE k.merchant = n.merchant), []) AS keywords,
  coalesce((SELECT list(DISTINCT unique_transaction_id ORDER BY unique_transaction_id)
            FROM card_transactions t WHERE t.merchant_name_v4 = n.merchant), []) AS transactions
FROM names n"""

PIPE_CSV_ROUNDTRIP_SQL = """
SELECT merchant_name, keywords, nullif(rejection_list, '') AS rejection_list FROM merchant_rules"""

MERCHANT_ASSIGNMENT_SQL = KEYWORDS_CTE + """,
described AS (SELECT DISTINCT unique_transaction_id AS id, ' ' || description_unmasked || ' ' AS text FROM card_transactions),
matched AS (SELECT id, merchant, max(length(keyword)) AS size FROM described JOIN keywords
            ON contains(text, ' ' || keyword || ' ') GROUP BY id, merchant),
refused AS (SELECT DISTINCT id, merchant FROM described JOIN rejections ON contains(text, ' ' || rejection || ' ')),
candidates AS (SELECT * FROM matched ANTI JOIN refused USING (id, merchant)),
best AS (SELECT id, count(*) AS n, min(merchant) AS merchant FROM candidates c
         WHERE size = (SELECT max(size) FROM candidates o WHERE o.id = c.id) GROUP BY id)
SELECT d.id AS unique_transaction_id, CASE WHEN n = 1 THEN merchant END AS merchant,
       CASE WHEN n = 1 THEN 'assigned' WHEN n > 1 THEN 'ambiguous'
            WHEN d.id IN (SELECT id FROM matched) THEN 'rejected' ELSE 'unmatched' END AS status
FROM described d LEFT JOIN best USING (id)"""

MATCHER_SCORECARD_SQL = f"""
WITH assigned AS (SELECT * FROM ({MERCHANT_ASSIGNMENT_SQL}) WHERE status = 'assigned'),
names AS (SELECT DISTINCT unique_transaction_id, merchant_name_v1, merchant_name_v2, merchant_name_v4, merchant_name_agg FROM card_transactions),
long AS (SELECT unnest(['merchant_name_v1', 'merchant_name_v2', 'merchant_name_v4', 'merchant_name_agg']) AS matcher, merchant,
                unnest([merchant_name_v1, merchant_name_v2, merchant_name_v4, merchant_name_agg]) AS name
         FROM assigned JOIN names USING (unique_transaction_id))
SELECT matcher, count(*) FILTER (WHERE lower(trim(name, ' ')) = lower(merchant)) AS agreed,
       count(*) FILTER (WHERE lower(trim(name, ' ')) <> lower(merchant)) AS disagreed, count(*) FILTER (WHERE name IS NULL) AS missing
FROM long GROUP BY matcher"""

MERCHANT_KEYWORD_SUGGESTIONS_SQL = f"""
WITH status AS ({MERCHANT_ASSIGNMENT_SQL}),
words AS (SELECT DISTINCT unique_transaction_id, nullif(trim(merchant_name_v2, ' '), '') AS name,
                 unnest(string_split(description_unmasked, ' ')) AS keyword FROM card_transactions)
SELECT keyword, min(name) AS merchant, count(*) FILTER (WHERE status = 'unmatched') AS transactions
FROM words JOIN status USING (unique_transaction_id)
WHERE keyword <> '' AND NOT contains(keyword, ',') AND NOT contains(keyword, '|')
GROUP BY keyword
HAVING count(DISTINCT name) = 1 AND count(name) FILTER (WHERE status = 'unmatched') >= 5"""
