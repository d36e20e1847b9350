"""Reference SQL (DuckDB dialect) stating what the recipient and delivery jobs return.

Views carry the stored tables' names (``recipients``, ``delivery_log``, …).
"""

from manchete.plans.layers_sql import SILVER_CTE

# Recipient state: latest registration per trimmed chat_id; active if any tied row is.
STATES_CTE = """
regs AS (
  SELECT trim(chat_id, ' ' || chr(9) || chr(10) || chr(13)) AS chat_id, active, keywords, subscribed_at
  FROM recipients
),
latest AS (
  SELECT chat_id, count(*) AS registrations, max(subscribed_at) AS subscribed_at FROM regs GROUP BY chat_id
),
states AS (
  SELECT l.chat_id, l.registrations, l.subscribed_at,
         bool_or(coalesce(r.active, false)) AS active
  FROM latest l JOIN regs r ON r.chat_id = l.chat_id AND r.subscribed_at = l.subscribed_at
  GROUP BY l.chat_id, l.registrations, l.subscribed_at
),
state_keywords AS (
  SELECT DISTINCT r.chat_id, lower(trim(k.kw)) AS keyword
  FROM latest l JOIN regs r ON r.chat_id = l.chat_id AND r.subscribed_at = l.subscribed_at,
       unnest(r.keywords) AS k(kw)
  WHERE k.kw IS NOT NULL AND trim(k.kw) <> ''
)"""

ACTIVE_RECIPIENTS_SQL = f"""WITH {STATES_CTE}
SELECT chat_id, registrations, subscribed_at FROM states WHERE active"""

KEYWORD_SUBSCRIBERS_SQL = f"""WITH {STATES_CTE}
SELECT k.keyword, count(DISTINCT k.chat_id) AS n_recipients
FROM state_keywords k JOIN states s ON s.chat_id = k.chat_id
WHERE s.active GROUP BY k.keyword"""

DIGEST_TEXT_CTE = f"""{SILVER_CTE},
top AS (
  SELECT * FROM silver WHERE data_publicacao IS NOT NULL
  ORDER BY data_publicacao DESC, id LIMIT 5
),
digest AS (
  SELECT '🔔 *Últimas Notícias:*' || chr(10) || chr(10) || coalesce(string_agg(
    '*Notícia:* ' || coalesce(titulo, 'None') || chr(10) || '*URL:* ' || coalesce(url, 'None')
    || chr(10) || '*Data:* ' || strftime(data_publicacao, '%d/%m/%Y %H:%M') || chr(10) || chr(10),
    '' ORDER BY data_publicacao DESC, id), '') AS text
  FROM top
)"""

DIGEST_OUTBOX_SQL = f"""WITH {STATES_CTE}, {DIGEST_TEXT_CTE}
SELECT s.chat_id, d.text, 'Markdown' AS parse_mode FROM states s, digest d WHERE s.active"""

PERSONALIZED_DIGESTS_SQL = f"""WITH {STATES_CTE}, {SILVER_CTE},
dated AS (SELECT * FROM silver WHERE data_publicacao IS NOT NULL),
active AS (SELECT chat_id FROM states WHERE active),
candidates AS (
  SELECT a.chat_id, d.* FROM active a, dated d
  WHERE NOT EXISTS (SELECT 1 FROM state_keywords k WHERE k.chat_id = a.chat_id)
     OR EXISTS (SELECT 1 FROM state_keywords k
                WHERE k.chat_id = a.chat_id AND contains(lower(d.titulo), k.keyword))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY data_publicacao DESC, id) AS pos
  FROM candidates
),
texts AS (
  SELECT chat_id, string_agg(
    '*Notícia:* ' || coalesce(titulo, 'None') || chr(10) || '*URL:* ' || coalesce(url, 'None')
    || chr(10) || '*Data:* ' || strftime(data_publicacao, '%d/%m/%Y %H:%M') || chr(10) || chr(10),
    '' ORDER BY pos) AS items
  FROM ranked WHERE pos <= 5 GROUP BY chat_id
)
SELECT a.chat_id, '🔔 *Últimas Notícias:*' || chr(10) || chr(10) || coalesce(t.items, '') AS text
FROM active a LEFT JOIN texts t ON t.chat_id = a.chat_id"""

MESSAGES_CTE = """
ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY run_id, chat_id ORDER BY attempted_at DESC, attempt_id DESC) AS last_rn,
         row_number() OVER (PARTITION BY run_id, chat_id ORDER BY attempted_at, attempt_id) AS first_rn
  FROM delivery_log
),
msgs AS (
  SELECT run_id, chat_id, count(*) AS attempts,
         max(status_code) FILTER (WHERE last_rn = 1) AS last_status,
         max(error) FILTER (WHERE last_rn = 1) AS last_error,
         max(status_code) FILTER (WHERE first_rn = 1) AS first_status,
         count(*) FILTER (WHERE status_code = 200) AS ok_attempts
  FROM ordered GROUP BY run_id, chat_id
)"""

DELIVERY_LATEST_STATUS_SQL = f"""WITH {MESSAGES_CTE}
SELECT run_id, chat_id, attempts, last_status, ok_attempts > 0 AS delivered FROM msgs"""

UNDELIVERED_MESSAGES_SQL = f"""WITH {MESSAGES_CTE}
SELECT run_id, chat_id, attempts, last_error FROM msgs WHERE ok_attempts = 0"""

DELIVERY_STATUS_SUMMARY_SQL = """
SELECT status_code, count(*) AS attempts, count(DISTINCT chat_id) AS chats,
       count(DISTINCT (run_id, chat_id)) AS messages
FROM delivery_log GROUP BY status_code"""

BLOCKED_RECIPIENTS_SQL = """
SELECT chat_id, run_id, attempted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY attempted_at DESC, attempt_id DESC) AS rn
  FROM delivery_log)
WHERE rn = 1 AND status_code = 403"""

DELIVERY_RETRY_STATS_BY_RUN_SQL = f"""WITH {MESSAGES_CTE}
SELECT run_id, count(*) AS messages,
       count(*) FILTER (WHERE first_status = 200) AS first_try_ok,
       count(*) FILTER (WHERE ok_attempts > 0 AND first_status IS DISTINCT FROM 200) AS retried_ok,
       count(*) FILTER (WHERE ok_attempts = 0) AS failed
FROM msgs GROUP BY run_id"""

DUPLICATE_SENDS_SQL = """
SELECT run_id, chat_id, count(*) AS ok_attempts FROM delivery_log
WHERE status_code = 200 GROUP BY run_id, chat_id HAVING count(*) >= 2"""
