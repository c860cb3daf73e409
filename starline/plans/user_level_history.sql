WITH lines AS (
  SELECT DISTINCT ON (src_file, line_no) CAST(userId AS BIGINT) AS user_id, level, ts, sessionId, itemInSession, src_file, line_no
  FROM listen_log
  WHERE regexp_full_match(userId, '[0-9]+')
), marked AS (
  SELECT *, row_number() OVER w = 1 OR level IS DISTINCT FROM lag(level) OVER w AS changed
  FROM lines
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, src_file, line_no)
), numbered AS (
  SELECT *, CAST(sum(CAST(changed AS INT)) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, src_file, line_no) AS INT) AS period
  FROM marked
), periods AS (
  SELECT user_id, period, any_value(level) AS level, make_timestamp(min(ts) * 1000) AS valid_from, count(*) AS events
  FROM numbered
  GROUP BY user_id, period
)
SELECT user_id, period, level, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY period) AS valid_to, events
FROM periods
