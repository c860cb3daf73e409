-- Distinct user attribute tuples of plays.
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log
WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
