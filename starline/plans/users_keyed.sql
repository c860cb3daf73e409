-- User dimension with upsert semantics: first name and gender from each
-- user's first play, level from the last play (plays: NextSong, numeric userId).
WITH plays AS (
    SELECT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level,
           ts, sessionId, itemInSession, src_file, line_no
    FROM listen_log
    WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY ts, sessionId, itemInSession, src_file, line_no) AS first_rank,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY ts DESC, sessionId DESC, itemInSession DESC, src_file DESC, line_no DESC) AS last_rank
    FROM plays
)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM ranked f
JOIN ranked l ON f.user_id = l.user_id AND l.last_rank = 1
WHERE f.first_rank = 1
