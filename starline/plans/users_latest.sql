-- User dimension from each user's latest event on any page.
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (
    SELECT CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level,
           row_number() OVER (PARTITION BY CAST(userId AS BIGINT)
                              ORDER BY ts DESC, sessionId DESC, itemInSession DESC, src_file DESC, line_no DESC) AS rn
    FROM listen_log
    WHERE regexp_full_match(userId, '[0-9]+')
) t
WHERE rn = 1
