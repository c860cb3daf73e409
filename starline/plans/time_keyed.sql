-- Seconds in which a play occurred, with Monday numbered 0.
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, isodow(start_time) - 1 AS weekday
FROM (
    SELECT DISTINCT make_timestamp(CAST(floor(ts / 1000.0) AS BIGINT) * 1000000) AS start_time
    FROM listen_log
    WHERE page = 'NextSong'
) t
