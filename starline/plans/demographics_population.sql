-- Population view of the demographics lines (header excluded), no deduplication.
SELECT NULLIF(f[1], '') AS city, NULLIF(f[2], '') AS state,
       TRY_CAST(NULLIF(f[4], '') AS BIGINT) AS male_pop,
       TRY_CAST(NULLIF(f[5], '') AS BIGINT) AS female_pop,
       TRY_CAST(NULLIF(f[7], '') AS BIGINT) AS num_veterans,
       TRY_CAST(NULLIF(f[8], '') AS BIGINT) AS foreign_born,
       NULLIF(f[11], '') AS race
FROM (SELECT string_split(regexp_replace(raw, '\r$', ''), ';') AS f FROM city_demo WHERE line_no <> 1) t
