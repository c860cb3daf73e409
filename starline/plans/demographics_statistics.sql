-- Statistics view of the demographics lines (header excluded), no deduplication.
SELECT NULLIF(f[1], '') AS city, NULLIF(f[2], '') AS state,
       TRY_CAST(NULLIF(f[3], '') AS DOUBLE) AS median_age,
       TRY_CAST(NULLIF(f[9], '') AS DOUBLE) AS avg_household_size
FROM (SELECT string_split(regexp_replace(raw, '\r$', ''), ';') AS f FROM city_demo WHERE line_no <> 1) t
