-- The busiest airline by flight records (distinct flight rows), ties by code.
SELECT CAST(row_number() OVER (ORDER BY trips DESC, airline) AS INTEGER) AS rank, airline, trips
FROM (
    SELECT airline, count(*) AS trips
    FROM (SELECT DISTINCT cicid, airline, admnum, fltno, visatype FROM arrivals) d
    WHERE airline IS NOT NULL
    GROUP BY airline
) c
ORDER BY trips DESC, airline
LIMIT 1
