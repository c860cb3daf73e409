-- Arrival records per year for the busiest citizenship at its busiest port;
-- distinct info and personal rows joined on cicid, every pair counted.
WITH c AS (
    SELECT i94cit FROM arrivals WHERE i94cit IS NOT NULL AND NOT isnan(i94cit)
    GROUP BY i94cit ORDER BY count(*) DESC, i94cit LIMIT 1
), p AS (
    SELECT i94port FROM arrivals WHERE i94cit = (SELECT i94cit FROM c)
    GROUP BY i94port ORDER BY count(*) DESC, i94port LIMIT 1
), info AS (
    SELECT DISTINCT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa FROM arrivals
), pers AS (
    SELECT DISTINCT cicid, i94cit, i94res, biryear, gender, insnum FROM arrivals
)
SELECT info.i94yr AS year, count(*) AS arrivals
FROM info JOIN pers ON info.cicid = pers.cicid
WHERE pers.i94cit = (SELECT i94cit FROM c) AND info.i94port = (SELECT i94port FROM p)
GROUP BY info.i94yr
