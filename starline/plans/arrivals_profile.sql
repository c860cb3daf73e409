-- count, mean, sample stddev, min, interpolated quartiles and max of every
-- numeric arrival column over values that are neither null nor NaN.
WITH v AS (
    UNPIVOT (SELECT cicid, i94yr, i94mon, i94cit, i94res, arrdate, i94mode, depdate, i94bir, i94visa,
                    "count", biryear, admnum FROM arrivals)
    ON cicid, i94yr, i94mon, i94cit, i94res, arrdate, i94mode, depdate, i94bir, i94visa, "count", biryear, admnum
    INTO NAME column_name VALUE value
)
SELECT column_name, count(*) AS count, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM v
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY column_name
