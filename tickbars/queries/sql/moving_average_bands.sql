WITH measured AS (
    SELECT *, CASE WHEN count(*) OVER recent = 20 THEN avg("close") OVER recent END AS average,
           list_stddev_pop(list("close") OVER recent) AS deviation
    FROM {{closes}}
    WINDOW recent AS (PARTITION BY symbol ORDER BY start_time ROWS 19 PRECEDING)
)
SELECT symbol, start_time, "close", average, average + 2 * deviation AS upper_band,
       average - 2 * deviation AS lower_band
FROM measured
