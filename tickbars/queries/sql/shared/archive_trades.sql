-- The archived trades that have a time, with the bounds of their minute and only finite numbers.
SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price,
                  CASE WHEN isfinite(volume) THEN volume END AS volume),
       time_bucket(INTERVAL 1 MINUTE, "timestamp") AS start_time,
       start_time + INTERVAL 1 MINUTE AS end_time
FROM trades
WHERE "timestamp" IS NOT NULL
