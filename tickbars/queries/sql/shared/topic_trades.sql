-- The topic's trades that have a time, with the bounds of their minute.
SELECT *, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS start_time,
       start_time + INTERVAL 1 MINUTE AS end_time
FROM {{decoded_records}}
WHERE "timestamp" IS NOT NULL
