WITH widened AS (
    SELECT * EXCLUDE (start_time, end_time), to_minutes(unnest([1, 15])) AS width
    FROM {{topic_trades}}
), counted AS (
    SELECT *, time_bucket(width, "timestamp") AS start_time, start_time + width AS end_time
    FROM widened
)
SELECT date_diff('minute', start_time, end_time)::INT AS width_minutes, *
FROM {{counted_candles}}
WHERE end_time <= (SELECT max("timestamp") - INTERVAL 2 MINUTE FROM counted)
