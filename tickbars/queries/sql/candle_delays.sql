WITH timed AS (
    SELECT t.*, appended_at FROM {{topic_trades}} t JOIN topic_records ON record_offset = seq
), minutes AS (
    SELECT start_time, end_time, count(*) AS trades FROM timed GROUP BY ALL
), closed AS (
    SELECT *, (SELECT min(appended_at) FROM timed
               WHERE "timestamp" >= minutes.end_time + INTERVAL 2 MINUTE) AS closed_at
    FROM minutes
)
SELECT start_time, trades, closed_at, (epoch_us(closed_at) - epoch_us(end_time)) / 1e6 AS wait_seconds
FROM closed
