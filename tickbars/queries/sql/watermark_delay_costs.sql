WITH arrivals AS (
    SELECT *, max("timestamp") OVER (
               ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM (SELECT DISTINCT * FROM {{archive_trades}} WHERE "timestamp" <= received_at)
), delays AS (
    SELECT unnest([0, 30, 60, 120, 300, 900]) AS delay_seconds
)
SELECT delay_seconds, (SELECT count(*) FROM arrivals) AS trades, count(seq) AS lost_trades,
       count(DISTINCT (symbol, end_time)) FILTER (seq IS NOT NULL) AS harmed_candles
FROM delays LEFT JOIN arrivals ON end_time <= front - to_seconds(delay_seconds)
GROUP BY delay_seconds
