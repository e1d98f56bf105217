WITH published AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS start_time
    FROM {{feed_fields}}
    WHERE channel = 'ticker' AND symbol IN ('KORVU-USD', 'ELUNT-USD')
      AND price IS NOT NULL AND volume IS NOT NULL
), written AS (
    SELECT start_time, start_time + INTERVAL 1 MINUTE AS end_time, symbol,
           first(price ORDER BY message_id) AS "open", max(price) AS high, min(price) AS low,
           last(price ORDER BY message_id) AS "close", sum(volume) AS volume,
           max(max(price)) OVER () AS max_price
    FROM published
    WHERE start_time + INTERVAL 3 MINUTE <= (SELECT max("timestamp") FROM published)
    GROUP BY symbol, start_time
)
SELECT *, {{alert_status}} AS status FROM written
