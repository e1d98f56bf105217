WITH published AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS end_time
    FROM {{feed_outcomes}}
    WHERE outcome = 'published'
), written AS (
    SELECT max(price) AS high
    FROM published
    WHERE end_time <= (SELECT max("timestamp") - INTERVAL 2 MINUTE FROM published)
    GROUP BY symbol, end_time
)
SELECT (SELECT count(*) FROM published) AS trades_published, count(*) AS candles_written,
       max(high) AS max_price, 100000::DOUBLE AS threshold, {{alert_status}} AS status
FROM written
