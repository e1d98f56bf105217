WITH delivered AS {{topic_trades}}, runs AS {{run_watermarks}}, counted AS (
    SELECT * FROM delivered JOIN runs USING (delivery)
    WHERE before_run IS NULL OR end_time > before_run
)
SELECT candle.*, min(delivery) AS written_in
FROM {{counted_candles}} candle JOIN runs ON end_time <= after_run
GROUP BY ALL
