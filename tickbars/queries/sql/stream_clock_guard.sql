WITH delivered AS (
    SELECT * FROM {{archive_trades}}
    WHERE "timestamp" BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 2 MINUTE
), runs AS {{run_watermarks}}, counted AS (
    SELECT * FROM delivered JOIN runs USING (delivery)
    WHERE before_run IS NULL OR end_time > before_run
)
SELECT * FROM {{counted_candles}} WHERE end_time <= (SELECT max(after_run) FROM runs)
