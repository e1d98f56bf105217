WITH hourly AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start FROM {{sized_trades}}
), timed AS (
    SELECT *, epoch_us(lead("timestamp", 1, hour_start + INTERVAL 1 HOUR) OVER (
               PARTITION BY symbol, hour_start ORDER BY "timestamp", seq
           )) - epoch_us("timestamp") AS held
    FROM hourly
)
SELECT symbol, hour_start, count(*) AS trades, sum(volume) AS volume,
       sum(price * volume) / sum(volume) AS vwap, sum(price * held) / sum(held) AS twap
FROM timed
GROUP BY symbol, hour_start
