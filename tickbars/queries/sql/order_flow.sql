WITH takers AS (
    SELECT DISTINCT value, symbol, "timestamp", side, volume
    FROM {{feed_fields}}
    WHERE channel = 'ticker' AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
      AND side IN ('buy', 'sell') AND volume > 0
), per_minute AS (
    SELECT symbol, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS start_time,
           count(*) FILTER (side = 'buy') AS buys, count(*) FILTER (side = 'sell') AS sells,
           coalesce(sum(volume) FILTER (side = 'buy'), 0) AS buy_volume,
           coalesce(sum(volume) FILTER (side = 'sell'), 0) AS sell_volume
    FROM takers
    GROUP BY symbol, start_time
)
SELECT *, buy_volume / (buy_volume + sell_volume) AS buy_share,
       sum(buy_volume) OVER so_far / sum(buy_volume + sell_volume) OVER so_far AS day_buy_share
FROM per_minute
WINDOW so_far AS (PARTITION BY symbol, timezone('UTC', start_time)::DATE ORDER BY start_time)
