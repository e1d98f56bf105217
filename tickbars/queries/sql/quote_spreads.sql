WITH quotes AS (
    SELECT DISTINCT value, symbol, "timestamp", bid > ask AS is_crossed,
           CASE WHEN bid <= ask THEN 20000 * (ask - bid) / (ask + bid) END AS spread
    FROM {{feed_fields}}
    WHERE channel = 'ticker' AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
      AND bid > 0 AND ask > 0
)
SELECT symbol, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, count(*) AS quotes,
       count(*) FILTER (is_crossed) AS crossed, avg(spread) AS mean_spread_bps,
       max(spread) AS max_spread_bps
FROM quotes
GROUP BY symbol, hour_start
