WITH listed AS (
    SELECT * FROM {{sized_trades}} JOIN products USING (symbol)
), rates AS (
    SELECT base_asset AS asset, "timestamp" AS quoted_at, arg_max(price, seq) AS quote
    FROM listed
    WHERE quote_asset = 'USD'
    GROUP BY asset, quoted_at
), priced AS (
    SELECT *, CASE WHEN quote_asset = 'USD' THEN 1
                   WHEN quoted_at >= "timestamp" - INTERVAL 10 MINUTE THEN quote END AS rate
    FROM listed ASOF LEFT JOIN rates ON asset = quote_asset AND "timestamp" >= quoted_at
)
SELECT symbol, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, count(*) AS trades,
       count(*) - count(rate) AS unpriced, sum(price * volume * rate) AS usd_turnover
FROM priced
GROUP BY symbol, hour_start
