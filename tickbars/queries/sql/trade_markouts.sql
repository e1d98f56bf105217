WITH priced AS {{priced_trades}}, ticked AS (
    SELECT *, CASE sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY "timestamp", seq))
                  WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' END AS tick
    FROM priced
), sided AS (
    SELECT *, "timestamp" + INTERVAL 60 SECOND AS horizon,
           last_value(tick IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY "timestamp", seq) AS side
    FROM ticked
), marks AS (
    SELECT symbol, "timestamp" AS horizon, arg_max(price, seq) AS later FROM priced GROUP BY ALL
)
SELECT symbol, side, count(*) AS trades, count(*) FILTER (later > price) AS rose,
       count(*) FILTER (later < price) AS fell, avg(later / price) AS mean_ratio
FROM sided ASOF JOIN marks USING (symbol, horizon)
WHERE side IS NOT NULL
GROUP BY symbol, side
