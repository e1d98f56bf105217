WITH listed AS (
    SELECT * FROM {{closes}} JOIN products USING (symbol)
), dollars AS (
    SELECT start_time AS priced_at, base_asset AS asset, arg_min("close", symbol) AS price
    FROM listed
    WHERE quote_asset = 'USD'
    GROUP BY priced_at, asset
)
SELECT symbol, start_time, "close", base.price / quote.price AS implied, "close" / implied AS ratio,
       ratio > 1.001 OR ratio < 0.999 AS dislocated
FROM listed
JOIN dollars base ON base.priced_at = start_time AND base.asset = base_asset
JOIN dollars quote ON quote.priced_at = start_time AND quote.asset = quote_asset
WHERE quote_asset <> 'USD'
