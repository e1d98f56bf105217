WITH levelled AS (
    SELECT *, timezone('UTC', "timestamp")::DATE AS trade_date, round(price / price_tick) AS level
    FROM {{sized_trades}} JOIN products USING (symbol)
    WHERE price_tick > 0 AND isfinite(price_tick)
)
SELECT symbol, trade_date, level::BIGINT // 10 AS band, band * 10 * price_tick AS band_low,
       count(*) AS trades, sum(volume) AS volume,
       sum(volume) / sum(sum(volume)) OVER (PARTITION BY symbol, trade_date) AS volume_share
FROM levelled
WHERE level <= 1e15
GROUP BY symbol, trade_date, band, price_tick
