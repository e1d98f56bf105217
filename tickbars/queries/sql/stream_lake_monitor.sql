SELECT count(*) AS candles, max(high) FILTER (NOT isnan(high)) AS max_price,
       {{alert_status}} AS status
FROM candle_lake
