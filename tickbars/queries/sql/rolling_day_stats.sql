SELECT symbol, start_time, count(*) OVER last_day AS candles,
       first_value("open") OVER last_day AS open_24h, max(high) OVER last_day AS high_24h,
       min(low) OVER last_day AS low_24h, sum(volume) OVER last_day AS volume_24h,
       "close" / first_value("open") OVER last_day AS change_ratio
FROM {{closes}}
WHERE least("open", high, low) > 0 AND isfinite("open") AND isfinite(high) AND isfinite(low)
  AND volume >= 0 AND isfinite(volume)
WINDOW last_day AS (PARTITION BY symbol ORDER BY epoch(start_time) RANGE 86399 PRECEDING)
