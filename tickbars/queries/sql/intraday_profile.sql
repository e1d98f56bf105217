SELECT symbol, hour(timezone('UTC', start_time))::INT AS hour_of_day, count(*) AS candles,
       count(DISTINCT timezone('UTC', start_time)::DATE) AS active_days, avg(volume) AS mean_volume,
       sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY symbol), 0) AS volume_share,
       avg((high - low) / low) AS mean_range
FROM candle_lake
WHERE symbol IS NOT NULL AND isfinite(high) AND high >= low AND low > 0
  AND isfinite(volume) AND volume >= 0
GROUP BY symbol, hour_of_day
