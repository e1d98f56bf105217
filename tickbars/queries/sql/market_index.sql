SELECT start_time, count(*) AS members, count(*) FILTER (log_return > 0) AS advancers,
       count(*) FILTER (log_return < 0) AS decliners,
       100 * exp(sum(avg(log_return)) OVER (ORDER BY start_time)) AS index_level
FROM {{returns}} JOIN products USING (symbol)
WHERE quote_asset = 'USD'
GROUP BY start_time
