SELECT symbol, timezone('UTC', start_time)::DATE AS trade_date, count(*) AS return_count,
       sqrt(sum(log_return ** 2)) AS realized_vol,
       sqrt(sum(least(log_return, 0) ** 2)) AS downside_vol, max(abs(log_return)) AS largest_move
FROM {{returns}}
GROUP BY symbol, trade_date
