WITH delivered AS {{topic_trades}}, marked AS (
    SELECT *, "timestamp" > INTERVAL 2 MINUTE + lag("timestamp") OVER (
               PARTITION BY symbol ORDER BY "timestamp") AS follows_pause
    FROM delivered
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (
               PARTITION BY symbol ORDER BY "timestamp") AS session_no
    FROM marked
)
SELECT symbol, min("timestamp") AS session_start,
       max("timestamp") + INTERVAL 2 MINUTE AS session_end, count(*) AS trades,
       max(price) AS high, min(price) AS low, sum(volume) AS volume
FROM numbered
GROUP BY symbol, session_no
HAVING session_end
    <= (SELECT date_trunc('millisecond', max("timestamp")) - INTERVAL 2 MINUTE FROM delivered)
