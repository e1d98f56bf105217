WITH delivered AS {{topic_trades}}, runs AS {{run_watermarks}}, counted AS (
    SELECT * FROM delivered JOIN runs USING (delivery)
    WHERE before_run IS NULL OR end_time > before_run
), checks AS (
    SELECT 0 AS runs_done, NULL AS watermark
    UNION ALL
    SELECT row_number() OVER (ORDER BY delivery), max(after_run) OVER (ORDER BY delivery)
    FROM (SELECT DISTINCT delivery FROM topic_records) LEFT JOIN runs USING (delivery)
)
SELECT runs_done::INT AS runs_done, count(end_time) AS candles, max(high) AS max_price,
       {{alert_status}} AS status
FROM checks LEFT JOIN {{counted_candles}} ON end_time <= watermark
GROUP BY checks.runs_done
