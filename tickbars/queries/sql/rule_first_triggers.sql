WITH checked AS (
    SELECT *, symbol IS NOT NULL AND isfinite(threshold) AND direction IN ('above', 'below')
           AS is_valid
    FROM alert_rules
), hits AS (
    SELECT rule_id, start_time, CASE direction WHEN 'above' THEN high ELSE low END AS price
    FROM checked JOIN candle_lake USING (symbol)
    WHERE is_valid AND price > 0 AND isfinite(price)
      AND (valid_from IS NULL OR start_time >= valid_from)
      AND (valid_to IS NULL OR start_time < valid_to)
      AND CASE direction WHEN 'above' THEN price > threshold ELSE price < threshold END
)
SELECT rule_id,
       CASE WHEN is_valid IS NOT TRUE THEN 'invalid' WHEN count(price) > 0 THEN 'triggered'
            ELSE 'quiet' END AS status,
       min(start_time) AS triggered_at, arg_min(price, start_time) AS trigger_price
FROM checked LEFT JOIN hits USING (rule_id)
GROUP BY rule_id, is_valid
