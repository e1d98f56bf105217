SELECT rule_id, seq, symbol, "timestamp", price
FROM alert_rules JOIN trades USING (symbol)
WHERE "timestamp" IS NOT NULL AND price > 0 AND isfinite(price) AND isfinite(threshold)
  AND (valid_from IS NULL OR "timestamp" >= valid_from)
  AND (valid_to IS NULL OR "timestamp" < valid_to)
  AND CASE direction WHEN 'above' THEN price > threshold WHEN 'below' THEN price < threshold END
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY delivery, seq) = 1
