SELECT symbol, start_time,
       CASE WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
            WHEN list_count(["open", high, low, "close", volume]) < 5 THEN 'missing_value'
            WHEN NOT (isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite("close")
                      AND isfinite(volume)) THEN 'not_finite'
            WHEN least("open", high, low, "close") <= 0 THEN 'bad_price'
            WHEN high < low OR least("open", "close") < low OR greatest("open", "close") > high
                THEN 'bad_range'
            WHEN volume < 0 THEN 'bad_volume' END AS reason
FROM candle_lake
WHERE reason IS NOT NULL
