WITH delivered AS {{topic_trades}}
SELECT seq AS record_offset, delivery, symbol, price, volume, "timestamp", before_run AS watermark
FROM delivered JOIN {{run_watermarks}} USING (delivery)
WHERE end_time <= before_run
