-- Those of the priced trades that have a positive volume.
SELECT * FROM {{priced_trades}} WHERE volume > 0 AND isfinite(volume)
