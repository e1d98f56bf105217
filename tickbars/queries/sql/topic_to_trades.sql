SELECT seq, symbol, price, volume, "timestamp" FROM {{decoded_records}}
