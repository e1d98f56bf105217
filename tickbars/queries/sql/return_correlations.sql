SELECT symbol_a, symbol_b, minutes, correlation, beta FROM {{pair_statistics}} WHERE minutes >= 30
