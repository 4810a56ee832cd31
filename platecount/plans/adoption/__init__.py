"""Battery-electric vehicle adoption: time series, S-curves, backtests and market comparisons."""
