"""The five reports displayed on each market's web page."""
