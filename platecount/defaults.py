"""Default values for parameters shared by several jobs."""

from datetime import date

# Fuel class for battery-electric vehicles.
BEV = "BEV"

# Pseudo-market for the aggregate of all markets.
WORLD = "world"

# First month of the published series; manufacturer shares start a year later.
SERIES_START = date(2018, 1, 1)
MAKER_SHARE_START = date(2019, 1, 1)

# Rolling window size in observations: the default and the maximum that the dashboard offers.
WINDOW = 3
MAX_WINDOW = 12

# Number of makes in a top-N ranking.
TOP_MAKES = 5

# Forecast horizon for adoption curves and maximum backtest holdout, both in months.
HORIZON = 120
MAX_BACKTEST_MONTHS = 36

# Jobs never read the system clock, so reruns are deterministic. Scheduled runs pass their own date.
RUN_DATE = date(2025, 1, 31)
