"""Default values for the parameters shared across jobs."""

from datetime import date

# The last day covered by the receipts export. Forecasts start on the day after.
CUTOFF = date(2024, 12, 31)

# Target quantile of the delivered weight: over-forecasting costs four times as much
# per kilogram as under-forecasting.
QUANTILE = 0.2

SEED = 42
