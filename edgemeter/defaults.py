"""Default date parameters for the table queries."""

from datetime import date, datetime, timedelta

from edgemeter.period import Period

BILLING_MONTH = Period("2024-03-01T00:00:00Z", "2024-03-31T23:59:59Z")
BILLING_DAY = Period("2024-03-09T12:00:00Z", "2024-03-10T12:00:00Z")

# How long to wait for late-arriving logs after a period ends before billing it.
DELIVERY_GRACE_PERIOD = timedelta(hours=6)

BACKFILL_START = "2024-03-04T12:00:00Z"
BACKFILL_DAYS = 7

# Runs before this timestamp form the initial load of the merged ledger.
LEDGER_OPENING = datetime(2023, 10, 2, 6)

# Last day of training data for the bandwidth forecast (inclusive).
FORECAST_CUTOFF = date(2024, 1, 17)

# The region model is trained on requests before this timestamp.
REGION_TRAINING_END = datetime(2024, 3, 25)
