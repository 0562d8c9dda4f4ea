"""Default dates for the built-in queries.

Batch jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own batch time.
"""

from datetime import date, datetime, timezone

BATCH_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Rows loaded after this time count as new.
WATERMARK = datetime(2024, 11, 15, 3, tzinfo=timezone.utc)
# Last order date included in reports.
REPORT_DATE = date(2024, 11, 30)
# Forecasts train on data before this date and predict from this date onward.
FORECAST_START = date(2024, 7, 1)
