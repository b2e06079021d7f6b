"""Default settings for the named queries, fixed for reproducibility."""

from datetime import date, datetime

# Refresh timestamp (UTC) written to reports and pages.
RUN_TIME = datetime(2026, 4, 30, 20, 30)

# Sample script used to check where a block would be inserted in each page. The "$1" verifies that
# text is inserted literally.
PROBE_SCRIPT = 'const PAY = "$1";'

# Train/test split cutoffs for each model.
TEST_ADS_FROM = datetime(2026, 4, 15)
TEST_ROUTES_FROM = date(2026, 4, 13)
FORECAST_FROM = date(2026, 4, 19)
