"""Default dates of the loaded quarter."""

import datetime as dt

OPENING = dt.date(2024, 12, 31)
RANGE_LO = dt.date(2025, 1, 1)
RANGE_HI = dt.date(2025, 3, 31)
REPORT_DATE = dt.date(2025, 4, 1)
# Report dates of the three closed months of the quarter.
QUARTER_REPORT_DATES = (dt.date(2025, 2, 1), dt.date(2025, 3, 1), dt.date(2025, 4, 1))
MONTHS = (dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1))
