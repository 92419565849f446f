"""Dates and run times for the 2024 year-end close, used as job parameters by the predefined queries."""

from datetime import UTC, date, datetime

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 12, 31)

CLOSING_RUN_UTC = datetime(2024, 12, 31, 4, 30, tzinfo=UTC)
CLOSING_RUN = datetime(2024, 12, 31, 10)
NEW_YEAR_RUN = datetime(2025, 1, 1, 10)
FIRST_MISSED_RUN_DAY = date(2024, 8, 26)
AGING_DAY = date(2024, 12, 13)

Q2_START = datetime(2024, 4, 1)
Q3_START = datetime(2024, 7, 1)
Q4_START = datetime(2024, 10, 1)
DECEMBER_START = datetime(2024, 12, 1)
NEXT_YEAR_START = datetime(2025, 1, 1)
