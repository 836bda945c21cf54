"""Default reporting dates for jobs.

Jobs never read the system clock, so reruns are deterministic. The CLI passes the current date and
time in place of ``EXPORT_DAY`` and ``RUN_TIME``; the other values are defaults for job options.
"""

from datetime import UTC, date, datetime

EXPORT_DAY = date(2026, 3, 2)
RUN_TIME = datetime(2026, 3, 2, 6, tzinfo=UTC)
PREVIOUS_RUN_TIME = datetime(2026, 2, 2, 6, tzinfo=UTC)
LAST_WEEK = date(2026, 2, 23)

# Dates on which the exports are profiled. The first serves only as a baseline.
PROFILE_DAYS = (date(2025, 9, 1), PREVIOUS_RUN_TIME.date(), LAST_WEEK, EXPORT_DAY)

FIRST_MONTH_END = date(2023, 1, 31)

# Train/test split: models train on lines ordered before this date and are evaluated on the rest.
TRAIN_BEFORE = date(2025, 7, 1)
