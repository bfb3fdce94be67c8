"""Default query dates, based on the March 2024 backfill."""

from datetime import date

FIRST_LOAD_DAY = date(2024, 1, 1)
ROLLBACK_START = date(2024, 1, 15)
ROLLBACK_END = date(2024, 1, 21)
DAY_BEFORE_BACKFILL = date(2024, 2, 29)
BACKFILL_START = date(2024, 3, 1)
DAY_WITH_DUPLICATES = date(2024, 3, 22)
BACKFILL_END = date(2024, 3, 30)
