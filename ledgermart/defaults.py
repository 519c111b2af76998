"""Default reporting period for jobs."""

from datetime import UTC, date, datetime

FIRST_DAY = date(2020, 7, 1)
LAST_DAY = date(2022, 4, 17)
RUN_TIME = datetime(2022, 4, 18, tzinfo=UTC)
