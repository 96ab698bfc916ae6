"""Default values for the date and timestamp parameters of jobs.

Jobs never read the system clock, so reruns are deterministic. A scheduler passes its own logical time.
"""

from datetime import UTC, date, datetime

RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)
REPORT_DATE = date(2025, 1, 1)
