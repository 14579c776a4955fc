"""Default business calendar, used unless the caller passes explicit dates.

Jobs never read the system clock: output depends only on the inputs and the run timestamp, so
reruns are deterministic. All timestamps are timezone-naive and interpreted as UTC.
"""

from datetime import date, datetime

RUN_AT = datetime(2026, 11, 1)

# The reporting year; the end date is exclusive.
CALENDAR_START = date(2026, 1, 1)
CALENDAR_END = date(2027, 1, 1)
