"""Tests for raw value casting, money and time arithmetic, and display formatting."""

from datetime import UTC, date, datetime

import pytest

from martworks.functions import money, times

# 02:30 does not exist in New York on this date because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


def test_rejects_unknown_grains_and_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="fortnight"):
        times.period_start("x", "fortnight")
    with pytest.raises(ValueError, match="zone"):
        times.timestamp_literal(datetime(2026, 1, 1, tzinfo=UTC))
