"""Defaults that mirror the monitored deployment.

Every operator takes these as arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as _dt

# Feeds the poller is configured for, in their configured spelling.
EXPECTED_FEEDS: tuple[str, ...] = ("vehicles", "trips", "alerts")

# Health limits in seconds per feed: (fetch age, source age, lag).
DEFAULT_LIMITS: dict[str, tuple[int, int, int]] = {
    "alerts": (300, 900, 120),
    "trips": (180, 300, 30),
    "vehicles": (180, 300, 30),
}

# Accepted values declared for the data tests.
ACCEPTED_FEEDS: tuple[str, ...] = ("vehicles", "trips", "alerts")
ACCEPTED_STATUSES: tuple[str, ...] = ("OK", "WARN", "FAIL")
ACCEPTED_ISSUES: tuple[str, ...] = ("pipeline_stale", "source_stale", "ingestion_lag_high")

# Window and bucket sizes.
REBUILD_HOURS = 48
BUCKET_MINUTES = 5
RECENT_MINUTES = 15

# Landing-key prefix of the audit objects.
AUDIT_PREFIX = "gtfsrt"

# High-water mark used when a target table is empty.
EPOCH = _dt.datetime(1970, 1, 1)
