"""Parameters shared by the jobs, with the defaults the cohort rules are defined by."""

from __future__ import annotations

from decimal import Decimal

# Campaigns whose name contains this text (any case) are launch tests.
CAMPAIGN_FILTER = "testing"
# Action types containing this text (any case) count as purchases.
PURCHASE_PATTERN = "purchase"
# An ad-week is a hit with at least this many purchases and this return on spend.
MIN_PURCHASES = 10
MIN_ROAS = Decimal("1.4")
# Weeks are cut from the launch day: WEEKS buckets of BUCKET_DAYS days each.
BUCKET_DAYS = 7
WEEKS = 4
WINDOW_DAYS = BUCKET_DAYS * WEEKS
# The scheduled rebuild scans this many days back from its as-of date.
LOOKBACK_DAYS = 365
# Backfills report landed rows in windows of this many days.
CHUNK_DAYS = 30
# Daily loads pull reports of this many days again, for conversions that were attributed late.
ROLLING_DAYS = 14
