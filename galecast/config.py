"""Run settings shared by every job."""

from __future__ import annotations

from datetime import datetime, timezone

# A county is identified by this triple; a code alone can belong to several counties.
KEY = ["county_fips", "county_name", "state"]

# The clock every job reads; a run pins it so all stage tables agree.
DEFAULT_AS_OF = datetime(2025, 5, 1, tzinfo=timezone.utc)

# First year of the storm record; year counts in rates are taken from it.
HISTORY_START_YEAR = 1950
HISTORY_END_YEAR = 2025

# Hours of report history that count as current activity (30 days).
RECENT_HOURS = 720

# Width of the similarity vectors.
EMBEDDING_DIM = 768
