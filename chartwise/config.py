"""Parameters of the chart models, with their default values."""

from __future__ import annotations

# Reporting time zone: snapshot dates, ingestion dates and the load guard are
# calendar days in this zone.
REPORTING_TZ = "America/Chicago"

# Genre name the feeds attach to almost every item; the primary genre is the
# first genre other than this one.
GENERIC_GENRE = "Music"

# Chart type stamped on flattened feeds when the caller gives none.

# Rank tiers flagged in the current-momentum mart.
TOP_TIERS = (10, 25)

# Release-age thresholds of the snapshot summary, in days (both inclusive).
NEW_RELEASE_DAYS = 30
CATALOG_DAYS = 365

# Movement states, in the order the classification rules are tried, and the
# labels shown for them.
MOVEMENT_LABELS = {
    "baseline": "Baseline",
    "first_observed": "First observed",
    "re_entry": "Re-entry",
    "moved_up": "Rising",
    "moved_down": "Falling",
    "unchanged": "Unchanged",
    "dropped": "Dropped",
}
MOVEMENT_STATES = tuple(MOVEMENT_LABELS)
CURRENT_STATES = tuple(s for s in MOVEMENT_STATES if s != "dropped")

# Misspelling of the explicit-content rating sent by the feed, and its fix.
ADVISORY_MISSPELLING = "Explict"
ADVISORY_FIXED = "Explicit"
