"""Default as-of timestamp for queries."""

from datetime import datetime

# End of the 2025 campaign. Jobs use wall-clock time; queries default to this so their results are reproducible.
CAMPAIGN_CLOSE = datetime(2026, 1, 5, 9, 0)
