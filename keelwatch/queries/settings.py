"""Default timestamps for the built-in queries."""

from datetime import datetime

# Timestamps of the source table extract and the subsequent report.
POLLED_AT = datetime(2026, 3, 31, 11, 20)
REPORTED_AT = datetime(2026, 3, 31, 11, 30)

# Train/test cutoffs: models are trained on earlier data and evaluated on the rest.
DELAY_CUTOFF = datetime(2026, 3, 1)
REASON_CUTOFF = datetime(2026, 3, 2)
