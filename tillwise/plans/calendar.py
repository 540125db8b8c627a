"""Default reporting dates for the named queries."""

from datetime import date

PREVIOUS_QUARTER = date(2024, 10, 1)
AS_OF = date(2025, 1, 1)
NEXT_QUARTER = date(2025, 4, 1)

# Train/test cutoffs: models train on purchases before these dates and are evaluated on the rest.
CHURN_CUTOFF = date(2024, 11, 2)
RECOMMENDATION_CUTOFF = date(2024, 7, 1)
FORECAST_CUTOFF = date(2024, 7, 1)
