"""Code values used in the programme's tables. Comparisons are case- and whitespace-sensitive."""

from datetime import date

# appointment.status
COMPLETED = "Completed"
NO_SHOW = "No-Show"
CANCELLED = "Cancelled"
SCHEDULED = "Scheduled"
STATUSES = (COMPLETED, NO_SHOW, CANCELLED, SCHEDULED)

# screening.result
NEGATIVE = "Negative"
INCONCLUSIVE = "Inconclusive"
ABNORMAL_RESULTS = ("Positive", "Abnormal")
RESULTS = (NEGATIVE, INCONCLUSIVE, *ABNORMAL_RESULTS)

# follow_up.outcome
RESOLVED = "Resolved"
LOST_TO_FOLLOW_UP = "Lost to Follow-Up"

# patient.gender
GENDERS = ("F", "M", "O")

# appointment_feed.change_type; every other value is an update
INSERT = "I"
DELETE = "D"

# Placeholder for a missing category where null cannot be used.
UNKNOWN = "Unknown"

# Default reporting date. Fixed so that results never depend on the system clock.
DEFAULT_AS_OF = date(2025, 6, 1)

DEFAULT_SEED = 42
