"""Registry codes used in business logic, and default bounds for the analyses.

Columns are not validated against these codes: other values are stored and reported unchanged.
"""

from datetime import date

# Values of a trial's overall status.
COMPLETED = "COMPLETED"
TERMINATED = "TERMINATED"
ACTIVE_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING", "NOT_YET_RECRUITING")
ONGOING_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING")
STOPPED_STATUSES = ("TERMINATED", "WITHDRAWN", "SUSPENDED")

# Trial phases.
PHASES_DESCENDING = ("PHASE4", "PHASE3", "PHASE2", "PHASE1", "EARLY_PHASE1", "NA")
PHASE2 = "PHASE2"
PHASE3 = "PHASE3"

# Roles of a sponsor in a trial.
LEAD = "LEAD"
COLLABORATOR = "COLLABORATOR"

# Intervention types included in the yearly trend.
TRACKED_INTERVENTIONS = ("DRUG", "BIOLOGICAL", "RADIATION", "PROCEDURE")

# Registry coverage is incomplete before this date, so analyses exclude trials that started earlier.
ANALYSIS_START = date(2010, 1, 1)

# Start dates on or after this date are only planned and would bias trends downward.
TREND_END = date(2026, 1, 1)

# Enrollment outside this inclusive range is a placeholder or an outlier.
VALID_ENROLLMENT_RANGE = (1, 10_000)
