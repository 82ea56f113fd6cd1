"""Targets and thresholds for the quality programme."""

# Headline KPI targets. The critical error rate must stay below its limit; the others must meet or exceed their targets.
SCORE_TARGET = 85.0
PASS_RATE_TARGET = 85.0
CRITICAL_RATE_LIMIT = 2.0
CSAT_TARGET = 4.2

# Minimum sample sizes. Averages over fewer evaluations are too noisy to rank agents or compare their monthly results.
MIN_EVALUATIONS = 30
MIN_MONTHLY_EVALUATIONS = 5

# Number of agents in each of the top and bottom rankings.
LIST_LENGTH = 10

# Uploads with a data quality score below this threshold are quarantined for review.
MIN_UPLOAD_QUALITY = 90.0

# Valid ranges and allowed values for evaluation fields.
SCORE_RANGE = (0.0, 100.0)
CSAT_RANGE = (1.0, 5.0)
ALLOWED_VALUES = {"critical_error": ("Yes", "No"), "status": ("Pass", "Fail")}

# Placeholders for missing string values in the clean table.
UNKNOWN_SUPERVISOR = "Unknown"
MISSING_LABEL = "Nan"
