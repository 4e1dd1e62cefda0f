"""Classification labels for postings, in report display order."""

CORE = "Core"
ADJACENT = "Adjacent"
CONTEXT_ONLY = "Company-context only"
EXCLUDE = "Exclude"

# Relevance labels and AI-integration levels, keyed by the short name used in column names.
LABELS_BY_SHORT_NAME = {
    "core": CORE,
    "adjacent": ADJACENT,
    "context": CONTEXT_ONLY,
    "exclude": EXCLUDE,
}
LEVELS_BY_SHORT_NAME = {
    "none": "None",
    "low": "Low",
    "moderate": "Moderate",
    "high": "High",
}

LABELS = tuple(LABELS_BY_SHORT_NAME.values())
LEVELS = tuple(LEVELS_BY_SHORT_NAME.values())

# Assigned instead of a level when a posting is out of scope.
REJECTED = "Rejected"

# Data intensity ratings for a job, as entered by labellers.
INTENSITIES = ("0", "1", "2", "3")
