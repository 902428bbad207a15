"""Value domains shared by the jobs."""

from __future__ import annotations

# Run statuses, lowest priority first. A rolled-up result takes the status that
# comes last in this list.
RUN_STATUSES = (
    "VALIDATION_PASSED",
    "VALIDATION_FAILED",
    "PROCESSING",
    "SUCCESS",
    "PARTIAL_SUCCESS",
    "PENDING",
    "INDETERMINATE",
    "FAILED",
    "FAILED_UNEXPECTED_EXCEPTION",
)

# The twelve background-check statuses a candidate can hold.
CHECK_STATUSES = (
    "NOT_CHECKED",
    "INSUFFICIENT_INFORMATION",
    "IN_PROGRESS",
    "ELIGIBLE",
    "INELIGIBLE",
    "UNCHECKED_MAX_RETRIES_EXCEEDED",
    "ERROR_RETRY_NAME_HAS_NUMERICS",
    "ERROR_RETRY_CONNECTION_ERROR",
    "ERROR_RETRY_OTHER_ERROR_CODE",
    "ERROR_RETRY_NO_ERROR_REASON",
    "ERROR_RETRY_UNEXPECTED_EXCEPTION",
    "ERROR_RETRY_FAILED_TO_UPDATE_BACKEND",
)

# Reply counters that are added up across the replies of a check run: one per
# check status, plus the request, batch and null-result totals.
SUMMED_COUNTERS = tuple(f"TOTAL_WITH_STATUS_{s}" for s in CHECK_STATUSES) + (
    "TOTAL_CHECKS_REQUESTED",
    "TOTAL_CHECKS_IN_BATCH",
    "TOTAL_NULL_RESULTS",
)

CHECKS_REQUESTED = "TOTAL_CHECKS_REQUESTED"
BATCHES_REQUESTED = "TOTAL_BATCHES_REQUESTED"
BATCHES_RESPONSES = "TOTAL_BATCHES_RESPONSES"
ELIGIBLE = "TOTAL_WITH_STATUS_ELIGIBLE"
INELIGIBLE = "TOTAL_WITH_STATUS_INELIGIBLE"
MAX_RETRIES = "TOTAL_WITH_STATUS_UNCHECKED_MAX_RETRIES_EXCEEDED"

# Letter form codes and their names. The bare code is the English letter, the
# code with a trailing C the Welsh one; 5221C is the bilingual summons.
FORM_NAMES = (
    ("5221", "SUMMONS"),
    ("5224", "WITHDRAWAL"),
    ("5224A", "CONFIRMATION"),
    ("5225", "EXCUSAL"),
    ("5226", "NON-EXCUSAL"),
    ("5226A", "NON-DEFER"),
    ("5227", "REQUEST"),
    ("5228", "NON-RESPONDED"),
    ("5229", "POSTPONE"),
    ("5229A", "DEFERRED"),
)
BILINGUAL_FORMS = {"5221C": "SUMMONS BI-LINGUAL"}


def form_labels() -> dict[str, str]:
    """Form code to printed description, English and Welsh variants."""
    labels: dict[str, str] = {}
    for code, name in FORM_NAMES:
        labels[code] = f"{name} ENGLISH"
        labels[code + "C"] = f"{name} WELSH"
    labels.update(BILINGUAL_FORMS)
    return labels


UNKNOWN_FORM = "UNKNOWN"

# Whole-name patterns of the files each outbox channel accepts.
CHANNEL_PATTERNS = {
    "PAYMENT": r"(?s)\d+.*\d{13}\.dat",
    "PRINT": r"(?s)JURY\d+\.\d+.*",
}

# Delivery retries per channel.
CHANNEL_RETRY_LIMITS = {"PRINT": 3, "PAYMENT": 5}
