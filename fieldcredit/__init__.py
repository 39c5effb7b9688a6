"""fieldcredit: agricultural credit scoring on Spark.

Landed field tables, image arrays and climate payloads are refined through
bronze, silver and gold layers into a 0-100 credit score and a loan status.
The gold table is profiled, used to train and evaluate soft-voting
classifiers on imbalanced classes, and the fitted bundle scores requests in
batch or as a stream while the prediction history is monitored.

Every job is a DataFrame -> DataFrame function; paths and settings come from
the caller.
"""

GOLD_COLUMNS = [
    "field_id",
    "final_precipitation",
    "ph_level",
    "nitrogen_content",
    "organic_matter",
    "avg_yield",
    "credit_score",
    "loan_status",
]

# The four model features, in model order.
FEATURES = ["final_precipitation", "ph_level", "nitrogen_content", "organic_matter"]

# Loan-status labels in code order (alphabetical).
LABELS = ["HIGH_RISK", "PREMIUM_ELIGIBLE", "STANDARD_ELIGIBLE"]

TARGET = "loan_status"
