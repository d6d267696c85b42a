"""riskframe: customer credit-risk analytics on Spark.

The package turns a raw mobile-money transaction log into customer risk
scores with DataFrame, Spark ML and Structured Streaming jobs:

* ``functions``  column expressions (time parsing, NaN handling, request checks)
* ``sources``    table readers, headed-CSV round trips, the job workspace
* ``operators``  DataFrame-in / DataFrame-out building blocks
* ``plans``      whole jobs that read named tables from a folder
* ``streaming``  Structured Streaming versions of the ingest, feature and scoring jobs
"""

FEATURES = [
    "total_transaction_value",
    "avg_transaction_value",
    "transaction_count",
    "std_dev_transaction_value",
    "recency",
    "frequency",
    "monetary",
]
"""The seven model features, in the order the scoring request lists them."""

LABEL = "is_high_risk"
