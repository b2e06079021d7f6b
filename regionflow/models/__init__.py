"""Statistical models, fitted by distributed aggregation or with Spark ML."""
