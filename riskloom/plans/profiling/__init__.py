"""Profile and validate the source tables before feature engineering."""
