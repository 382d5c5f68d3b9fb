"""The five loan-default classifiers, with hyperparameter tuning and cross-validation."""
