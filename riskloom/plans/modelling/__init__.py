"""Prepare the feature matrix, then tune, validate, explain and apply the credit default models."""
