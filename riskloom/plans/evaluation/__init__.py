"""Evaluate scorecards from their logged scores."""
