"""Aggregate applications and their history into a wide feature table with one row per applicant."""
