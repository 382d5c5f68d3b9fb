"""Ingest raw CSV files into typed tables."""
