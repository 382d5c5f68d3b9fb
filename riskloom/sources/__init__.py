"""I/O for source tables, CSV files, keyed tables and the shared working folder."""
