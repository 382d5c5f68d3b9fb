"""Row-level column expressions and column name utilities."""
