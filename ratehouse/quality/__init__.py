"""Data quality checks on loaded data: validation views, load audits and rate series checks."""
