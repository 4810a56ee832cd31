"""Data quality checks for missing, late, revised or inconsistent data in the facts and feeds."""
