"""The dashboard's fuel and make datasets, and the CSV export queue for all its views."""
