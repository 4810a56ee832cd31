"""Reusable DataFrame transformations. Each processes all markets in a single query plan."""
