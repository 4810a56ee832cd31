"""Make and manufacturer plans: the stored sales summary, rankings, and spelling normalization."""
