"""The monthly close pipeline, which orchestrates the loads, summaries and reports."""
