"""Estimates of unpublished figures: forecasts, nowcasts and make-by-fuel breakdowns."""
