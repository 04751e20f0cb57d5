"""Streaming versions of the current-quotes, monthly-series and price-file load
jobs: file streams whose batches add to tables."""
