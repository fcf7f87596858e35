"""Structured Streaming jobs: live tables, latest-state tables, the live
lifecycle report and the streamed lake archive."""
