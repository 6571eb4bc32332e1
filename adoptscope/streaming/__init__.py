"""Structured Streaming jobs that keep visit statistics, cohorts and alerts current."""
