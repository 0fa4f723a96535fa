"""Structured Streaming jobs: first-delivery dedup, enrichment and running aggregates."""
