"""Batch jobs: each reads the stored tables under a root folder and returns a DataFrame."""
