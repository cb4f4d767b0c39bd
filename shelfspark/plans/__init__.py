"""Runnable jobs: each takes (spark, root) and returns the job's result DataFrame."""
